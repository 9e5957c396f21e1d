"""Speed-layer scenarios and the window rule's edge cases."""

import datetime as dt

from authwatch.config import DetectionParams
from authwatch.operators import detection as det

BASE = dt.datetime(2026, 7, 29, 12, 0, 0, tzinfo=dt.timezone.utc)
BASE_EPOCH = int(BASE.timestamp())


def _events(spark, offsets, status="failed", ip="203.0.113.5"):
    rows = []
    for off in offsets:
        ts = (BASE + dt.timedelta(seconds=off)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        rows.append((ts, ip, status, None, None, "h"))
    return spark.createDataFrame(rows, "producer_ts string, source_ip string, status string, user string, "
                                       "port bigint, host string")


def _alerts(spark, offsets):
    return sorted((r.window_start - BASE_EPOCH, r.window_count)
                  for r in det.threshold_alerts(det.event_failures(_events(spark, offsets))).collect())


def test_only_failed_counts(spark):
    ev = _events(spark, [0, 0]).unionByName(_events(spark, [0], "accepted")).unionByName(
        _events(spark, [0], "invalid_user")).unionByName(_events(spark, [0], "other"))
    rows = det.bucket_counts(det.event_failures(ev)).collect()
    assert [(r.bucket, r["count"], r.ttl) for r in rows] == [(BASE_EPOCH, 2, BASE_EPOCH + 360)]


def test_bucket_edges(spark):
    rows = det.bucket_counts(det.event_failures(_events(spark, [0, 29, 30]))).orderBy("bucket").collect()
    assert [(r.bucket - BASE_EPOCH, r["count"]) for r in rows] == [(0, 2), (30, 1)]


def test_old_buckets_do_not_alert(spark):
    assert _alerts(spark, [0] * 40 + [400] * 20) == []


def test_at_and_below_threshold(spark):
    assert _alerts(spark, [0] * 50) == [(-270, 50)]
    assert _alerts(spark, [0] * 49) == []


def test_window_edges(spark):
    assert _alerts(spark, [0] * 49 + [299]) == [(0, 50)]
    assert _alerts(spark, [0] * 49 + [300]) == []
    assert _alerts(spark, [0] * 50 + [30]) == [(-270, 50), (-240, 51)]


def test_first_seen_is_the_tripping_failure(spark):
    offsets = [0] * 30 + [60 + i * 0.5 for i in range(40)]
    rows = det.threshold_alerts(det.event_failures(_events(spark, offsets))).collect()
    (row,) = [r for r in rows if r.window_start == BASE_EPOCH + 60 - 270]
    tripped = (row.first_seen_ts.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()
    assert row.window_count == 70
    assert tripped == 60 + 19 * 0.5


def test_parameters_are_honoured(spark):
    p = DetectionParams(bucket_seconds=60, window_buckets=2, threshold=3)
    rows = det.threshold_alerts(det.event_failures(_events(spark, [0, 10, 70]), p), p).collect()
    assert sorted((r.window_start - BASE_EPOCH, r.window_count) for r in rows) == [(0, 3)]


def test_input_order_and_partitioning_do_not_matter(spark, sf_mid):
    events = spark.read.parquet(f"{sf_mid}/auth_events.parquet")
    a = det.threshold_alerts(det.event_failures(events))
    b = det.threshold_alerts(det.event_failures(events.repartition(13).orderBy("host")))
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunk_boundaries_do_not_change_window_sums(spark, sf_mid):
    counts = det.bucket_counts(det.event_failures(spark.read.parquet(f"{sf_mid}/auth_events.parquet")))
    fine = det.trailing_counts(counts, chunk_seconds=300)
    coarse = det.trailing_counts(counts)
    assert fine.count() == counts.count()
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0
