"""The handler's per-delivery semantics against a direct simulation of it."""

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.operators import delivery as dlv
from authwatch.operators import detection as det
from authwatch.sources.deliveries import counted_failures, decode_delivery_records

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$")


def _epoch(text):
    if not isinstance(text, str) or not TS.match(text):
        return None
    head, frac = text[:-1].split(".")
    try:
        base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return base.timestamp() + int(frac.ljust(6, "0")) / 1e6


def simulate(records, n=10, t=50, step=30):
    """Process deliveries one at a time, as the handler does."""
    by_delivery = {}
    for r in records:
        by_delivery.setdefault((r.invoked_at, r.delivery_id), []).append(r)
    counts, alerts, checked = {}, {}, {}
    for (inv, did), recs in sorted(by_delivery.items()):
        recs.sort(key=lambda r: r.position)
        newest, first = {}, {}
        for r in recs:
            e = _epoch(r.producer_ts) if r.decoded else None
            if e is None or r.status != "failed" or not r.source_ip:
                continue
            b = math.floor(e / step) * step
            counts[(r.source_ip, b)] = counts.get((r.source_ip, b), 0) + 1
            if b > newest.get(r.source_ip, -1):
                newest[r.source_ip], first[r.source_ip] = b, r.producer_ts
        checked[did] = 0
        for ip, nb in newest.items():
            w = sum(counts.get((ip, nb - k * step), 0) for k in range(n))
            if w >= t:
                checked[did] += 1
                key = (ip, nb - (n - 1) * step)
                alerts.setdefault(key, (w, first[ip], did))
    return alerts, checked, counts


def test_delivery_alerts_match_simulation(spark, sf_mid):
    deliveries = spark.read.parquet(f"{sf_mid}/deliveries.parquet")
    records = decode_delivery_records(deliveries)
    want, checked, counts = simulate(records.collect())
    failures = counted_failures(records)
    got = {(r.source_ip, r.window_start): (r.window_count, r.first_seen_ts, r.delivery_id)
           for r in dlv.delivery_alerts(failures).collect()}
    assert want and got == want
    summary = {r.delivery_id: r.alerts_checked for r in dlv.delivery_summary(deliveries, failures).collect()}
    assert {k: v for k, v in summary.items() if v} == {k: v for k, v in checked.items() if v}
    table = dlv.speed_layer_table(failures, dlv.delivery_alerts(failures))
    got_counts = {(r.source_ip, r.bucket): r["count"] for r in table.where(F.col("kind").isNull()).collect()}
    assert got_counts == counts


def test_rule_b_keys_are_rule_a_keys(spark, sf_mid):
    failures = counted_failures(decode_delivery_records(spark.read.parquet(f"{sf_mid}/deliveries.parquet")))
    a = {(r.source_ip, r.window_start): r.window_count for r in det.window_alert_keys(failures).collect()}
    b = {(r.source_ip, r.window_start): r.window_count for r in dlv.delivery_alerts(failures).collect()}
    assert b and all(k in a and b[k] <= a[k] for k in b)


def test_index_percentiles(spark):
    # Four made-up failures of one delivery, produced 10-40 ms before it was invoked.
    invoked = dt.datetime(2026, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, lag in enumerate([10, 20, 30, 40]):
        ts = (invoked - dt.timedelta(milliseconds=lag)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        rows.append((7, i, "10.0.0.1", ts))
    failures = spark.createDataFrame(rows, "delivery_id long, position int, source_ip string, producer_ts string")
    failures = failures.withColumn("invoked_at", F.lit(invoked)).withColumn(
        "ts", F.to_timestamp("producer_ts")).withColumn("bucket", F.lit(0).cast("bigint"))
    deliveries = spark.createDataFrame([(7, invoked, [])], "delivery_id long, invoked_at timestamp, "
                                       "records array<struct<kinesis:struct<data:string>>>")
    (row,) = dlv.delivery_summary(deliveries, failures).collect()
    assert (row.lag_ms_p50, row.lag_ms_p95, row.lag_ms_max) == (30.0, 40.0, 40.0)
    assert row.counted_failed == 4 and row.processed == 0


def _handler_keys(spark, events, p):
    failures = dlv.batched_deliveries(events, 1).where(
        (F.col("status") == "failed") & (F.col("source_ip") != "")
    ).withColumn("ts", F.when(F.col("producer_ts").rlike(TS.pattern), F.try_to_timestamp(F.col("producer_ts"))))
    failures = failures.where(F.col("ts").isNotNull()).withColumn(
        "bucket", (F.floor(F.unix_micros("ts") / 30_000_000) * 30).cast("bigint"))
    return {(r.source_ip, r.window_start) for r in det.window_alert_keys(failures, p).collect()}


def test_batch_size_one_against_window_rule(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/auth_events.parquet")
    p = DetectionParams(threshold=3)
    one = {(r.source_ip, r.window_start) for r in dlv.batching_alerts(events, 1, p).collect()}
    rule = _handler_keys(spark, events, p)
    # Rows landing out of event-time order never recheck later windows, so in general only a subset.
    assert one and one <= rule
    # In event-time order, one event per delivery alerts exactly the window rule's keys.
    ordered = events.where(F.col("producer_ts").rlike(TS.pattern)).withColumn(
        "landed_at", F.try_to_timestamp(F.col("producer_ts")))
    ordered = ordered.where(F.col("landed_at").isNotNull())
    one = {(r.source_ip, r.window_start) for r in dlv.batching_alerts(ordered, 1, p).collect()}
    assert one and one == _handler_keys(spark, ordered, p)


def test_batches_are_consecutive(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/auth_events.parquet")
    placed = dlv.batched_deliveries(events, 100)
    sizes = [r["count"] for r in placed.groupBy("delivery").count().orderBy("delivery").collect()]
    assert sum(sizes) == events.count()
    assert all(s == 100 for s in sizes[:-1])
    positions = sorted(r.position for r in placed.select("position").collect())
    assert positions == list(range(1, events.count() + 1))
