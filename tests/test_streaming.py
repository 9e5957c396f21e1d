"""Streaming jobs over several micro-batches, with a stop and restart in between."""

import gzip
import os

from pyspark.sql import functions as F

from authwatch.operators import detection as det
from authwatch.operators.reputation import ip_reputation
from authwatch.streaming import alerts, counts, speed


def _split_by_day(events, folder):
    """Write events as one file per landing day, in day order."""
    day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    days = sorted(r[0] for r in events.select(day.alias("d")).distinct().collect())
    for d in days:
        events.where(day == d).coalesce(1).write.mode("append").parquet(folder)
    return len(days)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _first_half(src):
    """Copy the first half of the day files to a watched folder; the rest arrive after a restart."""
    files = sorted((f for f in os.listdir(src) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(f"{src}/{f}"))
    return files[: len(files) // 2], files[len(files) // 2:]


def test_counts_and_alerts_survive_restart(spark, sf_mid, scratch):
    events = spark.read.parquet(f"{sf_mid}/auth_events.parquet")
    src, watched = f"{scratch}/days", f"{scratch}/watched"
    _split_by_day(events, src)
    early, later = _first_half(src)
    os.makedirs(watched)
    for f in early:
        os.link(f"{src}/{f}", f"{watched}/{f}")
    schema = events.schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(watched)

    q1 = counts.run_bucket_counts(stream(), f"{scratch}/counts", f"{scratch}/ck-counts")
    q2 = alerts.run_window_alerts(stream(), f"{scratch}/alerts", f"{scratch}/ck-alerts")
    q3 = alerts.run_first_alerts(stream(), f"{scratch}/first", f"{scratch}/ck-first")
    assert len(q1.recentProgress) > 1
    for f in later:
        os.link(f"{src}/{f}", f"{watched}/{f}")
    counts.run_bucket_counts(stream(), f"{scratch}/counts", f"{scratch}/ck-counts")
    alerts.run_window_alerts(stream(), f"{scratch}/alerts", f"{scratch}/ck-alerts")
    alerts.run_first_alerts(stream(), f"{scratch}/first", f"{scratch}/ck-first")

    failures = det.event_failures(events)
    _same(counts.read_bucket_counts(spark, f"{scratch}/counts"), det.bucket_counts(failures))
    batch = det.threshold_alerts(failures)
    assert batch.count() > 0
    _same(alerts.read_window_alerts(spark, f"{scratch}/alerts"), batch)
    first = spark.read.parquet(f"{scratch}/first")
    keys = ["source_ip", "window_start"]
    assert first.count() == first.select(*keys).distinct().count()
    _same(first.select(*keys), batch.select(*keys))
    joined = first.alias("f").join(batch.alias("b"), keys)
    assert joined.where("f.window_count < 50 OR f.window_count > b.window_count").count() == 0


def test_speed_layer_stream_matches_the_handler(spark, sf_mid, scratch):
    from authwatch.operators import delivery as dlv
    from authwatch.sources.deliveries import counted_failures, decode_delivery_records
    from authwatch.streaming import handler

    deliveries = spark.read.parquet(f"{sf_mid}/deliveries.parquet")
    src = f"{scratch}/deliveries"
    ordered = [r.delivery_id for r in deliveries.orderBy("invoked_at", "delivery_id").select("delivery_id").collect()]
    for i in range(0, len(ordered), 8):
        deliveries.where(F.col("delivery_id").isin(ordered[i:i + 8])).coalesce(1).write.mode("append").parquet(src)
    schema = deliveries.schema
    half = sorted(os.listdir(src))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = handler.run_speed_layer(stream, f"{scratch}/speed", f"{scratch}/ck")
    assert len(q.recentProgress) > 1 and half
    handler.run_speed_layer(spark.readStream.schema(schema).parquet(src), f"{scratch}/speed", f"{scratch}/ck")

    failures = counted_failures(decode_delivery_records(deliveries))
    want = dlv.speed_layer_table(failures, dlv.delivery_alerts(failures))
    _same(handler.read_speed_table(spark, f"{scratch}/speed"), want)
    _same(handler.read_summaries(spark, f"{scratch}/speed"), dlv.delivery_summary(deliveries, failures))


def _folders(root):
    return [f for batch in os.listdir(root) for f in os.listdir(f"{root}/{batch}")]
