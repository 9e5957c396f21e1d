"""The speed layer's handler run as a stream over deliveries.

Each micro-batch holds some deliveries.  They are processed in
(invoked_at, delivery_id) order on top of the running counts of all earlier
micro-batches, exactly as the handler would process them one by one:

* decoded records are counted (undecodable ones are skipped and counted in
  the delivery summary);
* every delivery's failures are added to the running per-(IP, bucket) counts,
  stored as per-batch deltas;
* per delivery and IP only the newest bucket's window is checked; an alert is
  inserted the first time a window reaches the threshold and later
  deliveries never rewrite it (new alerts are anti-joined against the alert
  table before they are appended);
* one summary row per delivery is written.

All writes of a micro-batch go to folders named by its batch id and are
skipped when already committed, and earlier state is read strictly from
earlier batches, so a restart after a stop neither re-adds a delivery nor
duplicates an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.operators import delivery as dlv
from authwatch.sources.deliveries import counted_failures, decode_delivery_records
from authwatch.streaming.alerts import day_of, touched_days
from authwatch.streaming.common import merge_batches, read_store, run_to_end, write_batch
from authwatch.streaming.speed import without_known

DEFAULT = DetectionParams()
DELTA_SCHEMA = "source_ip string, bucket bigint, count bigint, day bigint"
ALERT_SCHEMA = "source_ip string, window_start bigint, window_count bigint, first_seen_ts string, delivery_id bigint, day bigint"
KEYS, ORDER = ["delivery_id", "invoked_at"], ["invoked_at", "delivery_id"]


def _prior_counts(spark: SparkSession, delta_log: str, batch_id: int, needed: DataFrame) -> DataFrame:
    """Running counts before this micro-batch, for the buckets its probes read.

    Deltas are partitioned by epoch day; only the days the probes reach are
    listed and read."""
    days = touched_days(needed, 0)
    if not days:
        return spark.createDataFrame([], "source_ip string, bucket bigint, count bigint")
    earlier = read_store(spark, delta_log, DELTA_SCHEMA).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
    wanted = earlier.join(needed, ["source_ip", "bucket"], "left_semi")
    return wanted.groupBy("source_ip", "bucket").agg(F.sum("count").alias("count"))


def _merge_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("source_ip", "bucket", "day").agg(F.sum("count").alias("count"))


def run_speed_layer(deliveries: DataFrame, out_dir: str, checkpoint: str, params: DetectionParams = DEFAULT):
    delta_log, alert_log, summary_log = f"{out_dir}/count_deltas", f"{out_dir}/alerts", f"{out_dir}/summaries"
    span, step = params.window_span, params.bucket_seconds

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        failures = counted_failures(decode_delivery_records(batch), step).persist()
        needed = dlv.newest_buckets(failures, KEYS).select(
            "source_ip", F.explode(F.sequence(F.col("newest_bucket") - span, F.col("newest_bucket"), F.lit(step)))
            .alias("bucket")
        ).distinct()
        merge_batches(spark, delta_log, DELTA_SCHEMA, batch_id, _merge_deltas, ["day"])
        prior = _prior_counts(spark, delta_log, batch_id, needed)
        sums = dlv.probe_window_sums(failures, KEYS, ORDER, params, prior).persist()
        fresh = dlv.first_alerts(sums, KEYS, ORDER, params).select(
            "source_ip", "window_start", "window_count", "first_seen_ts", "delivery_id"
        )
        fresh = without_known(fresh, alert_log, ALERT_SCHEMA, batch_id, touched_days(failures, span))
        write_batch(fresh, alert_log, batch_id, ["day"])
        write_batch(dlv.delivery_summary(batch, failures, params, sums), summary_log, batch_id)
        deltas = failures.groupBy("source_ip", "bucket").agg(F.count(F.lit(1)).alias("count")).withColumn("day", day_of("bucket"))
        write_batch(deltas, delta_log, batch_id, ["day"])
        sums.unpersist()
        failures.unpersist()

    return run_to_end(deliveries.writeStream.foreachBatch(sink), checkpoint)


def read_speed_table(spark: SparkSession, out_dir: str, params: DetectionParams = DEFAULT) -> DataFrame:
    """The key-value table after all processed deliveries, nothing expired."""
    deltas = read_store(spark, f"{out_dir}/count_deltas", DELTA_SCHEMA)
    totals = deltas.groupBy("source_ip", "bucket").agg(F.sum("count").cast("bigint").alias("count"))
    counts = totals.select(
        "source_ip", "bucket", F.lit(None).cast("string").alias("kind"), "count",
        (F.col("bucket") + F.lit(params.state_ttl)).alias("ttl"),
        F.lit(None).cast("bigint").alias("window_start"), F.lit(None).cast("bigint").alias("window_count"),
        F.lit(None).cast("string").alias("first_seen_ts"),
    )
    alerts = read_store(spark, f"{out_dir}/alerts", ALERT_SCHEMA)
    alert_rows = alerts.select(
        "source_ip", (F.col("window_start") + F.lit(10_000_000_000)).alias("bucket"),
        F.lit("alert").alias("kind"), F.lit(None).cast("bigint").alias("count"),
        (F.col("window_start") + F.lit(params.alert_ttl)).alias("ttl"),
        "window_start", "window_count", "first_seen_ts",
    )
    return counts.unionByName(alert_rows)


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_store(spark, f"{out_dir}/summaries").drop("batch")
