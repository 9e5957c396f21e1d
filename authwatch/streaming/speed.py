"""The speed layer on the delivery stream: decoded records, an insert-once
alert table and per-micro-batch metrics.

Alerts follow the batching-independent window rule over every counted
failure (a redelivered batch counts again).  A window's alert is written in
the first micro-batch that crosses the threshold and never again: new alerts
are anti-joined against the alert table before they are appended, and the
append of a micro-batch is itself idempotent, so neither redelivery nor a
restart duplicates an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.functions.times import millis_between
from authwatch.sources.deliveries import counted_failures, decode_delivery_records
from authwatch.streaming.alerts import affected_window_alerts, append_failure_log, day_of, touched_days
from authwatch.streaming.common import merge_batches, read_store, run_to_end, write_batch

DEFAULT = DetectionParams()
SINK_SCHEMA = "source_ip string, window_start bigint, window_count bigint, day bigint"


def without_known(alerts: DataFrame, alert_log: str, schema: str, batch_id: int, days: list[int]) -> DataFrame:
    """Alerts that no earlier micro-batch has written, with the ``day`` of their window.

    Only the days that the windows can start in are read.  The log is
    partitioned by them, and its earlier batches are merged where many have
    come together.
    """
    spark = alerts.sparkSession
    merge_batches(spark, alert_log, schema, batch_id, lambda rows: rows.drop("batch"), ["day"])
    known = read_store(spark, alert_log, schema).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
    return alerts.join(known.select("source_ip", "window_start"), ["source_ip", "window_start"], "left_anti").withColumn(
        "day", day_of("window_start"))


def run_delivery_alerts(deliveries: DataFrame, out_dir: str, checkpoint: str,
                        params: DetectionParams = DEFAULT, lag_accuracy: int = 10000):
    failure_log, alert_log, metric_log = f"{out_dir}/failures", f"{out_dir}/alerts", f"{out_dir}/metrics"

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = decode_delivery_records(batch).persist()
        failures = counted_failures(records, params.bucket_seconds).persist()
        append_failure_log(failures, failure_log, batch_id, params)
        windows = affected_window_alerts(failures, failure_log, params).persist()
        fresh = without_known(windows.select("source_ip", "window_start", "window_count"), alert_log, SINK_SCHEMA, batch_id,
                              touched_days(failures, params.window_span))
        write_batch(fresh, alert_log, batch_id, ["day"])
        counted = failures.select("delivery_id", "position", F.lit(True).alias("_counted"), "ts")
        lag = F.when(F.col("_counted"), millis_between(F.col("invoked_at"), F.col("ts")).cast("double"))
        metrics = records.join(counted, ["delivery_id", "position"], "left").agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count(F.lit(1)).alias("processed"),
            F.count_if(~F.col("decoded")).alias("undecodable"),
            F.count_if(F.col("_counted")).alias("counted_failed"),
            F.percentile_approx(lag, 0.5, lag_accuracy).alias("lag_ms_p50"),
            F.percentile_approx(lag, 0.95, lag_accuracy).alias("lag_ms_p95"),
            F.max(lag).alias("lag_ms_max"),
        ).withColumn("alerts_checked", F.lit(windows.count())).withColumn("batch_id", F.lit(batch_id))
        write_batch(metrics, metric_log, batch_id)
        windows.unpersist()
        failures.unpersist()
        records.unpersist()

    return run_to_end(deliveries.writeStream.foreachBatch(sink), checkpoint)


def read_alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_store(spark, f"{out_dir}/alerts", SINK_SCHEMA).drop("batch", "day")


def read_batch_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_store(spark, f"{out_dir}/metrics").drop("batch")
