"""Streaming tumbling bucket counts of failures per IP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.operators.detection import event_failures
from authwatch.streaming.common import latest_version, read_store, run_to_end, write_batch

DEFAULT = DetectionParams()
COUNT_SCHEMA = "source_ip string, bucket bigint, count bigint, ttl bigint"


def stream_bucket_counts(events: DataFrame, params: DetectionParams = DEFAULT,
                         allowed_lateness: str | None = None) -> DataFrame:
    """Running failures per (source_ip, bucket) of a streaming event frame.

    Without ``allowed_lateness`` no row is ever late and state is kept for
    every bucket.  With it, a watermark of that delay drops older rows and
    evicts buckets it has passed, bounding state to recent time.
    """
    failures = event_failures(events, params)
    if allowed_lateness:
        failures = failures.withWatermark("ts", allowed_lateness)
    bucket = F.window("ts", f"{params.bucket_seconds} seconds")
    return failures.groupBy("source_ip", bucket.alias("_w")).agg(F.count(F.lit(1)).alias("count")).select(
        "source_ip",
        F.unix_seconds(F.col("_w.start")).alias("bucket"),
        "count",
        (F.unix_seconds(F.col("_w.start")) + F.lit(params.state_ttl)).alias("ttl"),
    )


def run_bucket_counts(events: DataFrame, out_dir: str, checkpoint: str,
                      params: DetectionParams = DEFAULT, allowed_lateness: str | None = None):
    """Emit updated counts after each micro-batch into a batch store."""
    updates = stream_bucket_counts(events, params, allowed_lateness)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(sink)
    return run_to_end(writer, checkpoint)


def read_bucket_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: the newest emitted value of every (IP, bucket)."""
    return latest_version(read_store(spark, out_dir, COUNT_SCHEMA), ["source_ip", "bucket"])

