"""Brute-force detection over event time: buckets, trailing windows, alerts.

The rule is independent of how events were batched: a failure at epoch
second t belongs to bucket floor(t / B) * B; for every occupied bucket b of
an IP, S(b) is the IP's failures in buckets b - (N-1)B .. b; the window
starting at b - (N-1)B alerts when S(b) >= T.  Windows ending in an empty
bucket are never checked, which is why a plain sliding ``window()`` over-
reports.

Plan shape: failures are pre-aggregated to one row per (IP, bucket) before
any shuffle, so the trailing-window step sees at most one row per IP per
bucket; even an IP holding a third of all events contributes only
(time span / B) rows there, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.functions.times import event_time, floor_seconds

DEFAULT = DetectionParams()


def event_failures(events: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Failures of typed events: status exactly ``failed``, a non-empty IP and
    a readable producer time.  Columns: source_ip, ts, bucket."""
    ts = event_time(F.col("producer_ts"))
    return (
        events.where((F.col("status") == "failed") & (F.col("source_ip") != ""))
        .select("source_ip", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .withColumn("bucket", floor_seconds(F.col("ts"), params.bucket_seconds))
    )


def bucket_counts(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Failures per (source_ip, bucket) with the bucket's expiry ``ttl``."""
    return failures.groupBy("source_ip", "bucket").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "ttl", F.col("bucket") + F.lit(params.state_ttl)
    )


def reached_chunks(bucket: Column, params: DetectionParams, chunk_seconds: int) -> Column:
    """The chunks of time whose windows hold a bucket: its own, and the next one if it starts within a window's reach."""
    if chunk_seconds % params.bucket_seconds or chunk_seconds <= params.window_span:
        raise ValueError("chunk_seconds must be a multiple of the bucket width longer than a window")
    home = F.floor(bucket / F.lit(chunk_seconds)).cast("bigint")
    reach = F.floor((bucket + F.lit(params.window_span)) / F.lit(chunk_seconds)).cast("bigint")
    return F.when(reach > home, F.array(home, reach)).otherwise(F.array(home))


def trailing_counts(counts: DataFrame, params: DetectionParams = DEFAULT, chunk_seconds: int = 86_400,
                    key: str = "source_ip") -> DataFrame:
    """For each occupied bucket, the IP's failures over the N buckets ending there.

    With another ``key``, such as the account, its failures are summed instead.

    A range frame over the bucket start handles sparse buckets: empty buckets
    inside the frame simply add nothing.  The frame runs per (IP, chunk of
    ``chunk_seconds``) rather than per IP, so no task holds more than one
    chunk of one IP's buckets however long its history; the buckets within
    (N-1)*B before a chunk starts are copied into it, as its first windows
    reach back across the boundary, and only the chunk's own buckets are kept.
    """
    chunks = reached_chunks(F.col("bucket"), params, chunk_seconds)
    copies = counts.select("*", chunks[0].alias("_home"), F.explode(chunks).alias("_chunk"))
    frame = Window.partitionBy(key, "_chunk").orderBy("bucket").rangeBetween(-params.window_span, 0)
    summed = copies.withColumn("window_sum", F.sum("count").over(frame))
    return summed.where(F.col("_chunk") == F.col("_home")).drop("_chunk", "_home")


def _kth_failure_time(failures: DataFrame, alerts: DataFrame, threshold: int) -> DataFrame:
    """Time of the k-th failure (k in the alert row) of each alerting bucket.

    Only the failures of alerting buckets are put in order, and as k never
    exceeds the threshold, only the earliest ``threshold`` of each.
    """
    order = Window.partitionBy("source_ip", "bucket").orderBy("ts")
    alerting = failures.join(alerts.select("source_ip", "bucket"), ["source_ip", "bucket"], "left_semi")
    earliest = alerting.withColumn("_k", F.row_number().over(order).cast("bigint")).where(F.col("_k") <= threshold)
    return alerts.join(earliest, ["source_ip", "bucket", "_k"])


def threshold_alerts(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """One row per (source_ip, window_start) whose window sum reaches T.

    ``first_seen_ts`` is the failure that tripped the alert: the k-th failure
    of the last bucket in time order, k = max(1, T - failures of the earlier
    buckets of the window).
    """
    sums = trailing_counts(bucket_counts(failures, params), params)
    hits = sums.where(F.col("window_sum") >= params.threshold).select(
        "source_ip",
        "bucket",
        F.col("window_sum").alias("window_count"),
        F.greatest(F.lit(1), F.lit(params.threshold) - F.col("window_sum") + F.col("count")).alias("_k"),
    )
    tripped = _kth_failure_time(failures, hits, params.threshold)
    return tripped.select(
        "source_ip",
        (F.col("bucket") - F.lit(params.window_span)).alias("window_start"),
        "window_count",
        F.col("ts").alias("first_seen_ts"),
    )


def window_alert_keys(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """The alerting (source_ip, window_start, window_count) without the tripping time."""
    sums = trailing_counts(bucket_counts(failures, params), params)
    return sums.where(F.col("window_sum") >= params.threshold).select(
        "source_ip",
        (F.col("bucket") - F.lit(params.window_span)).alias("window_start"),
        F.col("window_sum").alias("window_count"),
    )


def bucket_summaries(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Each (source_ip, bucket) with its ``count`` and its earliest ``times``, T at most.

    That is all the alert rule needs to know about a bucket, and summaries of
    parts of the failures can be merged, so the failures needn't be kept.
    """
    keys = ["source_ip", "bucket"]
    order = Window.partitionBy(*keys).orderBy("ts")
    earliest = failures.select(*keys, "ts", F.row_number().over(order).alias("_k")).where(F.col("_k") <= params.threshold)
    times = earliest.groupBy(*keys).agg(F.sort_array(F.collect_list("ts")).alias("times"))
    return failures.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).join(times, keys)


def merge_summaries(summaries: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """One summary per (source_ip, bucket) out of several."""
    times = F.sort_array(F.flatten(F.collect_list("times")))
    return summaries.groupBy("source_ip", "bucket").agg(
        F.sum("count").alias("count"), F.slice(times, 1, params.threshold).alias("times"))


def summary_alerts(summaries: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """The rows of ``threshold_alerts`` from one summary per bucket."""
    hits = trailing_counts(summaries, params).where(F.col("window_sum") >= params.threshold)
    k = F.greatest(F.lit(1), F.lit(params.threshold) - F.col("window_sum") + F.col("count")).cast("int")
    return hits.select(
        "source_ip",
        (F.col("bucket") - F.lit(params.window_span)).alias("window_start"),
        F.col("window_sum").alias("window_count"),
        F.element_at("times", k).alias("first_seen_ts"),
    )
