"""Stream deliveries: batches of base64 JSON records handed to the handler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.codec import event_record, strict_base64_bytes, utf8_text
from authwatch.functions.plan import evaluate_once
from authwatch.functions.times import handler_time

RECORD_COLUMNS = [
    "delivery_id", "position", "sequence_number", "partition_key", "arrival", "decoded",
    "producer_ts", "source_ip", "status", "user", "port", "host",
]
_CARRIED = ["delivery_id", "shard_id", "invoked_at", "position", "sequence_number", "partition_key", "arrival"]


def decode_delivery_records(deliveries: DataFrame) -> DataFrame:
    """One row per record of every delivery, decoded into an event.

    A record decodes when its data is standard base64 of UTF-8 text holding a
    JSON object; otherwise ``decoded`` is false and the event fields are null.
    ``shard_id`` and ``invoked_at`` ride along for ordering and auditing.
    """
    exploded = deliveries.select(
        "delivery_id", "shard_id", "invoked_at",
        F.posexplode("records").alias("position", "rec"),
    )
    k = F.col("rec.kinesis")
    keep = ["delivery_id", "shard_id", "invoked_at", F.col("position").cast("int").alias("position"),
            k["sequence_number"].alias("sequence_number"), k["partition_key"].alias("partition_key"),
            k["approximate_arrival_timestamp"].alias("arrival")]
    staged = exploded.select(*keep, strict_base64_bytes(k["data"]).alias("_raw"))
    staged = staged.select(*_CARRIED, utf8_text(F.col("_raw")).alias("_text"))
    events = evaluate_once(staged, _CARRIED, [event_record("_text").alias("_event")])
    return events.select(*_CARRIED, F.col("_event").isNotNull().alias("decoded"), "_event.*")


def counted_failures(records: DataFrame, bucket_seconds: int = 30) -> DataFrame:
    """Failures the handler counts: decoded, status exactly ``failed``, a
    non-empty source_ip and a fractional Z-suffixed producer_ts.

    Adds ``ts`` (timestamp) and ``bucket`` (epoch seconds of the bucket start).
    """
    ts = handler_time(F.col("producer_ts"))
    us = F.unix_micros(F.col("ts"))
    width = F.lit(bucket_seconds * 1_000_000)
    return (
        records.where(F.col("decoded") & (F.col("status") == "failed") & (F.col("source_ip") != ""))
        .withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .withColumn("bucket", ((us - F.pmod(us, width)) / F.lit(1_000_000)).cast("bigint"))
    )
