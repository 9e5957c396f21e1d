"""Reporting the events that a bounded-lateness stream drops as late.

The stream itself decides: events pass through a stateful step with a
watermark, which drops all events of a micro-batch up to some time.  So the
earliest event of a file that comes out at the other end tells which of its
events were dropped, and nothing has to be kept for each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.times import event_time
from authwatch.streaming.common import DroppedRows, read_store, run_to_end, write_batch


def _placed(events: DataFrame) -> DataFrame:
    """Events with their time and a hash of the path of the file that they come from."""
    return events.select("*", event_time(F.col("producer_ts")).alias("event_ts"),
                         F.xxhash64("_metadata.file_path").alias("_file"))


def run_late_event_report(events: DataFrame, out_dir: str, checkpoint: str, lateness_seconds: int = 60) -> dict[int, int]:
    """Pass a stream of Parquet event files through a watermark; returns the late events of each micro-batch.

    The time of the earliest event that gets through is stored for each file under ``out_dir``.
    """
    keys = ["_file", "event_ts"]
    timely = _placed(events).select(*keys).withWatermark("event_ts", f"{lateness_seconds} seconds").dropDuplicates(keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("_file").agg(F.min("event_ts").alias("_from")), out_dir, batch_id)

    with DroppedRows(events.sparkSession) as dropped:
        run_to_end(timely.writeStream.foreachBatch(sink), checkpoint)
    return dropped.by_batch


def read_late_events(spark: SparkSession, events_dir: str, out_dir: str) -> DataFrame:
    """The events of the folder that the stream read and dropped.

    Events without a readable time are never late.  A file of which no event
    with a time got through has only late ones.
    """
    through = read_store(spark, out_dir, "_file bigint, _from timestamp").drop("batch")
    late = F.col("event_ts").isNotNull() & (F.col("_from").isNull() | (F.col("event_ts") < F.col("_from")))
    return _placed(spark.read.parquet(events_dir)).join(F.broadcast(through), "_file", "left").where(late).drop("_file", "_from")
