"""A priority view and a reputation view kept current while events stream in.

Each micro-batch adds the summaries of its failures, the windows that they
change, and its own partial reputation: status counts, first and last seen
per IP.  Partial reputations merge exactly by sum, min and max.  A micro-batch
therefore writes as much as it brings, whatever the number of IPs known so
far; earlier partials are merged in tiers as they become many.  The views are
put together when they are read, from the few tables that the tiers leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.operators.detection import event_failures
from authwatch.operators.reputation import ip_reputation
from authwatch.operators.serving import latest_alerts, merge_views, threat_ranking
from authwatch.sources.landed import parse_landed_events
from authwatch.streaming.alerts import read_window_alerts, write_window_alerts
from authwatch.streaming.common import merge_batches, read_store, run_to_end, write_batch

DEFAULT = DetectionParams()
PARTIAL_SCHEMA = (
    "source_ip string, failed bigint, accepted bigint, invalid_user bigint, other bigint, total bigint, "
    "first_seen timestamp, last_seen timestamp"
)


def merge_partial_reputation(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source_ip").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["failed", "accepted", "invalid_user", "other", "total"]],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def priority_view(reputation: DataFrame, alerts: DataFrame, as_of: int, params: DetectionParams,
                  min_failed: int, limit: int | None) -> DataFrame:
    retained = alerts.where(F.col("window_start") + F.lit(params.alert_ttl) > F.lit(as_of))
    return threat_ranking(merge_views(reputation, latest_alerts(retained), min_failed, limit), None)


def add_partial_reputation(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store the reputation of a micro-batch's events; those of earlier ones are merged where many have come together."""
    merge_batches(batch.sparkSession, root, PARTIAL_SCHEMA, batch_id, merge_partial_reputation)
    write_batch(ip_reputation(batch), root, batch_id)


def run_priority_view(events: DataFrame, out_dir: str, checkpoint: str, params: DetectionParams = DEFAULT):
    """Keep what ``final_priority_view`` reads current as events stream in."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        failures = event_failures(batch, params).persist()
        write_window_alerts(failures, f"{out_dir}/failures", f"{out_dir}/alerts", batch_id, params)
        failures.unpersist()
        add_partial_reputation(batch, f"{out_dir}/reputation", batch_id)

    return run_to_end(events.writeStream.foreachBatch(sink), checkpoint)


def final_priority_view(spark: SparkSession, out_dir: str, as_of: int, params: DetectionParams = DEFAULT,
                        min_failed: int = 50, limit: int | None = None) -> DataFrame:
    """The view over all input processed so far; it can be read while the stream runs."""
    reputation = latest_view(spark, f"{out_dir}/reputation")
    return priority_view(reputation, read_window_alerts(spark, out_dir), as_of, params, min_failed, limit)


def run_landed_reputation(lines: DataFrame, out_dir: str, checkpoint: str):
    """Keep the reputation view current from a stream of landed JSON lines, none of which is read twice."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        add_partial_reputation(parse_landed_events(batch), out_dir, batch_id)

    return run_to_end(lines.writeStream.foreachBatch(sink), checkpoint)


def latest_view(spark: SparkSession, views_dir: str) -> DataFrame:
    """The reputation over all micro-batches so far."""
    return merge_partial_reputation(read_store(spark, views_dir, PARTIAL_SCHEMA))
