"""Streaming brute-force alerts.

Two sinks are offered:

* ``run_window_alerts`` keeps every window's alert current: each micro-batch
  adds a summary of each bucket of its failures to a log (partitioned by
  epoch day) and recomputes exactly the windows its failures can change, so a
  late failure rechecks every window that contains it.  Readers take each
  window's newest version, which equals the batch rule over all input.
* ``run_first_alerts`` emits each (IP, window) once, when first crossed, from
  state kept by ``applyInPandasWithState`` for groups of IPs and stretches of
  time: each IP's bucket counts and the windows already alerted.  Rows are appended to a file
  sink and never revised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from authwatch.config import DetectionParams
from authwatch.operators.detection import (
    bucket_summaries,
    event_failures,
    merge_summaries,
    reached_chunks,
    summary_alerts,
)
from authwatch.streaming.common import latest_version, merge_batches, read_store, run_to_end, write_batch

DEFAULT = DetectionParams()
DAY = 86_400
ALERT_SCHEMA = "source_ip string, window_start bigint, window_count bigint, first_seen_ts timestamp"
FAILURE_SCHEMA = "source_ip string, bucket bigint, count bigint, times array<timestamp>, day bigint"


def affected_window_alerts(batch_failures: DataFrame, failure_log: str,
                           params: DetectionParams = DEFAULT) -> DataFrame:
    """Alerts of every window a micro-batch's failures can change.

    The batch's (IP, bucket) pairs are expanded into the buckets that share a
    window with them; only those buckets' summaries are read from the log
    (the day partitions are pruned first), and the batch rule runs over them.
    """
    spark = batch_failures.sparkSession
    span, step = params.window_span, params.bucket_seconds
    touched = batch_failures.select("source_ip", "bucket").distinct()
    needed = touched.select(
        "source_ip", F.explode(F.sequence(F.col("bucket") - span, F.col("bucket") + span, F.lit(step))).alias("bucket")
    ).distinct()
    ends = touched.select(
        "source_ip", F.explode(F.sequence(F.col("bucket"), F.col("bucket") + span, F.lit(step))).alias("_end")
    ).distinct()
    days = touched_days(batch_failures, span)
    if not days:
        return spark.createDataFrame([], ALERT_SCHEMA)
    log = read_store(spark, failure_log, FAILURE_SCHEMA).where(F.col("day").isin(days))
    relevant = log.join(needed, ["source_ip", "bucket"], "left_semi")
    alerts = summary_alerts(merge_summaries(relevant, params), params)
    return alerts.join(
        ends, (alerts["source_ip"] == ends["source_ip"]) & (alerts["window_start"] + span == ends["_end"]), "left_semi"
    )


def touched_days(failures: DataFrame, reach: int) -> list[int]:
    """Epoch days holding the buckets within ``reach`` seconds of the given
    failures' buckets: a handful per micro-batch, bounded by the calendar."""
    near = F.array_distinct(F.array(*[
        F.floor((F.col("bucket") + offset) / DAY).cast("bigint") for offset in (-reach, 0, reach)
    ]))
    rows = failures.select(F.explode(near).alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


def day_of(seconds: str) -> Column:
    """The epoch day by which a log is partitioned."""
    return F.floor(F.col(seconds) / DAY).cast("bigint").alias("day")


def append_failure_log(batch_failures: DataFrame, failure_log: str, batch_id: int, params: DetectionParams = DEFAULT) -> None:
    """Add the summaries of a micro-batch's buckets; those of earlier ones are merged where many have come together."""
    def merge(rows: DataFrame) -> DataFrame:
        return merge_summaries(rows, params).select("*", day_of("bucket"))

    merge_batches(batch_failures.sparkSession, failure_log, FAILURE_SCHEMA, batch_id, merge, ["day"])
    write_batch(bucket_summaries(batch_failures, params).select("*", day_of("bucket")), failure_log, batch_id, ["day"])


def write_window_alerts(batch_failures: DataFrame, failure_log: str, alert_log: str, batch_id: int, params: DetectionParams) -> None:
    """Note a micro-batch's failures and write the windows that they change."""
    append_failure_log(batch_failures, failure_log, batch_id, params)
    merge_batches(batch_failures.sparkSession, alert_log, ALERT_SCHEMA, batch_id, newest_alerts)
    write_batch(affected_window_alerts(batch_failures, failure_log, params), alert_log, batch_id)


def newest_alerts(alerts: DataFrame) -> DataFrame:
    return latest_version(alerts, ["source_ip", "window_start"])


def run_window_alerts(events: DataFrame, out_dir: str, checkpoint: str,
                      params: DetectionParams = DEFAULT):
    """Keep sliding-window alerts current as events stream in."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        failures = event_failures(batch, params).persist()
        write_window_alerts(failures, f"{out_dir}/failures", f"{out_dir}/alerts", batch_id, params)
        failures.unpersist()

    return run_to_end(events.writeStream.foreachBatch(sink), checkpoint)


def read_window_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_alerts(read_store(spark, f"{out_dir}/alerts", ALERT_SCHEMA))


# -- insert-once alerts from state ---------------------------------------------------------

FIRST_ALERT_OUTPUT = "source_ip string, window_start long, window_count long, first_us long"
#: Each IP once with its number of buckets, then all their buckets in that order; ``alerted`` marks the windows ending there.
FIRST_ALERT_STATE = "ips array<string>, sizes array<long>, buckets array<long>, counts array<long>, firsts array<long>, alerted array<boolean>"
#: IPs are dealt to so many states for each stretch of time.
IP_GROUPS = 128
#: Failures that a task counts together before it passes the counts on.
COMBINED_ROWS = 250_000


def _first_alert_fn(params: DetectionParams, lateness_seconds: int | None, chunk_seconds: int):
    span, step, threshold = params.window_span, params.bucket_seconds, params.threshold

    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        columns = [[chunk[c].to_numpy() for c in ("source_ip", "bucket", "n", "us")] + [np.zeros(len(chunk), bool)] for chunk in chunks]
        if state.exists:
            names, sizes, *known = state.get
            columns.append([np.repeat(np.array(names, dtype=object), sizes), *map(np.array, known)])
        ips, names = pd.factorize(np.concatenate([c[0] for c in columns]))
        ips, buckets, counts, firsts, alerted = _merged(ips, *(np.concatenate(c) for c in list(zip(*columns))[1:]))
        sums = _trailing_sums(ips, buckets, counts, span)
        crossed = (sums >= threshold) & ~alerted & (buckets // chunk_seconds == key[1])
        out = pd.DataFrame({"source_ip": names[ips[crossed]], "window_start": buckets[crossed] - span,
                            "window_count": sums[crossed], "first_us": firsts[crossed]}) if crossed.any() else None
        kept = [ips, buckets, counts, firsts, alerted | crossed]
        watermark_ms = state.getCurrentWatermarkMs() if lateness_seconds is not None else 0
        if watermark_ms > 0:
            horizon = watermark_ms // 1000 - lateness_seconds - span - step
            kept = [column[buckets >= horizon] for column in kept]
            newest = int(kept[1].max()) if len(kept[1]) else horizon
            expiry_ms = (newest + span + step + lateness_seconds) * 1000
            state.setTimeoutTimestamp(max(expiry_ms, watermark_ms + 1))
        present, sizes = np.unique(kept[0], return_counts=True)
        state.update((names[present].tolist(), sizes.tolist(), *(column.tolist() for column in kept[1:])))
        if out is not None:
            yield out

    return update


def _merged(ips, buckets, counts, firsts, alerted) -> list[np.ndarray]:
    """One entry for each IP and bucket, in that order."""
    order = np.lexsort((buckets, ips))
    ips, buckets = ips[order], buckets[order]
    starts = np.flatnonzero(np.r_[True, (ips[1:] != ips[:-1]) | (buckets[1:] != buckets[:-1])])
    return [ips[starts], buckets[starts], np.add.reduceat(counts[order], starts), np.minimum.reduceat(firsts[order], starts),
            np.logical_or.reduceat(alerted[order], starts)]


def _trailing_sums(ips, buckets, counts, span: int) -> np.ndarray:
    """For each entry, the IP's failures in the window ending there."""
    since = buckets - buckets.min()
    # IPs lie further apart than a window is long, so that no window reaches the IP before.
    place = ips * (since.max() + span + 1) + since
    until = np.r_[0, counts.cumsum()]
    return until[1:] - until[np.searchsorted(place, place - span)]


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures counted per IP and bucket, with their earliest and latest time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= COMBINED_ROWS:
            yield from _bucket_totals(held)
            held, rows = [], 0
    if held:
        yield from _bucket_totals(held)


def _bucket_totals(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = pa.Table.from_batches(batches).group_by(["source_ip", "bucket"]).aggregate(
        [("us", "count"), ("us", "min"), ("ts", "max")])
    return totals.select(["source_ip", "bucket", "us_count", "us_min", "ts_max"]).rename_columns(
        ["source_ip", "bucket", "n", "us", "ts"]).to_batches()


def stream_first_alerts(events: DataFrame, params: DetectionParams = DEFAULT,
                        allowed_lateness_seconds: int | None = None, chunk_seconds: int = DAY) -> DataFrame:
    """Append-only alerts: one row per (IP, window_start) when first crossed.

    ``window_count`` is the window's sum at detection.  With a lateness
    bound, a watermark drops older rows and state older than N*B plus the
    bound expires; without one nothing is dropped and state is kept.

    Each IP's bucket counts and alerted windows are kept by ``chunk_seconds``
    of event time, so an update reads and writes only the stretch that its
    failures fall in, however long the history is, and a busy IP's stretches
    are spread over tasks.  Buckets whose windows reach into the next stretch
    count there too.  Calling Python for a state costs far more than the sums
    of one IP, so a state holds many IPs: ``IP_GROUPS`` states share those of
    a stretch.

    Failures are counted per IP and bucket where they are read, so that a busy
    IP sends its task a few counts instead of every failure.  A count carries
    its latest time, and is late only if all its failures are.
    """
    failures = event_failures(events, params).select(
        "source_ip", "ts", "bucket", F.unix_micros("ts").alias("us")
    ).mapInArrow(_combine, "source_ip string, bucket long, n long, us long, ts timestamp")
    timeout = GroupStateTimeout.NoTimeout
    if allowed_lateness_seconds is not None:
        failures = failures.withWatermark("ts", f"{allowed_lateness_seconds} seconds")
        timeout = GroupStateTimeout.EventTimeTimeout
    failures = failures.withColumns({
        "ip_group": F.pmod(F.xxhash64("source_ip"), F.lit(IP_GROUPS)),
        "chunk": F.explode(reached_chunks(F.col("bucket"), params, chunk_seconds)),
    })
    alerts = failures.groupBy("ip_group", "chunk").applyInPandasWithState(
        _first_alert_fn(params, allowed_lateness_seconds, chunk_seconds), FIRST_ALERT_OUTPUT, FIRST_ALERT_STATE, "append", timeout
    )
    return alerts.select(
        "source_ip", "window_start", "window_count", F.timestamp_micros("first_us").alias("first_seen_ts")
    )


def run_first_alerts(events: DataFrame, out_dir: str, checkpoint: str, params: DetectionParams = DEFAULT,
                     allowed_lateness_seconds: int | None = None):
    alerts = stream_first_alerts(events, params, allowed_lateness_seconds)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return run_to_end(writer, checkpoint)
