"""Per-IP reputation and whole-dataset event statistics.

All aggregates are one-pass ``groupBy`` aggregations: Spark runs a partial
aggregate in every map task before the shuffle, so a source IP that holds a
large share of the events costs one pre-aggregated row per task, not a
skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.config import KNOWN_STATUSES
from authwatch.functions.ranking import top_positions
from authwatch.functions.times import event_time

REPUTATION_COLUMNS = [
    "source_ip", "failed", "accepted", "invalid_user", "other", "total", "first_seen", "last_seen",
]


def _status_counts():
    return [F.count_if(F.col("status") == s).alias(s) for s in KNOWN_STATUSES]


def ip_reputation(events: DataFrame) -> DataFrame:
    """One row per source_ip (null and '' are groups of their own).

    The four known statuses are counted exactly (case-sensitive, untrimmed)
    and are always present; ``total`` counts every row, unknown and null
    statuses included; first and last seen are the extreme readable
    producer times.
    """
    ts = event_time(F.col("producer_ts"))
    return events.select("source_ip", "status", ts.alias("_ts")).groupBy("source_ip").agg(
        *_status_counts(),
        F.count(F.lit(1)).alias("total"),
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
    )


def offender_order():
    """failed descending, then source_ip by code point, null last."""
    return [F.col("failed").desc(), F.col("source_ip").asc_nulls_last()]


def top_offenders(reputation: DataFrame, top_n: int = 10) -> DataFrame:
    """The top_n reputation rows by failed logins, with their rank."""
    ranked = top_positions(reputation, offender_order(), top_n)
    return ranked.select("rank", *REPUTATION_COLUMNS)


def repeat_offenders(reputation: DataFrame, min_failed: int = 50, limit: int | None = None) -> DataFrame:
    """IPs with at least min_failed failures, in no order; the first ``limit`` of the ranking when set."""
    hits = reputation.where(F.col("failed") >= min_failed)
    if limit is not None:
        hits = hits.orderBy(*offender_order()).limit(limit)
    return hits.select(*REPUTATION_COLUMNS)


def top_failed_ips(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Failures first, then count per IP and keep the top_n."""
    counts = events.where(F.col("status") == "failed").groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("failed_count")
    )
    order = [F.col("failed_count").desc(), F.col("source_ip").asc_nulls_last()]
    return counts.orderBy(*order).limit(top_n)


def status_distribution(events: DataFrame) -> DataFrame:
    """Events per exact status value; the four known statuses always appear."""
    observed = events.groupBy("status").agg(F.count(F.lit(1)).alias("events"))
    known = events.sparkSession.createDataFrame([(s,) for s in KNOWN_STATUSES], "status string")
    missing = known.join(observed, "status", "left_anti").withColumn("events", F.lit(0).cast("bigint"))
    return observed.unionByName(missing)


def event_totals(events: DataFrame) -> DataFrame:
    """Record count and exact number of distinct non-null source IPs."""
    return events.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source_ip").alias("distinct_ips"),
    )


def unknown_status_report(events: DataFrame) -> DataFrame:
    """Statuses outside the four known words, with their events and IPs."""
    unknown = events.where(~F.col("status").isin(*KNOWN_STATUSES) | F.col("status").isNull())
    return unknown.groupBy("status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("source_ip").alias("distinct_ips"),
    )


class UnknownStatusError(ValueError):
    """An event's status is none of the known ones."""


def apply_status_policy(events: DataFrame, policy: str = "keep") -> DataFrame:
    """The events to count, by what is done with statuses other than the four known words.

    ``keep`` passes every row and ``skip`` leaves out unknown ones.  ``fail``
    raises ``UnknownStatusError`` with an unknown value before anything is
    computed from the events, whatever columns the job goes on to use.
    """
    known = F.col("status").isin(*KNOWN_STATUSES) & F.col("status").isNotNull()
    if policy == "keep":
        return events
    if policy == "skip":
        return events.where(known)
    if policy == "fail":
        unknown = events.where(~known | F.col("status").isNull()).select("status").first()
        if unknown is not None:
            raise UnknownStatusError(f"unknown status: {unknown.status!r}")
        return events
    raise ValueError(f"unknown policy {policy!r}")


def reputation_changes(before: DataFrame, after: DataFrame, min_failed: int = 50) -> DataFrame:
    """Each IP of the later view with its counts in the earlier one, and whether it or its bad reputation is new."""
    earlier = before.select(F.col("source_ip").alias("_ip"), F.col("failed").alias("_failed"), F.col("total").alias("_total"))
    both = after.join(earlier, F.col("source_ip").eqNullSafe(F.col("_ip")), "left")
    failed_before, total_before = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("_failed", "_total"))
    return both.select(
        "source_ip", failed_before.alias("failed_before"), "failed", total_before.alias("total_before"), "total",
        F.col("_total").isNull().alias("new_ip"),
        ((F.col("failed") >= min_failed) & (failed_before < min_failed)).alias("new_offender"))


def ip_status_counts(validated: DataFrame) -> DataFrame:
    """Counts-only reputation over validated records.

    Unknown statuses are counted apart and left out of ``total``; an IP seen
    only with unknown statuses still gets a row.
    """
    known = F.col("status").isin(*KNOWN_STATUSES)
    return validated.groupBy("source_ip").agg(
        *_status_counts(),
        F.count_if(~known).alias("unknown"),
        F.count_if(known).alias("total"),
    )


def reputation_tsv_lines(counts: DataFrame) -> DataFrame:
    """Counts-only reputation rendered as the map-reduce job's output lines:
    source_ip, failed, accepted, invalid_user, other and total joined by tabs,
    no header."""
    cols = ["source_ip", "failed", "accepted", "invalid_user", "other", "total"]
    return counts.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("line"))
