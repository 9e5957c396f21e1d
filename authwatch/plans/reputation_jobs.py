"""Jobs over the typed event table: reputation, totals and status reports.

Each job takes the Spark session and the folder holding the tables, reads
``auth_events`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import reputation as rep
from authwatch.session import table

# DuckDB statement of the reputation view over auth_events, used as a test.
IP_REPUTATION_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(producer_ts,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
    THEN try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ) END AS ts
  FROM auth_events)
SELECT source_ip,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'accepted') AS accepted,
  count(*) FILTER (WHERE status = 'invalid_user') AS invalid_user,
  count(*) FILTER (WHERE status = 'other') AS other,
  count(*) AS total, min(ts) AS first_seen, max(ts) AS last_seen
FROM t GROUP BY source_ip
"""

STATUS_DISTRIBUTION_SQL = r"""
SELECT status, sum(n)::BIGINT AS events FROM (
  SELECT status, count(*) AS n FROM auth_events GROUP BY status
  UNION ALL SELECT * FROM (VALUES ('failed', 0), ('accepted', 0), ('invalid_user', 0), ('other', 0)) v(status, n))
GROUP BY status
"""

EVENT_TOTALS_SQL = """
SELECT count(*) AS records, count(DISTINCT source_ip) AS distinct_ips FROM auth_events
"""

TOP_FAILED_IPS_SQL = """
SELECT source_ip, count(*) AS failed_count FROM auth_events WHERE status = 'failed'
GROUP BY source_ip ORDER BY failed_count DESC, source_ip ASC NULLS LAST LIMIT 10
"""

UNKNOWN_STATUS_REPORT_SQL = """
SELECT status, count(*) AS events, count(DISTINCT source_ip) AS distinct_ips FROM auth_events
WHERE status IS NULL OR status NOT IN ('failed', 'accepted', 'invalid_user', 'other')
GROUP BY status
"""

EVENTS_IN_WINDOW_SQL = """
SELECT * FROM auth_events
WHERE landed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2026-01-02 00:00:00+00'
"""


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table, ``auth_events``."""
    return table(spark, tables_dir, "auth_events")


def ip_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-history reputation per source IP: status counts, total, first and last seen."""
    return rep.ip_reputation(events(spark, tables_dir))


def top_offenders(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The top_n IPs of the reputation view by failed logins, ranked."""
    return rep.top_offenders(rep.ip_reputation(events(spark, tables_dir)), top_n)


def repeat_offenders(spark: SparkSession, tables_dir: str, min_failed: int = 50,
                     limit: int | None = None) -> DataFrame:
    """IPs with at least min_failed failures, most failures first, as served to analysts."""
    return rep.repeat_offenders(rep.ip_reputation(events(spark, tables_dir)), min_failed, limit).orderBy(*rep.offender_order())


def top_failed_ips(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Failures first, then count and rank IPs: a quick smoke ranking."""
    return rep.top_failed_ips(events(spark, tables_dir), top_n)


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact status value, the four known statuses always listed."""
    return rep.status_distribution(events(spark, tables_dir))


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and exact number of distinct source IPs."""
    return rep.event_totals(events(spark, tables_dir))


def unknown_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses outside the four known words, with their events and distinct IPs."""
    return rep.unknown_status_report(events(spark, tables_dir))


def events_in_window(spark: SparkSession, tables_dir: str,
                     start: str = "2026-01-01T00:00:00Z", end: str = "2026-01-02T00:00:00Z") -> DataFrame:
    """Rows landed in [start, end): a replay restricted by landing time.

    The bounds are instants, compared with landed_at; the filter is pushed
    into the Parquet scan (row-group min/max skipping), and on a dataset
    partitioned by landing hour it prunes whole partitions.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    ev = events(spark, tables_dir)
    return ev.where((F.col("landed_at") >= lo) & (F.col("landed_at") < hi))

TOP_OFFENDERS_SQL = "WITH rep AS (" + IP_REPUTATION_SQL + """)
SELECT row_number() OVER (ORDER BY failed DESC, source_ip ASC NULLS LAST)::INTEGER AS rank, *
FROM rep ORDER BY failed DESC, source_ip ASC NULLS LAST LIMIT 10
"""

REPEAT_OFFENDERS_SQL = "WITH rep AS (" + IP_REPUTATION_SQL + """)
SELECT * FROM rep WHERE failed >= 50
"""
