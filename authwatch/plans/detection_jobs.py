"""Batch detection jobs over the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import detection as det
from authwatch.session import table


def failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the event table with their 30 s bucket."""
    return det.event_failures(table(spark, tables_dir, "auth_events"))


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per IP and 30 s bucket, with expiry."""
    return det.bucket_counts(failures(spark, tables_dir))


def trailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied bucket, the IP's failures over the window ending there."""
    return det.trailing_counts(det.bucket_counts(failures(spark, tables_dir))).select(
        "source_ip", "bucket", "window_sum"
    )


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every IP and sliding window whose failures reach the threshold."""
    return det.threshold_alerts(failures(spark, tables_dir))


# DuckDB statements of the detection queries over auth_events, used as tests.
_FAILURES_SQL = r"""
failures AS (
  SELECT source_ip, epoch_us(try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ)) AS us
  FROM auth_events
  WHERE status = 'failed' AND source_ip <> ''
    AND regexp_full_match(producer_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')),
bucketed AS (SELECT source_ip, us, (us - us % 30000000) // 1000000 AS bucket FROM failures WHERE us IS NOT NULL),
counts AS (SELECT source_ip, bucket, count(*) AS count FROM bucketed GROUP BY ALL)
"""

BUCKET_COUNTS_SQL = "WITH " + _FAILURES_SQL + """
SELECT source_ip, bucket, count, bucket + 360 AS ttl FROM counts
"""

TRAILING_COUNTS_SQL = "WITH " + _FAILURES_SQL + """
SELECT a.source_ip, a.bucket, sum(b.count)::BIGINT AS window_sum
FROM counts a JOIN counts b ON a.source_ip = b.source_ip AND b.bucket BETWEEN a.bucket - 270 AND a.bucket
GROUP BY ALL
"""

THRESHOLD_ALERTS_SQL = "WITH " + _FAILURES_SQL + """,
sums AS (
  SELECT a.source_ip, a.bucket, a.count, sum(b.count) AS s
  FROM counts a JOIN counts b ON a.source_ip = b.source_ip AND b.bucket BETWEEN a.bucket - 270 AND a.bucket
  GROUP BY ALL),
hits AS (SELECT *, greatest(1, 50 - s + count) AS k FROM sums WHERE s >= 50),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_ip, bucket ORDER BY us) AS rn FROM bucketed)
SELECT h.source_ip, h.bucket - 270 AS window_start, h.s::BIGINT AS window_count,
  to_timestamp(r.us // 1000000) + to_microseconds(r.us % 1000000) AS first_seen_ts
FROM hits h JOIN ranked r ON h.source_ip = r.source_ip AND h.bucket = r.bucket AND r.rn = h.k
"""
