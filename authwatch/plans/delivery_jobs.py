"""Jobs over stream deliveries: decoding, the handler's per-delivery
semantics, and audits of at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import delivery as dlv
from authwatch.operators import detection as det
from authwatch.sources.deliveries import RECORD_COLUMNS, counted_failures, decode_delivery_records as _decode
from authwatch.session import table


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream delivery table, ``deliveries``."""
    return table(spark, tables_dir, "deliveries")


def _failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_failures(_decode(deliveries(spark, tables_dir)))


def decode_delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record decoded from base64 JSON, flagged when it does not decode."""
    return _decode(deliveries(spark, tables_dir)).select(*RECORD_COLUMNS)


def delivery_newest_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and IP, the newest failure bucket and its first record."""
    return dlv.newest_buckets(_failures(spark, tables_dir), ["delivery_id"])


def delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts the stream handler raises for the recorded batching."""
    return dlv.delivery_alerts(_failures(spark, tables_dir))


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-delivery handler telemetry, lag percentiles included."""
    return dlv.delivery_summary(deliveries(spark, tables_dir), _failures(spark, tables_dir))


def speed_layer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed layer's table computed in one batch plan over all deliveries."""
    failures = _failures(spark, tables_dir)
    return dlv.speed_layer_table(failures, dlv.delivery_alerts(failures))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records handed over in more than one delivery."""
    return dlv.redelivered_records(_decode(deliveries(spark, tables_dir)))


def alert_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batching-independent rule (A) against the handler's alerts (B)."""
    failures = _failures(spark, tables_dir)
    rule_a = det.window_alert_keys(failures).select(
        "source_ip", "window_start", F.col("window_count").alias("rule_a_count"), F.lit(True).alias("in_rule_a")
    )
    rule_b = dlv.delivery_alerts(failures).select(
        "source_ip", "window_start", F.col("window_count").alias("rule_b_count"), F.lit(True).alias("in_rule_b")
    )
    both = rule_a.join(rule_b, ["source_ip", "window_start"], "full")
    return both.select(
        "source_ip", "window_start",
        F.coalesce("in_rule_a", F.lit(False)).alias("in_rule_a"),
        F.coalesce("in_rule_b", F.lit(False)).alias("in_rule_b"),
        "rule_a_count", "rule_b_count",
    )


def batching_alerts(spark: SparkSession, tables_dir: str, batch_size: int = 100) -> DataFrame:
    """The handler's alerts had the events been delivered in batches of batch_size."""
    return dlv.batching_alerts(table(spark, tables_dir, "auth_events"), batch_size)


# DuckDB statement of the redelivery audit over deliveries, used as a test.
REDELIVERED_RECORDS_SQL = """
WITH r AS (
  SELECT d.shard_id, d.delivery_id, d.invoked_at, u.rec.kinesis.sequence_number AS sequence_number
  FROM deliveries d, unnest(d.records) AS u(rec))
SELECT shard_id, sequence_number, count(DISTINCT delivery_id) AS deliveries,
  arg_min(delivery_id, (invoked_at, delivery_id)) AS first_delivery_id,
  arg_max(delivery_id, (invoked_at, delivery_id)) AS last_delivery_id
FROM r WHERE sequence_number IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2
"""

DECODE_DELIVERY_RECORDS_SQL = r"""
WITH r AS (
  SELECT delivery_id, unnest(records) AS rec, generate_subscripts(records, 1) - 1 AS position FROM deliveries),
t AS (
  SELECT delivery_id, position::INTEGER AS position, rec.kinesis.sequence_number AS sequence_number,
    rec.kinesis.partition_key AS partition_key, rec.kinesis.approximate_arrival_timestamp AS arrival,
    CASE WHEN regexp_full_match(rec.kinesis.data,
        '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
      THEN try(decode(from_base64(rec.kinesis.data))) END AS text
  FROM r),
j AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j FROM t)
SELECT delivery_id, position, sequence_number, partition_key, arrival, j IS NOT NULL AS decoded,
  CASE WHEN json_type(j, '$.producer_ts') = 'VARCHAR' THEN j->>'$.producer_ts' END AS producer_ts,
  CASE WHEN json_type(j, '$.source_ip') = 'VARCHAR' THEN j->>'$.source_ip' END AS source_ip,
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' END AS status,
  CASE WHEN json_type(j, '$.user') = 'VARCHAR' THEN j->>'$.user' END AS "user",
  CASE WHEN json_type(j, '$.port') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.port' AS BIGINT) END AS port,
  CASE WHEN json_type(j, '$.host') = 'VARCHAR' THEN j->>'$.host' END AS host
FROM j
"""

# The handler's rules stated directly: every probe sums, by a correlated join,
# the counts of all deliveries up to and including its own.
_HANDLER_FAILURES_SQL = "WITH rec AS (" + DECODE_DELIVERY_RECORDS_SQL + r"""),
dl AS (SELECT delivery_id, invoked_at FROM deliveries),
f AS (
  SELECT rec.*, dl.invoked_at, epoch_us(try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ)) AS us
  FROM rec JOIN dl USING (delivery_id)
  WHERE decoded AND status = 'failed' AND source_ip <> ''
    AND regexp_full_match(producer_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z')),
fb AS (SELECT *, (us - us % 30000000) // 1000000 AS bucket FROM f WHERE us IS NOT NULL),
probes AS (
  SELECT delivery_id, any_value(invoked_at) AS invoked_at, source_ip, count(*) AS failures,
    max(bucket) AS newest_bucket, arg_min(producer_ts, (-bucket, position)) AS first_ts
  FROM fb GROUP BY delivery_id, source_ip),
counts AS (SELECT delivery_id, invoked_at, source_ip, bucket, count(*) AS c FROM fb GROUP BY ALL),
sums AS (
  SELECT p.*, (SELECT coalesce(sum(c.c), 0) FROM counts c
      WHERE c.source_ip = p.source_ip AND c.bucket BETWEEN p.newest_bucket - 270 AND p.newest_bucket
        AND (c.invoked_at < p.invoked_at OR (c.invoked_at = p.invoked_at AND c.delivery_id <= p.delivery_id)))
    AS w
  FROM probes p)
"""

DELIVERY_NEWEST_BUCKETS_SQL = "WITH " + _HANDLER_FAILURES_SQL[5:] + """
SELECT delivery_id, source_ip, failures, newest_bucket, first_ts FROM probes
"""

DELIVERY_ALERTS_SQL = "WITH " + _HANDLER_FAILURES_SQL[5:] + """
SELECT source_ip, newest_bucket - 270 AS window_start,
  arg_min(w, (invoked_at, delivery_id))::BIGINT AS window_count,
  arg_min(first_ts, (invoked_at, delivery_id)) AS first_seen_ts,
  arg_min(delivery_id, (invoked_at, delivery_id)) AS delivery_id
FROM sums WHERE w >= 50 GROUP BY ALL
"""

DELIVERY_SUMMARY_SQL = "WITH " + _HANDLER_FAILURES_SQL[5:] + """,
lag AS (
  SELECT delivery_id, count(*) AS n, count(DISTINCT (source_ip, bucket)) AS groups, count(DISTINCT source_ip) AS ips,
    list_sort(list(((epoch_us(invoked_at) - us)::DECIMAL(38, 6) / 1000))) AS lags
  FROM fb GROUP BY delivery_id),
chk AS (SELECT delivery_id, count(*) FILTER (WHERE w >= 50) AS alerts_checked FROM sums GROUP BY delivery_id)
SELECT d.delivery_id, d.invoked_at, len(d.records)::BIGINT AS processed, coalesce(l.n, 0) AS counted_failed,
  coalesce(l.groups, 0) AS groups, coalesce(l.ips, 0) AS ips, coalesce(c.alerts_checked, 0) AS alerts_checked,
  round(l.lags[least(l.n - 1, floor(0.5 * l.n)::BIGINT) + 1], 1)::DOUBLE AS lag_ms_p50,
  round(l.lags[least(l.n - 1, floor(0.95 * l.n)::BIGINT) + 1], 1)::DOUBLE AS lag_ms_p95,
  round(l.lags[l.n], 1)::DOUBLE AS lag_ms_max
FROM deliveries d LEFT JOIN lag l USING (delivery_id) LEFT JOIN chk c USING (delivery_id)
"""

ALERT_RULE_COMPARISON_SQL = "WITH " + _HANDLER_FAILURES_SQL[5:] + """,
bc AS (SELECT source_ip, bucket, count(*) AS c FROM fb GROUP BY ALL),
rule_a AS (
  SELECT a.source_ip, a.bucket - 270 AS window_start, sum(b.c) AS n
  FROM bc a JOIN bc b ON a.source_ip = b.source_ip AND b.bucket BETWEEN a.bucket - 270 AND a.bucket
  GROUP BY ALL HAVING sum(b.c) >= 50),
rule_b AS (
  SELECT source_ip, newest_bucket - 270 AS window_start, arg_min(w, (invoked_at, delivery_id)) AS n
  FROM sums WHERE w >= 50 GROUP BY ALL)
SELECT coalesce(a.source_ip, b.source_ip) AS source_ip, coalesce(a.window_start, b.window_start) AS window_start,
  a.n IS NOT NULL AS in_rule_a, b.n IS NOT NULL AS in_rule_b, a.n::BIGINT AS rule_a_count, b.n::BIGINT AS rule_b_count
FROM rule_a a FULL JOIN rule_b b ON a.source_ip = b.source_ip AND a.window_start = b.window_start
"""

BATCHING_ALERTS_SQL = r"""
WITH e AS (
  SELECT *, (row_number() OVER (ORDER BY landed_at, producer_ts NULLS FIRST, source_ip NULLS FIRST,
      status NULLS FIRST, "user" NULLS FIRST, port NULLS FIRST, host NULLS FIRST) - 1) AS pos
  FROM auth_events),
f AS (
  SELECT pos // 100 AS delivery, pos, source_ip, producer_ts,
    epoch_us(try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ)) AS us
  FROM e WHERE status = 'failed' AND source_ip <> ''
    AND regexp_full_match(producer_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z')),
fb AS (SELECT *, (us - us % 30000000) // 1000000 AS bucket FROM f WHERE us IS NOT NULL),
probes AS (
  SELECT delivery, source_ip, max(bucket) AS nb, arg_min(producer_ts, (-bucket, pos)) AS first_ts
  FROM fb GROUP BY ALL),
counts AS (SELECT delivery, source_ip, bucket, count(*) AS c FROM fb GROUP BY ALL),
sums AS (
  SELECT p.*, (SELECT sum(c.c) FROM counts c WHERE c.source_ip = p.source_ip
      AND c.bucket BETWEEN p.nb - 270 AND p.nb AND c.delivery <= p.delivery) AS w
  FROM probes p)
SELECT source_ip, nb - 270 AS window_start, arg_min(w, delivery)::BIGINT AS window_count,
  arg_min(first_ts, delivery) AS first_seen_ts, min(delivery)::BIGINT AS delivery
FROM sums WHERE w >= 50 GROUP BY ALL
"""

SPEED_LAYER_STATE_SQL = "WITH alerts AS (" + DELIVERY_ALERTS_SQL + "), " + _HANDLER_FAILURES_SQL[5:] + """
SELECT source_ip, bucket, NULL::VARCHAR AS kind, count(*) AS count, bucket + 360 AS ttl,
  NULL::BIGINT AS window_start, NULL::BIGINT AS window_count, NULL::VARCHAR AS first_seen_ts
FROM fb GROUP BY source_ip, bucket
UNION ALL
SELECT source_ip, window_start + 10000000000, 'alert', NULL, window_start + 3600, window_start, window_count,
  first_seen_ts
FROM alerts
"""


def redelivery_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that redelivered records inflate or cause."""
    return dlv.redelivery_inflation(_decode(deliveries(spark, tables_dir)))


REDELIVERY_INFLATION_SQL = "WITH " + _HANDLER_FAILURES_SQL[5:] + """,
once AS (
  SELECT delivery_id, position, sequence_number IS NULL OR row_number() OVER (
    PARTITION BY shard_id, sequence_number ORDER BY d.invoked_at, delivery_id, position) = 1 AS first
  FROM rec JOIN deliveries d USING (delivery_id)),
c AS (SELECT source_ip, bucket, count(*) AS n, count(*) FILTER (WHERE first) AS u FROM fb JOIN once USING (delivery_id, position) GROUP BY ALL)
SELECT a.source_ip, a.bucket - 270 AS window_start, sum(b.n)::BIGINT AS window_count, sum(b.u)::BIGINT AS unique_count, sum(b.u) < 50 AS false_alert
FROM c a JOIN c b ON a.source_ip = b.source_ip AND b.bucket BETWEEN a.bucket - 270 AND a.bucket
GROUP BY a.source_ip, a.bucket HAVING sum(b.n) >= 50
"""


def detection_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after the tripping failure each alert was raised."""
    return dlv.detection_delays(_failures(spark, tables_dir))


DETECTION_DELAYS_SQL = "WITH alerts AS (" + DELIVERY_ALERTS_SQL + "), " + _HANDLER_FAILURES_SQL[5:] + """,
seen AS (
  SELECT a.*, d.invoked_at AS detected_at, fb.us, row_number() OVER w AS n, count(*) OVER (PARTITION BY a.source_ip, a.window_start) AS l
  FROM alerts a JOIN dl d USING (delivery_id) JOIN fb ON fb.source_ip = a.source_ip AND fb.bucket = a.window_start + 270
    AND (fb.invoked_at < d.invoked_at OR (fb.invoked_at = d.invoked_at AND fb.delivery_id <= d.delivery_id))
  WINDOW w AS (PARTITION BY a.source_ip, a.window_start ORDER BY fb.us))
SELECT source_ip, window_start, delivery_id, make_timestamptz(us) AS tripped_at, detected_at,
  (epoch_us(detected_at) - us) / 1000 AS delay_ms
FROM seen WHERE n = greatest(1, 50 - window_count + l)
"""
