"""Jobs over the landed JSON master dataset and the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import quality as qa
from authwatch.operators import reputation as rep
from authwatch.sources import landed
from authwatch.sources.encode import encode_event_records as _encode
from authwatch.plans import reputation_jobs
from authwatch.session import table


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landed NDJSON line table, ``landed_lines``."""
    return table(spark, tables_dir, "landed_lines")


def read_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read with the fixed six-field event schema."""
    return landed.parse_landed_events(landed_lines(spark, tables_dir))


def validate_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line labelled ok, bad_json or missing_field."""
    return landed.validate_landed_lines(landed_lines(spark, tables_dir))


def ip_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts-only reputation over validated lines, unknown statuses apart."""
    return rep.ip_status_counts(landed.validated_events(landed_lines(spark, tables_dir)))


def reputation_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated landed lines counted per IP, as headerless tab-separated lines."""
    return rep.reputation_tsv_lines(rep.ip_status_counts(landed.validated_events(landed_lines(spark, tables_dir))))


def landed_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every landed key compared with the fixed event schema."""
    return qa.landed_schema_check(landed_lines(spark, tables_dir))


def reconcile_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed diff of the reputation from typed events and from landed JSON."""
    left = rep.ip_reputation(table(spark, tables_dir, "auth_events"))
    right = rep.ip_reputation(landed.parse_landed_events(landed_lines(spark, tables_dir)))
    return qa.reconcile_views(left, right)


def encode_event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as keyed JSON records with explicit nulls."""
    return _encode(table(spark, tables_dir, "auth_events"))


def landed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reputation view recomputed from landed lines (not yet published)."""
    return rep.ip_reputation(landed.parse_landed_events(landed_lines(spark, tables_dir)))


def run_validation(spark: SparkSession, landed_path: str, quarantine_dir: str, strict: bool = False) -> DataFrame:
    """Validate landed NDJSON files: quarantine bad lines and return counts per
    outcome; in strict mode the job fails on the first bad line, naming it."""
    validated = landed.validate_landed_lines(landed.read_landed_lines(spark, landed_path))
    if strict:
        validated = landed.require_valid(validated)
        validated.write.format("noop").mode("overwrite").save()
    landed.quarantine_bad_lines(validated, quarantine_dir)
    return landed.validation_counts(validated)


# DuckDB statements of the landed-line readers, used as tests.
_LANDED_JSON_SQL = r"""
parsed AS (
  SELECT landed_path, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM landed_lines WHERE NOT regexp_matches(value, '^\s*$'))
"""

READ_LANDED_EVENTS_SQL = "WITH " + _LANDED_JSON_SQL + """
SELECT landed_path,
  CASE WHEN json_type(j, '$.producer_ts') = 'VARCHAR' THEN j->>'$.producer_ts' END AS producer_ts,
  CASE WHEN json_type(j, '$.source_ip') = 'VARCHAR' THEN j->>'$.source_ip' END AS source_ip,
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' END AS status,
  CASE WHEN json_type(j, '$.user') = 'VARCHAR' THEN j->>'$.user' END AS "user",
  CASE WHEN json_type(j, '$.port') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.port' AS BIGINT) END AS port,
  CASE WHEN json_type(j, '$.host') = 'VARCHAR' THEN j->>'$.host' END AS host
FROM parsed
"""

VALIDATE_LANDED_EVENTS_SQL = "WITH " + _LANDED_JSON_SQL + """
SELECT landed_path, value,
  CASE WHEN j IS NULL THEN 'bad_json'
       WHEN coalesce(json_type(j, '$.source_ip'), '') <> 'VARCHAR' OR j->>'$.source_ip' = ''
         OR coalesce(json_type(j, '$.status'), '') <> 'VARCHAR' OR j->>'$.status' = '' THEN 'missing_field'
       ELSE 'ok' END AS outcome
FROM parsed
"""

IP_STATUS_COUNTS_SQL = "WITH v AS (" + VALIDATE_LANDED_EVENTS_SQL + """),
ok AS (SELECT value::JSON->>'$.source_ip' AS source_ip, value::JSON->>'$.status' AS status FROM v WHERE outcome = 'ok')
SELECT source_ip,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'accepted') AS accepted,
  count(*) FILTER (WHERE status = 'invalid_user') AS invalid_user,
  count(*) FILTER (WHERE status = 'other') AS other,
  count(*) FILTER (WHERE status NOT IN ('failed', 'accepted', 'invalid_user', 'other')) AS unknown,
  count(*) FILTER (WHERE status IN ('failed', 'accepted', 'invalid_user', 'other')) AS total
FROM ok GROUP BY source_ip
"""

BATCH_REPUTATION_VIEW_SQL = "WITH ev AS (" + READ_LANDED_EVENTS_SQL + r"""),
t AS (
  SELECT *, CASE WHEN regexp_full_match(producer_ts,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
    THEN try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ) END AS ts
  FROM ev)
SELECT source_ip,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'accepted') AS accepted,
  count(*) FILTER (WHERE status = 'invalid_user') AS invalid_user,
  count(*) FILTER (WHERE status = 'other') AS other,
  count(*) AS total, min(ts) AS first_seen, max(ts) AS last_seen
FROM t GROUP BY source_ip
"""

RECONCILE_REPUTATION_SQL = "WITH l AS (" + reputation_jobs.IP_REPUTATION_SQL + "), r AS (" + BATCH_REPUTATION_VIEW_SQL + """),
j AS (
  SELECT l.source_ip AS lip, r.source_ip AS rip, l.failed AS lf, l.accepted AS la, l.invalid_user AS li,
    l.other AS lo, l.total AS lt, r.failed AS rf, r.accepted AS ra, r.invalid_user AS ri, r.other AS ro,
    r.total AS rt, l.total IS NOT NULL AS inl, r.total IS NOT NULL AS inr
  FROM l FULL JOIN r ON l.source_ip IS NOT DISTINCT FROM r.source_ip),
d AS (
  SELECT coalesce(lip, rip) AS source_ip,
    CASE WHEN inl AND inr THEN 'both' WHEN inl THEN 'left_only' ELSE 'right_only' END AS side,
    CASE WHEN inl AND inr THEN list_filter([
      CASE WHEN lf IS DISTINCT FROM rf THEN 'failed' END, CASE WHEN la IS DISTINCT FROM ra THEN 'accepted' END,
      CASE WHEN li IS DISTINCT FROM ri THEN 'invalid_user' END, CASE WHEN lo IS DISTINCT FROM ro THEN 'other' END,
      CASE WHEN lt IS DISTINCT FROM rt THEN 'total' END], lambda x: x IS NOT NULL) ELSE [] END AS differing,
    lf AS left_failed, lt AS left_total, rf AS right_failed, rt AS right_total
  FROM j)
SELECT * FROM d WHERE side <> 'both' OR len(differing) > 0
"""

LANDED_SCHEMA_CHECK_SQL = r"""
WITH o AS (
  SELECT value::JSON AS j FROM landed_lines
  WHERE NOT regexp_matches(value, '^\s*$') AND json_valid(value) AND json_type(value) = 'OBJECT'),
k AS (SELECT unnest(json_keys(j)) AS field, j FROM o),
t AS (SELECT field, json_type(j, '$."' || field || '"') AS kind FROM k),
g AS (
  SELECT field, count(*) FILTER (WHERE kind <> 'NULL') AS n,
    count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) AS ints,
    count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS nums,
    count(*) FILTER (WHERE kind = 'BOOLEAN') AS bools
  FROM t GROUP BY field),
s AS (
  SELECT field, CASE WHEN n = 0 THEN NULL WHEN ints = n THEN 'bigint' WHEN nums = n THEN 'double'
    WHEN bools = n THEN 'boolean' ELSE 'string' END AS inferred_type FROM g),
c(field, expected_type) AS (VALUES ('producer_ts', 'string'), ('source_ip', 'string'), ('status', 'string'),
  ('user', 'string'), ('port', 'bigint'), ('host', 'string'))
SELECT coalesce(s.field, c.field) AS field, s.inferred_type, c.expected_type,
  CASE WHEN s.field IS NULL THEN 'missing' WHEN c.field IS NULL THEN 'extra'
       WHEN s.inferred_type IS NULL OR s.inferred_type = c.expected_type THEN 'ok' ELSE 'mismatch' END AS status
FROM s FULL JOIN c ON s.field = c.field
"""

REPUTATION_TSV_SQL = "WITH c AS (" + IP_STATUS_COUNTS_SQL + """)
SELECT concat_ws(chr(9), source_ip, failed, accepted, invalid_user, other, total) AS line FROM c
"""
