"""Benchmark recovery and stream rate-sweep jobs over telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import telemetry as tel
from authwatch.session import table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.recover_runs(table(spark, tables_dir, "job_steps"))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.run_node_counts(_runs(spark, tables_dir), table(spark, tables_dir, "node_lifetimes"))


def recover_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark runs recovered from step names and captured output."""
    return _runs(spark, tables_dir)


def run_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes serving at each run's start and end, with stability and label flags."""
    return _flagged(spark, tables_dir)


def run_quality(spark: SparkSession, tables_dir: str, expected_records: int = 24_100_000) -> DataFrame:
    """Per cluster: recovered, anomalous, contaminated, warm-up and usable runs."""
    return tel.run_quality(_flagged(spark, tables_dir), expected_records)


def runtime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable runs per cluster and node count: median, min and max seconds."""
    return tel.runtime_stats(_flagged(spark, tables_dir))


def scaling_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup and efficiency against the smallest node count per cluster."""
    return tel.scaling_summary(tel.runtime_stats(_flagged(spark, tables_dir)))


def warmup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median runtime with and without warm-up runs."""
    return tel.warmup_effect(_flagged(spark, tables_dir))


def benchmark_scaling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (cluster, node count): usable runs, their timings, speedup and efficiency."""
    return tel.with_scaling(tel.runtime_stats(_flagged(spark, tables_dir)))


def handler_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream handler's per-invocation JSON summaries."""
    return tel.handler_summaries(table(spark, tables_dir, "handler_logs"))


def tier_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric points matched to the load tiers whose widened range holds them."""
    return tel.tier_points(table(spark, tables_dir, "metric_points"), table(spark, tables_dir, "load_tiers"))


def tier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of service metrics per load tier."""
    return tel.tier_metrics(table(spark, tables_dir, "metric_points"), table(spark, tables_dir, "load_tiers"))


def lag_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier, the batch lag percentiles rolled up."""
    summaries = tel.handler_summaries(table(spark, tables_dir, "handler_logs"))
    return tel.lag_rollup(summaries, table(spark, tables_dir, "load_tiers"))


def rate_sweep_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: achieved rate, service metrics and batch lag in one row."""
    return tel.rate_sweep_report(tier_metrics(spark, tables_dir), lag_rollup(spark, tables_dir))


# DuckDB statements of the tier queries, used as tests.
TIER_POINTS_SQL = """
SELECT t.tier_id, p.* FROM metric_points p JOIN load_tiers t
  ON p.ts >= t.start - INTERVAL 30 SECOND AND p.ts < t."end" + INTERVAL 90 SECOND
"""

TIER_METRICS_SQL = """
WITH m AS (
  SELECT t.tier_id,
    sum(value) FILTER (WHERE metric = 'incoming_records' AND stat = 'Sum') AS incoming_records,
    max(value) FILTER (WHERE metric = 'iterator_age_ms' AND stat <> 'Sum') AS iterator_age_max_ms,
    max(value) FILTER (WHERE metric = 'duration_ms' AND stat = 'Average') AS duration_avg_ms,
    max(value) FILTER (WHERE metric = 'duration_ms' AND stat = 'Maximum') AS duration_max_ms,
    max(value) FILTER (WHERE metric = 'concurrent_executions' AND stat <> 'Sum') AS concurrent_max,
    sum(value) FILTER (WHERE metric = 'invocations' AND stat = 'Sum') AS invocations,
    sum(value) FILTER (WHERE metric = 'throttles' AND stat = 'Sum') AS throttles,
    sum(value) FILTER (WHERE metric = 'errors' AND stat = 'Sum') AS errors
  FROM metric_points p JOIN load_tiers t
    ON p.ts >= t.start - INTERVAL 30 SECOND AND p.ts < t."end" + INTERVAL 90 SECOND
  GROUP BY t.tier_id)
SELECT t.tier_id, t.target_rate, t.hold_seconds,
  round(incoming_records::DECIMAL(38,6), 1)::DOUBLE AS incoming_records,
  round((incoming_records / t.hold_seconds)::DECIMAL(38,6), 1)::DOUBLE AS achieved_rate,
  round(iterator_age_max_ms::DECIMAL(38,6), 1)::DOUBLE AS iterator_age_max_ms,
  round(duration_avg_ms::DECIMAL(38,6), 1)::DOUBLE AS duration_avg_ms,
  round(duration_max_ms::DECIMAL(38,6), 1)::DOUBLE AS duration_max_ms,
  round(concurrent_max::DECIMAL(38,6), 1)::DOUBLE AS concurrent_max,
  round(invocations::DECIMAL(38,6), 1)::DOUBLE AS invocations,
  round(throttles::DECIMAL(38,6), 1)::DOUBLE AS throttles,
  round(errors::DECIMAL(38,6), 1)::DOUBLE AS errors
FROM load_tiers t LEFT JOIN m USING (tier_id)
"""

RECOVER_RUNS_SQL = r"""
WITH s AS (
  SELECT *, regexp_extract_all(stdout, 'ELAPSED_SECONDS:\s*([\d.]+)', 1) AS nums FROM job_steps
  WHERE regexp_matches(name, '^exp1-n(\d+)-run(\d+)') AND start IS NOT NULL AND "end" IS NOT NULL
    AND stdout IS NOT NULL),
e AS (SELECT *, list_filter(nums, lambda x: try_cast(x AS DOUBLE) IS NOT NULL) AS ok FROM s)
SELECT step_id, cluster_id,
  try_cast(regexp_extract(name, '^exp1-n(\d+)-run(\d+)', 1) AS INTEGER) AS labelled_nodes,
  try_cast(regexp_extract(name, '^exp1-n(\d+)-run(\d+)', 2) AS INTEGER) AS run_index,
  try_cast(regexp_extract(name, '^exp1-n(\d+)-run(\d+)', 2) AS INTEGER) = 0 AS warmup,
  try_cast(ok[1] AS DOUBLE) AS elapsed_seconds,
  try_cast(nullif(regexp_extract(stdout, '(?s)^.*?records aggregated(\s*:\s*(\d+))?', 2), '') AS BIGINT) AS records,
  start AS started, "end" AS ended
FROM e WHERE len(ok) > 0
"""

RUN_NODE_COUNTS_SQL = "WITH runs AS (" + RECOVER_RUNS_SQL + """),
n AS (SELECT cluster_id, coalesce(ready, created) AS r, "end" AS e FROM node_lifetimes),
c AS (
  SELECT runs.*,
    (SELECT count(*) FROM n WHERE n.cluster_id = runs.cluster_id AND n.r <= runs.started
       AND (n.e IS NULL OR n.e > runs.started))::INTEGER AS actual_nodes_start,
    (SELECT count(*) FROM n WHERE n.cluster_id = runs.cluster_id AND n.r <= runs.ended
       AND (n.e IS NULL OR n.e > runs.ended))::INTEGER AS actual_nodes_end
  FROM runs)
SELECT step_id, cluster_id, labelled_nodes, run_index, warmup, actual_nodes_start, actual_nodes_end,
  actual_nodes_start = actual_nodes_end AS stable, labelled_nodes = actual_nodes_start AS label_correct,
  actual_nodes_start = actual_nodes_end AND labelled_nodes = actual_nodes_start AND NOT warmup AS usable,
  elapsed_seconds, records, started
FROM c
"""

RUN_QUALITY_SQL = "WITH f AS (" + RUN_NODE_COUNTS_SQL + """)
SELECT cluster_id, count(*) AS recovered,
  count(*) FILTER (WHERE records IS NULL OR records <> 24100000) AS wrong_record_count,
  count(*) FILTER (WHERE NOT (stable AND label_correct)) AS contaminated,
  count(*) FILTER (WHERE stable AND label_correct AND warmup) AS warmups,
  count(*) FILTER (WHERE usable) AS usable
FROM f GROUP BY cluster_id
"""

RUNTIME_STATS_SQL = "WITH f AS (" + RUN_NODE_COUNTS_SQL + """)
SELECT cluster_id, actual_nodes_start AS nodes, count(*) AS runs, median(elapsed_seconds) AS median_seconds,
  min(elapsed_seconds) AS min_seconds, max(elapsed_seconds) AS max_seconds
FROM f WHERE usable GROUP BY ALL
"""

BENCHMARK_RUN_REPORT_SQL = "WITH s AS (" + RUNTIME_STATS_SQL + """)
SELECT *, arg_min(median_seconds, nodes) OVER (PARTITION BY cluster_id) / median_seconds AS speedup,
  CASE WHEN nodes <> 0 THEN arg_min(median_seconds, nodes) OVER (PARTITION BY cluster_id) / median_seconds / nodes END
    AS efficiency
FROM s
"""

SCALING_SUMMARY_SQL = "SELECT cluster_id, nodes, median_seconds, speedup, efficiency FROM (" + BENCHMARK_RUN_REPORT_SQL + ")"

WARMUP_EFFECT_SQL = "WITH f AS (" + RUN_NODE_COUNTS_SQL + """)
SELECT cluster_id, actual_nodes_start AS nodes, median(elapsed_seconds) AS median_including,
  median(elapsed_seconds) FILTER (WHERE NOT warmup) AS median_excluding,
  median(elapsed_seconds) - median(elapsed_seconds) FILTER (WHERE NOT warmup) AS delta
FROM f WHERE stable AND label_correct GROUP BY ALL HAVING count(*) FILTER (WHERE NOT warmup) > 0
"""

HANDLER_SUMMARIES_SQL = """
SELECT ts, log_stream, request_id,
  try_cast(message::JSON->>'$.processed' AS BIGINT) AS processed,
  try_cast(message::JSON->>'$.counted_failed' AS BIGINT) AS counted_failed,
  try_cast(message::JSON->>'$.alerts_checked' AS BIGINT) AS alerts_checked,
  try_cast(message::JSON->>'$.ddb_calls' AS BIGINT) AS ddb_calls,
  try_cast(message::JSON->>'$.ddb_calls_before_optimisation' AS BIGINT) AS ddb_calls_before_optimisation,
  try_cast(message::JSON->>'$.lag_ms_p50' AS DOUBLE) AS lag_ms_p50,
  try_cast(message::JSON->>'$.lag_ms_p95' AS DOUBLE) AS lag_ms_p95,
  try_cast(message::JSON->>'$.lag_ms_max' AS DOUBLE) AS lag_ms_max
FROM handler_logs
WHERE json_valid(message) AND json_type(message) = 'OBJECT' AND json_exists(message, '$.processed')
"""
