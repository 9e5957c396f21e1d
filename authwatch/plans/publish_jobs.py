"""End-to-end batch jobs that publish their results.

* The batch layer recomputes the reputation view from the landed JSON and
  publishes it as compacted Parquet, a ranked CSV copy and a SQL view, with a
  headline report.
* The benchmark report recovers runs, flags them and writes the per-run and
  scaling tables with quality counts and the warm-up effect.
* The rate-sweep report writes one CSV line per load tier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import reputation as rep
from authwatch.operators import telemetry as tel
from authwatch.plans import telemetry_jobs
from authwatch.plans.landed_jobs import READ_LANDED_EVENTS_SQL, VALIDATE_LANDED_EVENTS_SQL, landed_view
from authwatch.session import new_run_dir, table
from authwatch.sources.landed import compact_landed_lines, parse_landed_events, read_landed_lines
from authwatch.sources.sinks import register_view, write_parquet_view, write_ranked_csv, write_single_csv


@dataclass
class BatchLayerResult:
    view: DataFrame
    totals: DataFrame
    status_totals: DataFrame
    top: DataFrame


def publish_reputation(spark: SparkSession, view: DataFrame, out_dir: str, table_name: str | None = None,
                       csv_dir: str | None = None, top_n: int = 10, external: bool = False) -> BatchLayerResult:
    """Write the view, offer it to SQL and as CSV if asked to, and report on what was written."""
    write_parquet_view(view, out_dir)
    published = spark.read.parquet(out_dir)
    if csv_dir:
        write_ranked_csv(published, csv_dir, rep.offender_order())
    if table_name:
        register_view(spark, table_name, out_dir, external)
    totals = published.agg(F.count(F.lit(1)).alias("distinct_ips"), F.sum("total").alias("records"))
    status_totals = published.agg(*[F.sum(s).alias(s) for s in ["failed", "accepted", "invalid_user", "other"]])
    return BatchLayerResult(published, totals, status_totals, rep.top_offenders(published, top_n))


def run_batch_layer(spark: SparkSession, landed_path: str, out_dir: str, policy: str = "keep", **options) -> BatchLayerResult:
    """The batch layer over landed NDJSON files under ``landed_path``."""
    events = rep.apply_status_policy(parse_landed_events(read_landed_lines(spark, landed_path)), policy)
    return publish_reputation(spark, rep.ip_reputation(events), out_dir, **options)


def republish_reputation(spark: SparkSession, tables_dir: str, landed_before: str = "raw/2026/01/05",
                         table_name: str = "ip_reputation") -> DataFrame:
    """Publish the view of what had landed before a path, then of everything, and report what changed per IP.

    Each run writes to its own folder, and one SQL table serves the latest.
    """
    lines = table(spark, tables_dir, "landed_lines")
    served = []
    for landed in (lines.where(F.col("landed_path") < landed_before), lines):
        publish_reputation(spark, rep.ip_reputation(parse_landed_events(landed)), f"{new_run_dir(spark, 'reputation')}/view",
                           table_name=table_name, external=True)
        served.append(spark.table(table_name))
    return rep.reputation_changes(*served)


def batch_reputation_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reputation view recomputed from landed lines and published under
    the shared folder: compacted Parquet, a ranked CSV copy and a SQL view."""
    run = new_run_dir(spark, "reputation-view")
    result = publish_reputation(spark, landed_view(spark, tables_dir), f"{run}/view",
                                table_name="ip_reputation_view", csv_dir=f"{run}/csv")
    return result.view


def compact_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON objects compacted into an hour-partitioned Parquet dataset, with a report of each hour."""
    return compact_landed_lines(table(spark, tables_dir, "landed_lines"), new_run_dir(spark, "compacted"))


def status_policy_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reputation job run under each policy for unknown statuses: what it published and what it left out.

    What was left out is the difference between the table's row count, which
    its files state, and the records published, so no second scan counts it.
    """
    events = table(spark, tables_dir, "auth_events")
    rows = []
    for policy in ("keep", "skip", "fail"):
        try:
            accepted = rep.apply_status_policy(events, policy)
        except rep.UnknownStatusError:
            rows.append((policy, False, None, None))
            continue
        view = publish_reputation(spark, rep.ip_reputation(accepted), f"{new_run_dir(spark, 'policy-' + policy)}/view").view
        records = view.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        rows.append((policy, True, records, events.count() - records))
    return spark.createDataFrame(rows, "policy string, published boolean, records bigint, skipped bigint")


def benchmark_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-node-count scaling table; per-run flags, quality counts and the
    warm-up effect are written beside it."""
    run = new_run_dir(spark, "benchmark-report")
    flagged = tel.run_node_counts(tel.recover_runs(table(spark, tables_dir, "job_steps")),
                                  table(spark, tables_dir, "node_lifetimes"))
    flagged.write.mode("overwrite").parquet(f"{run}/runs")
    runs = spark.read.parquet(f"{run}/runs")
    tel.with_scaling(tel.runtime_stats(runs)).write.mode("overwrite").parquet(f"{run}/scaling")
    tel.run_quality(runs).write.mode("overwrite").parquet(f"{run}/quality")
    tel.warmup_effect(runs).write.mode("overwrite").parquet(f"{run}/warmup")
    return spark.read.parquet(f"{run}/scaling")


def rate_sweep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load tier, also written as a one-file CSV with a header."""
    report = telemetry_jobs.rate_sweep_table(spark, tables_dir)
    run = new_run_dir(spark, "rate-sweep")
    write_single_csv(report, f"{run}/report", [F.col("tier_id")])
    return spark.read.schema(report.schema).option("header", True).csv(f"{run}/report")


# DuckDB statement of the hourly compaction report, used as a test.
COMPACT_LANDED_EVENTS_SQL = "WITH v AS (" + VALIDATE_LANDED_EVENTS_SQL + r"""),
h AS (SELECT *, nullif(regexp_extract(landed_path, '^raw/([0-9]{4}/[0-9]{2}/[0-9]{2})/[0-9]{2}/', 1), '') AS day,
  regexp_extract(landed_path, '^raw/[0-9]{4}/[0-9]{2}/[0-9]{2}/([0-9]{2})/', 1) AS hh FROM v)
SELECT replace(day, '/', '-') AS dt, try_cast(hh AS INTEGER) AS hour, count(DISTINCT landed_path) AS objects, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'ok') AS events, count(*) FILTER (WHERE outcome = 'bad_json') AS bad_json,
  count(*) FILTER (WHERE outcome = 'missing_field') AS missing_field
FROM h GROUP BY 1, 2
"""

# DuckDB statement of the changes between two published views, used as a test.
REPUBLISH_REPUTATION_SQL = "WITH e AS (" + READ_LANDED_EVENTS_SQL + """),
c AS (
  SELECT source_ip, count(*) FILTER (WHERE status = 'failed' AND landed_path < 'raw/2026/01/05') AS failed_before,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE landed_path < 'raw/2026/01/05') AS total_before, count(*) AS total
  FROM e GROUP BY source_ip)
SELECT *, total_before = 0 AS new_ip, failed >= 50 AND failed_before < 50 AS new_offender FROM c
"""
