"""Benchmark and stream telemetry: run recovery, node counts, scaling and
per-tier service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.codec import json_object, typed_field
from authwatch.functions.stats import round_tenth
from authwatch.functions.times import floor_seconds

STEP_NAME = r"^exp1-n(\d+)-run(\d+)"
ELAPSED = r"ELAPSED_SECONDS:\s*([\d.]+)"
RECORDS = r"(?s)^.*?records aggregated(\s*:\s*(\d+))?"

# Widening of a load tier when matching datapoints: 30 s before, 90 s after.
TIER_LEAD_SECONDS = 30
TIER_TAIL_SECONDS = 90


def recover_runs(steps: DataFrame) -> DataFrame:
    """Benchmark runs recovered from step names and captured stdout."""
    name, out = F.col("name"), F.col("stdout")
    numbers = F.filter(F.regexp_extract_all(out, F.lit(ELAPSED), 1), lambda x: x.try_cast("double").isNotNull())
    elapsed = F.try_element_at(numbers, F.lit(1)).try_cast("double")
    records = F.regexp_extract(out, RECORDS, 2)
    runs = steps.where(
        name.rlike(STEP_NAME) & F.col("start").isNotNull() & F.col("end").isNotNull() & out.isNotNull()
    ).select(
        "step_id", "cluster_id",
        F.regexp_extract(name, STEP_NAME, 1).try_cast("int").alias("labelled_nodes"),
        F.regexp_extract(name, STEP_NAME, 2).try_cast("int").alias("run_index"),
        elapsed.alias("elapsed_seconds"),
        F.when(records != "", records.try_cast("bigint")).alias("records"),
        F.col("start").alias("started"), F.col("end").alias("ended"),
    )
    return runs.where(F.col("elapsed_seconds").isNotNull()).select(
        "step_id", "cluster_id", "labelled_nodes", "run_index",
        (F.col("run_index") == 0).alias("warmup"),
        "elapsed_seconds", "records", "started", "ended",
    )


def run_node_counts(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes serving at each run's start and end, with stability flags.

    A node serves at x when ready (or created, if never ready) <= x and its
    end is null or after x.  Rather than pairing every run with every node of
    its cluster, each node contributes +1 when it starts serving and -1 when
    it stops; a running sum over a cluster's events in time order, with the
    events at an instant applied before the runs probing that instant, gives
    the serving count at every run's start and end.
    """
    life = nodes.select("cluster_id", F.coalesce("ready", "created").alias("_from"), F.col("end").alias("_to"))
    up = life.select("cluster_id", F.col("_from").alias("_t"), F.lit(1).alias("_d"))
    # A node that ends before it is ready never serves: its -1 lands with its +1.
    down = life.where(F.col("_to").isNotNull()).select(
        "cluster_id", F.greatest("_from", "_to").alias("_t"), F.lit(-1).alias("_d")
    )
    deltas = up.unionByName(down).select(
        "cluster_id", "_t", "_d", F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("step_id"), F.lit(None).cast("string").alias("_at"),
    )
    probes = runs.select("cluster_id", F.col("started").alias("_t"), F.lit("start").alias("_at"), "step_id").unionByName(
        runs.select("cluster_id", F.col("ended").alias("_t"), F.lit("end").alias("_at"), "step_id")
    ).select("cluster_id", "_t", F.lit(0).alias("_d"), F.lit(1).alias("_kind"), "step_id", "_at")
    so_far = Window.partitionBy("cluster_id").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = deltas.unionByName(probes).withColumn("_n", F.sum("_d").over(so_far)).where(F.col("_kind") == 1)
    per_run = counted.groupBy("step_id").agg(
        F.max(F.when(F.col("_at") == "start", F.col("_n"))).cast("int").alias("actual_nodes_start"),
        F.max(F.when(F.col("_at") == "end", F.col("_n"))).cast("int").alias("actual_nodes_end"),
    )
    joined = runs.join(per_run, "step_id")
    stable = F.col("actual_nodes_start") == F.col("actual_nodes_end")
    correct = F.col("labelled_nodes") == F.col("actual_nodes_start")
    return joined.select(
        "step_id", "cluster_id", "labelled_nodes", "run_index", "warmup",
        "actual_nodes_start", "actual_nodes_end",
        stable.alias("stable"), correct.alias("label_correct"),
        (stable & correct & ~F.col("warmup")).alias("usable"),
        "elapsed_seconds", "records", "started",
    )


def _valid():
    return F.col("stable") & F.col("label_correct")


def run_quality(flagged: DataFrame, expected_records: int = 24_100_000) -> DataFrame:
    rec = F.col("records")
    return flagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("recovered"),
        F.count_if(rec.isNull() | (rec != expected_records)).alias("wrong_record_count"),
        F.count_if(~_valid()).alias("contaminated"),
        F.count_if(_valid() & F.col("warmup")).alias("warmups"),
        F.count_if(F.col("usable")).alias("usable"),
    )


def runtime_stats(flagged: DataFrame) -> DataFrame:
    """Usable runs per (cluster, actual node count): runs, median, min, max."""
    usable = flagged.where(F.col("usable"))
    return usable.groupBy("cluster_id", F.col("actual_nodes_start").alias("nodes")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.median("elapsed_seconds").cast("double").alias("median_seconds"),
        F.min("elapsed_seconds").alias("min_seconds"),
        F.max("elapsed_seconds").alias("max_seconds"),
    )


def with_scaling(stats: DataFrame) -> DataFrame:
    """speedup = median at the cluster's smallest node count / median;
    efficiency = speedup / nodes (null at zero nodes)."""
    baseline = F.min_by("median_seconds", "nodes").over(Window.partitionBy("cluster_id"))
    speedup = F.try_divide(baseline, F.col("median_seconds"))
    return stats.withColumn("speedup", speedup).withColumn(
        "efficiency", F.try_divide(F.col("speedup"), F.col("nodes").cast("double"))
    )


def scaling_summary(stats: DataFrame) -> DataFrame:
    return with_scaling(stats).select("cluster_id", "nodes", "median_seconds", "speedup", "efficiency")


def warmup_effect(flagged: DataFrame) -> DataFrame:
    valid = flagged.where(_valid())
    per = valid.groupBy("cluster_id", F.col("actual_nodes_start").alias("nodes")).agg(
        F.median("elapsed_seconds").cast("double").alias("median_including"),
        F.median(F.when(~F.col("warmup"), F.col("elapsed_seconds"))).cast("double").alias("median_excluding"),
        F.count_if(~F.col("warmup")).alias("_usable"),
    )
    return per.where(F.col("_usable") > 0).select(
        "cluster_id", "nodes", "median_including", "median_excluding",
        (F.col("median_including") - F.col("median_excluding")).alias("delta"),
    )


SUMMARY_COUNTS = ["processed", "counted_failed", "alerts_checked", "ddb_calls", "ddb_calls_before_optimisation"]
SUMMARY_LAGS = ["lag_ms_p50", "lag_ms_p95", "lag_ms_max"]


def handler_summaries(logs: DataFrame) -> DataFrame:
    """The handler's per-invocation JSON summaries (objects with 'processed')."""
    obj = json_object(F.col("message"))
    parsed = logs.select("ts", "log_stream", "request_id", obj.alias("_o")).where(
        F.variant_get(F.col("_o"), "$.processed", "variant").isNotNull()
    )
    return parsed.select(
        "ts", "log_stream", "request_id",
        *[typed_field("_o", c, "bigint").alias(c) for c in SUMMARY_COUNTS],
        *[typed_field("_o", c, "double").alias(c) for c in SUMMARY_LAGS],
    )


def tier_band_join(points: DataFrame, tiers: DataFrame, ts_col: str = "ts",
                   bucket_seconds: int = 3600) -> DataFrame:
    """Points matched to every tier with start - 30 s <= ts < end + 90 s.

    A band join expressed as an equi-join: each tier is expanded into the
    hour buckets its widened range overlaps and points join on their own
    hour bucket, so no pair outside a shared bucket is ever formed.
    """
    lo = F.col("start") - F.expr(f"INTERVAL {TIER_LEAD_SECONDS} SECONDS")
    hi = F.col("end") + F.expr(f"INTERVAL {TIER_TAIL_SECONDS} SECONDS")
    spans = tiers.select("*", lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_b", F.explode(F.sequence(
            floor_seconds(F.col("_lo"), bucket_seconds),
            floor_seconds(F.col("_hi") - F.expr("INTERVAL 1 MICROSECOND"), bucket_seconds),
            F.lit(bucket_seconds).cast("bigint"),
        ))
    )
    keyed = points.withColumn("_b", floor_seconds(F.col(ts_col), bucket_seconds))
    joined = keyed.join(spans.select("tier_id", "_lo", "_hi", "_b"), "_b")
    return joined.where((F.col(ts_col) >= F.col("_lo")) & (F.col(ts_col) < F.col("_hi"))).drop("_b", "_lo", "_hi")


def tier_points(points: DataFrame, tiers: DataFrame) -> DataFrame:
    return tier_band_join(points, tiers).select(
        "tier_id", "namespace", "metric", "resource", "stat", "ts", "value"
    )


METRIC_COLUMNS = [
    "incoming_records", "achieved_rate", "iterator_age_max_ms", "duration_avg_ms", "duration_max_ms",
    "concurrent_max", "invocations", "throttles", "errors",
]


def tier_metrics(points: DataFrame, tiers: DataFrame) -> DataFrame:
    """One wide row per tier: summed counters and peak gauges, rounded to 0.1."""
    matched = tier_band_join(points, tiers)
    m, s, v = F.col("metric"), F.col("stat"), F.col("value")

    def total(metric: str):
        return F.sum(F.when((m == metric) & (s == "Sum"), v))

    def peak(metric: str, stat: str | None = None):
        cond = (m == metric) & (s != "Sum") if stat is None else (m == metric) & (s == stat)
        return F.max(F.when(cond, v))

    agg = matched.groupBy("tier_id").agg(
        total("incoming_records").alias("incoming_records"),
        peak("iterator_age_ms").alias("iterator_age_max_ms"),
        peak("duration_ms", "Average").alias("duration_avg_ms"),
        peak("duration_ms", "Maximum").alias("duration_max_ms"),
        peak("concurrent_executions").alias("concurrent_max"),
        total("invocations").alias("invocations"),
        total("throttles").alias("throttles"),
        total("errors").alias("errors"),
    )
    out = tiers.select("tier_id", "target_rate", "hold_seconds").join(agg, "tier_id", "left")
    rate = F.try_divide(F.col("incoming_records"), F.col("hold_seconds").cast("double"))
    return out.select(
        "tier_id", "target_rate", "hold_seconds",
        round_tenth(F.col("incoming_records")).alias("incoming_records"),
        round_tenth(rate).alias("achieved_rate"),
        *[round_tenth(F.col(c)).alias(c) for c in METRIC_COLUMNS[2:]],
    )


def lag_rollup(summaries: DataFrame, tiers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tier: p50 of batch p50s, p95 of batch p95s (approximate, bounded
    memory), and the exact largest batch max."""
    with_lag = summaries.where(
        F.col("lag_ms_p50").isNotNull() & F.col("lag_ms_p95").isNotNull() & F.col("lag_ms_max").isNotNull()
    )
    matched = tier_band_join(with_lag, tiers)
    agg = matched.groupBy("tier_id").agg(
        F.count(F.lit(1)).alias("summaries"),
        F.percentile_approx("lag_ms_p50", 0.5, accuracy).alias("lag_p50"),
        F.percentile_approx("lag_ms_p95", 0.95, accuracy).alias("lag_p95"),
        F.max("lag_ms_max").alias("lag_max"),
    )
    return tiers.select("tier_id").join(agg, "tier_id", "left").select(
        "tier_id", F.coalesce("summaries", F.lit(0).cast("bigint")).alias("summaries"),
        "lag_p50", "lag_p95", "lag_max",
    )


def rate_sweep_report(metrics: DataFrame, lags: DataFrame) -> DataFrame:
    return metrics.join(lags, "tier_id", "left").select(
        *metrics.columns,
        F.col("lag_p50").alias("batch_lag_p50_ms"),
        F.col("lag_p95").alias("batch_lag_p95_ms"),
        F.col("lag_max").alias("batch_lag_max_ms"),
    )
