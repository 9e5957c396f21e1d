"""Benchmark run recovery, node counting and tier metrics."""

import datetime as dt

from authwatch.operators import telemetry as tel

T0 = dt.datetime(2026, 1, 2, 1, 0, 0)
STEPS = "step_id string, cluster_id string, name string, start timestamp, end timestamp, stdout string"
NODES = "cluster_id string, instance_id string, created timestamp, ready timestamp, end timestamp"


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_recover_runs(spark):
    steps = spark.createDataFrame([
        ("s1", "c", "exp1-n2-run0", _t(0), _t(5), "records aggregated  : 24100000\nELAPSED_SECONDS: 12.5\n"),
        ("s2", "c", "exp1-n2-run1-retry", _t(6), _t(9), "ELAPSED_SECONDS:7"),
        ("s3", "c", "exp1-n2-run2", _t(10), None, "ELAPSED_SECONDS: 3"),
        ("s4", "c", "other-step", _t(10), _t(11), "ELAPSED_SECONDS: 3"),
        ("s5", "c", "exp1-n2-run3", _t(12), _t(13), "Traceback: boom"),
        ("s6", "c", "exp1-n2-run4", _t(14), _t(15), None),
    ], STEPS)
    rows = {r.step_id: r for r in tel.recover_runs(steps).collect()}
    assert set(rows) == {"s1", "s2"}
    assert (rows["s1"].labelled_nodes, rows["s1"].run_index, rows["s1"].warmup) == (2, 0, True)
    assert (rows["s1"].elapsed_seconds, rows["s1"].records) == (12.5, 24100000)
    assert (rows["s2"].elapsed_seconds, rows["s2"].records, rows["s2"].warmup) == (7.0, None, False)


def test_node_counts_match_brute_force(spark, sf_mid):
    steps = spark.read.parquet(f"{sf_mid}/job_steps.parquet")
    nodes = spark.read.parquet(f"{sf_mid}/node_lifetimes.parquet")
    runs = tel.recover_runs(steps)
    flagged = {r.step_id: (r.actual_nodes_start, r.actual_nodes_end) for r in tel.run_node_counts(runs, nodes).collect()}
    life = nodes.collect()

    def serving(cluster, x):
        return sum(1 for n in life if n.cluster_id == cluster and (n.ready or n.created) <= x
                   and (n.end is None or n.end > x))

    want = {r.step_id: (serving(r.cluster_id, r.started), serving(r.cluster_id, r.ended)) for r in runs.collect()}
    assert flagged and flagged == want


def test_medians_and_scaling(spark):
    runs = spark.createDataFrame(
        [("c", 1, 10.0, True), ("c", 1, 20.0, True), ("c", 2, 6.0, True), ("c", 2, 4.0, True), ("c", 2, 5.0, True)],
        "cluster_id string, actual_nodes_start int, elapsed_seconds double, usable boolean")
    rows = {r.nodes: r for r in tel.with_scaling(tel.runtime_stats(runs)).collect()}
    assert rows[1].median_seconds == 15.0 and rows[2].median_seconds == 5.0
    assert rows[2].speedup == 3.0 and rows[2].efficiency == 1.5


def test_band_join_matches_brute_force(spark, sf_mid):
    points = spark.read.parquet(f"{sf_mid}/metric_points.parquet")
    tiers = spark.read.parquet(f"{sf_mid}/load_tiers.parquet")
    got = sorted((r.tier_id, r.metric, r.ts) for r in tel.tier_points(points, tiers).collect())
    lead, tail = dt.timedelta(seconds=30), dt.timedelta(seconds=90)
    want = sorted((t.tier_id, p.metric, p.ts) for t in tiers.collect() for p in points.collect()
                  if t.start - lead <= p.ts < t.end + tail)
    assert got and got == want


def test_handler_summaries(spark):
    # Made-up handler log lines: a summary, an alert line and plain text.
    logs = spark.createDataFrame([
        (T0, "s", "r1", '{"processed": 5, "counted_failed": 2, "alerts_checked": 0, "ddb_calls": 3, '
                        '"ddb_calls_before_optimisation": 4, "lag_ms_p50": 1.5}'),
        (T0, "s", "r1", '{"alert": true, "source_ip": "1.2.3.4"}'),
        (T0, "s", "r1", "END RequestId: r1"),
    ], "ts timestamp, log_stream string, request_id string, message string")
    (row,) = tel.handler_summaries(logs).collect()
    assert (row.processed, row.counted_failed, row.lag_ms_p50, row.lag_ms_max) == (5, 2, 1.5, None)
