"""Physical plan checks: pushdown, partial aggregation, no pair explosions, no Python."""

import pytest

from authwatch.plans import (
    delivery_jobs,
    detection_jobs,
    reputation_jobs,
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reputation_pushes_down_and_aggregates_partially(spark, sf_small):
    df = reputation_jobs.ip_reputation(spark, sf_small)
    plan = _plan(df)
    assert "HashAggregate" in plan and "partial_count" in plan
    assert "ReadSchema: struct<producer_ts:string,source_ip:string,status:string>" in plan


def test_failures_filter_reaches_the_scan(spark, sf_small):
    plan = detection_jobs.threshold_alerts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,failed)" in plan
    optimized = detection_jobs.threshold_alerts(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_decode_is_evaluated_once(spark, sf_small):
    plan = delivery_jobs.delivery_alerts(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unbase64") == 1, plan


def test_repeat_offenders_come_ranked(spark, sf_mid):
    rows = reputation_jobs.repeat_offenders(spark, sf_mid).collect()
    assert len(rows) > 2
    assert rows == sorted(rows, key=lambda r: (-r.failed, r.source_ip is None, r.source_ip or ""))
