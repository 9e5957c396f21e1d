"""Checks of queries without an exact statement: round trips and accuracy bounds."""

import datetime as dt
import json
import math

from authwatch.operators import telemetry as tel

FIELDS = ["producer_ts", "source_ip", "status", "user", "port", "host"]


def test_lag_percentiles_within_rank_bounds(spark, sf_mid):
    logs = spark.read.parquet(f"{sf_mid}/handler_logs.parquet")
    tiers = spark.read.parquet(f"{sf_mid}/load_tiers.parquet")
    summaries = tel.handler_summaries(logs).where("lag_ms_p50 IS NOT NULL").collect()
    got = {r.tier_id: r for r in tel.lag_rollup(tel.handler_summaries(logs), tiers).collect()}
    assert len(got) == tiers.count()
    lead, tail = dt.timedelta(seconds=30), dt.timedelta(seconds=90)
    checked = 0
    for tier in tiers.collect():
        inside = [s for s in summaries if tier.start - lead <= s.ts < tier.end + tail]
        row = got[tier.tier_id]
        assert row.summaries == len(inside)
        if not inside:
            assert row.lag_p50 is None and row.lag_max is None
            continue
        checked += 1
        assert row.lag_max == max(s.lag_ms_max for s in inside)
        for q, value, column in [(0.5, row.lag_p50, "lag_ms_p50"), (0.95, row.lag_p95, "lag_ms_p95")]:
            values = sorted(getattr(s, column) for s in inside)
            n = len(values)
            lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= value <= hi
    assert checked > 0
