"""Comparison of Spark results with DuckDB statements over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = [
    "auth_events", "sshd_lines", "landed_lines", "deliveries", "speed_state", "handler_logs",
    "metric_points", "load_tiers", "job_steps", "node_lifetimes",
]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (TimestampType, TimestampNTZType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df: DataFrame, con, sql: str, allow_empty: bool = False) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if not allow_empty:
        assert want, "the oracle returned no rows"
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
