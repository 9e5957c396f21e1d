"""Order statistics used by the telemetry reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_percentile_position(q: float, n: Column) -> Column:
    """1-based position of the q-th percentile in an ascending list of n values.

    The stream handler takes the value at zero-based index min(n - 1,
    floor(q * n)), so [10, 20, 30, 40] has p50 30.
    """
    return F.least(n - 1, F.floor(F.lit(q) * n)) + 1


def round_tenth(col: Column) -> Column:
    """Round half up to one decimal place, exact on decimal input."""
    return F.round(col.cast("decimal(38,6)"), 1).cast("double")
