"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list, computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` columns, evaluated once per row.

    The optimizer pushes later filters below a projection by copying the
    projected expressions into the filter; for parsing (regexes, base64,
    JSON) that repeats the costliest work for every use.  Columns produced by
    a generator are opaque to that rewrite, so the computed columns are
    emitted through ``inline`` of a one-element array and any filter on them
    stays above.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
