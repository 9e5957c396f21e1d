"""Column helpers for arrays held in one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def running_starts(lengths: Column) -> Column:
    """For each element of an array of lengths, the sum of those before it.

    An aggregate that appends to an array copies it at every step, so the sums
    are taken block by block: the work stays near linear for texts with very
    many matches.
    """
    def within(values: Column, start: Column) -> Column:
        first = F.struct(start.alias("total"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(values, first, lambda acc, n: F.struct(
            (acc["total"] + n).alias("total"), F.array_append(acc["out"], acc["total"]).alias("out")))["out"]

    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    starts = within(F.transform(blocks, total), F.lit(0).cast("bigint"))
    return F.when(F.size(lengths) > 0, F.flatten(F.zip_with(blocks, starts, within))).otherwise(
        F.array().cast("array<bigint>"))
