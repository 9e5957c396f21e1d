"""Helpers for whole tables: intermediate results, and columns computed from texts in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from authwatch.session import new_run_dir


_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps don't repeat its work, and lost executors don't lose it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table from ``materialise`` that nothing reads any more."""
    spark, path = table.sparkSession, _written.pop(table)
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def add_from_text(docs: DataFrame, text: str, added: str, make: Callable[[list], dict], keep_text: bool = True) -> DataFrame:
    """Add the columns of the schema string ``added``, which ``make`` computes from a list of texts.

    Columns already named like a new one are replaced.  Without ``keep_text``
    the text itself is left out, which saves sending it back.
    """
    fields = StructType.fromDDL(added).fields
    new = {f.name.lower() for f in fields}
    others = [f for f in docs.schema.fields if f.name.lower() not in new and (keep_text or f.name != text)]
    names = [f.name for f in others]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[names].assign(**make(batch[text].tolist()))

    read = [f"`{n}`" for n in dict.fromkeys([*names, text])]
    return docs.select(*read).mapInPandas(each, StructType(others + fields))


def unused_name(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
