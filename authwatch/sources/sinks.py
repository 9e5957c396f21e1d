"""Writers for published views and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet_view(view: DataFrame, path: str) -> None:
    """Overwrite a Parquet view in files sized by the data.

    The rebalance hint lets adaptive execution merge small partitions and
    split large ones to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    view.hint("rebalance").write.mode("overwrite").parquet(path)


def write_ranked_csv(view: DataFrame, path: str, order: list, header: bool = True, sep: str = ",") -> None:
    """A CSV copy in rank order: a range-partitioned sort keeps the part
    files in order, so concatenating them gives the ranking."""
    view.orderBy(*order).write.mode("overwrite").option("header", header).option("sep", sep).csv(path)


def write_single_csv(df: DataFrame, path: str, order: list) -> None:
    """A small report as one CSV file with a header."""
    df.orderBy(*order).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def register_view(spark: SparkSession, name: str, path: str, external: bool = False) -> DataFrame:
    """Expose a Parquet view to SQL: a session view, or with ``external`` a
    catalog table over the files.

    An external table of that name is moved to ``path``; its earlier files
    stay.  Any other table or view of that name is left alone, with an error.
    """
    if external:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        location = files.makeQualified(folder).toString().replace("\\", "\\\\").replace("'", "\\'")
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        elif spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            raise ValueError(f"{name} exists and is no external table")
        return spark.table(name)
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def export_tsv(view: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless tab-separated export of the given columns."""
    view.select(*[F.col(c) for c in columns]).write.mode("overwrite").option("sep", "\t").csv(path)
