"""Raw sshd log lines, from files or from a line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log files under ``path`` (any depth; ``.gz`` is decompressed) as
    ``(log_file, value)`` lines; invalid UTF-8 becomes U+FFFD.

    Line numbers are not assigned here: a file split across tasks has no
    global line order without a sort, so callers that need ``line_no`` use a
    line table such as the one ``number_lines`` builds from whole files.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.make_valid_utf8(F.col("value")).alias("value"),
    )


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole log files as ``(log_file, line_no, value)``: each file is read as
    one text value and split, so numbering is exact.  Suited to log files of
    ordinary size (a file must fit in one task)."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    split = files.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.posexplode(F.split(F.regexp_replace(F.make_valid_utf8("value"), r"\n\z", ""), "\n")).alias("pos", "value"),
    )
    return split.select("log_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")
