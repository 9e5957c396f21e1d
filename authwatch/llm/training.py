"""What the text classifiers learn from every labelled document: counts of features, and averaged models.

Counts are summed by Spark.  Models that are fitted step by step are fitted to
parts of the documents, each in a task of its own, and then averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import materialise

#: Documents in each part that a model is fitted to, about.
PART_DOCS = 2000

Features = Callable[[list], list[np.ndarray]]


def decode(features: list[bytes]) -> list[np.ndarray]:
    """Features as ``labelled_features`` stores them."""
    return [np.frombuffer(f, dtype="<u4") for f in features]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different numbers of an array in order.

    For the short arrays of single texts, sorting is several times faster than ``np.unique``.
    """
    values = np.sort(values)
    return values[np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))] if len(values) else values


def labelled_features(docs: DataFrame, labels: DataFrame, features: Features, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Label and features (32-bit integers, as bytes) of every labelled document, with a hash to deal them out by.

    ``labels`` has the columns ``key`` and ``label``; rows where either is null don't count.
    """
    known = labels.select(F.col(key).alias("key"), F.col("label").cast("string").alias("label")).where(
        "key is not null and label is not null")
    # There can be as many labels as texts, so they are not sent to every task.
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(known.hint("merge"), "key")

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hash": batch["hash"], "label": batch["label"],
                                "features": [f.astype("<u4").tobytes() for f in features(batch["text"].tolist())]})

    hashed = texts.select(F.xxhash64("key", "text").alias("hash"), "label", "text")
    return materialise(hashed.mapInPandas(make, "hash long, label string, features binary"), "features")


def document_counts(rows: DataFrame, features: Features) -> DataFrame:
    """In how many documents of each label every feature is.

    ``rows`` has ``label`` and a second column, from whose values ``features`` makes each document's features.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label"):
                found, n = np.unique(np.concatenate([distinct(f) for f in features(own.iloc[:, 1].tolist())]), return_counts=True)
                yield pd.DataFrame({"label": label, "feature": found.astype(np.int64), "documents": n})

    counted = rows.mapInPandas(count, "label string, feature long, documents long")
    return counted.groupBy("label", "feature").agg(F.sum("documents").alias("documents"))


def averaged_changes(rows: DataFrame, fit: Callable[[list[np.ndarray], np.ndarray], tuple[np.ndarray, np.ndarray]],
                     width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model to each part of the documents and average what changes.

    ``fit`` takes features and labels and returns the numbers of the model's
    rows that it has changed, with ``width`` values for each.  A row's change
    is the mean of the parts that have changed it.
    """
    parts = max(1, round(rows.count() / PART_DOCS))
    values = [f"v{i}" for i in range(width)]

    def each(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["hash", "label"])
        changed, change = fit(decode(part["features"]), part["label"].to_numpy(dtype=object))
        return pd.DataFrame(change.astype(np.float64), columns=values).assign(row=changed)[["row", *values]]

    fitted = rows.groupBy(F.pmod("hash", F.lit(parts))).applyInPandas(each, "row long, " + ", ".join(f"{v} double" for v in values))
    mean = fitted.groupBy("row").agg(*[F.avg(v).alias(v) for v in values]).toArrow()
    return mean["row"].to_numpy(), np.column_stack([mean[v].to_numpy() for v in values])
