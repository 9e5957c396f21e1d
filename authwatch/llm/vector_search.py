"""Exact search for the largest inner products, with vectors in buckets of similar length.

A product is at most the two lengths multiplied, so for each query a bucket of
short vectors can often be skipped whole.  In the others, the score to beat
divided by both lengths gives a local cosine threshold.  A low one prunes by
length: only the bucket's longer vectors can reach it.  A high one prunes by
coordinate: a vector that points nearly the same way must be close to the
query in the query's largest coordinate.  The products of all vectors left are
computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import materialise

#: Buckets by length, with about as many vectors each.
BUCKETS = 16
#: Vectors of a bucket, and queries, that one task compares.
BLOCK = 8192
#: The longest vectors of each dimension, which give every query a first score to beat.
SEEDS = 1024
#: From this local cosine threshold on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.6


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def _best(query, ids: np.ndarray, scores: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores from ``least`` on, ties to the smaller id, without the query itself."""
    keep = (ids != query) & (scores >= least)
    ids, scores = ids[keep], scores[keep]
    if len(ids) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _by_coordinate(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The unit vectors' values of one coordinate in order, and whose they are."""
        if i not in self._sorted:
            values = self.vectors[:, i] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(values)
            self._sorted[i] = values[order], order
        return self._sorted[i]

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """The vectors whose product with the query may reach ``least``."""
        length = np.linalg.norm(query)
        if least <= 0 or length == 0:
            return slice(None)
        cosine = least / (length * max(self.lengths[0], 1e-300)) - 1e-9
        if cosine > 1:
            return slice(0, 0)
        if cosine < COORDINATE_COSINE:
            return slice(0, int(np.searchsorted(-self.lengths, -(least / length) * (1 - 1e-9), side="right")))
        focus = int(np.abs(query).argmax())
        own = query[focus] / length
        reach = np.sqrt((1 - cosine ** 2) * max(1 - own ** 2, 0)) + 1e-9
        values, whose = self._by_coordinate(focus)
        high = values[-1] if own >= cosine else cosine * own + reach  # inside the cone, the axis itself is allowed
        low = values[0] if -own >= cosine else cosine * own - reach
        return whose[np.searchsorted(values, low, side="left"):np.searchsorted(values, high, side="right")]

    def search(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        found = []
        for query, vector, least in zip(queries["id"], _matrix(queries["vector"]), queries["least"]):
            chosen = self.candidates(vector, least)
            ids, scores = _best(query, self.ids[chosen], self.vectors[chosen] @ vector, k, least)
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``id`` (a long) and ``vector`` (numbers).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query's own id is never among its results.  A query with
    fewer others gets them all.  Rows with a null id, a null vector or one that
    holds a null, NaN or infinity take no part, and vectors of different
    dimension are never compared.  Repeated ids are vectors of their own as
    candidates, while repeated queries are answered once.  Scores are exact as
    long as whole-number products stay under 2 ** 53.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        return own.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite)).select(
            "id", "vector", F.size("vector").alias("dimension"),
            F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)).alias("length"))

    vectors = materialise(usable(vectors), "vectors")
    queries = usable(queries).dropDuplicates(["id"])

    # A bucket of over BLOCK vectors, as when very many are equally long, is cut into parts by hash.
    ranks = F.array(*[F.lit(i / BUCKETS) for i in range(1, BUCKETS)])
    bounds = vectors.groupBy("dimension").agg(F.kll_sketch_agg_double("length").alias("lengths")).select(
        "dimension", F.kll_sketch_get_quantile_double("lengths", ranks).alias("bounds"))
    placed = vectors.join(bounds, "dimension").withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("length")))).drop("bounds")
    buckets = placed.groupBy("dimension", "bucket").agg(
        F.max("length").alias("longest"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))

    by_length = Window.partitionBy("dimension").orderBy(F.col("length").desc(), "id")
    seeds = vectors.withColumn("n", F.row_number().over(by_length)).where(F.col("n") <= SEEDS)
    parts = F.greatest(F.ceil(F.lit(queries.count()) / BLOCK), F.lit(1)).cast("int")
    queries = queries.withColumn("query_part", F.pmod(F.xxhash64("id"), parts).cast("int"))

    def first_scores(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = known["id"].to_numpy(), _matrix(known["vector"])
        least = [scores[-1] if len(scores) == k else -np.inf for scores in (
            _best(query, ids, matrix @ vector, k, -np.inf)[1] for query, vector in zip(asked["id"], _matrix(asked["vector"])))] if len(ids) else -np.inf
        return asked.assign(least=least)[["id", "vector", "dimension", "length", "query_part", "least"]]

    spread = F.explode(F.sequence(F.lit(0), parts - 1))
    queries = queries.groupBy("dimension", "query_part").cogroup(
        seeds.select("id", "vector", "dimension", spread.alias("query_part")).groupBy("dimension", "query_part")).applyInPandas(
        first_scores, "id long, vector array<double>, dimension int, length double, query_part int, least double")

    reachable = queries.join(buckets, "dimension").where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
    asked = reachable.select("id", "vector", "dimension", "least", "bucket", "query_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    held = placed.join(buckets.select("dimension", "bucket", "parts"), ["dimension", "bucket"]).select(
        "id", "vector", "dimension", "bucket", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), spread.alias("query_part"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return Bucket(held["id"].to_numpy(), _matrix(held["vector"])).search(asked, k)

    key = ["dimension", "bucket", "part", "query_part"]
    asked = asked.toDF(*asked.columns)  # both sides come from the same buckets; new columns keep them apart
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
