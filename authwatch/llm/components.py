"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import discard, materialise


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest one that the links between ``a`` and ``b`` connect it with."""
    smallest = np.arange(n)
    while (smallest[a] != smallest[b]).any():
        least = np.minimum(smallest[a], smallest[b])
        np.minimum.at(smallest, smallest[a], least)
        np.minimum.at(smallest, smallest[b], least)
        smallest = smallest[smallest]
    return smallest


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that a link names, as the component's smallest node.

    ``links`` has two columns of one orderable type; null ends, loops and
    repeated links don't matter.  Returns ``node`` and ``component``.

    Rounds of star contraction: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path, each
    round keeps no more links than there were, and no node's links are ever
    gathered in one place.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    stars, before = materialise(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        outward = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        least = outward.groupBy("node").agg(F.min("to").alias("least"))
        inward = outward.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to")
        last, stars = stars, materialise(inward.union(least).distinct(), "links")
        discard(last)
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).union(roots)
