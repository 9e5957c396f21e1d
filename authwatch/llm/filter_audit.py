"""Audits how document filters overlap, over every order in which they could be applied.

A document is removed by the first filter of an order that it fails.  Which
filters it fails is a row of a mask matrix; where each filter stands in an
order is a row of a position matrix, the inverse of the order as a
permutation.  The smallest position among the failed filters is the step that
removes the document: a matrix product with minimum for sum and plus for
product.  Documents with equal masks are counted first, so the product runs
over at most 2 to the number of filters masks, whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import add_from_text, materialise

_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

#: The filters of ``failed_filters``.
TEXT_FILTERS = ("A", "B", "C", "D", "E")


def _text_failures(text: str | None) -> tuple[bool, bool, bool, bool, bytes]:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # at ASCII white space
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
            len(data.translate(None, _SYMBOLS)) < len(data), hashlib.blake2b(data, digest_size=16).digest())


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by which filters it fails: columns A to E.

    A: fewer than 200 words.  B: under half of the words differ.  C: over 3 %
    of the characters are A-Z.  D: a symbol of ``#$%&*|`` occurs.  E: a row
    with a smaller key has the same text.

    Null texts count as empty, and so equal empty ones.  Rows without a key
    have no smaller one and never fail E.  Columns named like a filter are
    replaced; other columns and repeated rows pass through.
    """
    rows = add_from_text(docs, text, "A boolean, B boolean, C boolean, D boolean, E binary",
                         lambda texts: dict(zip(TEXT_FILTERS, zip(*map(_text_failures, texts)))), keep_text=False)
    rows = materialise(rows, "filters")
    # Joined on both columns, the rows of a very common text stay spread out.
    first = rows.groupBy("E").agg(F.min(F.col(f"`{key}`")).alias("first")).select(F.col("E").alias("same"), "first")
    joined = rows.join(first, (rows["E"] == first["same"]) & (rows[f"`{key}`"] == first["first"]), "left")
    copied = F.col("same").isNull() & F.col(f"`{key}`").isNotNull()
    return joined.select(*[copied.alias(c) if c == "E" else F.col(f"`{c}`") for c in rows.columns])


def _removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step at which each order removes each mask, from 1; one more than the last if it's kept."""
    after = orders.shape[1] + 1
    positions = np.argsort(orders, axis=1) + 1
    return np.minimum((np.where(failed, 0, after)[:, None, :] + positions[None, :, :]).min(axis=2), after)


def _audit(part: pd.DataFrame, filters: Sequence[str], marks: Sequence[str]) -> pd.DataFrame:
    failed, n = part[list(filters)].to_numpy(dtype=bool), part["n"].to_numpy()
    orders, size = np.array(list(permutations(range(len(filters))))), len(filters)
    steps, order = _removal_steps(failed, orders), np.arange(len(orders))

    def removed(weights: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(orders), size + 2), dtype=np.int64)
        np.add.at(counts, (np.broadcast_to(order, steps.shape), steps), weights[:, None])
        return counts[:, 1:-1]

    gone, failing = removed(n), n @ failed
    shapley = np.zeros(size, dtype=np.int64)
    np.add.at(shapley, orders, gone)
    return pd.DataFrame({
        "part": part["part"].iloc[0], "filter_order": np.repeat(["".join(filters[f] for f in o) for o in orders], size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
        "kept": (n.sum() - gone.cumsum(axis=1)).ravel(), "removed": gone.ravel(), "redundant": (failing[orders] - gone).ravel(),
        "unique_fails": (n[failed.sum(axis=1) == 1] @ failed[failed.sum(axis=1) == 1])[orders].ravel(),
        **{f"{m}_lost": removed(part[m].to_numpy()).ravel() for m in marks}, "shapley": shapley[orders].ravel()})


def audit_filter_orders(failures: DataFrame, filters: Sequence[str] = TEXT_FILTERS, part: str = "part", marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of each order, separately for every value of ``part``.

    ``failures`` has one row a document, with boolean columns ``filters`` that
    are true where it fails, and boolean columns ``marks``; null is false.
    Returns a row for each part, order and step: ``kept`` documents after the
    step, ``removed`` ones, ``redundant`` ones that fail the step's filter but
    were gone before, ``unique_fails`` that fail no other filter, ``<mark>_lost``
    for removed ones with the mark, and ``shapley``, what the filter removes in
    all orders together.

    There are as many orders as permutations, so this is for up to about seven
    filters.  A null part counts as an empty string.  Other columns are
    dropped, and an empty table gives no rows.
    """
    flag = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(False))
    counted = failures.select(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), *[flag(c).alias(c) for c in (*filters, *marks)]).groupBy(
        "part", *filters).agg(F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in marks])
    lost = "".join(f", {m}_lost long" for m in marks)
    return counted.groupBy("part").applyInPandas(
        lambda rows: _audit(rows, filters, marks),
        f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long")
