"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits.  Each is the majority vote of the hashes of all
word shingles, so similar texts differ in few bits.  Equal fingerprints are
reduced to one first.

The others are compared in tiles.  Where two fingerprints differ in at most r
bits, so do the population counts of their parts, added up.  A tile therefore
belongs to one combination of population counts.  A fingerprint goes to the
tile of its own counts, and to those that raising its counts by up to r in
all leads to.  Two fingerprints within r bits meet in the tile that has the
larger count of either in each part.  Pairs of tiles further apart are never
looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from authwatch.llm.components import connected_components, smallest_linked
from authwatch.llm.tables import add_from_text, materialise

WORDS = 3
RADIUS = 2
#: Fingerprints of a tile that one task compares with each other; a larger tile is cut into blocks that meet in pairs.
BLOCK = 50_000
#: Pairs that are compared in one array operation.
PAIRS_AT_ONCE = 1 << 21

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The majority of the bits of all shingle hashes; 0 for a text without words.

    Words are split at ASCII white space and A-Z are lower-cased.  A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    set_bits, total = np.zeros(64, dtype=np.int64), max(len(words) - WORDS + 1, 1)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = words[start:start + _SHINGLES_AT_ONCE + WORDS - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(WORDS)))) if len(words) >= WORDS else [b" ".join(words)]
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def _tiles(prints: DataFrame, radius: int, parts: int) -> DataFrame:
    """Every fingerprint with the tiles that it goes to, and by how much its counts were raised to get there."""
    raised = [np.bincount(up, minlength=parts + 1)[:parts] for up in combinations_with_replacement(range(parts + 1), radius)]
    edges = np.linspace(0, 64, parts + 1).astype(int)
    # A tile is numbered by its counts, each a digit with room for 64 + radius.
    digits = np.array([128 ** k for k in range(parts)], dtype=np.int64)
    steps, chosen = np.unique(np.array(raised) @ digits, return_index=True)
    raised = np.array(raised).sum(axis=1)[chosen].astype(np.int32)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            own = np.add.reduceat(bits, edges[:-1], axis=1, dtype=np.int64) @ digits
            yield pd.DataFrame({"print": np.repeat(batch["print"].to_numpy(), len(steps)),
                                "tile": (own[:, None] + steps).ravel(), "raised": np.tile(raised, len(values))})

    return prints.mapInPandas(place, "print long, tile long, raised int")


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches put together so that rows with equal ``keys``, which follow each other, never part; and where each run begins."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        changes = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
        if waiting and len(batch) and (batch[keys].iloc[0] != waiting[-1][keys].iloc[-1]).any():
            changes = np.concatenate(([0], changes))
        if not len(changes):
            waiting += [batch] * bool(len(batch))
            continue
        yield _joined([*waiting, batch.iloc[:changes[-1]]], keys)
        waiting = [batch.iloc[changes[-1]:]]
    if waiting:
        yield _joined(waiting, keys)


def _joined(parts: list[pd.DataFrame], keys: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    whole = pd.concat(parts, ignore_index=True)
    values = whole[keys].to_numpy()
    return whole, np.concatenate(([0], np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, [len(whole)]))


def _linked_in_tile(values: np.ndarray, raised: np.ndarray, radius: int) -> np.ndarray | None:
    """For each fingerprint of a tile, the place of the first one that links within ``radius`` bits connect it with; None without links.

    They are in order of ``raised``.  Two fingerprints that the tile is for
    were raised by no more than the radius together.
    """
    smallest, rows, start = None, max(PAIRS_AT_ONCE // len(values), 1), 0
    while start < len(values) and start < (end := int(np.searchsorted(raised, radius - raised[start], side="right"))):
        near = np.bitwise_count(values[start:start + rows, None] ^ values[None, start:end]) <= radius
        if np.count_nonzero(near) > min(near.shape):  # more than each with itself
            a, b = np.nonzero(near)
            places = np.arange(len(values))
            # What was linked before stays so: each place is also linked with the first one known.
            known = places if smallest is None else smallest
            smallest = smallest_linked(len(values), np.concatenate([a + start, places]), np.concatenate([b + start, known]))
        start += rows
    return smallest


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, parts: int = 4) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``print`` of different 64-bit values.  More
    ``parts`` make more and smaller tiles, to which a fingerprint is copied
    more often (15 times with 4 parts, 45 times with 8): less to compare for
    more to shuffle, which suits billions of fingerprints.
    """
    placed = _tiles(prints, radius, parts)
    blocks = placed.groupBy("tile").agg(F.count("*").alias("n"), F.min("raised").alias("least")).where(
        (F.col("n") > 1) & (2 * F.col("least") <= radius)).select(
        "tile", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    dealt = placed.join(blocks, "tile").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = ["tile", "left", "right"]
    dealt = dealt.select("print", "raised", "tile", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles, begins in _runs(batches, pairs):
            values, raised, links = tiles["print"].to_numpy().view(np.uint64), tiles["raised"].to_numpy(), []
            for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
                if (first := _linked_in_tile(values[start:end], raised[start:end], radius)) is not None:
                    links.append(np.stack([values[start:end], values[start:end][first]]))
            if links:
                a, b = np.concatenate(links, axis=1).view(np.int64)
                yield pd.DataFrame({"a": a, "b": b})[a != b]

    # Most tiles are small: a task takes them one after another instead of starting anew for each.
    return dealt.repartition(*pairs).sortWithinPartitions(*pairs, "raised").mapInPandas(compare, "a long, b long")


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS, parts: int = 4) -> DataFrame:
    """Each document with its ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; a component is what links connect, and is named by its smallest key.
    Texts that are null or have no words have the fingerprint 0 and are linked
    like others.  Rows without a key are linked too, but name no component: it
    is null if none of its rows has a key.  Repeated rows come back as often
    as they are there, other columns are dropped, and an empty table gives no
    rows.
    """
    named = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    printed = materialise(add_from_text(named, "text", "print long", lambda texts: {"print": [fingerprint(t) for t in texts]},
                                        keep_text=False), "fingerprints")
    first = materialise(printed.groupBy("print").agg(F.min("doc").alias("first")), "prints")
    groups = connected_components(fingerprint_links(first.select("print"), radius, parts)).toDF("print", "group")
    grouped = first.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    found = grouped.join(names, "group").select("print", "component_id")
    return printed.join(found, "print").select(F.col("doc").alias(key), F.col("print").alias("fingerprint"), "component_id")
