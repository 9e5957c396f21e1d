"""Join of near-duplicate texts on the Jaccard similarity of their word n-grams.

Exact copies are first reduced to one text each.  Texts that share a band of
MinHash values become candidates: each with the smallest text of the band, so
a group of copies gives as many candidate pairs as it has texts, not their
square.  Candidates are compared by their MinHash values a few at a time, and
a pair is dropped once it is improbable that it reaches the threshold.  What
remains forms small groups, inside which all texts are compared exactly.

A text may lie within the threshold of another but not of the band's smallest
text.  The distance 1 - J obeys the triangle inequality, so candidates are kept
down to the similarity 2t - 1 that two neighbours of one text can have; only
the exact comparison applies the threshold t itself.

Texts may also share a band for a common passage alone.  Those that aren't
close to the band's smallest text are therefore compared with each other: all
pairs if they are few.  If they are many, their rarest n-grams take the place
of bands.  A common passage is rarely among these, yet two texts within the
threshold always share one.  Texts made of common passages only may still be
left; they are compared with each other in tiles, inside tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.components import connected_components, smallest_linked
from authwatch.llm.hashing import mix, text_slices, token_hashes
from authwatch.llm.tables import add_from_text, discard, materialise, unused_name

WORDS = 5
THRESHOLD = 0.8


@dataclass(frozen=True)
class MinHash:
    """With 24 bands of 4 values, three pairs in a million at similarity 0.8 share no band."""

    bands: int = 24
    rows: int = 4
    step: int = 8
    tolerance: float = 1e-4

    @property
    def size(self) -> int:
        return self.bands * self.rows


#: Texts left over in a band that are compared in all pairs; of more, the rarest n-grams are compared.
FEW_TEXTS = 16
#: Counters that tell frequent n-grams from rare ones, and bits that mark the documents to compare: both of fixed size.
COUNTERS = 1 << 20
MARKS = 1 << 24
#: Texts of one tile where all are compared by their MinHash values.
TILE_TEXTS = 4096
#: Texts and n-grams that one task compares exactly; larger groups are compared block by block.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 2_000_000


def word_ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of the texts in a row, and where each text's begin.

    A text of fewer words than an n-gram has one, made of all its words; a
    text without words has none.
    """
    hashes, _, starts = token_hashes(texts)
    words = np.diff(starts)
    grams = np.maximum(words - WORDS + 1, np.minimum(words, 1))
    begins = np.concatenate(([0], np.cumsum(grams)))
    at = np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], grams)
    end = np.repeat(starts[1:], grams)
    hashes = np.concatenate([hashes, np.zeros(WORDS, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(WORDS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k] * (at + k < end)
    return mix(total), begins


def _fingerprints(grams: np.ndarray, begins: np.ndarray) -> list[bytes | None]:
    """128 bits that are equal for texts with the same n-grams; None for texts without."""
    filled = np.flatnonzero(np.diff(begins))
    sums = [np.add.reduceat(mix(grams ^ np.uint64(salt)), begins[filled]) if len(filled) else grams for salt in (0, 0x5851F42D4C957F2D)]
    out: list[bytes | None] = [None] * (len(begins) - 1)
    for i, both in zip(filled.tolist(), np.stack(sums, axis=1)):
        out[i] = both.tobytes()
    return out


def _minima(grams: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each of ``size`` hash functions over each text's n-grams (no text may be empty)."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 32, size, dtype=np.uint32) | np.uint32(1)
    masks = random.integers(0, 1 << 32, size, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins), size), dtype=np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat((short ^ masks[k]) * factors[k], begins)
    return out


def _print(text: str) -> Column:
    """Tells apart the texts of rows that repeat a key."""
    return F.xxhash64(F.col(f"`{text}`"))


def _signatures(docs: DataFrame, key: str, text: str, minhash: MinHash) -> DataFrame:
    def sign(texts: list) -> dict:
        prints, counts, values, keys = [], [], [], []
        for part in text_slices(texts):
            grams, begins = word_ngrams(texts[part])
            prints += _fingerprints(grams, begins)
            counts += np.diff(begins).tolist()
            filled = np.diff(begins) > 0
            minima = np.zeros((len(filled), minhash.size), dtype=np.uint32)
            if filled.any():
                minima[filled] = _minima(grams, begins[:-1][filled], minhash.size)
            values += [row.tobytes() for row in (minima ^ (minima >> np.uint32(16))).astype(np.uint16)]
            bands = np.zeros((len(filled), minhash.bands), dtype=np.uint64) + np.arange(minhash.bands, dtype=np.uint64)
            for r in range(minhash.rows):
                bands = mix(bands * np.uint64(31) + minima[:, r::minhash.rows])
            keys += list(bands.view(np.int64))
        return {"text_id": prints, "grams": counts, "minima": values, "bands": keys}

    named = docs.select(F.col(f"`{key}`").alias("doc"), _print(text).alias("print"), F.when(F.col(f"`{key}`").isNotNull(), F.col(f"`{text}`")).alias("text"))
    return add_from_text(named, "text", "text_id binary, grams long, minima binary, bands array<long>", sign, keep_text=False)


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """The fewest equal MinHash values of ``compared`` that leave a pair probable.

    With every similarity equally likely beforehand, the posterior
    probability that a pair with m matches reaches ``similarity`` is that of
    at most m successes in compared + 1 trials.
    """
    below = 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def _probable(pairs: DataFrame, values: DataFrame, similarity: float, minhash: MinHash) -> DataFrame:
    """Count the equal MinHash values of each pair; null as soon as those compared so far make ``similarity`` improbable."""
    steps = [(n, least_matches(n, similarity, minhash.tolerance)) for n in range(minhash.step, minhash.size + 1, minhash.step)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c]), dtype=np.uint16).reshape(-1, minhash.size) for c in ("left", "right"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), dtype=np.int64)
            for n, least in steps:
                part = slice(n - minhash.step, n)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            counted = pd.array([None] * len(batch), dtype="Int64")
            counted[alive] = matches[alive]
            yield batch[["a", "b"]].assign(matches=counted)

    pairs = pairs.join(values.toDF("a", "left"), "a").join(values.toDF("b", "right"), "b")
    return pairs.mapInPandas(compare, "a binary, b binary, matches long")


def _mark(df: DataFrame, key: str, chosen: DataFrame, mark: str) -> DataFrame:
    """Add a column that is true for all rows whose key is a ``doc`` of ``chosen``, and for few others.

    The keys' hashes are marked in a table of at most MARKS / 64 rows, which
    every task gets, so that most other rows need no shuffle.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS))
    bit = lambda column: (place(column) % 64).cast("int")
    word, bits = unused_name(df, "word"), unused_name(df, "bits")
    marks = chosen.groupBy(F.floor(place("doc") / 64).alias(word)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit("doc"))).alias(bits))
    found = df.withColumn(word, F.floor(place(F.col(f"`{key}`")) / 64)).join(F.broadcast(marks), word, "left")
    marked = F.call_function("shiftright", F.col(bits), bit(F.col(f"`{key}`"))).bitwiseAND(F.lit(1).cast("long")) == 1
    return found.withColumn(mark, F.coalesce(marked, F.lit(False))).drop(word, bits)


def _chosen_texts(docs: DataFrame, key: str, text: str, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen``, which name a document as ``doc``, with the document's whole text."""
    source = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    return _mark(source, "doc", chosen, "marked").where("marked").select("doc", "text").join(chosen, "doc")


def _own_ngrams(batch: pd.DataFrame) -> Iterator[tuple[bytes, np.ndarray]]:
    """The different n-grams of each text; a repeated key may have brought another text, which is left out."""
    texts = batch["text"].tolist()
    for part in text_slices(texts):
        grams, begins = word_ngrams(texts[part])
        for i, (own, wanted) in enumerate(zip(_fingerprints(grams, begins), batch["text_id"][part])):
            if own == wanted:
                yield wanted, np.unique(grams[begins[i]:begins[i + 1]])


def _rarest_ngrams(texts: DataFrame, threshold: float) -> DataFrame:
    """For each text, n-grams of which two texts within ``threshold`` always share one, as bands.

    Two sets with this similarity have a share of ``threshold`` in common.  In
    any fixed order of all n-grams, one of the common ones is therefore among
    the first 1 - ``threshold`` of either set.  The order is by how often an
    n-gram's counter was met, so frequent passages come last.
    """
    slot = lambda grams: (grams >> np.uint64(32)).astype(np.int64) % COUNTERS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots, n = np.unique(np.concatenate([slot(g) for _, g in _own_ngrams(batch)] or [np.zeros(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"slot": slots, "n": n})

    counted = texts.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    met = np.zeros(COUNTERS, dtype=np.int64)
    met[counted["slot"]] = counted["n"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_id, grams in _own_ngrams(batch):
                often = met[slot(grams)]
                first = np.lexsort((grams, often))[:len(grams) - math.ceil(threshold * len(grams) - 1e-9) + 1]
                rows.append((text_id, grams[first[often[first] > 1]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["text_id", "bands"])

    return texts.mapInPandas(choose, "text_id binary, bands array<long>").select("text_id", F.explode("bands").alias("band"))


def _match_in_tiles(texts: DataFrame, threshold: float, minhash: MinHash) -> DataFrame:
    """Links that connect all texts which probably reach ``threshold``; every two of ``texts`` meet in one tile."""
    steps = [(n, least_matches(n, threshold, minhash.tolerance)) for n in range(minhash.step, minhash.size + 1, minhash.step)]
    blocks = math.ceil(texts.count() / (TILE_TEXTS // 2))
    block = F.pmod(F.xxhash64("text_id"), F.lit(blocks)).cast("int")
    dealt = texts.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def match(tile: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(tile["minima"]), dtype=np.uint16).reshape(-1, minhash.size)
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        for row in range(len(tile) - 1):
            alive, matches = np.arange(row + 1, len(tile)), 0
            for n, least in steps:
                part = slice(n - minhash.step, n)
                matches = matches + (values[alive, part] == values[row, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            pairs.append(np.stack([np.full(len(alive), row), alive]))
        ids = tile["text_id"].to_numpy()
        return pd.DataFrame({"a": ids[smallest_linked(len(ids), *np.concatenate(pairs, axis=1))], "b": ids}).query("a != b")

    return dealt.groupBy(F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).applyInPandas(
        match, "a binary, b binary")


def _match_in_bands(members: DataFrame, values: DataFrame, threshold: float, minhash: MinHash) -> tuple[list[DataFrame], DataFrame]:
    """Pairs that connect the texts of each band which probably reach ``threshold``, and the texts of bands with too many left.

    The number of unequal MinHash values obeys the triangle inequality too.  A
    text so close to the band's smallest one that all its own neighbours were
    kept with that one is done; the others are compared further, unless all
    texts of the band were kept.
    """
    loose = 2 * threshold - 1
    close = minhash.size + least_matches(minhash.size, loose, minhash.tolerance) - least_matches(minhash.size, threshold, minhash.tolerance)
    shared = members.groupBy("band").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    banded = materialise(members.join(shared, "band").where("text_id != first").select("band", "first", "text_id"), "banded")
    pairs = banded.select(F.col("first").alias("a"), F.col("text_id").alias("b")).distinct()
    compared = materialise(_probable(pairs, values, loose, minhash), "pairs")

    others = compared.where(F.coalesce("matches", F.lit(0)) < close).select(
        F.col("a").alias("first"), F.col("b").alias("text_id"), F.col("matches").isNull().alias("apart"))
    left = banded.join(others, ["first", "text_id"]).select("band", "text_id", "apart")
    sizes = left.groupBy("band").agg(F.count("*").alias("n"), F.max("apart").alias("any")).where("any and n > 1").select("band", "n")
    left = materialise(left.join(sizes, "band"), "left")
    discard(banded)
    few = left.where(F.col("n") <= FEW_TEXTS)
    pairs = few.select("band", F.col("text_id").alias("a"), F.col("apart").alias("a_apart")).join(
        few.select("band", F.col("text_id").alias("b"), F.col("apart").alias("b_apart")), "band").where("a < b and (a_apart or b_apart)")
    near = _probable(pairs.select("a", "b").distinct(), values, threshold, minhash)
    return [d.where("matches is not null").select("a", "b") for d in (compared, near)], left.where(F.col("n") > FEW_TEXTS).select("text_id").distinct()


def _candidates(docs: DataFrame, key: str, text: str, texts: DataFrame, threshold: float, minhash: MinHash) -> DataFrame:
    """Pairs of texts that connect all texts which share a band and probably reach ``threshold``."""
    values = texts.select("text_id", "minima")
    found, many = _match_in_bands(texts.select("text_id", F.explode("bands").alias("band")), values, threshold, minhash)
    if not many.isEmpty():
        whole = materialise(_chosen_texts(docs, key, text, many.join(texts.select("text_id", "doc"), "text_id")), "many")
        more, many = _match_in_bands(materialise(_rarest_ngrams(whole, threshold), "rare"), values, threshold, minhash)
        found += more
        if not many.isEmpty():
            found.append(_match_in_tiles(materialise(many.join(values, "text_id"), "tiled"), threshold, minhash))
    return reduce(DataFrame.union, found)


def _compare_exactly(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of a group's texts: how many documents each reaches, and a text that it is connected with."""
    grams, begins = word_ngrams(group["text"].tolist())
    # A repeated key may bring a text twice, or another text.
    place_of = {own: i for i, (own, wanted) in enumerate(zip(_fingerprints(grams, begins), group["text_id"])) if own == wanted}
    chosen = sorted(place_of.values())
    sets = [np.unique(grams[begins[i]:begins[i + 1]]) for i in chosen]
    group, n = group.iloc[chosen], len(chosen)
    sizes = np.array([len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = found > 1  # the others are in no intersection
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float64)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        held = np.zeros((n, 4096), dtype=np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    blocks = group["block"].to_numpy()
    if group["left"].iloc[0] != group["right"].iloc[0]:
        linked &= blocks[:, None] != blocks[None, :]  # pairs within a block are compared elsewhere
    root, last = np.arange(n), None
    while last is None or (root != last).any():
        last = root
        root = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
    ids = group["text_id"].to_numpy()
    return pd.DataFrame({"text_id": ids, "with": ids[root], "links": linked @ group["copies"].to_numpy()})


def ngram_jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                       minhash: MinHash = MinHash()) -> DataFrame:
    """Each document with its class of near-duplicates.

    Two documents are linked if their lower-cased word five-grams have a
    Jaccard similarity of ``threshold`` or more; a class is what links
    connect.  Returns one row per document: ``key``, ``class_id`` (the
    smallest key of the class) and ``n_links``, the number of documents that
    it is linked with, copies included.

    Texts of one to four words are one n-gram.  Documents without words are
    linked with none.  So are rows without a key, whose class is null.  Rows
    that repeat a key count as documents of their own.  Other columns are
    dropped, and an empty table gives no rows.
    """
    return _classified(docs, key, text, threshold, minhash).select(
        F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _classified(docs: DataFrame, key: str, text: str, threshold: float = THRESHOLD, minhash: MinHash = MinHash()) -> DataFrame:
    """Each row's key and print with its class, the class's smallest key and the row's links; null for texts without words."""
    signed = materialise(_signatures(docs, key, text, minhash), "signatures")
    texts = materialise(signed.where("text_id is not null").groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"), F.first("grams").alias("grams"),
        F.first("minima").alias("minima"), F.first("bands").alias("bands")), "texts")

    groups = connected_components(_candidates(docs, key, text, texts, threshold, minhash)).toDF("text_id", "group")

    members = materialise(groups.join(texts.select("text_id", "copies", "doc", "grams"), "text_id"), "members")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    whole = _chosen_texts(docs, key, text, placed).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = whole.select("text_id", "text", "copies", "group", "block", F.least("block", "other").alias("left"),
                            F.greatest("block", "other").alias("right")).groupBy("group", "left", "right").applyInPandas(
        lambda group: _compare_exactly(group, threshold), "text_id binary, with binary, links long")
    compared = materialise(compared, "compared")

    classes = connected_components(compared.select("text_id", "with")).toDF("text_id", "class")
    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    known = texts.select("text_id", "copies", "doc").join(links, "text_id", "left").join(classes, "text_id", "left").withColumn(
        "class", F.coalesce("class", "text_id"))
    names = known.groupBy("class").agg(F.min("doc").alias("class_id"))
    found = known.join(names, "class").select("text_id", "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc", "print", "text_id").join(found, "text_id", "left").select("doc", "print", "class", "class_id", "n_links")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop near-duplicates but for one row with the smallest key of each class; rows without a key or words stay.

    A key may be repeated: each of its rows is judged by its own text, and of
    equal rows one stays.  Only documents that may have rows to drop are
    shuffled with their texts.
    """
    rows = _classified(docs, key, text).where("doc is not null and class is not null").groupBy("doc", "print", "class", "class_id").agg(
        F.count("*").alias("n"))
    rows = materialise(rows, "rows")
    # Only a repeated key brings a class several rows with its smallest key.
    first = rows.where("doc = class_id").groupBy("class").agg(F.min("print").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = rows.where("doc = class_id").join(first, "class").select("doc", "print", (F.col("print") == F.col("kept")).alias("once"))
    extra = materialise(rows.where("doc != class_id").select("doc", "print", F.lit(False).alias("once")).union(repeated), "extra")

    own = unused_name(docs, "print")
    printed = docs.withColumn(own, _print(text))
    same = lambda listed: [printed[f"`{key}`"] == listed["doc"], printed[own] == listed["print"]]
    mark = unused_name(docs, "marked")
    marked = _mark(printed, key, extra, mark)
    kept = marked.where(~F.col(mark)).union(marked.where(mark).join(extra, same(extra), "left_anti")).drop(mark)
    once = extra.where("once")
    if not once.isEmpty():
        kept = kept.union(printed.join(once, same(once), "left_semi").dropDuplicates([key, own]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
