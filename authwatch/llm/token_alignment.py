"""Aligns the tokens of two tokenizers over the same bytes.

Both tokenizers cut a text's bytes into tokens.  Where a token of either ends
at the same byte, the two are linked, and everything since the last such place
is a group of tokens that stand for the same bytes.  How often two ids are
linked over a whole corpus tells which one translates the other.

Texts stay in Arrow arrays inside tasks: lists of tokens are flattened, summed
lengths give the places where tokens end, and a hash join finds the ends that
both tokenizers share.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authwatch.llm import byte_bpe
from authwatch.llm.hashing import text_slices

#: Sentence pieces write a space as this character.
_PIECE_SPACE = "▁"
#: Characters of the texts, and documents with their links, that are handled at once.
SLICE_CHARS = 500_000
SLICE_ROWS = 1000
_LINKS = "pair_a array<int>, pair_b array<int>, pair_n array<int>"


class _Side(NamedTuple):
    """One tokenizer: what it makes of texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.BinaryArray


@lru_cache(maxsize=2)
def _byte_side(rank_file: str) -> _Side:
    codec = byte_bpe.load(rank_file)
    with open(rank_file, "rb") as lines:
        by_id = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return _Side(lambda texts: [codec.encode(" " + t) for t in texts], pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary()))


@lru_cache(maxsize=2)
def _piece_side(model_file: str) -> _Side:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    named = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    own = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_PIECE_SPACE, " ").encode() for i, p in enumerate(named)]
    return _Side(lambda texts: model.encode(texts, num_threads=1), pa.array(own, pa.binary()))


@lru_cache(maxsize=1)
def _numbers(n: int) -> pa.BinaryArray:
    """All ids below ``n`` as text, first followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(n)], pa.binary())


def _lists(rows: list[list[int]]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])))


def _joined_bytes(tokens: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, token_bytes.take(tokens.values)), b"")


def _ends(tokens: pa.ListArray, token_bytes: pa.BinaryArray, name: str) -> pa.Table:
    """Every token with its place and the byte where it ends; bytes count on from document to document, so an end names both."""
    ids = pc.list_flatten(tokens)
    lengths = pc.binary_length(token_bytes).take(ids).cast(pa.int64())
    return pa.table({"end": pc.cumulative_sum(lengths), name: ids, f"at_{name}": pa.array(np.arange(len(ids)))})


def _group_texts(a: pa.Table, b: pa.Table, links: pa.Table, size: int) -> pa.BinaryArray:
    """All ids as text in the order of the groups, with A's before B's in each."""
    last_a, last_b = (at[np.diff(at, prepend=-1) != 0] for at in (links["at_a"].to_numpy(), links["at_b"].to_numpy()))
    places, marked = [], []
    for ids, last, other, mark in ((a["a"], last_a, np.concatenate(([-1], last_b)), 1), (b["b"], last_b, last_a, 2)):
        ends = np.zeros(len(ids), dtype=np.int64)
        ends[last] = 1
        group = np.cumsum(ends) - ends
        places.append(np.arange(len(ids)) + other[group] + 1)
        marked.append(ids.to_numpy() + size * mark * ends)
    ordered = np.empty(len(a) + len(b), dtype=np.int64)
    ordered[np.concatenate(places)] = np.concatenate(marked)
    return _numbers(size).take(pa.array(ordered))


def _distinct_pairs(parents: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> tuple[np.ndarray, ...]:
    """Each text's different pairs of linked ids: the text, both ids, and how many links hold the pair."""
    codes, times = np.unique((parents * size_a + a) * size_b + b, return_counts=True)
    return codes // (size_a * size_b), codes // size_b % size_a, codes % size_b, times


def _aligned(texts: list[str | None], a: _Side, b: _Side, digest: Callable[[bytes], str]) -> dict[str, pa.Array]:
    """The new columns for a slice of texts."""
    texts = [t or "" for t in texts]
    want = pa.array([b" " + t.encode() if t else None for t in texts], pa.binary())
    tokens = {"a": _lists(a.encode(texts)), "b": _lists(b.encode(texts))}
    # Texts that a tokenizer changes can't be aligned; neither can empty ones, which compare as null.
    same = pc.fill_null(pc.and_(*(pc.equal(_joined_bytes(tokens[n], side.token_bytes), want) for n, side in (("a", a), ("b", b)))), False)
    kept = np.flatnonzero(same.to_numpy(zero_copy_only=False))
    counts = {name: np.zeros(len(texts), dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups, pairs, n_pairs = np.full(len(texts), "", dtype=object), [np.zeros(0, np.int32)] * 3, np.zeros(len(texts), dtype=np.int64)
    if len(kept):
        tokens = {n: t.filter(same) for n, t in tokens.items()}
        ends = {n: _ends(tokens[n], side.token_bytes, n) for n, side in (("a", a), ("b", b))}
        links = ends["a"].select(["end", "at_a"]).join(ends["b"].select(["end", "at_b"]), "end", join_type="inner", use_threads=False).sort_by(
            [("at_a", "ascending"), ("at_b", "ascending")])
        parents = pc.list_parent_indices(tokens["a"]).to_numpy()[links["at_a"].to_numpy()]
        new = np.diff(links["end"].to_numpy(), prepend=-1) != 0
        for name, t in tokens.items():
            counts[f"n_{name}"][kept] = pc.list_value_length(t).to_numpy()
        linked = [ends[name][name].to_numpy()[links[f"at_{name}"].to_numpy()] for name in tokens]
        holders, *pairs = _distinct_pairs(parents.astype(np.int64), *linked, len(a.token_bytes), len(b.token_bytes))
        n_pairs[kept] = np.bincount(holders, minlength=len(kept))
        counts["n_links"][kept] = np.bincount(parents, minlength=len(kept))
        counts["n_groups"][kept] = np.bincount(parents[new], minlength=len(kept))
        written = _group_texts(ends["a"], ends["b"], links, max(len(a.token_bytes), len(b.token_bytes)))
        begins = np.concatenate(([0], np.cumsum((counts["n_a"] + counts["n_b"])[kept])))
        offsets = np.frombuffer(written.buffers()[1], dtype=np.int32)[begins]
        whole = memoryview(written.buffers()[2])
        groups[kept] = [digest(whole[start:end - 1]) for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    offsets = pa.array(np.concatenate(([0], np.cumsum(n_pairs))).astype(np.int32))
    return {**{name: pa.array(n) for name, n in counts.items()}, "groups": pa.array(groups, pa.string()),
            **{f"pair_{n}": pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for n, values in zip("abn", pairs)}}


def align_tokens(docs: DataFrame, rank_file: str, model_file: str, text: str = "text",
                 digest: Callable[[bytes], str] = lambda groups: str(groups, "ascii")) -> DataFrame:
    """Replace ``text`` by how a byte-level BPE (A) and a sentence piece model (B) cut it.

    New columns are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    and the linked ids: ``pair_a`` and ``pair_b`` hold each pair of them once,
    ``pair_n`` how many of the text's links it has, which keeps the rows of
    long texts small.  ``groups`` lists the ids of each group, as in ``5,6|7;8|9``: A's before the bar and B's after it; with
    ``digest``, what that function makes of it.  B reads texts as if they
    began with a space, and so does A.  Names of special tokens are ordinary
    text.

    Texts that are null, empty or changed by a tokenizer have no tokens: their
    counts are 0 and the rest is empty.  Other columns and repeated rows pass
    through; a column named like a new one is replaced.
    """
    added = StructType.fromDDL(f"n_a long, n_b long, n_groups long, n_links long, groups string, {_LINKS}").fields
    others = [f for f in docs.schema.fields if f.name != text and f.name.lower() not in {a.name for a in added}]
    names = [f.name for f in others]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _byte_side(rank_file), _piece_side(model_file)
        for batch in batches:
            texts = batch.column(len(names)).to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                kept = [batch.column(i).slice(part.start, part.stop - part.start) for i in range(len(names))]
                new = _aligned(texts[part], a, b, digest)
                yield pa.RecordBatch.from_arrays([*kept, *new.values()], names=[*names, *new])

    return docs.select(*[f"`{n}`" for n in names], F.col(f"`{text}`").alias("text")).mapInArrow(align, StructType([*others, *added]))


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, len(batch), SLICE_ROWS))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: ``pair_a``, ``pair_b``, ``n``.

    Every task counts its own links first.  Of two tokens that end together,
    one's bytes end with the other's.  So a token of n bytes has at most n
    shorter partners, and there are no more pairs than both vocabularies have
    bytes, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _few_rows(batches):
            a, b, n = (pc.list_flatten(batch.column(k)) for k in (0, 1, 2))
            new = pa.table({"pair_a": a, "pair_b": b, "n": n.cast(pa.int64())})
            new = new.group_by(["pair_a", "pair_b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair_a", "pair_b", "n"])
            total = new if total is None else pa.concat_tables([total, new]).group_by(["pair_a", "pair_b"], use_threads=False).aggregate(
                [("n", "sum")]).rename_columns(["pair_a", "pair_b", "n"])
        if total is not None:
            yield from total.combine_chunks().to_batches()

    return aligned.select("pair_a", "pair_b", "pair_n").mapInArrow(count, "pair_a int, pair_b int, n long").groupBy("pair_a", "pair_b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the pairs of ``aligned`` by how common they are in ``counts``, whose size the vocabularies bound.

    ``n_best`` counts the links whose pair is the most frequent one of its B
    id, ties included; ``count_sum`` adds up the frequencies of all links.
    """
    known = counts.toArrow()
    key = lambda a, b: a.astype(np.int64) << 32 | b.astype(np.int64)
    a, b, n = (known[c].to_numpy() for c in ("pair_a", "pair_b", "n"))
    keys = pa.array(key(a, b))
    highest = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, b, n)
    best = n == highest[b]
    others = [f for f in aligned.schema.fields if f.name not in ("pair_a", "pair_b", "pair_n", "n_best", "count_sum")]
    names = [f.name for f in others]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            pairs = [batch.column(len(names) + k) for k in (0, 1, 2)]
            a, b, times = (pc.list_flatten(p).to_numpy() for p in pairs)
            found = pc.index_in(pa.array(key(a, b)), value_set=keys).to_numpy()
            ends = np.cumsum(pc.list_value_length(pairs[0]).to_numpy())
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[found] * times, dtype=np.int64)))[np.concatenate(([0], ends))]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(names))), *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    new = StructType.fromDDL("n_best long, count_sum long").fields
    return aligned.select(*[f"`{n}`" for n in names], "pair_a", "pair_b", "pair_n").mapInArrow(score, StructType([*others, *new]))
