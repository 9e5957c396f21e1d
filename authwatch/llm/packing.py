"""Packing of tokenized documents into sequences of fixed length.

Only the number of pieces of each length matters for a good packing, and
there are at most as many lengths as a sequence has tokens.  So the plan is
made from that small histogram on the driver, for any number of documents,
and each document then looks up its own place.

The plan first applies Martello and Toth's dominance rule: for a piece of some
length, a partner that no other choice of partners can beat is fixed for good,
which shrinks the instance.  The rest goes best fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authwatch.llm.tables import materialise

#: Words whose ids a process remembers, about 270 bytes each.
CACHED_WORDS = 1_500_000
#: Pieces of one length are numbered in so many independent parts, as one length may hold most pieces.
PARTS = 256


class WordCache:
    """Encodes whole texts through the tokenizer, each different word once.

    The tokenizer drops white space and never joins text across it, so a
    text's ids are those of its space-separated words in a row.  Ids are kept
    as little-endian 32-bit bytes.
    """

    def __init__(self, tokenizer_file: str, size: int = CACHED_WORDS):
        self._size = size
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._known
        new = list({w for w in words if w not in known})
        if new:
            if len(known) + len(new) > self._size:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join([known[w] for w in words])

    def _learn(self, words: list[str]) -> None:
        """Add words, encoding only those that aren't a known one with a capital or with a comma or full stop."""
        known, plain = self._known, {}
        for word in words:
            end = word[-1:] if word[-1:] in (",", ".") and word[:-1].lower().isalpha() else ""
            stem = word[:-1] if end else word
            plain[word] = (stem.lower() if stem.isascii() else stem, end)
        self._encode_new(list({part for parts in plain.values() for part in parts if part not in known}))
        for word, (stem, end) in plain.items():
            known[word] = known[stem] + known[end]

    def _encode_new(self, words: list[str]) -> None:
        encoded = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        of_word = np.array(encoded.word_ids, dtype=np.int64)
        ends = np.searchsorted(of_word, np.arange(len(words)), side="right") * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._known[word] = data[start:end]
            start = end


@lru_cache(maxsize=2)
def _words_of(tokenizer_file: str, size: int = CACHED_WORDS) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(tokenizer_file, size)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` into full pieces and a rest."""
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _words_of(tokenizer_file, cached_words), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, value in zip(batch["doc"], batch["text"]):
                ids = encoder.encode(value or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    named = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    return named.mapInPandas(cut, f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long")


class SequencePlan:
    """Places for ``counts[s]`` pieces of each length s in sequences of ``capacity`` tokens.

    The pieces of a length are numbered from 0.  A run says: from number
    ``rank`` on, ``each`` pieces per sequence go to the sequences from
    ``sequence`` on, at ``offset``.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self._left = counts.astype(np.int64).copy()
        self._rank = np.zeros(capacity + 1, dtype=np.int64)
        self._runs: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()
        runs = np.array(sorted(self._runs), dtype=np.int64).reshape(-1, 5)
        self.size, self.rank, self.each, self.sequence, self.offset = runs.T

    def _place(self, size: int, each: int, sequence: int, offset: int, sequences: int) -> None:
        self._runs.append((size, int(self._rank[size]), each, sequence, offset))
        self._rank[size] += each * sequences
        self._left[size] -= each * sequences

    def _open(self, sequences: int) -> int:
        self.n_sequences += sequences
        return self.n_sequences - sequences

    def _fix(self, size: int, partner: int, sequences: int) -> None:
        """Sequences that hold just a piece of ``size`` and, if not 0, its partner."""
        first = self._open(sequences)
        if partner == size:
            self._place(size, 2, first, 0, sequences)
            return
        self._place(size, 1, first, 0, sequences)
        if partner:
            self._place(partner, 1, first, size, sequences)

    def _reduce(self) -> None:
        left, lengths = self._left, np.arange(self.capacity + 1)
        for size in range(self.capacity, 0, -1):
            while left[size]:
                room = self.capacity - size
                left[size] -= 1  # partners come from the other pieces
                fitting = np.flatnonzero(left[:room + 1])
                left[size] += 1
                if not len(fitting):
                    self._fix(size, 0, int(left[size]) if 2 * size > self.capacity else 1)
                    continue
                best = int(fitting[-1])
                if best < room and not self._dominates(best, fitting, room, lengths):
                    break
                self._fix(size, best, int(left[size]) // 2 if best == size else int(min(left[size], left[best])))

    def _dominates(self, best: int, fitting: np.ndarray, room: int, lengths: np.ndarray) -> bool:
        """Whether no two or more pieces that fit the room together are longer than the best single one."""
        copies = np.minimum(self._left[fitting], 3)
        smallest = np.repeat(fitting[:3], copies[:3])[:3]
        if len(smallest) < 2 or smallest[:2].sum() > room:
            return True
        if len(smallest) == 3 and smallest.sum() <= room:
            return False
        below = np.zeros(room + 1, dtype=np.int64)  # the longest piece up to each length
        below[fitting] = fitting
        below = np.maximum.accumulate(below)
        second = below[room - fitting]
        return int((fitting + second)[second > 0].max(initial=0)) <= best

    def _best_fit(self) -> None:
        groups: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
        rooms = np.zeros(self.capacity + 1, dtype=bool)

        def keep(room: int, first: int, sequences: int) -> None:
            if room and sequences:
                groups.setdefault(room, []).append((first, sequences))
                rooms[room] = True

        for size in range(self.capacity, 0, -1):
            while n := int(self._left[size]):
                fitting = int(np.argmax(rooms[size:])) + size if rooms[size:].any() else 0
                if fitting:
                    first, sequences = groups[fitting].pop()
                    rooms[fitting] = bool(groups[fitting])
                else:
                    fitting, sequences = self.capacity, max(1, n // (self.capacity // size))
                    first = self._open(sequences)
                each = min(fitting // size, n)
                used = min(sequences, n // each)
                self._place(size, each, first, self.capacity - fitting, used)
                keep(fitting - each * size, first, used)
                keep(fitting, first + used, sequences - used)

    def places(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number."""
        run = np.empty(len(size), dtype=np.int64)
        starts = np.searchsorted(self.size, np.arange(self.capacity + 2))
        for s in np.unique(size):
            own = size == s
            run[own] = starts[s] + np.searchsorted(self.rank[starts[s]:starts[s + 1]], rank[own], side="right") - 1
        row = rank - self.rank[run]
        return self.sequence[run] + row // self.each[run], self.offset[run] + row % self.each[run] * size


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    One row per piece: its document, number and place in the document, length,
    CRC-32 of its ids, and its sequence and offset there.  Sequences are
    filled from 0 without gaps.  Null and empty texts are one end token;
    repeated rows and rows without a key are packed like any other; other
    columns are dropped.  An empty table gives no rows.  ``cached_words``
    trades the memory of each Python process for speed.
    """
    pieces = materialise(token_pieces(docs, tokenizer_file, capacity, end_id, key, text, cached_words), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).alias("part")
    sized = pieces.groupBy("length", part).count()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sized.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = SequencePlan(counts, capacity)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("part", part).withColumn("row", F.row_number().over(within)).join(
        starts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("row") - 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = plan.places(batch["length"].to_numpy(), batch.pop("rank").to_numpy())
            yield batch.assign(sequence_id=sequence, offset=offset)

    columns = pieces.columns
    key_type = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select(*columns, "rank").mapInPandas(
        place, f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("doc_id", key)
