"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

A text is first cut where no match of the split pattern can cross, so a very
long text is encoded in pieces and still gives the ids of the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from authwatch.llm.tables import add_from_text

#: The split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are cut into pieces of about this many characters.
PIECE_CHARS = 50_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern engine runs out of stack on white space much longer than this.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text before single spaces or newlines that follow another character.

    No match of the pattern holds white space after something else, and what
    it matches from a place on doesn't depend on the text before.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(rank_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text; the names of special tokens are ordinary text."""
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern leaves a run's last space to the word after it; the rest of the run is one match.
            end = run.end() - (run.end() < len(text))
            ids += self._encode_pieces(text[start:run.start()])
            ids += self._encoding._encode_single_piece(text[run.start():end])
            start = end
        return ids + self._encode_pieces(text[start:])

    def _encode_pieces(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return self._encoding.encode_ordinary(text)
        return [i for piece in safe_pieces(text) for i in self._encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids; they need not be valid UTF-8 if a character's tokens were separated."""
        return self._encoding.decode_bytes(ids)


@lru_cache(maxsize=4)
def load(rank_file: str) -> ByteBpe:
    """The codec of a rank file, read once in each Python process."""
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text",
                 summary: tuple[str, Callable[[ByteBpe, list[int]], tuple]] | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text.

    With ``summary``, a schema string and a function from the codec and a
    text's ids to those columns' values, these columns come instead, and the
    ids stay in the task.  A null text counts as empty and has no ids.
    Repeated rows and columns with other names pass through; one named like a
    new column is replaced.
    """
    added, derive = summary or ("ids array<int>", lambda codec, ids: (ids,))
    return _mapped(docs, text, added, lambda codec, value: derive(codec, codec.encode(value or "")), rank_file)


def decode_ids(encoded: DataFrame, rank_file: str, ids: str = "ids", to: str = "bytes") -> DataFrame:
    """Replace token ids by the bytes they stand for; null ids give no bytes."""
    return _mapped(encoded, ids, f"`{to}` binary", lambda codec, value: (codec.decode([] if value is None else list(value)),), rank_file)


def _mapped(df: DataFrame, column: str, added: str, make: Callable[[ByteBpe, object], tuple], rank_file: str) -> DataFrame:
    names = StructType.fromDDL(added).names

    def each(values: list) -> dict:
        codec = load(rank_file)
        rows = [make(codec, value) for value in values]
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    return add_from_text(df, column, added, each, keep_text=False)
