"""Hashes of all tokens of many texts at once.

Texts are joined into one byte array and hashed with array operations, which
is many times faster than a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE, _WORD, _SYMBOL = 0, 1, 2
_CLASS = np.array([_WORD if b >= 0x80 or chr(b).isalnum() else _SPACE if b <= 0x20 else _SYMBOL for b in range(256)], dtype=np.uint8)


class Tokens(NamedTuple):
    """Hashes of the tokens of all texts in a row; text i has those from starts[i] to starts[i + 1].

    ``heads`` are the hashes of the tokens' first four bytes.
    """

    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return of(_BASE), of(pow(_BASE, -1, _MASK + 1))


def _block_end(data: np.ndarray, start: int) -> int:
    """The end of the next block, which cuts no token of letters and digits."""
    end, size = min(start + _BLOCK, len(data)), _BLOCK
    while end < len(data) and len(spaces := np.flatnonzero(_CLASS[data[start:end]] == _SPACE)) == 0:
        size *= 2
        end = min(start + size, len(data))
    return end if end == len(data) else start + int(spaces[-1]) + 1


def token_hashes(texts: Sequence[str | None], symbols: bool = False, fold: bool = True) -> Tokens:
    """Hash every word of every text, lower-cased if ``fold``.

    Words are runs of letters and digits; with ``symbols``, runs of other
    characters that aren't white space are tokens too.  All non-ASCII
    characters count as letters.  Null texts have no tokens.
    """
    parts = [(text.lower() if fold else text).encode("utf-8", "replace") if text else b"" for text in texts]
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    hashes, heads, places, at = [], [], [], 0
    while at < len(data):
        end = _block_end(data, at)
        block = data[at:end]
        kinds = _CLASS[block]
        if not symbols:
            kinds = kinds * (kinds == _WORD)
        changes = np.flatnonzero(np.diff(kinds)) + 1
        edges = np.concatenate(([0], changes, [len(block)]))
        token = kinds[edges[:-1]] != _SPACE
        first, last = edges[:-1][token], edges[1:][token]
        powers, inverse = _powers(max(_BLOCK, 1 << (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * powers[:len(block)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        heads.append(mix((sums[np.minimum(last, first + 4)] - sums[first]) * inverse[first]))
        places.append(first + at)
        at = end
    places = np.concatenate(places)
    return Tokens(np.concatenate(hashes), np.concatenate(heads), np.searchsorted(places, begins))


def text_slices(texts: Sequence[str | None], chars: int = 2_000_000) -> list[slice]:
    """Cut a batch of texts into slices of bounded total length, at least one text each."""
    out, start, total = [], 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            out.append(slice(start, i + 1))
            start, total = i + 1, 0
    return out + [slice(start, len(texts))] if start < len(texts) else out
