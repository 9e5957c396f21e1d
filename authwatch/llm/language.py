"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its usual four-byte n-grams.  The filters
are stored slice by slice: one integer per position, whose bit l belongs to
language l.  One lookup therefore returns all languages that hold an n-gram.
A text's language is the one that holds most of its n-grams, after taking off
the hits that its filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.hashing import text_slices
from authwatch.llm.tables import add_from_text, unused_name
from authwatch.llm.training import distinct, document_counts

#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Usual n-grams kept for each language.
GRAMS = 20_000
#: A text is in a known language if that holds this part of what it holds of its own documents' n-grams in the middle.
FAMILIAR = 0.5
#: An n-gram in no more than this part of a language's documents isn't usual there.
RARE = 0.001
_BITS = 18
_PROBES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_BLANK = 0x20202020


def _gram_rows(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts in a row, and where each text's begin."""
    parts = [b" " + (text or "").lower().encode("utf-8", "replace").translate(_LETTERS) + b"   " for text in texts]
    data = b"".join(parts) + b"   "
    starts = np.cumsum([0] + [len(p) for p in parts])
    return np.ndarray((len(data) - 3,), dtype="<u4", buffer=data, strides=(1,)), starts


def _text_grams(texts: list) -> list[np.ndarray]:
    grams, starts = _gram_rows(texts)
    return [distinct(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]


class LanguageFilters:
    """The filters of up to 64 languages per slice array, with the chance hits of each.

    ``least`` is the share of a text's n-grams that its language holds at least.
    """

    def __init__(self, grams_of: dict[str, np.ndarray], least: dict[str, float] | None = None):
        self.languages = sorted(grams_of)
        self.least = np.array([(least or {}).get(language, 0.0) for language in self.languages])
        # Integers no wider than the languages need: the filters of a few languages then stay in the processor's cache.
        mask = np.min_scalar_type((1 << min(len(self.languages), 64)) - 1)
        self.slices = np.zeros((-(-len(self.languages) // 64) or 1, 1 << _BITS), dtype=mask)
        for i, language in enumerate(self.languages):
            for at in self._positions(grams_of[language]):
                self.slices[i // 64, at] |= mask.type(1 << i % 64)
        filled = [self._bit(self.slices[i // 64], i % 64).mean() for i in range(len(self.languages))]
        self.chance = np.array(filled) ** len(_PROBES)

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return masks & masks.dtype.type(1 << i) != 0

    @staticmethod
    def _positions(grams: np.ndarray) -> list[np.ndarray]:
        spread = grams ^ (grams >> np.uint32(15))
        return [(spread * np.uint32(probe)) >> np.uint32(32 - _BITS) for probe in _PROBES]

    def identify(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of all languages' hits, from 0 to 1."""
        names, scores = [], []
        for part in text_slices(texts):
            shares = self._shares(texts[part])
            best = shares.argmax(axis=1) if len(self.languages) else np.zeros(len(shares), dtype=int)
            for text, row, i in zip(texts[part], shares, best):
                known = len(self.languages) and any(c.isalpha() for c in text or "")
                names.append(self.languages[i] if known else UNDETERMINED)
                scores.append(row[i] / row.sum() if known and row[i] > 0 else 0.0)
        return names, np.array(scores, dtype=float)

    def familiar(self, texts: Sequence[str | None]) -> np.ndarray:
        """Whether some language holds as many of a text's n-grams as texts in that language have."""
        return np.concatenate([((shares > 0) & (shares >= self.least)).any(axis=1) for shares in map(
            self._shares, (texts[part] for part in text_slices(texts)))] or [np.zeros(0, dtype=bool)])

    def _shares(self, texts: Sequence[str | None]) -> np.ndarray:
        grams, starts = _gram_rows(texts)
        grams = grams.copy()  # n-grams that don't overlap in memory are faster to work with
        places = [slice(a, b) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]

        def count(marks: np.ndarray) -> np.ndarray:
            return np.array([np.count_nonzero(marks[place]) for place in places], dtype=np.int64)

        useful = grams != _BLANK
        total = np.maximum(count(useful), 1)
        positions = self._positions(grams)
        out = np.zeros((len(texts), len(self.languages)))
        for lane in range(len(self.slices)):
            held = self.slices[lane].take(positions[0])
            for at in positions[1:]:
                held &= self.slices[lane].take(at)
            held *= useful
            for i in range(lane * 64, min(lane * 64 + 64, len(self.languages))):
                out[:, i] = count(self._bit(held, i % 64)) / total
        return np.maximum(out - self.chance, 0) / (1 - self.chance)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters of every language in ``docs``, from all documents that have a key and a language.

    A language's n-grams are those found in most of its documents.  One that
    only a single document has is left out if there are several, and so is one
    in no more than the part ``RARE`` of them: it may be a quote or a name.
    """
    known = docs.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{lang}`").cast("string").alias("label"), F.col(f"`{text}`").alias("text"))
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    counts = document_counts(known, _text_grams).join(F.broadcast(sizes), "label").where(
        (F.col("feature") != _BLANK) & (F.col("documents") > F.greatest(F.least(F.lit(1), F.col("size") - 1), F.col("size") * RARE)))
    commonest = Window.partitionBy("label").orderBy(F.desc("documents"), "feature")
    found = counts.withColumn("n", F.row_number().over(commonest)).where(F.col("n") <= GRAMS).select("label", "feature").toArrow()
    labels, grams = found["label"].to_numpy(), found["feature"].to_numpy().astype(np.uint32)
    usual = {row["label"]: np.sort(grams[labels == row["label"]]) for row in sizes.collect()}
    return LanguageFilters(usual, _least_shares(known, usual))


def _least_shares(known: DataFrame, usual: dict[str, np.ndarray]) -> dict[str, float]:
    """``FAMILIAR`` times the share of usual n-grams that a language's documents have in the middle."""
    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [_held(grams, usual[label]) for label, grams in zip(batch["label"], _text_grams(batch["text"].tolist()))]
            yield pd.DataFrame({"label": batch["label"], "share": shares})

    # Rounded shares take few values, so that the exact median needs little memory.
    shares = known.mapInPandas(share, "label string, share double").groupBy("label").agg(F.median(F.round("share", 4)).alias("share"))
    return {row["label"]: FAMILIAR * row["share"] for row in shares.collect()}


def _held(grams: np.ndarray, usual: np.ndarray) -> float:
    if not len(grams) or not len(usual):
        return 0.0
    return float((usual[np.minimum(np.searchsorted(usual, grams), len(usual) - 1)] == grams).mean())


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text", keep_text: bool = True,
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of the whole text and a score, in the columns named by ``language`` and ``score``.

    A null text, or one without a letter, gets ``und`` and 0; so does every
    text if no language was learned.  Equal hits go to the language that
    sorts first.  Repeated rows are answered alike, and columns already named
    like the new ones are replaced.
    """
    def answer(texts: list) -> dict:
        names, scores = filters.identify(texts)
        return {language: names, score: scores}

    return add_from_text(docs, text, f"`{language}` string, `{score}` double", answer, keep_text)


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep texts in a language that was learned, and fill in a missing ``lang``.

    Texts without a letter go, and so do those of which no language holds
    enough n-grams: another language, or letters without sense.  All columns
    stay as they are.
    """
    language, known = unused_name(docs, "language"), unused_name(docs, "known")

    def answer(texts: list) -> dict:
        return {language: filters.identify(texts)[0], known: filters.familiar(texts)}

    found = add_from_text(docs, text, f"`{language}` string, `{known}` boolean", answer)
    kept = found.where(F.col(known) & (F.col(language) != UNDETERMINED))
    return kept.withColumn(lang, F.coalesce(F.col(f"`{lang}`"), F.col(language))).select(*[f"`{c}`" for c in docs.columns])
