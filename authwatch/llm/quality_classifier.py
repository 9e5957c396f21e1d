"""Text quality by a linear classifier on naive Bayes features.

A text is the set of its token n-grams.  Each n-gram's indicator is scaled by
the log of how much likelier it is in good texts than in bad ones, and a
linear hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  The naive Bayes scaling makes the model sound with few labels.
All labelled documents are counted, and the linear models of their parts are
averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.hashing import mix, text_slices, token_hashes
from authwatch.llm.tables import add_from_text, discard
from authwatch.llm.training import averaged_changes, decode, document_counts, labelled_features

_BITS = 20
#: The feature of a token that follows itself, whatever the token is.
_REPEAT = 1


def _ngram_sets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different token one- and two-grams of each text as (text, feature) pairs."""
    hashes, _, starts = token_hashes(texts, symbols=True, fold=False)
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - _BITS)
    pairs[hashes[:-1] == hashes[1:]] = _REPEAT
    inside = text_of[:-1] == text_of[1:]
    features = np.concatenate([hashes >> np.uint64(64 - _BITS), pairs[inside]])
    found = np.unique(np.concatenate([text_of, text_of[:-1][inside]]) << np.uint64(_BITS) | features)
    return (found >> np.uint64(_BITS)).astype(np.int64), (found & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _features(texts: list) -> list[np.ndarray]:
    out = []
    for part in text_slices(texts):
        text, feature = _ngram_sets(texts[part])
        out += np.split(feature, np.searchsorted(text, np.arange(1, part.stop - part.start)))
    return out


def _hinge_fit(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: np.ndarray, epochs: int = 15) -> np.ndarray:
    """Weights (the last is the bias) of a linear model with squared hinge loss, one dual variable at a time."""
    weights, duals = np.zeros(len(scale) + 1), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    values = [scale[row] / max(np.sqrt(len(row)), 1.0) for row in rows]
    curve = np.array([v @ v + 1.0 for v in values]) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            margin = sign[i] * (weights[rows[i]] @ values[i] + weights[-1])
            new = max(duals[i] - (margin - 1.0 + duals[i] * 0.5 / cost[i]) / curve[i], 0.0)
            step = (new - duals[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                duals[i] = new
    return weights


class QualityModel:
    """Scores texts from 0 to 1; from 0.5 on a text counts as good."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """One score per text; a text without tokens gets that of the bias alone."""
        out = []
        for part in text_slices(texts):
            text, feature = _ngram_sets(texts[part])
            n = part.stop - part.start
            size = np.maximum(np.bincount(text, minlength=n), 1)
            margin = np.bincount(text, weights=self.weights[feature], minlength=n) / np.sqrt(size) + self.bias
            out.append(1 / (1 + np.exp(-np.clip(3 * margin, -30, 30))))
        return np.concatenate(out) if out else np.array([])


def _log_ratios(rows: DataFrame) -> np.ndarray:
    """How much likelier each feature is in good texts than in bad ones."""
    found = document_counts(rows.select("label", "features"), decode).groupBy("feature").agg(
        *[F.sum(F.when(side, F.col("documents")).otherwise(0)).alias(name) for name, side in (
            ("good", F.col("label") == "1"), ("bad", F.col("label") != "1"))]).toArrow()
    counts = np.ones((2, 1 << _BITS))
    counts[:, found["feature"].to_numpy()] += [found["good"].to_numpy(), found["bad"].to_numpy()]
    scale = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scale[counts.sum(axis=0) < 4] = 0.0  # seen once: tells nothing
    return scale


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit a model to all labelled documents.

    ``labels`` has ``key`` and ``label``: 1 for good, 0 for bad, null for
    unknown.  Without any labels, every text scores 0.5.
    """
    rows = labelled_features(docs, labels, _features, key, text)
    scale = _log_ratios(rows)
    share = rows.agg(F.avg((F.col("label") == "1").cast("int"))).first()[0] or 0.0

    def fit(features: list[np.ndarray], label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        good = label == "1"
        weights = _hinge_fit(features, scale, good, 0.5 / np.maximum(np.where(good, share, 1 - share), 1e-9))
        changed = np.flatnonzero(weights)
        return changed, weights[changed, None]

    changed, change = averaged_changes(rows, fit, 1)
    weights = np.zeros(len(scale) + 1)
    weights[changed] = change[:, 0]
    discard(rows)
    return QualityModel(weights[:-1] * scale, weights[-1])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """Add each whole text's quality score; a column already named so is replaced, repeated rows score alike."""
    return add_from_text(docs, text, f"`{score}` double", lambda texts: {score: model.score(texts)}, keep_text)
