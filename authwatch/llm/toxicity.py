"""Toxicity of texts by a small convolutional network.

Each word is the sum of two hashed embeddings, one of the whole word and one
of its first letters, so that inflected forms share what was learned.  Filters
over one, two and three words slide along the text, and each keeps its
strongest response anywhere in it.  All labelled documents take part: copies of
the network are trained on parts of them and averaged, and every fourth
document is kept to shift the scores for each language, recognised from the
text, so that one threshold suits all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import deepcopy

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.hashing import text_slices, token_hashes
from authwatch.llm.language import LanguageFilters
from authwatch.llm.tables import add_from_text, discard
from authwatch.llm.training import averaged_changes, decode, document_counts, labelled_features

#: A text is toxic from this score on.
TOXIC_SCORE = 0.7
WIDTHS = (1, 2, 3)
_BITS = 22
_DIMENSIONS = 12
_FILTERS = 8
_LEAST_DOCS = 3


def _buckets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = token_hashes(texts)
    shift = np.uint64(64 - _BITS)
    return (tokens.hashes >> shift).astype(np.int64), (tokens.heads >> shift).astype(np.int64), tokens.starts


def _pair(features: np.ndarray) -> np.ndarray:
    """The buckets of a text's words and of their heads, which follow its language's number."""
    return features[1:].astype(np.int64).reshape(2, -1)


class ToxicityModel:
    """The trained network with its shift for each language."""

    def __init__(self, filters: LanguageFilters, known: np.ndarray, log_odds: np.ndarray):
        """An untrained network: ``log_odds`` says how much likelier each of the ``known`` words is in toxic texts."""
        self.filters, self.known = filters, known
        self.shift = np.zeros(max(len(filters.languages), 1))
        random = np.random.default_rng(0)
        # The first dimension starts from the log odds; few labels then suffice.
        self.embeddings = random.normal(0, 0.02, (len(known) + 1, _DIMENSIONS)).astype(np.float32)
        self.embeddings[1:, 0] = log_odds
        self.embeddings[0] = 0  # words not seen in training
        self.kernels = [random.normal(0, 0.1, (w, _DIMENSIONS, _FILTERS)).astype(np.float32) for w in WIDTHS]
        for kernel in self.kernels:
            kernel[:, 0] = np.abs(kernel[:, 0]) + 0.3 / len(kernel)
        self.output = np.full(len(WIDTHS) * _FILTERS, 0.1, dtype=np.float32)
        self.bias = np.full(1, -1.0, dtype=np.float32)

    def _rows(self) -> np.ndarray:
        rows = np.zeros(1 << _BITS, dtype=np.int32)
        rows[self.known] = np.arange(1, len(self.known) + 1)
        return rows

    def _parameters(self) -> np.ndarray:
        """All parameters in rows as wide as an embedding, which come first."""
        others = np.concatenate([p.ravel() for p in (*self.kernels, self.output, self.bias)])
        return np.concatenate([self.embeddings, np.pad(others, (0, -len(others) % _DIMENSIONS)).reshape(-1, _DIMENSIONS)])

    def _changed_by(self, texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows of parameters training on some texts changes, and by how much."""
        trained, rows_of = deepcopy(self), self._rows()
        trained._train([rows_of[_pair(t)] for t in texts], toxic)
        change = trained._parameters() - self._parameters()
        changed = np.flatnonzero(change.any(axis=1))
        return changed, change[changed]

    def _change(self, changed: np.ndarray, change: np.ndarray) -> None:
        parameters = self._parameters()
        parameters[changed] += change.astype(np.float32)
        self.embeddings = parameters[:len(self.embeddings)]
        others = parameters[len(self.embeddings):].ravel()
        for parameter in (*self.kernels, self.output, self.bias):
            parameter[...] = others[:parameter.size].reshape(parameter.shape)
            others = others[parameter.size:]

    def _respond(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in every text and where it is, in the row of all texts' words.

        The words' rows and embeddings follow.
        Past its end a text continues with nothing.
        """
        gap = np.zeros((2, max(WIDTHS)), dtype=np.int32)
        rows = np.concatenate([part for text in texts for part in (text, gap)], axis=1)
        ends = np.cumsum([text.shape[1] + gap.shape[1] for text in texts])
        words = self.embeddings.take(rows[0], axis=0)
        words += self.embeddings.take(rows[1], axis=0)
        n = len(words) - gap.shape[1] + 1
        responses = np.empty((n, len(self.output)), dtype=np.float32)
        for k, kernel in enumerate(self.kernels):
            responses[:, k * _FILTERS:(k + 1) * _FILTERS] = sum(words[j:j + n] @ kernel[j] for j in range(len(kernel)))
        begins = [end - max(text.shape[1], 1) - gap.shape[1] + (text.shape[1] == 0) for end, text in zip(ends, texts)]
        places = np.stack([responses[a:a + max(text.shape[1], 1)].argmax(axis=0) + a for a, text in zip(begins, texts)])
        return responses[places, np.arange(responses.shape[1])], places, rows, words

    def _train(self, texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 5, rate: float = 0.05, together: int = 8) -> None:
        """Adagrad, a few texts at a time; only the words at a filter's strongest place get a gradient."""
        if not 0 < toxic.sum() < len(toxic):
            return
        weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
        squares = {id(p): np.full_like(p, 1e-2) for p in (self.embeddings, self.output, self.bias, *self.kernels)}

        def step(parameter: np.ndarray, at, gradient: np.ndarray) -> None:
            squares[id(parameter)][at] += gradient ** 2
            parameter[at] -= rate * gradient / np.sqrt(squares[id(parameter)][at])

        order = np.random.default_rng(1)
        for _ in range(epochs):
            shuffled = order.permutation(len(texts))
            for chosen in np.split(shuffled, range(together, len(texts), together)):
                strongest, places, rows, embedded = self._respond([texts[i] for i in chosen])
                active = np.maximum(strongest, 0)
                error = weight[chosen] * (1 / (1 + np.exp(-np.clip(self._logits(strongest), -30, 30))) - toxic[chosen])
                back = (error[:, None] * self.output * (strongest > 0)).astype(np.float32)
                step(self.output, slice(None), error @ active)
                step(self.bias, slice(None), error.sum(keepdims=True))
                reached, gradients = [], []
                for k, kernel in enumerate(self.kernels):
                    own = slice(k * _FILTERS, (k + 1) * _FILTERS)
                    for j in range(len(kernel)):
                        place = places[:, own] + j
                        at, words = rows[:, place], embedded[place]
                        to_words = (back[:, own, None] * kernel[j].T).reshape(-1, _DIMENSIONS)
                        step(kernel, j, np.einsum("tfd,tf->df", words, back[:, own]))
                        reached += [at[0].ravel(), at[1].ravel()]
                        gradients += [to_words, to_words]
                reached, gradients = np.concatenate(reached), np.concatenate(gradients)
                changed = (reached > 0) & gradients.any(axis=1)
                if changed.any():
                    unique, which = np.unique(reached[changed], return_inverse=True)
                    gradient = np.zeros((len(unique), _DIMENSIONS), dtype=np.float32)
                    np.add.at(gradient, which, gradients[changed])
                    step(self.embeddings, unique, gradient)

    def _logits(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest, 0) @ self.output + self.bias[0]

    def _calibrate(self, tested: DataFrame) -> None:
        """Per language, find the logit that best parts toxic from clean, on texts the network wasn't trained on.

        Languages with few such texts stay close to the threshold of all.
        """
        def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows_of = self._rows()
            for batch in batches:
                texts = decode(batch["features"])
                logits = [self._logits(self._respond([rows_of[_pair(t)]])[0])[0] for t in texts]
                yield pd.DataFrame({"toxic": batch["label"] == "1", "language": [int(t[0]) for t in texts], "logit": logits})

        # Rounded logits take few values, so that exact quantiles need little memory.
        found = tested.mapInPandas(judge, "toxic boolean, language int, logit double").rollup("toxic", "language").agg(
            F.count("*").alias("n"), F.percentile(F.round("logit", 3), [0.05, 0.99]).alias("ends")).collect()
        ends = {(r["toxic"], r["language"]): (r["n"], r["ends"][0] if r["toxic"] else r["ends"][1]) for r in found if r["toxic"] is not None}

        def between(language: int | None) -> tuple[int, float]:
            sides = [ends.get((toxic, language)) for toxic in (False, True)]
            return (min(n for n, _ in sides), sum(end for _, end in sides) / 2) if all(sides) else (0, 0.0)

        common = between(None)[1]
        for language in range(len(self.shift)):
            n, threshold = between(language)
            self.shift[language] = (n * threshold + 10 * common) / (n + 10)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """One score per whole text, from 0 to 1."""
        rows_of = self._rows()
        # What a word adds to the filters' responses at its own place, then at the place before it, and so on.
        by_word = np.hstack([self.embeddings @ kernel[j] for j in range(max(WIDTHS)) for kernel in self.kernels if j < len(kernel)])
        numbers = {name: i for i, name in enumerate(self.filters.languages)}
        out = []
        for part in text_slices(texts, 500_000):
            # Few words at a time, so that their responses stay in the processor's cache.
            strongest = np.concatenate([self._strongest(texts[part][few], rows_of, by_word) for few in text_slices(texts[part], 50_000)])
            names, _ = self.filters.identify(texts[part])
            shift = self.shift[[numbers.get(name, 0) for name in names]]
            logits = self._logits(strongest) - shift + np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
            out.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return np.concatenate(out) if out else np.array([])

    def _strongest(self, texts: Sequence[str | None], rows_of: np.ndarray, by_word: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in every text, from the sums that ``score`` makes for each word."""
        words, heads, starts = _buckets(texts)
        n, gap = len(texts), max(WIDTHS)
        # Blank words after every text keep filters from reaching into the next one.
        blanks = np.arange(n) * gap
        place = np.arange(len(words)) + np.repeat(blanks, np.diff(starts))
        rows = np.zeros((2, len(words) + n * gap), dtype=np.int32)
        rows[0, place], rows[1, place] = rows_of[words], rows_of[heads]
        added = by_word.take(rows[0], axis=0)
        added += by_word.take(rows[1], axis=0)
        responses, rest = np.split(added, [len(self.output)], axis=1)
        for j in range(1, gap):
            # The filters that reach j words ahead are the last ones: wider filters come later.
            ahead, rest = np.split(rest, [sum(w > j for w in WIDTHS) * _FILTERS], axis=1)
            responses[:-j, -ahead.shape[1]:] += ahead[j:]
        # Every second range is the blank after a text.
        ranges = np.stack([starts[:-1] + blanks, starts[1:] + blanks], axis=1).ravel()
        return np.maximum.reduceat(responses, ranges, axis=0)[::2]


def learn_toxicity(docs: DataFrame, labels: DataFrame, filters: LanguageFilters, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on all labelled documents.

    ``labels`` has ``key`` and ``label``: 1 for toxic, 0 for clean, null for
    unknown.  Without both classes the network stays untrained.
    """
    def features(texts: list) -> list[np.ndarray]:
        numbers = {name: i for i, name in enumerate(filters.languages)}
        words, heads, starts = _buckets(texts)
        names, _ = filters.identify(texts)
        return [np.concatenate([[numbers.get(name, 0)], words[a:b], heads[a:b]]) for name, a, b in zip(names, starts[:-1], starts[1:])]

    rows = labelled_features(docs, labels, features, key, text)
    tested = F.pmod(F.shiftright("hash", 32), F.lit(4)) == 3
    trained = rows.where(~tested)
    model = ToxicityModel(filters, *_word_odds(trained))
    model._change(*averaged_changes(trained, lambda texts, label: model._changed_by(texts, label == "1"), _DIMENSIONS))
    model._calibrate(rows.where(tested))
    discard(rows)
    return model


def _word_odds(trained: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that several documents have, and the log of how much likelier each is in toxic ones."""
    is_toxic = F.col("label") == "1"
    toxic, clean = trained.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    counts = document_counts(trained.select("label", "features"), lambda texts: [t[1:] for t in decode(texts)])
    found = counts.groupBy("feature").agg(
        F.sum(F.when(is_toxic, F.col("documents")).otherwise(0)).alias("toxic"), F.sum("documents").alias("all"),
    ).where(F.col("all") >= min(_LEAST_DOCS, max(toxic + clean, 1))).orderBy("feature").toArrow()
    known, bad, every = (found[name].to_numpy() for name in ("feature", "toxic", "all"))
    return known, np.log((bad + 1.0) / (toxic + 2.0)) - np.log((every - bad + 1.0) / (clean + 2.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """Add each whole text's toxicity; null and empty texts score as texts without a known word.

    Repeated rows score alike, and a column already named like the new one is
    replaced.
    """
    return add_from_text(docs, text, f"`{score}` double", lambda texts: {score: model.score(texts)}, keep_text)
