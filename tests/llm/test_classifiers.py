"""Language, quality and toxicity on held-out documents, and on odd ones."""

import random

import numpy as np
import pytest

from authwatch.llm import language, quality_classifier, toxicity, training
from authwatch.llm.hashing import text_slices, token_hashes

_SYLLABLES = {"en": ["the", "ing", "er", "th", "ou"], "de": ["sch", "ung", "ver", "ä", "ich"], "fr": ["eau", "que", "é", "oi", "tion"]}
# Mild stand-ins for insults, made up for the test.
_RUDE = ["nitwit", "dunce", "oaf"]


def _prose(rng, lang, n=60):
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        lang = rng.choice(list(_SYLLABLES))
        words = _prose(rng, lang).split()
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if not good:
            words = [w + "###" for w in words]
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(_RUDE))
        rows.append((i, " ".join(words), lang, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def _accuracy(scored, label, threshold):
    return np.mean([(r.score >= threshold) == r[label] for r in scored.collect()])


def test_languages(labelled):
    filters = language.learn_languages(labelled.where("doc_id % 3 <> 0"))
    found = language.identify_languages(labelled.where("doc_id % 3 = 0"), filters)
    assert found.where("lang = lang_pred").count() == found.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_more_languages_than_bits():
    rng = np.random.default_rng(0)
    grams = {f"l{i:02}": rng.integers(0, 1 << 32, 200, dtype=np.uint32) for i in range(70)}
    filters = language.LanguageFilters(grams)
    assert filters.languages[filters._shares(["abcd"]).shape[1] - 1] == "l69"


def test_filters_of_few_languages_are_small():
    """Every n-gram is looked up in them, which takes much longer once they outgrow the processor's cache."""
    rng = np.random.default_rng(0)
    for n, width in ((0, 1), (1, 1), (8, 1), (9, 2), (32, 4), (64, 8)):
        grams = {f"l{i:02}": rng.integers(0, 1 << 32, 50, dtype=np.uint32) for i in range(n)}
        filters = language.LanguageFilters(grams)
        assert filters.slices.nbytes == width * filters.slices.size == width * (1 << 18)
        for i, own in enumerate(grams.values()):
            assert all(filters._bit(filters.slices[0][at], i).all() for at in filters._positions(own))


def test_distinct_numbers():
    for values in ([], [7], [3, 3], np.random.default_rng(0).integers(0, 99, 300)):
        values = np.array(values, dtype=np.uint32)
        assert np.array_equal(training.distinct(values), np.unique(values))


def test_quality(labelled):
    labels = labelled.selectExpr("doc_id", "quality AS label")
    model = quality_classifier.learn_quality(labelled, labels.where("doc_id % 3 <> 0"))
    assert _accuracy(quality_classifier.score_quality(labelled.where("doc_id % 3 = 0"), model), "quality", 0.5) > 0.97


def test_toxicity(labelled):
    filters = language.learn_languages(labelled)
    labels = labelled.selectExpr("doc_id", "toxic AS label")
    model = toxicity.learn_toxicity(labelled, labels.where("doc_id % 3 <> 0"), filters)
    assert _accuracy(toxicity.score_toxicity(labelled.where("doc_id % 3 = 0"), model), "toxic", toxicity.TOXIC_SCORE) > 0.95
    texts = [r.text for r in labelled.limit(40).collect()] + [None, "", "oaf"]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts], atol=1e-5)


def test_toxicity_of_many_texts_is_that_of_each():
    """Texts scored in a row get what the network, as it is trained, computes for each of them."""
    rng = random.Random(1)
    texts = [_prose(rng, "en", n) for n in (1, 2, 0, 3, 4, 9, 0, 5000, 5000, 1)] + [None, "zzz", _prose(rng, "de", 2)]
    known = np.unique(np.concatenate(toxicity._buckets(texts[:-2])[:2]))
    model = toxicity.ToxicityModel(language.LanguageFilters({}), known, np.random.default_rng(2).normal(size=len(known)))
    logits = []
    for text in texts:
        words, heads, _ = toxicity._buckets([text])
        logits.append(model._logits(model._respond([model._rows()[np.stack([words, heads])]])[0])[0])
    odds = toxicity.TOXIC_SCORE / (1 - toxicity.TOXIC_SCORE)
    assert np.allclose(model.score(texts), 1 / (1 + np.exp(-np.array(logits)) / odds), atol=1e-5)
    assert len(set(np.round(logits, 3))) > 6


def test_every_labelled_document_counts(spark, monkeypatch):
    """Words that only a few documents have are learned, however many others there are."""
    # Neutral stand-ins for texts and insults, made up for the test.
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "concat('plain words number ', id % 7, if(id >= 8992, ' oaf dunce', '')) AS text", "'en' AS lang", "int(id >= 8992) AS label")
    monkeypatch.setattr(training, "PART_DOCS", 1000)
    rows = training.labelled_features(docs, docs, lambda texts: [np.unique(token_hashes([t]).hashes >> np.uint64(32)) for t in texts])
    oaf = int(token_hashes(["oaf"]).hashes[0] >> np.uint64(32))
    plain = int(token_hashes(["plain"]).hashes[0] >> np.uint64(32))
    counts = training.document_counts(rows.select("label", "features"), training.decode)
    assert {tuple(r) for r in counts.where(f"feature in ({oaf}, {plain})").collect()} == {("1", oaf, 8), ("0", plain, 8992), ("1", plain, 8)}
    _, sizes = training.averaged_changes(rows, lambda texts, labels: (np.array([0]), np.array([[len(texts)]])), 1)
    assert sizes[0, 0] == 1000
    assert language.learn_languages(docs).identify(["dunce"])[0] == ["en"]


def test_odd_rows_and_missing_labels(spark, make_docs, odd_texts):
    docs, empty = make_docs(odd_texts), make_docs([])
    none = spark.createDataFrame([(1, None)], "doc_id long, label int")
    for sample in (docs, empty):
        filters = language.learn_languages(sample)
        quality = quality_classifier.learn_quality(sample, none)
        toxic = toxicity.learn_toxicity(sample, none, filters)
        for rows in (docs, empty):
            names = language.identify_languages(rows, filters)
            assert {r.lang_pred for r in names.where("doc_id <= 3").collect()} <= {"und"}
            assert names.count() == quality_classifier.score_quality(rows, quality).count() == rows.count()
            assert toxicity.score_toxicity(rows, toxic).where("score between 0 and 1").count() == rows.count()


def test_token_hashes_don_t_depend_on_the_batch():
    texts = ["One two, THREE", None, "", "é!? x", "three " * 100_000, "y" * 600_000, "two"]
    together = token_hashes(texts)
    for i, text in enumerate(texts):
        alone = token_hashes([text])
        part = slice(together.starts[i], together.starts[i + 1])
        assert (together.hashes[part] == alone.hashes).all() and (together.heads[part] == alone.heads).all()
        assert len(alone.hashes) == len((text or "").replace("!?", "").split())
    assert token_hashes(["three"]).hashes[0] == token_hashes(["THREE"]).hashes[0] != token_hashes(["THREE"], fold=False).hashes[0]
    assert [i for s in text_slices(texts, 10) for i in range(s.start, s.stop)] == list(range(len(texts)))
