"""Near-duplicates, components and vector search against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from authwatch.llm import near_duplicates, vector_search
from authwatch.llm.components import connected_components


def _classes(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(45)]
    rows = spark.createDataFrame(links + links[:5] + [(1, None), (7, 7)], "a long, b long")
    links = [pair for pair in links if pair[0] != pair[1]]
    want = _classes(links, {n for pair in links for n in pair})
    assert {r.node: r.component for r in connected_components(rows).collect()} == want
    assert connected_components(rows.limit(0)).count() == 0


def _plain_join(rows, threshold=0.8):
    grams = {}
    for i, text in rows:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        grams[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    links = [(a, b) for a in grams for b in grams
             if a < b and grams[a] and len(grams[a] & grams[b]) >= threshold * len(grams[a] | grams[b])]
    classes = _classes(links, grams)
    return {i: (classes[i], sum(i in pair for pair in links)) for i in grams}


def test_jaccard_join_finds_every_link(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)  # groups that span several blocks
    rng, rows = random.Random(5), [(0, None), (1, ""), (2, "one two"), (3, "One, two!"), (4, "?!")]
    vocabulary = [f"w{i}" for i in range(400)]
    for base in range(6):
        text = rng.choices(vocabulary, k=80)
        for copy in range((40, 12, 5, 2, 2, 1)[base]):
            edited = list(text)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(edited)))
    docs = make_docs(rows)
    found = near_duplicates.ngram_jaccard_join(docs)
    assert found.columns == ["doc_id", "class_id", "n_links"]
    want = _plain_join(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == want
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for c, _ in want.values()}


def test_jaccard_join_finds_links_among_texts_with_common_passages(make_docs, monkeypatch):
    rng, rows = random.Random(3), []
    passage = " ".join(f"p{k}" for k in range(60))
    for i in range(60):
        own = [f"t{i}w{k}" for k in range(80)]
        rows.append((len(rows), " ".join([passage, *own])))
        if i % 4 == 0:
            own[rng.randrange(80)] = "edited"
            rows.append((len(rows), " ".join([passage, *own])))
    sign = near_duplicates._signatures
    # In a large corpus, texts with a common passage may share their only common band with all others.
    monkeypatch.setattr(near_duplicates, "_signatures", lambda *given: sign(*given).withColumn(
        "bands", F.array(F.lit(0).cast("long"))))
    found = near_duplicates.ngram_jaccard_join(make_docs(rows))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == _plain_join(rows)


def test_jaccard_join_finds_links_among_texts_made_of_common_lines(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_TEXTS", 2)
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    rng, rows = random.Random(8), []
    lines = [" ".join(f"l{i}w{k}" for k in range(12)) for i in range(30)]
    for i in range(50):
        own = rng.sample(lines, 10)
        rows.append((len(rows), " ".join(own)))
        if i % 5 == 0:
            rows.append((len(rows), " ".join(own) + " a b"))
    sign = near_duplicates._signatures
    monkeypatch.setattr(near_duplicates, "_signatures", lambda *given: sign(*given).withColumn(
        "bands", F.array(F.lit(0).cast("long"))))
    found = near_duplicates.ngram_jaccard_join(make_docs(rows))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == _plain_join(rows)


def test_common_passages_give_candidates_in_proportion(spark, make_docs):
    def shared_ngrams(n):
        passage = " ".join(f"p{k}" for k in range(60))
        rows = [(i, " ".join([passage, *(f"t{i // 2}w{k}" for k in range(60)), f"e{i}"])) for i in range(n)]
        texts = near_duplicates._signatures(make_docs(rows), "doc_id", "text", near_duplicates.MinHash()).selectExpr("doc", "text_id")
        return near_duplicates._rarest_ngrams(texts.join(make_docs(rows).selectExpr("doc_id AS doc", "text"), "doc"), 0.8).count()

    assert 0 < shared_ngrams(200) <= 2.2 * shared_ngrams(100)


def test_jaccard_join_takes_odd_rows(make_docs, odd_texts):
    rows = near_duplicates.ngram_jaccard_join(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    assert all((r.class_id, r.n_links) == (r.doc_id, int(r.doc_id == 7)) for r in rows)
    assert near_duplicates.ngram_jaccard_join(make_docs([])).count() == 0


def test_one_of_each_class_stays_if_keys_repeat(make_docs):
    one, two, three = (" ".join(f"{name}{k}" for k in range(30)) for name in ("a", "b", "c"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (3, three + "!"), (None, one), (4, ""), (4, "")]
    kept = [(r.doc_id, r.text.strip("!")) for r in near_duplicates.keep_one_per_class(make_docs(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (3, three), (None, one), (4, ""), (4, "")], key=str)


def test_pairs_are_dropped_only_if_improbable():
    for n in (8, 48, 96):
        least = near_duplicates.least_matches(n, 0.8, 1e-4)
        # Successes in n trials at 0.8 lie under the bound about as rarely as the tolerance says.
        assert np.mean(np.random.default_rng(0).binomial(n, 0.8, 100_000) < least) < 5e-4
    assert near_duplicates.least_matches(96, 0.8, 1e-4) > 50


def _plain_search(vectors, queries, k):
    out = set()
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "SEEDS", 20)
    rng = np.random.default_rng(2)
    for spread in (0.0, 1.0):  # equally long vectors, then very different lengths
        whole = np.round(rng.normal(0, 9, (400, 6)) * np.exp(rng.normal(0, spread, (400, 1))))
        whole[100:140] = whole[100]  # ties
        rows = [(i, v.tolist()) for i, v in enumerate(whole)] + [(900, [1.0, 2.0]), (901, [3.0, 1.0]), (902, [0.0] * 6)]
        odd = [(903, None), (904, [1.0, None]), (905, [float("nan"), 1.0]), (906, [float("inf"), 1.0]), (None, [1.0, 1.0])]
        vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").withColumn("length", F.lit("own"))
        found = vector_search.exact_top_k(vectors, vectors.where("id % 10 = 0 or id > 899"), 5).collect()
        assert {tuple(r) for r in found} == _plain_search(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 899], 5)
    assert vector_search.exact_top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0
