"""Whole results of the corpus jobs, column by column, against plain Python on small odd tables."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from authwatch.llm import filter_audit, queries, simhash, token_alignment

PASSAGE = "the quick brown fox jumps over the lazy dog while seven quiet owls watch from an old oak tree near the river bank"


@pytest.fixture(scope="module")
def corpus(odd_texts):
    """(doc_id, text, lang): odd texts, copies, capitals, symbols and random prose, made up for the tests."""
    rng = random.Random(4)
    words = PASSAGE.split() + ["Ünï", "你好", "naïve", "#tag", "100%", "A&B", "NASA", "<s>", "<0x41>", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 260]))) for _ in range(30)]
    texts += [t for t in texts[:6]] + [texts[2] + " end", " leading", "two  spaces", "tab\there", "A B C", "ﬁne x", "a\x00b", PASSAGE, PASSAGE + " ", "▁", "▁x"]
    rows = [(i, t) for i, t in odd_texts if i is not None] + [(100 + i, t) for i, t in enumerate(texts)]
    return [(i, t, ("en", "de", None, "")[i % 4]) for i, t in rows]


@pytest.fixture(scope="module")
def tables_dir(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(corpus, "doc_id long, text string, lang string").write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 140, 3)] + [(100, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_filter_interactions(spark, corpus, tables_dir):
    found = {(r.part, r.filter_order, r.step): r for r in queries.filter_interactions(spark, tables_dir).collect()}
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet")).collect()
    good, toxic = ({r.doc_id for r in labels if r[c] == 1} for c in ("quality", "toxic"))

    def failed(i, text):
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": any(j < i and (other or "") == text for j, other, _ in corpus)}
        return {name for name, fails in tests.items() if fails}

    parts = defaultdict(list)
    for i, text, lang in corpus:
        parts[lang or ""].append((i, failed(i, text)))
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    assert found.keys() == {(p, o, s) for p in parts for o in orders for s in range(1, 6)}
    for part, docs in parts.items():
        shapley = Counter(next(f for f in order if f in fails) for order in orders for _, fails in docs if fails)
        for order in orders:
            left = docs
            for step, name in enumerate(order, 1):
                row, gone = found[part, order, step], [i for i, fails in left if name in fails]
                left = [d for d in left if name not in d[1]]
                all_failing = sum(name in fails for _, fails in docs)
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), all_failing - len(gone))
                assert row.unique_fails == sum(fails == {name} for _, fails in docs) and row.shapley == shapley[name]
                assert (row.good_lost, row.toxic_lost) == (len(good & {*gone}), len(toxic & {*gone}))


def _byte_of():
    """The bytes behind the printable characters of byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}


def test_aligned_tokenizers(spark, corpus, tables_dir, tokenizer_dir):
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, byte_of = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")), _byte_of()

    def ends(tokens):
        return list(itertools.accumulate(map(len, tokens)))

    links, want = {}, {}
    for i, text, _ in corpus:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(k)) for k in a]
        pieces = [second.id_to_piece(k) for k in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            links[i], want[i] = [], (0, 0, 0, "")
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        b_at, groups, last_a, last_b = {e: k for k, e in enumerate(b_ends)}, [], 0, 0
        links[i] = []
        for k, end in enumerate(a_ends):
            if end in b_at:
                links[i].append((a[k], b[b_at[end]]))
                groups.append(",".join(map(str, a[last_a:k + 1])) + "|" + ",".join(map(str, b[last_b:b_at[end] + 1])))
                last_a, last_b = k + 1, b_at[end] + 1
        want[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    rows = queries.aligned_tokenizers(spark, tables_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, *_ in corpus)
    assert sum(r.n_a == 0 for r in rows) < len(rows) / 3
    counts = Counter()
    for i, _, _ in corpus:
        counts.update(links[i])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for r in rows:
        pairs = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == want[r.doc_id], r.doc_id
        assert (r.n_links, r.n_best, r.count_sum) == (len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def _print_of(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    hashes = [xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, radius=2):
    """The smallest id that links lead to; ids with the same print are linked."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(prints, 2):
            if root[i] != root[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def test_similar_fingerprints(spark, corpus, tables_dir):
    prints = {i: _print_of(text) for i, text, _ in corpus}
    root = _components(prints)
    rows = queries.similar_fingerprints(spark, tables_dir).collect()
    assert Counter(tuple(r) for r in rows) == Counter((i, f"{prints[i]:016x}", root[i]) for i, *_ in corpus)


def test_fingerprints_are_linked_within_the_radius(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)  # tiles that are cut into blocks
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 64)
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, 2 ** 64 - 1]
    prints = set(centres)
    for c in centres[:12] + centres[-2:]:
        for _ in range(25):
            prints.add(c := c ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.5) * (1 << rng.randrange(64)) ^ (rng.random() < 0.2) * (1 << rng.randrange(64)))
    signed = {p - (p >> 63 << 64): p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed], "print long")
    root = _components(signed)
    groups = Counter(frozenset(s for s in signed if root[s] == r) for r in {*root.values()})
    for parts in (1, 4, 8):
        links = simhash.fingerprint_links(table, parts=parts).collect()
        own = {s: s for s in signed}
        for _ in range(len(signed)):
            before = dict(own)
            for a, b in links:
                own[a] = own[b] = min(own[a], own[b])
            if before == own:
                break
        assert Counter(frozenset(s for s in signed if own[s] == r) for r in {*own.values()}) == groups


def test_audit_and_fingerprints_take_odd_tables(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    found = simhash.simhash_components(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in odd_texts)
    assert {r.component_id for r in found if r.fingerprint == 0} == {1}
    assert simhash.simhash_components(make_docs([])).count() == 0
    alone = simhash.simhash_components(make_docs([(None, "a b c d")])).collect()
    assert [(r.doc_id, r.component_id) for r in alone] == [(None, None)]
    failures = filter_audit.failed_filters(docs.withColumnRenamed("source", "e"))
    assert failures.count() == len(odd_texts)
    assert [r.E for r in failures.where("doc_id is null").collect()] == [False]
    audit = filter_audit.audit_filter_orders(failures, ("A", "D"), part="lang")
    assert {(r.filter_order, r.step) for r in audit.collect()} == {("AD", 1), ("AD", 2), ("DA", 1), ("DA", 2)}
    assert filter_audit.audit_filter_orders(failures.limit(0), part="lang").count() == 0


def test_groups_are_readable_without_a_digest(make_docs, odd_texts, tokenizer_dir):
    files = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = make_docs(odd_texts).withColumnRenamed("source", "n_a")
    rows = token_alignment.align_tokens(docs, *files).collect()
    assert len(rows) == len(odd_texts) and rows[0].label == "own"
    for r in rows:
        groups = [tuple(side.split(",") for side in g.split("|")) for g in r.groups.split(";") if g]
        assert len(groups) == r.n_groups and sum(len(a) for a, _ in groups) == r.n_a and sum(len(b) for _, b in groups) == r.n_b
    nothing = token_alignment.align_tokens(make_docs([]), *files)
    assert token_alignment.score_links(nothing, token_alignment.pair_counts(nothing)).count() == 0
