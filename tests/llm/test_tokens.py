"""Byte-level BPE, packing and scored token links against the tokenizer libraries and exhaustive search."""

import itertools
import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from authwatch.llm import byte_bpe, packing, token_alignment


def _ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


def test_encoding_round_trip(make_docs, odd_texts, tokenizer_dir):
    codec = byte_bpe.load(_ranks(tokenizer_dir))
    encoded = byte_bpe.encode_texts(make_docs(odd_texts), _ranks(tokenizer_dir))
    for row in encoded.collect():
        assert (row.doc_id, codec.decode(row.ids).decode() or None) in [(i, t or None) for i, t in odd_texts]
    back = byte_bpe.decode_ids(encoded, _ranks(tokenizer_dir)).collect()
    assert sorted(bytes(r.bytes) for r in back) == sorted((t or "").encode() for _, t in odd_texts)
    assert byte_bpe.encode_texts(make_docs([]), _ranks(tokenizer_dir)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab1é'st., \n\t\xa0　\x1c你", max_size=80), st.integers(1, 9))
def test_safe_pieces_give_the_ids_of_the_whole(text, size):
    codec = byte_bpe.load(_ranks(os.environ["TOKENIZER_DIR"]))
    pieces = list(byte_bpe.safe_pieces(text, size))
    assert "".join(pieces) == text
    assert [i for p in pieces for i in codec.encode(p)] == codec.encode(text)


def test_very_long_white_space(tokenizer_dir):
    codec = byte_bpe.load(_ranks(tokenizer_dir))
    whole = codec._encoding.encode_ordinary
    for text in ("a" + " " * 20_000 + "b", "\n" * 15_000, "a" + " " * 12_000):
        assert codec.encode(text) == whole(text)
    text = "a" + " " * 2_000_000 + "b"  # more than the library takes at once
    assert codec.decode(codec.encode(text)).decode() == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["The", "the,", "İ.", "ΑΣ.", "x..", ",", "don't", "12a", "<|endoftext|>", "é", "\x1c", "́a", ""]), max_size=20),
       st.sampled_from([" ", "\n", "\t", "\xa0"]))
def test_word_cache_gives_the_ids_of_the_whole(words, gap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    text = gap.join(words)
    assert np.frombuffer(packing._words_of(path).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def _fewest(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity:
                place(i + 1, bins[:k] + [bins[k] + items[i]] + bins[k + 1:])
        place(i + 1, bins + [items[i]])

    place(0, [])
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_plans_are_valid_and_near_the_optimum(items):
    counts = np.bincount(items, minlength=21)
    plan = packing.SequencePlan(counts, 20)
    sizes = np.repeat(np.arange(21), counts)
    ranks = np.concatenate([np.arange(c) for c in counts])
    placed = sorted(zip(*plan.places(sizes, ranks), sizes))
    for _, group in itertools.groupby(placed, key=lambda p: p[0]):
        end = 0
        for _, offset, size in group:
            assert offset == end
            end = offset + size
        assert end <= 20
    assert len({p[0] for p in placed}) <= _fewest(sorted(items, reverse=True), 20) + 1


def test_documents_are_packed_whole(make_docs, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = make_docs(odd_texts)
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(docs, path).toPandas()
    assert packing.pack_documents(make_docs([]), path).count() == 0
    long = pieces[pieces.doc_id == 5].sort_values("piece")
    ids = np.array(tokenizer.encode(odd_texts[4][1], add_special_tokens=False).ids + [1], dtype="<u4")
    assert long.start.tolist() == list(range(0, len(ids), 4096)) and long.length.sum() == len(ids)
    assert long.ids_crc32.tolist() == [zlib.crc32(ids[i:i + 4096].tobytes()) for i in range(0, len(ids), 4096)]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0] + group.length.cumsum().tolist()[:-1] and group.length.sum() <= 4096
    assert set(pieces.doc_id.dropna()) == {1, 2, 3, 4, 5, 6, 7, 8} and pieces.doc_id.isna().any()


def test_long_texts_hold_each_pair_of_linked_ids_once(make_docs, odd_texts, tokenizer_dir):
    files = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(make_docs(odd_texts), *files).cache()
    rows = aligned.collect()
    links = [Counter(dict(zip(zip(r.pair_a, r.pair_b), r.pair_n))) for r in rows]
    for row, own in zip(rows, links):
        assert len(own) == len(row.pair_a) and own.total() == row.n_links
        # A group ends where tokens of both end, so its last ids are the linked ones.
        assert own == Counter(tuple(int(side.split(",")[-1]) for side in g.split("|")) for g in row.groups.split(";") if g)
    long = next(r for r in rows if r.doc_id == 5)
    assert long.n_links >= 40_000 and len(long.pair_a) < 20
    total = sum(links, Counter())
    counts = token_alignment.pair_counts(aligned)
    assert {(r.pair_a, r.pair_b): r.n for r in counts.collect()} == total
    scored = token_alignment.score_links(aligned, counts).collect()
    assert [r.count_sum for r in scored] == [sum(total[pair] * n for pair, n in own.items()) for own in links]
