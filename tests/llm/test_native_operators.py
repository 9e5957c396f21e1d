"""Personal data, licenses and quality rules against plain Python versions."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authwatch.llm import licenses, personal_data, quality_rules

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in hit.split(".")),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def _plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in _PATTERNS.items() for m in re.finditer(p, text or "") if _valid(kind, m[0])]


# Made-up addresses and numbers.
_PIECES = ["a.b@c.de", "@", "x@y", ".", "-", "+", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "12", "é", "\n", "q_w"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(_PIECES), max_size=12).map("".join), min_size=40, max_size=60))
def test_personal_data_spans_are_those_of_the_patterns(make_docs, texts):
    found = personal_data.find_personal_data(make_docs(list(enumerate(texts)))).collect()
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in _PATTERNS] == _plain_spans(row.text)


def test_personal_data_checksums_context_and_masks(make_docs):
    # Made up for the test; the IBAN is the standard's own example.
    text = "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32. SSN 123-45-6789. Part 987-65-4321. mail a@b.co"
    docs = make_docs([(1, text)])
    kinds = [s.kind for s in personal_data.find_personal_data(docs).first().spans]
    assert kinds == ["email", "iban", "national_id"]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert masked.first().text == ("IBAN [IBAN], not GB83 WEST 1234 5698 7654 32. SSN [NATIONAL_ID]. Part 987-65-4321. mail [EMAIL]")


def test_ibans_end_where_their_country_says(make_docs):
    # Examples from the standard's registry, with made-up words after them.
    ibans = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    rows = [(i, iban + after) for i, (iban, after) in enumerate((iban, after) for iban in ibans for after in ("", " BIC COBADEFFXXX", " EUR 500"))]
    for row in personal_data.find_personal_data(make_docs(rows)).collect():
        assert [(s.start, s.end) for s in row.spans if s.kind == "iban"] == [(0, len(ibans[row.doc_id // 3]))]
    assert all(r.text.startswith("[IBAN]") for r in personal_data.mask_personal_data(make_docs(rows)).collect())


def test_many_spans_in_one_text(make_docs):
    row = personal_data.find_personal_data(make_docs([(1, "a@b.c " * 3000)])).first()
    assert [(s.start, s.end) for s in row.spans] == [(6 * i, 6 * i + 5) for i in range(3000)]


def test_native_operators_take_odd_rows(make_docs, odd_texts):
    docs, empty = make_docs(odd_texts), make_docs([]).limit(0)
    for operator in (personal_data.find_personal_data, personal_data.mask_personal_data, licenses.license_summary,
                     quality_rules.apply_quality_rules):
        assert operator(docs).count() == len(odd_texts)
        assert operator(empty).count() == 0
    assert {r.text for r in personal_data.mask_personal_data(docs).collect()} == {t for _, t in odd_texts}


def _plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_and_notices(make_docs):
    notice = licenses.NOTICES[2][1]
    edited = notice.replace("free of charge, ", "").replace("person", "natural person")
    texts = ["CC BY, cc-by CC_BY 4.0", "All rights reserved. ALL RIGHTS RESERVED!", "the GNU General Public\nLicense v3", "all rights",
             "xcc by ccé by", f"Intro words here. {edited} Then more.", "Permission is hereby granted to nobody", None]
    rows = {r.doc_id: r for r in licenses.license_summary(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain_licenses(text)
    assert rows[5].labels == "mit" and 0.6 <= rows[5].score < 1
    assert rows[6].labels == ""


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["a", "b", "#c", "é|", " ", " ", "\n", "\t", " "]), max_size=60).map("".join), min_size=50, max_size=60))
def test_quality_measures(make_docs, texts):
    for row in quality_rules.text_measures(make_docs(list(enumerate(texts))).select("doc_id", "text")).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _plain_measures(texts[row.doc_id])


def test_quality_thresholds_follow_the_group(make_docs):
    plain = " ".join(f"word{i}" for i in range(40))
    tables = " | ".join(f"cell{i}" for i in range(40))
    wiki = make_docs([(i, tables + f" end{i}") for i in range(30)], lang="en")
    news = make_docs([(100 + i, plain + f" end{i}") for i in range(30)] + [(200, tables)], lang="fr")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(wiki.union(news)).collect()}
    assert all(ok for i, ok in kept.items() if i != 200) and not kept[200]


def test_repeated_words_are_judged_by_the_group(make_docs):
    plain = " ".join(f"word{i}" for i in range(65))
    repeating = plain + " one two three four five" * 3
    rows = [(i, plain + f" end{i}") for i in range(30)] + [(100, repeating)]
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(make_docs(rows)).collect()}
    assert found.pop(100) == (False, False) and set(found.values()) == {(False, True)}
