import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def make(rows, lang="en"):
        docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in rows], SCHEMA)
        return docs.selectExpr("*", "'own' AS label", "'own' AS score", "'own' AS spans", "'own' AS key", "'own' AS n_words")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, very long and repeated texts."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "lorem ipsum dolor sit amet " * 8000), (6, "x" * 60_000),
            (7, "same text, twice"), (7, "same text, twice"), (None, "no key here at all"), (8, "naïve café 你好 \U0001f600")]
