"""The corpus pipeline, stage by stage, on a corpus with faults that it must mend."""

import pytest

import corpus_pipeline
from authwatch.llm.tables import materialise


@pytest.fixture(scope="module")
def corpus(spark, make_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    prose = [" ".join(f"the{i * k % 97}ing" .replace("0", "o").replace("1", "er") for k in range(1, 60)) for i in range(1, 61)]
    rows = [(i, text) for i, text in enumerate(prose)]
    rows += [(100 + i, text.replace(" ", " ### ")) for i, text in enumerate(prose[:30])]
    rows += [(200, prose[0]), (201, prose[1] + " end"), (202, prose[2] + "\nmail a@b.co"), (300, None), (301, "123 456"), (None, prose[5])]
    docs = make_docs(rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id < 100) AS quality").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    language, quality, single, masked = ids
    assert {300, 301} & language == set() and {0, 100, 202, None} <= language
    assert {i for i in quality if i and 100 <= i < 200} == set() and set(range(60)) <= quality
    assert {200, 201, 202} & single == set() and set(range(60)) | {None} <= single
    assert masked == single and docs.where("text like '%a@b.co%'").count() == 0


def test_run(spark, corpus, tmp_path):
    packed = corpus_pipeline.run(spark, corpus)
    assert packed.count() == 61
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unknown_languages_go_and_own_columns_stay(spark, make_docs):
    prose = [" ".join(f"{w}ing" for w in ("walk", "talk", "sing", "read", "jump", "work")[i % 6:] + ("and", "then", "home", f"x{i}")) for i in range(60)]
    # Made up for the test: letters without sense.
    rows = [(i, text) for i, text in enumerate(prose)] + [(100, "zqxv kwjq xxzv qqpf wvzx jjqk"), (101, "жцщ шчю эяы"), (102, "12 34"), (103, None)]
    docs = make_docs(rows).selectExpr("*", "'own' AS language", "'own' AS known")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == set(range(60)) and {(r.language, r.known, r.lang) for r in kept} == {("own", "own", "en")}
