"""Cleans a document corpus for training a language model and packs it into sequences.

Every stage takes all documents that the stage before it kept, is written as
Parquet and read again by the next one.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm import language, near_duplicates, packing, personal_data, quality_classifier
from authwatch.llm.queries import held_out
from authwatch.llm.tables import materialise, unused_name
from authwatch.session import table


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts in a language that the corpus has; a missing ``lang`` is filled in."""
    return language.keep_known_languages(docs, language.learn_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that the quality classifier, fitted to the labelled documents, takes for good."""
    labels = table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.learn_quality(docs.where(~held_out()), labels)
    score = unused_name(docs, "quality")
    scored = quality_classifier.score_quality(docs, model, score=score)
    return scored.where(F.col(score) >= 0.5).select(*_columns(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4,096; TOKENIZER_DIR names the tokenizer's folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The executors' processes also hold what the stages before have left.
    return packing.pack_documents(docs, tokenizer, cached_words=300_000)


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("one of each near-duplicate", one_of_each),
    ("personal data masked", without_personal_data),
    ("packed into sequences", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
