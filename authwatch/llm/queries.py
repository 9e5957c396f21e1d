"""Jobs over the document and embedding tables, each taking the session and the tables' folder."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm import (
    byte_bpe,
    filter_audit,
    language,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    token_alignment,
    toxicity,
    vector_search,
)
from authwatch.llm.tables import materialise
from authwatch.session import table

#: Kinds of personal data whose spans depend on no score or context.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts per kind, the list of spans and a digest of the plain kinds."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS],
                        F.sha2(_span_list(plain), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    return licenses.license_summary(table(spark, tables_dir, "documents").select("doc_id", "text"))


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules, with thresholds per language and source."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


@lru_cache(maxsize=1)
def _decimals(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def _id_digests(codec: byte_bpe.ByteBpe, ids: list[int]) -> tuple[int, str, str]:
    text = _decimals(1 << 16)
    listed = ",".join([text[i] if i < 1 << 16 else str(i) for i in ids])
    return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the multilingual ranks in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(docs, rank_file, summary=("n_tokens long, ids_sha256 string, decoded_sha256 string", _id_digests))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; TOKENIZER_DIR names the default tokenizer's folder."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, tables_dir, "documents")
    filters = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), filters, keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _known_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """The labels of documents that aren't held out."""
    return table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of those not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.learn_quality(docs.where(~held_out()), _known_labels(spark, tables_dir, "quality"))
    return quality_classifier.score_quality(docs, model, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels and languages of those not held out."""
    docs = table(spark, tables_dir, "documents")
    filters = language.learn_languages(docs.where(~held_out()))
    docs = docs.select("doc_id", "text")
    model = toxicity.learn_toxicity(docs.where(~held_out()), _known_labels(spark, tables_dir, "toxic"), filters)
    return toxicity.score_toxicity(docs, model, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and how many others it is linked with."""
    return near_duplicates.ngram_jaccard_join(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, on components in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = vector_search.exact_top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language, with the good and toxic documents lost."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.failed_filters(docs).join(labels, "doc_id", "left")
    return filter_audit.audit_filter_orders(failures, marks=("good", "toxic"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the linked ids are in all of them.

    The files default to a byte-level BPE and a sentence piece model in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = materialise(token_alignment.align_tokens(docs, rank_file, model_file, digest=lambda groups: hashlib.sha256(groups).hexdigest()), "aligned")
    return token_alignment.score_links(aligned, token_alignment.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of documents that differ in up to two of its bits."""
    found = simhash.simhash_components(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
