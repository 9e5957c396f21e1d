"""License texts in documents, found by votes on diagonals.

Every rolling k-gram of a document's words is joined with the places of the
same k-gram in the known license texts.  A copied passage gives matches whose
document place minus template place is constant: a diagonal.  Matches are
counted per diagonal, diagonals that a few inserted or missing words have set
apart are merged, and a span counts if it covers enough of the template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 4
#: Diagonals at most this many words apart are one copied passage.
MAX_SHIFT = 3
#: The share of a notice's k-grams that a span must hold.
MIN_COVERAGE = 0.6

#: Short phrases, matched word for word at every place.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Usual notices by label.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def _grams(words: Column) -> Column:
    """At each place, the word there and the next ones (null beyond the end)."""
    shifted = [words] + [F.slice(words, k + 1, F.size(words)) for k in range(1, GRAM)]
    return F.arrays_zip(*[w.alias(f"w{k}") for k, w in enumerate(shifted)])


def _hash(k: int) -> Column:
    return F.xxhash64(*[F.col(f"w{i}") for i in range(k)])


def _template_places(spark, phrases, notices) -> DataFrame:
    """One row for each k-gram of each template; its size is that of the given texts, whatever the documents are."""
    rows = []
    for number, (label, text, phrase) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices]):
        words = re.findall(WORD, text.lower())
        k = min(GRAM, len(words))
        if k < 2:
            raise ValueError(f"a license text needs two words or more: {text!r}")
        rows += [(number, label, phrase, k, len(words) - k + 1, at, *(words[at:at + k] + [None] * (GRAM - k)))
                 for at in range(len(words) - k + 1)]
    places = spark.createDataFrame(rows, "template int, label string, phrase boolean, k int, grams int, at int, "
                                   + ", ".join(f"w{i} string" for i in range(GRAM)))
    of_k = F.when(F.col("k") == 2, _hash(2)).when(F.col("k") == 3, _hash(3)).otherwise(_hash(GRAM))
    return places.select("template", "label", "phrase", "k", "grams", "at", _hash(2).alias("pair"), of_k.alias("gram"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """License spans of every document, one row each.

    Columns: ``key``, ``text_hash``, ``label``, ``phrase`` (whether a short
    phrase, matched exactly, rather than a notice), ``first`` and ``end``
    (words from 0, end exclusive) and ``coverage``, the share of the template
    found.  Rows that repeat a key and text give their spans once.  Phrases
    need 2 to 4 words.  Texts that are null, empty or without a license give
    no row.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{key}`").alias("doc"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"),
                         F.regexp_extract_all(F.lower(F.col(f"`{text}`")), F.lit(WORD), 0).alias("words"))
    placed = source.select("doc", "text_hash", F.posexplode(_grams(F.col("words"))).alias("place", "gram_words"))
    placed = placed.select("doc", "text_hash", "place", "gram_words.*").where("w1 is not null")
    templates = _template_places(spark, phrases, notices).alias("t")
    same = (_hash(2) == F.col("t.pair")) & (F.col("t.gram") == F.when(F.col("k") == 2, _hash(2)).when(
        F.col("k") == 3, _hash(3)).otherwise(_hash(GRAM)))
    votes = placed.join(F.broadcast(templates), same).groupBy(
        "doc", "text_hash", "template", "label", "phrase", "k", "grams", (F.col("place") - F.col("at")).alias("diagonal"),
    ).agg(F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last"))
    along = Window.partitionBy("doc", "text_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(MAX_SHIFT)
    passages = votes.withColumn("passage", F.sum(F.when(apart, 1).otherwise(0)).over(along)).groupBy(
        "doc", "text_hash", "template", "label", "phrase", "k", "grams", "passage",
    ).agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("found"), F.min("first").alias("first"),
          F.max("last").alias("last"))
    return passages.withColumn("coverage", F.col("found") / F.col("grams")).where(
        F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(MIN_COVERAGE)).select(
        F.col("doc").alias(key), "text_hash", "label", "phrase", "first", (F.col("last") + F.col("k")).alias("end"), "coverage")


def license_summary(docs: DataFrame, key: str = "doc_id", text: str = "text", **templates) -> DataFrame:
    """One row per document: its number of words and what licenses it holds.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are the smallest and largest of their starts, ``base_labels`` their labels
    and ``labels`` those of notices too.  ``score`` is the greatest coverage
    of any template.  Documents without a license have zeros, nulls and empty
    strings; null texts count as empty; rows with a null key are kept.
    """
    spans = find_licenses(docs, key, text, **templates)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    found = spans.groupBy(F.col(key).alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first"))).cast("bigint").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first"))).cast("bigint").alias("last_word"),
        joined(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    source = F.col(f"`{text}`")
    counted = docs.select(F.col(f"`{key}`").alias(key), F.xxhash64(source).alias("_text"),
                          F.size(F.regexp_extract_all(F.coalesce(source, F.lit("")), F.lit(WORD), 0)).cast("bigint").alias("n_words"))
    same = F.col(key).eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_hash"))
    return counted.join(found, same, "left").select(
        key, "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
