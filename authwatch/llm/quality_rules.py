"""Rule-based text quality with thresholds that follow each language and source.

A fixed cutoff, such as "at most 5 % symbols", is wrong for some source.  Here
every (language, source) group gets its own: mergeable quantile sketches
summarise each measure over all of the group's documents, and a document goes
if it lies far outside the group's middle half.  All steps are built-in
functions; the only shuffles carry sketches and a few numbers per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.plan import evaluate_once
from authwatch.llm.tables import materialise

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


@dataclass(frozen=True)
class Fence:
    """How far a measure may lie beyond its group's quartiles.

    The reach is ``spread`` interquartile ranges, and at least ``least``: in a
    group whose documents all agree, a small difference is no fault.
    """

    measure: str
    least: float
    spread: float = 3.0
    both_sides: bool = False


FENCES = (
    Fence("symbol_share", 0.04),
    Fence("dup_line_share", 0.5),
    Fence("repeat_share", 0.1),  # well below the fifth that fails any text
    Fence("mean_word_chars", 4.0, both_sides=True),
)


def _repeated_positions(ordered: Column) -> Column:
    """Positions of the windows whose hash occurs again, from (hash, position) pairs in order of hash."""
    n = F.size(ordered)
    before = F.concat(F.array(F.lit(None)), F.slice(ordered, 1, n))
    triples = F.slice(F.arrays_zip(ordered.alias("own"), before.alias("before"), F.slice(ordered, 2, n).alias("after")), 1, n)
    again = F.filter(triples, lambda t: F.coalesce(t["own"]["hash"] == t["before"]["hash"], F.lit(False))
                     | F.coalesce(t["own"]["hash"] == t["after"]["hash"], F.lit(False)))
    return F.sort_array(F.transform(again, lambda t: t["own"]["at"]))


def _covered(positions: Column) -> Column:
    """Words inside windows that start at these positions, each counted once."""
    first = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(positions, first, lambda acc, at: F.struct(
        (at + WINDOW).alias("end"), (acc["words"] + WINDOW - F.greatest(acc["end"] - at, F.lit(0))).alias("words")))["words"]


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its counts, taken over the whole text.

    ``n_words`` and ``word_chars`` count words and their code points,
    ``n_symbols`` characters like ``#`` and ``|``, ``n_lines`` lines that hold
    a word and ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words inside five-word windows that occur at least
    twice.  A null or empty text has zeros.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = evaluate_once(docs, keep, [
        F.regexp_extract_all(source, F.lit(WORD), 0).alias("_words"),
        F.length(F.regexp_replace(source, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(source, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    ])
    words, lines = F.col("_words"), F.col("_lines")
    counted = evaluate_once(split, keep, [
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("_single"),
    ])
    hashed = counted
    # Two words, then four, then five: each step joins neighbouring hashes, which costs less than reading five words.
    for joined, left, right, shift in (("_two", "_single", "_single", 1), ("_four", "_two", "_two", 2), ("_windows", "_four", "_single", 4)):
        n = F.greatest(F.size("_single") - (WINDOW - 1 if joined == "_windows" else 0), F.lit(0))
        hashed = hashed.withColumn(joined, F.slice(F.zip_with(
            F.col(left), F.slice(F.col(right), shift + 1, F.size("_single") + 1), lambda a, b: F.xxhash64(a, b)), F.lit(1), n))
    counts = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")]
    windows = F.col("_windows")
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = evaluate_once(evaluate_once(hashed, keep + counts, [F.col("_windows")]), keep + counts, [
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), pairs).alias("_ordered")])
    return ordered.select(*keep, *counts, F.coalesce(_covered(_repeated_positions(F.col("_ordered"))), F.lit(0)).alias("n_repeat_words"))


def _shares(counts: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (counts.withColumn("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)))
            .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))
            .withColumn("repeat_share", F.col("n_repeat_words") / words)
            .withColumn("mean_word_chars", F.col("word_chars") / words))


def apply_quality_rules(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                        fences: tuple[Fence, ...] = FENCES) -> DataFrame:
    """Replace the text by its counts, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words in repeated windows.  Of the others, ``kept`` is true unless a
    measure lies beyond a fence around its group's quartiles.  A null language
    or source is a group of its own.  Repeated rows are judged alike and all
    returned; an empty table gives an empty result.  Columns besides ``text``
    pass through, and those named like a count are replaced.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *(f.measure for f in fences)}
    own = [c for c in docs.columns if c == text or c in groups or c.lower() not in made]
    measured = text_measures(docs.select(*[F.col(f"`{c}`") for c in own]), text)
    counts = _shares(materialise(measured, "measures"))
    sketches = counts.where("n_words > 0").groupBy(*groups).agg(
        *[F.kll_sketch_agg_double(fence.measure).alias(fence.measure) for fence in fences])
    limits = []
    for fence in fences:
        low, high = (F.kll_sketch_get_quantile_double(fence.measure, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(fence.least), (high - low) * fence.spread)
        limits += [(high + reach).alias(f"_high_{fence.measure}"), (low - reach).alias(f"_low_{fence.measure}")]
    limits = sketches.select(*[F.col(g).alias(f"_of_{g}") for g in groups], *limits)
    same = [counts[g].eqNullSafe(limits[f"_of_{g}"]) for g in groups]
    beyond = F.lit(False)
    for fence in fences:
        value = F.col(fence.measure)
        beyond = beyond | (value > F.col(f"_high_{fence.measure}"))
        if fence.both_sides:
            beyond = beyond | (value < F.col(f"_low_{fence.measure}"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counts.join(limits, same, "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False)))
            .select(*measured.columns, "base_failed", "kept"))
