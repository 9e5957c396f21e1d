"""Data-quality checks on the landed dataset and between reputation views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.codec import EVENT_FIELDS, json_object
from authwatch.sources.landed import non_blank

COMPARED = ["failed", "accepted", "invalid_user", "other", "total"]


def landed_schema_check(lines: DataFrame) -> DataFrame:
    """Infer each top-level key's type over all landed JSON objects and
    compare it with the fixed event schema.

    Keys are read by casting each object to ``map<string, variant>``; the
    per-key aggregate only counts value kinds, so memory stays constant
    however many lines share a key.
    """
    obj = json_object(F.col("value"))
    fields = (
        lines.where(non_blank())
        .select("value", obj.cast("map<string,variant>").alias("_m"))
        .where(F.col("_m").isNotNull())
        .select("value", F.explode("_m").alias("field", "_v"))
        .select("field", "value", F.schema_of_variant("_v").alias("_k"))
    )
    k = F.col("_k")
    # Numbers too large for 64 bits parse as DECIMAL(p,0) with p >= 20, whether written with a point or not.
    text = F.from_json("value", "map<string,string>")[F.col("field")]
    large = k.rlike(r"^DECIMAL\(([2-9]\d|\d{3,}),0\)$")
    integer = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | F.when(large, text.rlike(r"^-?\d+$")).otherwise(False)
    number = k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    kinds = fields.groupBy("field").agg(
        F.count_if(k != "VOID").alias("_n"),
        F.count_if(integer).alias("_int"),
        F.count_if(integer | number).alias("_num"),
        F.count_if(k == "BOOLEAN").alias("_bool"),
        F.count_if(k == "STRING").alias("_str"),
    )
    n = F.col("_n")
    inferred = (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(F.col("_int") == n, "bigint")
        .when(F.col("_num") == n, "double")
        .when(F.col("_bool") == n, "boolean")
        .otherwise("string")
    )
    seen = kinds.select("field", inferred.alias("inferred_type"), F.lit(True).alias("_seen"))
    expected = lines.sparkSession.createDataFrame(EVENT_FIELDS, "field string, expected_type string")
    joined = seen.join(expected, "field", "full")
    status = (
        F.when(F.col("_seen").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "extra")
        .when(F.col("inferred_type").isNull() | (F.col("inferred_type") == F.col("expected_type")), "ok")
        .otherwise("mismatch")
    )
    return joined.select("field", "inferred_type", "expected_type", status.alias("status"))


def reconcile_views(left: DataFrame, right: DataFrame, compared: list[str] = COMPARED) -> DataFrame:
    """Keyed diff of two reputation views on source_ip (null matches null).

    Returns IPs present on one side only, or on both with any compared count
    unequal; ``differing`` lists the unequal columns in the order failed, accepted, invalid_user, other, total.
    """
    l = left.select("source_ip", *compared).withColumn("_l", F.lit(True)).alias("l")
    r = right.select("source_ip", *compared).withColumn("_r", F.lit(True)).alias("r")
    joined = l.join(r, F.col("l.source_ip").eqNullSafe(F.col("r.source_ip")), "full")
    in_l, in_r = F.col("l._l").isNotNull(), F.col("r._r").isNotNull()
    side = F.when(in_l & in_r, "both").when(in_l, "left_only").otherwise("right_only")
    diffs = F.array_compact(F.array(*[
        F.when(in_l & in_r & ~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in compared
    ]))
    out = joined.select(
        F.coalesce(F.col("l.source_ip"), F.col("r.source_ip")).alias("source_ip"),
        side.alias("side"),
        diffs.alias("differing"),
        F.col("l.failed").alias("left_failed"), F.col("l.total").alias("left_total"),
        F.col("r.failed").alias("right_failed"), F.col("r.total").alias("right_total"),
    )
    return out.where((F.col("side") != "both") | (F.size("differing") > 0))
