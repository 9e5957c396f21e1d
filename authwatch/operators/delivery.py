"""The stream handler's per-delivery semantics, computed as one batch plan.

The handler processes deliveries one at a time: it adds a delivery's counted
failures to running per-(IP, bucket) counts, then for each IP checks only the
newest bucket it touched in that delivery, summing the N buckets ending
there, and inserts an alert for a window the first time the sum reaches T.

Here the sequential state is re-expressed declaratively.  Each probe
(delivery, IP, newest bucket) is expanded into its N bucket keys next to the
per-delivery bucket counts; a running sum over each (IP, bucket), ordered by
delivery order with counts before probes, gives every probe the count
"delivered so far" for each of its buckets.  The shuffle is keyed by
(IP, bucket), so a hot IP is spread over its buckets, and every partition of
the window holds only the deliveries that touched one 30 s bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.functions.ranking import global_position
from authwatch.functions.stats import index_percentile_position, round_tenth
from authwatch.functions.times import handler_time, millis_between
from authwatch.operators.detection import trailing_counts
from authwatch.sources.deliveries import counted_failures

DEFAULT = DetectionParams()


def newest_buckets(failures: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per delivery and IP: failures, the newest bucket and the producer_ts
    text of the first record (by ``position``) in that bucket."""
    first_in_newest = F.max_by("producer_ts", F.struct(F.col("bucket"), -F.col("position")))
    return failures.groupBy(*key_cols, "source_ip").agg(
        F.count(F.lit(1)).alias("failures"),
        F.max("bucket").alias("newest_bucket"),
        first_in_newest.alias("first_ts"),
    )


def probe_window_sums(failures: DataFrame, key_cols: list[str], order_cols: list[str],
                      params: DetectionParams = DEFAULT, prior: DataFrame | None = None) -> DataFrame:
    """Each probe with W: the IP's failures delivered so far (this delivery
    included) in the N buckets ending at its newest bucket.

    ``prior`` holds (source_ip, bucket, count) delivered before any of these
    deliveries, such as the running counts of earlier micro-batches.

    Failures are read once: per-(delivery, IP, bucket) counts carry their
    delivery's newest bucket (a window over the delivery and IP), and each
    count row emits itself and, for the newest bucket, the N probe keys.
    """
    span, step = params.window_span, params.bucket_seconds
    counts = failures.groupBy(*key_cols, "source_ip", "bucket").agg(
        F.count(F.lit(1)).alias("_c"), F.min_by("producer_ts", "position").alias("_first")
    )
    probe = Window.partitionBy(*key_cols, "source_ip")
    newest = F.max("bucket").over(probe)
    counts = counts.select(
        "*",
        newest.alias("newest_bucket"),
        F.sum("_c").over(probe).alias("failures"),
        F.max(F.when(F.col("bucket") == newest, F.col("_first"))).over(probe).alias("first_ts"),
    )
    probe_keys = F.when(
        F.col("bucket") == F.col("newest_bucket"),
        F.transform(F.sequence(F.col("newest_bucket") - span, F.col("newest_bucket"), F.lit(step)),
                    lambda b: F.struct(b.alias("_b"), F.lit(0).cast("bigint").alias("_n"), F.lit(1).alias("_kind"))),
    ).otherwise(F.array().cast("array<struct<_b:bigint,_n:bigint,_kind:int>>"))
    own = F.array(F.struct(F.col("bucket").alias("_b"), F.col("_c").alias("_n"), F.lit(0).alias("_kind")))
    rows = counts.select(
        *key_cols, "source_ip", "newest_bucket", "failures", "first_ts", F.inline(F.concat(own, probe_keys))
    ).withColumnRenamed("_b", "bucket")
    if prior is not None:
        types = dict(rows.dtypes)
        rows = rows.unionByName(prior.select(
            *[F.lit(None).cast(types[c]).alias(c) for c in key_cols],
            "source_ip",
            F.lit(None).cast("bigint").alias("newest_bucket"), F.lit(None).cast("bigint").alias("failures"),
            F.lit(None).cast("string").alias("first_ts"),
            "bucket", F.col("count").cast("bigint").alias("_n"), F.lit(0).alias("_kind"),
        ))
    so_far = Window.partitionBy("source_ip", "bucket").orderBy(*order_cols, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = rows.withColumn("_run", F.sum("_n").over(so_far)).where(F.col("_kind") == 1)
    return running.groupBy(*key_cols, "source_ip").agg(
        F.sum("_run").alias("window_count"),
        F.first("failures").alias("failures"),
        F.first("newest_bucket").alias("newest_bucket"),
        F.first("first_ts").alias("first_ts"),
    )


def first_alerts(sums: DataFrame, key_cols: list[str], order_cols: list[str],
                 params: DetectionParams = DEFAULT) -> DataFrame:
    """Insert-once alerts: per (IP, window_start) the first delivery whose W
    reaches T, with W frozen at that delivery."""
    hits = sums.where(F.col("window_count") >= params.threshold).withColumn(
        "window_start", F.col("newest_bucket") - F.lit(params.window_span)
    )
    carried = [c for c in dict.fromkeys(key_cols + order_cols)]
    first = F.min_by(
        F.struct("window_count", F.col("first_ts").alias("first_seen_ts"), *carried),
        F.struct(*order_cols),
    )
    return hits.groupBy("source_ip", "window_start").agg(first.alias("_a")).select(
        "source_ip", "window_start", "_a.window_count", "_a.first_seen_ts", *[F.col(f"_a.{c}") for c in carried]
    )


def delivery_alerts(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Alerts the handler raises for deliveries ordered by (invoked_at, delivery_id)."""
    keys, order = ["delivery_id", "invoked_at"], ["invoked_at", "delivery_id"]
    sums = probe_window_sums(failures, keys, order, params)
    return first_alerts(sums, keys, order, params).select(
        "source_ip", "window_start", "window_count", "first_seen_ts", "delivery_id"
    )


def delivery_summary(deliveries: DataFrame, failures: DataFrame, params: DetectionParams = DEFAULT,
                     sums: DataFrame | None = None) -> DataFrame:
    """Per delivery: processed, counted_failed, groups, ips, alerts_checked and
    lag percentiles (value at index min(n-1, floor(q n)) of the sorted lags)."""
    keys, order = ["delivery_id", "invoked_at"], ["invoked_at", "delivery_id"]
    processed = deliveries.select(
        "delivery_id", "invoked_at", F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("processed")
    )
    lags = failures.withColumn("_lag", millis_between(F.col("invoked_at"), F.col("ts")))
    by_lag = Window.partitionBy("delivery_id").orderBy("_lag")
    ranked = lags.withColumn("_rn", F.row_number().over(by_lag)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("delivery_id"))
    )
    p50 = index_percentile_position(0.5, F.col("_n"))
    p95 = index_percentile_position(0.95, F.col("_n"))
    per_delivery = ranked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("counted_failed"),
        F.count_distinct("source_ip", "bucket").alias("groups"),
        F.count_distinct("source_ip").alias("ips"),
        F.max(F.when(F.col("_rn") == p50, F.col("_lag"))).alias("_p50"),
        F.max(F.when(F.col("_rn") == p95, F.col("_lag"))).alias("_p95"),
        F.max("_lag").alias("_max"),
    )
    if sums is None:
        sums = probe_window_sums(failures, keys, order, params)
    checked = sums.groupBy("delivery_id").agg(
        F.count_if(F.col("window_count") >= params.threshold).alias("alerts_checked")
    )
    zero = F.lit(0).cast("bigint")
    return (
        processed.join(per_delivery, "delivery_id", "left")
        .join(checked, "delivery_id", "left")
        .select(
            "delivery_id", "invoked_at", "processed",
            F.coalesce("counted_failed", zero).alias("counted_failed"),
            F.coalesce("groups", zero).alias("groups"),
            F.coalesce("ips", zero).alias("ips"),
            F.coalesce("alerts_checked", zero).alias("alerts_checked"),
            round_tenth(F.col("_p50")).alias("lag_ms_p50"),
            round_tenth(F.col("_p95")).alias("lag_ms_p95"),
            round_tenth(F.col("_max")).alias("lag_ms_max"),
        )
    )


def speed_layer_table(failures: DataFrame, alerts: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """The speed layer's key-value table after all deliveries: one count row
    per (IP, bucket) and one alert row per alert (bucket offset by 1e10)."""
    counts = failures.groupBy("source_ip", "bucket").agg(F.count(F.lit(1)).alias("count")).select(
        "source_ip", "bucket", F.lit(None).cast("string").alias("kind"), "count",
        (F.col("bucket") + F.lit(params.state_ttl)).alias("ttl"),
        F.lit(None).cast("bigint").alias("window_start"), F.lit(None).cast("bigint").alias("window_count"),
        F.lit(None).cast("string").alias("first_seen_ts"),
    )
    alert_rows = alerts.select(
        "source_ip", (F.col("window_start") + F.lit(10_000_000_000)).alias("bucket"),
        F.lit("alert").alias("kind"), F.lit(None).cast("bigint").alias("count"),
        (F.col("window_start") + F.lit(params.alert_ttl)).alias("ttl"),
        "window_start", "window_count", "first_seen_ts",
    )
    return counts.unionByName(alert_rows)


def redelivered_records(records: DataFrame) -> DataFrame:
    """Record identities (shard, sequence number) held by two or more deliveries."""
    order = F.struct("invoked_at", "delivery_id")
    return (
        records.where(F.col("sequence_number").isNotNull())
        .groupBy("shard_id", "sequence_number")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min_by("delivery_id", order).alias("first_delivery_id"),
            F.max_by("delivery_id", order).alias("last_delivery_id"),
        )
        .where(F.col("deliveries") >= 2)
    )


def batched_deliveries(events: DataFrame, batch_size: int = 100, keep: list[str] | None = None) -> DataFrame:
    """Cut events into consecutive deliveries of batch_size rows in landing order.

    The order is landed_at, then the six event fields (nulls first); rows
    equal in all of them are interchangeable.  Positions come from a parallel
    range sort (see ``global_position``), never a single-partition window.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ["landed_at", "producer_ts", "source_ip", "status", "user", "port", "host"]]
    placed = global_position(events, order, "_pos", keep)
    return placed.withColumn("delivery", F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("bigint")).withColumn(
        "position", F.col("_pos").cast("bigint")
    ).drop("_pos")


def batching_alerts(events: DataFrame, batch_size: int = 100, params: DetectionParams = DEFAULT) -> DataFrame:
    """The handler's alerts had the events been delivered in batches of batch_size."""
    batches = batched_deliveries(events, batch_size, keep=["producer_ts", "source_ip", "status"])
    us = F.unix_micros(F.col("ts"))
    width = F.lit(params.bucket_seconds * 1_000_000)
    failures = (
        batches.where((F.col("status") == "failed") & (F.col("source_ip") != ""))
        .withColumn("ts", handler_time(F.col("producer_ts")))
        .where(F.col("ts").isNotNull())
        .withColumn("bucket", ((us - F.pmod(us, width)) / F.lit(1_000_000)).cast("bigint"))
    )
    sums = probe_window_sums(failures, ["delivery"], ["delivery"], params)
    return first_alerts(sums, ["delivery"], ["delivery"], params).select(
        "source_ip", "window_start", "window_count", "first_seen_ts", "delivery"
    )


def redelivery_inflation(records: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Each threshold alert of decoded delivery records: its failures with and without records that were handed over before.

    Records are the same if shard and sequence number are; of these the first
    handed over counts.  A record without a sequence number equals no other
    and is ordered with none.
    """
    same = Window.partitionBy("shard_id", "sequence_number").orderBy("invoked_at", "delivery_id", "position")
    numbered = records.where("sequence_number is not null").withColumn("_first", F.row_number().over(same) == 1)
    single = records.where("sequence_number is null").withColumn("_first", F.lit(True))
    failures = counted_failures(numbered.unionByName(single), params.bucket_seconds)
    counts = failures.groupBy("source_ip", "bucket").agg(F.count("*").alias("count"), F.count_if("_first").alias("_unique"))
    unique = counts.select("source_ip", "bucket", F.col("_unique").alias("count"))
    alerts = trailing_counts(counts.drop("_unique"), params).where(F.col("window_sum") >= params.threshold)
    once = trailing_counts(unique, params).select("source_ip", "bucket", F.col("window_sum").alias("unique_count"))
    return alerts.join(once, ["source_ip", "bucket"]).select(
        "source_ip", (F.col("bucket") - params.window_span).alias("window_start"), F.col("window_sum").alias("window_count"),
        "unique_count", (F.col("unique_count") < params.threshold).alias("false_alert"))


def detection_delays(failures: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Each handler alert with the failure that tripped it and the milliseconds until its delivery came.

    Of the failures seen by then in the window's last bucket, the tripping one
    is that which brought the window to the threshold.  It is found by adding
    up failures per instant, so a bucket costs at most one row per instant.
    """
    keys, order = ["delivery_id", "invoked_at"], ["invoked_at", "delivery_id"]
    alerts = first_alerts(probe_window_sums(failures, keys, order, params), keys, order, params).select(
        "source_ip", "window_start", (F.col("window_start") + params.window_span).alias("bucket"), "window_count",
        F.col("delivery_id").alias("_by"), F.col("invoked_at").alias("detected_at"))
    seen = failures.select("source_ip", "bucket", "ts", *order).join(alerts, ["source_ip", "bucket"]).where(
        F.struct("invoked_at", "delivery_id") <= F.struct(F.col("detected_at").alias("invoked_at"), F.col("_by").alias("delivery_id")))
    instants = seen.groupBy("source_ip", "window_start", "window_count", "_by", "detected_at", "ts").agg(F.count("*").alias("_n"))
    bucket = Window.partitionBy("source_ip", "window_start")
    kth = F.greatest(F.lit(1), params.threshold - F.col("window_count") + F.sum("_n").over(bucket))
    reached = instants.select("*", kth.alias("_k"), F.sum("_n").over(bucket.orderBy("ts")).alias("_upto")).where("_upto >= _k")
    return reached.groupBy("source_ip", "window_start", F.col("_by").alias("delivery_id"), "detected_at").agg(
        F.min("ts").alias("tripped_at")).select(
        "source_ip", "window_start", "delivery_id", "tripped_at", "detected_at",
        millis_between(F.col("detected_at"), F.col("tripped_at")).cast("double").alias("delay_ms"))
