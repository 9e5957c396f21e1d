"""What an analyst asks after an alert: who got in, who tries many accounts, how long did an attack last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import DetectionParams
from authwatch.functions.times import event_time, floor_seconds
from authwatch.operators.detection import bucket_counts, event_failures, trailing_counts, window_alert_keys

DEFAULT = DetectionParams()
HOUR = 3600


def compromised_logins(events: DataFrame, threshold: int = 50, window_seconds: int = 300) -> DataFrame:
    """Successful logins from an IP with ``threshold`` failures or more in the seconds up to them.

    Failures are counted per instant first.  A running sum then goes over each
    IP's hour by itself, with the failures just before the hour copied into
    it, so that a busy IP is spread over tasks.
    """
    timed = events.where((F.col("source_ip") != "") & F.col("status").isin("failed", "accepted")).select(
        "source_ip", "status", "user", "port", "host", event_time(F.col("producer_ts")).alias("login_ts"))
    timed = timed.where(F.col("login_ts").isNotNull()).withColumn("_us", F.unix_micros("login_ts"))
    hour = lambda us: F.floor(us / (HOUR * 1_000_000)).cast("bigint")
    reach = window_seconds * 1_000_000
    failures = timed.where("status = 'failed'").groupBy("source_ip", "_us").agg(F.count("*").alias("_n")).withColumn(
        "_hour", F.explode(F.sequence(hour(F.col("_us")), hour(F.col("_us") + reach))))
    logins = timed.where("status = 'accepted'").drop("status").withColumn("_hour", hour(F.col("_us"))).withColumn("_login", F.lit(True))
    before = Window.partitionBy("source_ip", "_hour").orderBy("_us").rangeBetween(-reach, 0)
    counted = logins.unionByName(failures, allowMissingColumns=True).withColumn("failures", F.sum("_n").over(before))
    return counted.where(F.col("_login") & (F.col("failures") >= threshold)).select(
        "source_ip", "login_ts", "user", "port", "host", "failures")


def _failures_with_user(events: DataFrame, params: DetectionParams) -> DataFrame:
    ts = event_time(F.col("producer_ts"))
    return events.where((F.col("status") == "failed") & (F.col("source_ip") != "")).select("source_ip", "user", ts.alias("ts")).where(
        "ts is not null").withColumn("bucket", floor_seconds(F.col("ts"), params.bucket_seconds))


def credential_stuffing_alerts(events: DataFrame, params: DetectionParams = DEFAULT, min_users: int = 20) -> DataFrame:
    """IPs and windows whose failures name ``min_users`` different accounts or more.

    A window can't have more accounts than failures, so only those with
    enough failures are looked at.  Each account is reduced to one row per
    bucket before it is copied into the windows that hold the bucket.
    """
    failures = _failures_with_user(events, params)
    windows = trailing_counts(bucket_counts(failures, params), params).where(F.col("window_sum") >= min_users).select(
        "source_ip", F.col("bucket").alias("end"), F.col("window_sum").alias("failures"))
    ends = F.sequence(F.col("bucket"), F.col("bucket") + params.window_span, F.lit(params.bucket_seconds).cast("bigint"))
    named = failures.where("user is not null").select("source_ip", "bucket", "user").distinct()
    users = named.select("source_ip", "user", F.explode(ends).alias("end")).join(windows, ["source_ip", "end"]).groupBy(
        "source_ip", "end", "failures").agg(F.count_distinct("user").alias("users"))
    return users.where(F.col("users") >= min_users).select(
        "source_ip", (F.col("end") - params.window_span).alias("window_start"), "users", "failures")


def attack_incidents(events: DataFrame, params: DetectionParams = DEFAULT) -> DataFrame:
    """Alerts of an IP that overlap or touch, merged into incidents, with what the IP did meanwhile.

    Events meet incidents through the hours that an incident covers, so an
    IP's events are compared with the incidents of their hour only.
    """
    length = params.window_buckets * params.bucket_seconds
    alerts = window_alert_keys(event_failures(events, params), params)
    in_order = Window.partitionBy("source_ip").orderBy("window_start")
    apart = F.col("window_start") > F.lag("window_start").over(in_order) + length
    numbered = alerts.withColumn("_n", F.sum(F.when(apart, 1).otherwise(0)).over(in_order))
    incidents = numbered.groupBy("source_ip", "_n").agg(
        F.min("window_start").alias("started"), (F.max("window_start") + length).alias("ended"),
        F.count("*").alias("alerts"), F.max("window_count").alias("peak_window_count")).drop("_n")
    hours = incidents.withColumn("_hour", F.explode(F.sequence(
        F.floor(F.col("started") / HOUR), F.floor((F.col("ended") - 1) / HOUR))))
    acts = events.where((F.col("source_ip") != "") & F.col("status").isin("failed", "accepted")).select(
        "source_ip", "status", "user", F.unix_seconds(event_time(F.col("producer_ts"))).alias("_at")).where("_at is not null")
    inside = acts.withColumn("_hour", F.floor(F.col("_at") / HOUR)).join(hours, ["source_ip", "_hour"]).where(
        "_at >= started and _at < ended")
    return inside.groupBy("source_ip", "started", "ended", "alerts", "peak_window_count").agg(
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("user"))).alias("users_tried"),
        F.count_if(F.col("status") == "accepted").alias("logins"))


def distributed_attack_alerts(events: DataFrame, params: DetectionParams = DEFAULT, min_ips: int = 20) -> DataFrame:
    """Accounts and windows on which ``min_ips`` source IPs or more fail, none of which ever alerts by itself.

    Failures are reduced to one row per account, IP and bucket before
    anything is joined.  A window can't have more IPs than failures, so only
    those with enough failures are looked at, and a much-tried account is
    spread over its windows.
    """
    alerting = window_alert_keys(event_failures(events, params), params).select("source_ip").distinct()
    tried = _failures_with_user(events, params).where("user is not null").groupBy("user", "source_ip", "bucket").agg(
        F.count("*").alias("count"))
    quiet = tried.join(alerting, "source_ip", "left_anti")
    counts = quiet.groupBy("user", "bucket").agg(F.sum("count").alias("count"))
    windows = trailing_counts(counts, params, key="user").where(F.col("window_sum") >= min_ips).select(
        "user", F.col("bucket").alias("end"), F.col("window_sum").alias("failures"))
    ends = F.sequence(F.col("bucket"), F.col("bucket") + params.window_span, F.lit(params.bucket_seconds).cast("bigint"))
    ips = quiet.select("user", "source_ip", F.explode(ends).alias("end")).join(windows, ["user", "end"]).groupBy(
        "user", "end", "failures").agg(F.count_distinct("source_ip").alias("source_ips"))
    return ips.where(F.col("source_ips") >= min_ips).select(
        "user", (F.col("end") - params.window_span).alias("window_start"), "source_ips", "failures")
