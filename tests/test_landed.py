"""Landed JSON lines: typed reading, validation and the schema check."""

from authwatch.operators import quality, reputation
from authwatch.plans import publish_jobs

# Made-up landed lines covering good, mistyped, partial and broken records.
LINES = [
    '{"producer_ts": "2026-01-01T00:00:00.000Z", "source_ip": "1.2.3.4", "status": "failed", '
    '"user": "root", "port": 22, "host": "h"}',
    '{"host": "h", "port": "22", "status": "FAILED", "source_ip": "1.2.3.4", "extra": 1.5}',
    '{"source_ip": "", "status": "failed"}',
    '{"source_ip": 5, "status": "failed"}',
    '{"status": "failed", "source_ip": " "}',
    '{"producer_ts": "2026-01-01T00:00:00.000Z", "source_ip": "1.2.3.4", "status": "acc',
    "[1, 2]",
    "   ",
    "",
]


def _lines(spark):
    return spark.createDataFrame([("raw/p", v) for v in LINES], "landed_path string, value string")


def test_schema_check(spark):
    rows = {r.field: (r.inferred_type, r.expected_type, r.status)
            for r in quality.landed_schema_check(_lines(spark)).collect()}
    assert rows["port"] == ("string", "bigint", "mismatch")
    assert rows["extra"] == ("double", None, "extra")
    assert rows["source_ip"] == ("string", "string", "ok")
    assert rows["user"] == ("string", "string", "ok")


def test_reconcile_is_empty_for_equal_views(spark, sf_mid):
    events = spark.read.parquet(f"{sf_mid}/auth_events.parquet")
    view = reputation.ip_reputation(events)
    assert quality.reconcile_views(view, view).count() == 0
    diff = quality.reconcile_views(view, view.where("source_ip is not null and failed < 3"))
    assert diff.where("side <> 'left_only'").count() == 0
    assert diff.where("source_ip is null").count() == 1


def test_validation_job_quarantines_and_strict_mode_names_the_file(spark, scratch):
    import pytest

    from authwatch.plans.landed_jobs import run_validation

    folder = f"{scratch}/raw/2026/01/01/00"
    import os

    os.makedirs(folder)
    with open(f"{folder}/part-a", "w") as fh:
        fh.write("\n".join(LINES[:3]) + "\n")
    with open(f"{folder}/part-b", "w") as fh:
        fh.write(LINES[0] + "\n")
    counts = {r.outcome: r.lines for r in run_validation(spark, f"{scratch}/raw", f"{scratch}/q").collect()}
    assert counts == {"ok": 3, "bad_json": 0, "missing_field": 1}
    bad = spark.read.parquet(f"{scratch}/q").collect()
    assert len(bad) == 1 and bad[0].landed_path.endswith("part-a")
    with pytest.raises(Exception, match="part-a"):
        run_validation(spark, f"{scratch}/raw", f"{scratch}/q2", strict=True)


def test_status_policies(spark, sf_small):
    import pytest

    events = spark.read.parquet(f"{sf_small}/auth_events.parquet")
    known = ["failed", "accepted", "invalid_user", "other"]
    assert reputation.apply_status_policy(events, "keep").count() == events.count()
    kept = reputation.apply_status_policy(events, "skip")
    unknown = events.where(~events.status.isin(*known) | events.status.isNull()).count()
    assert kept.where(~kept.status.isin(*known)).count() == 0
    assert unknown > 0 and kept.count() + unknown == events.count()
    runs = {r.policy: r[1:] for r in publish_jobs.status_policy_runs(spark, sf_small).collect()}
    assert runs == {"keep": (True, events.count(), 0), "skip": (True, kept.count(), unknown), "fail": (False, None, None)}
    with pytest.raises(reputation.UnknownStatusError, match="unknown status"):
        reputation.apply_status_policy(events, "fail")
    assert reputation.apply_status_policy(kept, "fail").count() == kept.count()


# Made up for the test: lines that a lenient JSON parser takes for an event.
_EVENT = '{"producer_ts":"2026-01-02T10:11:12.000Z","source_ip":"10.0.0.1","status":"failed","port":22}'


def test_times_and_base64_end_with_the_text(spark):
    from authwatch.functions.codec import strict_base64_bytes
    from authwatch.functions.times import event_time, handler_time

    row = spark.createDataFrame([("2026-01-02T10:11:12.000Z\n", "e30=\n")], "t string, b string").select(
        event_time("t"), handler_time("t"), strict_base64_bytes("b")).first()
    assert list(row) == [None, None, None]


def test_large_numbers_with_a_point_are_doubles(spark):
    lines = spark.createDataFrame([('{"a": 12345678901234567890.0, "b": 12345678901234567890, "c": -1}',)], "value string")
    kinds = {r.field: r.inferred_type for r in quality.landed_schema_check(lines).where("field in ('a', 'b', 'c')").collect()}
    assert kinds == {"a": "double", "b": "bigint", "c": "bigint"}


def test_plain_event_lines_read_like_any_other_json(spark):
    from pyspark.sql import functions as F

    from authwatch.functions import codec

    # Made up for the test: lines on both sides of the pattern for plain events.
    plain = [_EVENT, _EVENT + "\r", '{ "port" : -0 , "user" : null }', '{"user":"a","user":"b","other":"é"}', '{"user":"a","user":null}',
             '{"port":null,"port":999999999999999999}', '{"":"", "host":"{},:[]"}', '{"Port":"x","ports":"y"}']
    others = ['{}', '{"port":"22"}', '{"port":1.0}', '{"port":9999999999999999999}', '{"port":01}', '{"user":5}', '{"user":"a\\u0062"}', '{"user":"a",}',
              "{'user':'a'}", '{"user":"a"}}', '{"user":"a"},{"user":"b"}', '{"user":"a"}\n', '{"user":"a\tb"}', '{"user":"a"', '{"user":true}',
              "{" + ",".join(f'"k{i}":"v"' for i in range(5000)) + ',"user":"a"}', "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(plain + others)], "i int, v string")
    fields = lambda record: [record[name] for name, _ in codec.EVENT_FIELDS]
    fast = rows.select("i", F.col("v").rlike(codec.PLAIN_EVENT).alias("plain"), codec.event_record("v").alias("e"))
    slow = rows.select("i", codec.json_object("v").alias("o")).select("i", F.col("o").isNotNull(), *codec.event_fields(F.col("o")))
    assert [bool(r.plain) for r in fast.orderBy("i").collect()] == [True] * len(plain) + [False] * len(others)
    assert fast.select("i", F.col("e").isNotNull(), *fields(F.col("e"))).orderBy("i").collect() == slow.orderBy("i").collect()
