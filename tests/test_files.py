"""Readers over files: log trees (plain and gzip) and the landed NDJSON tree."""

import gzip
import os

import pytest

# Made-up sshd lines for the file readers.
LOG_LINES = [
    "Jan  2 10:11:12 gw-1 sshd[10]: Failed password for root from 192.0.2.1 port 4001 ssh2\r",
    "Jan  2 10:11:13 gw-1 sshd[11]: Invalid user bob from 192.0.2.2",
    "Jan  2 10:11:14 gw-1 CRON[12]: job",
    "",
    "Jan  2 10:11:15 gw-1 sshd[13]: Connection closed by 192.0.2.3 [preauth]",
]


def test_submitted_job_publishes_a_table_that_later_runs_move(spark, scratch, capsys):
    from authwatch import publish

    # Made up for the test: two landed files, the second with one more attacker.
    line = '{"producer_ts":"2026-01-02T10:11:12.000Z","source_ip":"%s","status":"failed"}\n'
    for day, ips in (("01", ["10.0.0.1"]), ("02", ["10.0.0.1", "10.0.0.2"])):
        os.makedirs(f"{scratch}/raw/{day}")
        with open(f"{scratch}/raw/{day}/part", "w") as out:
            out.writelines(line % ip for ip in ips)
    served = lambda: {r.source_ip: r.failed for r in spark.table("published_offenders").collect()}
    publish.main([f"{scratch}/raw/01", f"{scratch}/it's first", "--table", "published_offenders"])
    first = spark.table("published_offenders")
    assert served() == {"10.0.0.1": 1}
    publish.main([f"{scratch}/raw", f"{scratch}/second", "--table", "published_offenders", "--csv", f"{scratch}/csv", "--top", "1"])
    assert served() == {"10.0.0.1": 2, "10.0.0.2": 1}
    assert first.count() == 1 and "distinct_ips" in capsys.readouterr().out
    assert spark.read.option("header", True).csv(f"{scratch}/csv").count() == 2
    spark.sql("DROP TABLE published_offenders")
    assert spark.read.parquet(f"{scratch}/second").count() == 2


def test_a_view_of_the_same_name_is_not_replaced_by_a_table(spark, scratch):
    from authwatch.sources.sinks import register_view

    spark.range(3).write.parquet(f"{scratch}/t")
    spark.range(1).createOrReplaceTempView("taken_name")
    with pytest.raises(ValueError, match="taken_name"):
        register_view(spark, "taken_name", f"{scratch}/t", external=True)
