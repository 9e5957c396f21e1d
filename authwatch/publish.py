"""The batch job to submit: the reputation view of landed events, published as Parquet and as an SQL table.

    spark-submit --py-files authwatch.zip authwatch/publish.py INPUT OUTPUT --table ip_reputation
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from authwatch.plans.publish_jobs import run_batch_layer


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish the reputation of every source IP from landed JSON events.")
    parser.add_argument("input", help="folder of landed newline-delimited JSON files, plain or gzipped")
    parser.add_argument("output", help="folder for the view as Parquet; an earlier view there is replaced")
    parser.add_argument("--table", help="external SQL table to create over the view, or to move to it")
    parser.add_argument("--csv", help="folder for a copy as CSV with a header, worst offenders first")
    parser.add_argument("--top", type=int, default=10, help="offenders to report (10)")
    parser.add_argument("--statuses", choices=["keep", "skip", "fail"], default="keep", help="what to do with unknown statuses")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("publish-reputation").getOrCreate()
    result = run_batch_layer(spark, args.input, args.output, policy=args.statuses, table_name=args.table,
                             external=True, csv_dir=args.csv, top_n=args.top)
    for report in (result.totals, result.status_totals, result.top):
        report.show(args.top, truncate=False)


if __name__ == "__main__":
    main()
