"""One nightly run: read the six tables once and write five reports.

The ticket table, by far the largest, is scanned once: its copies are dropped
and what each customer bought for each gig is stored.  The break-even, sales,
regulars, feasibility and audit reports are built from these sums, each written
as its own table.

Run from the command line::

    python -m encore.plans.nightly INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audience, finance, schedule
from encore.operators.tickets import sales_by_customer
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import load_dataset, table_path, write_table

REPORTS = {
    "tickets_to_sell": finance.tickets_to_sell,
    "headline_sales": audience.headline_sales,
    "regular_customers": audience.regular_customers,
    "feasible_gigs": finance.feasible_gigs,
    "audit_gigs": schedule.audit_gigs,
}


def run_nightly(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write every report under ``target``; returns (report_name, rows)."""
    ds = load_dataset(spark, source)
    ds = ds.replace(ticket=materialize(sales_by_customer(ds.ticket), "sales"))
    counts = []
    for name, build in REPORTS.items():
        write_table(build(ds), target, name)
        counts.append((name, spark.read.parquet(table_path(target, name)).count()))
    return spark.createDataFrame(counts, "report_name string, rows bigint")


def nightly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return run_nightly(spark, folder, fresh_folder(spark, "nightly_reports"))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m encore.plans.nightly INPUT_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = (SparkSession.builder.appName("encore-nightly")
             .config("spark.ui.enabled", "false").getOrCreate())
    run_nightly(spark, argv[0], argv[1]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
