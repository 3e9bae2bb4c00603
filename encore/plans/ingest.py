"""Ingest raw exports of the six data tables into clean tables.

Identical rows of act, gig, venue and ticket are reduced to one.  A row is
quarantined when it breaks a declared column rule, when its key value also
occurs in a different row of its table, or when a slot or price row refers
to an act or gig missing from the raw input.  act_gig and gig_ticket keep
repeated rows.  Bad rows never stop the run: they go to a quarantine table
with the table name, the reasons and the row's values as JSON.

Run from the command line::

    python -m encore.plans.ingest INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.constraints import column_checks
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import load_dataset, table_path, write_table

DEDUPLICATED = ["act", "gig", "venue", "ticket"]
REFERENCES = {  # child table -> [(column, parent table, parent column)]
    "act_gig": [("actid", "act", "actid"), ("gigid", "gig", "gigid")],
    "gig_ticket": [("gigid", "gig", "gigid")],
}


def _reasons(table: str) -> list[Column]:
    return [F.when(F.coalesce(cond, F.lit(False)), F.lit(f"{column}:{check}"))
            for column, check, cond in column_checks(table)]


def judge(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of table ``name``, with ``_copies`` (raw rows it stands for) and
    ``_reasons`` (why it is quarantined; empty for a clean row)."""
    raw = tables[name]
    if name in DEDUPLICATED:
        rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        rows = raw.withColumn("_copies", F.lit(1).cast("long"))
    reasons = _reasons(name)
    key = schemas.PRIMARY_KEYS.get(name)
    if key:
        # Keys held by more than one distinct row; a grouped count (with a
        # map-side partial step) rather than a window, so a hot key is cheap.
        shared = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                  .filter((F.col("_n") > 1) & F.col(key).isNotNull())
                  .select(key, F.lit(True).alias("_shared")))
        rows = rows.join(shared, key, "left")
        reasons.append(F.when(F.col("_shared"), F.lit(f"{key}:duplicate_key")))
    for column, parent, parent_column in REFERENCES.get(name, []):
        known = (tables[parent].select(F.col(parent_column).alias(column)).distinct()
                 .withColumn(f"_has_{column}", F.lit(True)))
        rows = rows.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                              F.lit(f"{column}:missing_{parent}")))
    return rows.select(*raw.columns, "_copies",
                       F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("_reasons"))


def _quarantined(name: str, judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.filter(F.size("_reasons") > 0).select(
        F.lit(name).alias("table_name"), F.col("_reasons").alias("reasons"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))


def _summary(name: str, judged: DataFrame) -> DataFrame:
    counts = judged.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in"),
                        F.count(F.lit(1)).alias("_distinct"),
                        F.count_if(F.size("_reasons") > 0).alias("rows_quarantined"))
    return counts.select(F.lit(name).alias("table_name"), "rows_in",
                         (F.col("rows_in") - F.col("_distinct")).alias("copies_dropped"),
                         "rows_quarantined",
                         (F.col("_distinct") - F.col("rows_quarantined")).alias("rows_kept"))


def ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read raw tables from ``source``, write clean tables, the quarantine and
    the report under ``target``; returns the written report.  Each table is
    judged once and stored; the outputs are split and counted from that copy."""
    tables = load_dataset(spark, source).tables()
    held, summaries = [], []
    for name, raw in tables.items():
        judged = materialize(judge(name, tables), f"judged-{name}")
        write_table(judged.filter(F.size("_reasons") == 0).select(*raw.columns), f"{target}/clean", name)
        held.append(_quarantined(name, judged, raw.columns))
        summaries.append(_summary(name, judged))
    write_table(reduce(DataFrame.unionByName, held), target, "quarantine")
    write_table(reduce(DataFrame.unionByName, summaries), target, "ingest_report")
    return spark.read.parquet(table_path(target, "ingest_report"))


def ingest_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder, fresh_folder(spark, "ingest_and_validate"))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m encore.plans.ingest INPUT_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = (SparkSession.builder.appName("encore-ingest")
             .config("spark.ui.enabled", "false").getOrCreate())
    ingest(spark, argv[0], argv[1]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
