"""Export a report as comma-separated text in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.expressions import csv_field
from encore.functions.ranking import global_rank
from encore.operators.audience import SALES_ORDER, sales_rows
from encore.sources.storage import fresh_folder
from encore.sources.tables import Dataset, load_dataset

SALES_COLUMNS = ["actname", "year", "year_ticket_sold"]


def csv_lines(rows: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """(line_no, line): the header as line 1, then one line per row in ``order``."""
    spark = rows.sparkSession
    body = global_rank(rows.select(*columns, *[c for c in order if c not in columns]),
                       [F.col(c) for c in order], name="_n")
    lines = body.select((F.col("_n") + 1).alias("line_no"),
                        F.concat_ws(",", *[F.coalesce(csv_field(c), F.lit("")) for c in columns])
                        .alias("line"))
    header = spark.createDataFrame([(1, ",".join(columns))], "line_no bigint, line string")
    return header.unionByName(lines)


def sales_csv(ds: Dataset) -> DataFrame:
    return csv_lines(sales_rows(ds), SALES_COLUMNS, SALES_ORDER)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines, in line_no order, as one UTF-8 text file."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(folder)


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the headline sales report as CSV into a fresh folder."""
    out = fresh_folder(spark, "export_report")
    lines = sales_csv(load_dataset(spark, folder))
    lines.write.parquet(f"{out}/lines.parquet")
    written = spark.read.parquet(f"{out}/lines.parquet")
    write_lines(written, f"{out}/headline_sales.csv")
    return written
