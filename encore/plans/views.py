"""Tables and reports queryable by name with Spark SQL.

Each table and the line-up report are registered as temporary views; queries
take their parameters as bound arguments, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.schedule import gig_lineup
from encore.sources.tables import Dataset, load_dataset

LINEUP_OF_GIG = ("SELECT gigid, position, actname, ontime, offtime FROM gig_lineup "
                 "WHERE gigid = :gigid ORDER BY position")


def register_views(ds: Dataset) -> None:
    for name, df in ds.tables().items():
        df.createOrReplaceTempView(name)
    gig_lineup(ds).createOrReplaceTempView("gig_lineup")


def lineup_of(spark: SparkSession, gigid: int) -> DataFrame:
    return spark.sql(LINEUP_OF_GIG, args={"gigid": gigid})


def sql_views(spark: SparkSession, folder: str, gigid: int = 1) -> DataFrame:
    """Register the tables and the line-up report, then ask for one gig's line-up."""
    register_views(load_dataset(spark, folder))
    return lineup_of(spark, gigid)
