"""The sales report kept up to date with request logs, without reading old tickets again.

What the report and the next log need is stored in a folder: the tables but for the tickets, the
number of tickets per gig, and the sales per headline act and year.  A log is judged against
these.  Its bookings add to the sales of their gig's headline acts, and a gig that it cancels
takes all its sales away; both are added to the stored sales as signed changes.  Only the first
folder is made from the ticket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.expressions import is_live
from encore.operators.audience import SALES_ORDER, TOTAL, live_headlines
from encore.operators.tickets import ticket_totals
from encore.plans import outcomes as O
from encore.plans.cancel import cancelled_gigs
from encore.plans.organise import organise_gigs
from encore.plans.replay import changed_tables, judge_changes
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import Dataset, load_dataset, load_requests, read_table, table_path, write_table

_SMALL_TABLES = [name for name in schemas.DATA_TABLES if name != "ticket"]


def start(ds: Dataset, folder: str) -> None:
    """Store sales and what belongs to them in the new ``folder``, counting all tickets once."""
    spark = ds.gig.sparkSession
    write_table(ticket_totals(ds.ticket).select("gigid", "tickets_sold"), folder, "gig_sales")
    _write_small_tables(ds, folder)
    sold = spark.read.parquet(table_path(folder, "gig_sales"))
    write_table(_per_act_and_year(ds, sold), folder, "act_sales")


def update(spark: SparkSession, before: str, after: str, proposals: DataFrame, bookings: DataFrame, cancels: DataFrame) -> None:
    """Apply a log of requests to the sales stored in ``before`` and store the outcome, from which
    the next log can go on, in the new folder ``after``."""
    no_tickets = spark.createDataFrame([], schemas.DATA_TABLES["ticket"])
    ds = Dataset(ticket=no_tickets, **{name: read_table(spark, before, name) for name in _SMALL_TABLES})
    sold = spark.read.parquet(table_path(before, "gig_sales"))
    organised = organise_gigs(ds, proposals, materialize)
    booked, cancelled = judge_changes(ds, bookings, cancels, materialize, totals=sold)
    added = booked.filter(F.col("outcome") == O.ACCEPTED).groupBy("gigid").agg(F.count(F.lit(1)).alias("added"))

    write_table(sold.withColumnRenamed("tickets_sold", "added").unionByName(added)
                .groupBy("gigid").agg(F.sum("added").alias("tickets_sold")), after, "gig_sales")
    _write_small_tables(changed_tables(ds, organised.added, no_tickets.withColumn("request_id", F.lit(0)), cancelled), after)

    gone = cancelled_gigs(cancelled)
    changes = added.join(gone, "gigid", "left_anti").unionByName(
        sold.join(gone, "gigid").select("gigid", (-F.col("tickets_sold")).alias("added")))
    changed = _per_act_and_year(ds, changes.withColumnRenamed("added", "tickets_sold"))
    write_table(spark.read.parquet(table_path(before, "act_sales")).unionByName(changed)
                .groupBy("actname", "year").agg(F.sum("sold").alias("sold")).filter("sold <> 0"), after, "act_sales")


def report(spark: SparkSession, folder: str) -> DataFrame:
    """The sales stored in ``folder``: tickets per headline act and year, each act closed by a
    'Total' row, in order of act total, act name and year."""
    years = spark.read.parquet(table_path(folder, "act_sales")).withColumn(
        "_total", F.sum("sold").over(Window.partitionBy("actname")))
    totals = years.select("actname", "_total").distinct()
    rows = years.select("actname", F.lpad(F.col("year").cast("string"), 4, "0").alias("year"), F.col("sold").alias("year_ticket_sold"),
                        "_total", F.lit(0).alias("_is_total")).unionByName(
        totals.select("actname", F.lit(TOTAL).alias("year"), F.col("_total").alias("year_ticket_sold"), "_total", F.lit(1).alias("_is_total")))
    return rows.orderBy(*SALES_ORDER).select("actname", "year", "year_ticket_sold")


def _write_small_tables(ds: Dataset, folder: str) -> None:
    for name in _SMALL_TABLES:
        write_table(ds.tables()[name].select(schemas.DATA_TABLES[name].names), folder, name)


def _per_act_and_year(ds: Dataset, sold: DataFrame) -> DataFrame:
    """``actname``, ``year`` and ``sold`` of the live gigs among ``sold``."""
    gigs = ds.gig.filter(is_live()).join(sold, "gigid", "left_semi")
    headlines = live_headlines(ds.replace(gig=gigs, act_gig=ds.act_gig.join(gigs, "gigid", "left_semi")))
    return (headlines.select("gigid", "actname", "year").distinct().join(sold, "gigid")
            .groupBy("actname", "year").agg(F.sum("tickets_sold").cast("long").alias("sold")))


def updated_headline_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales report after the request tables of ``folder``; both states go to fresh folders."""
    before, after = fresh_folder(spark, "sales-before"), fresh_folder(spark, "sales-after")
    start(load_dataset(spark, folder), before)
    update(spark, before, after, *(load_requests(spark, folder, name) for name in ("gig_proposal", "booking_request", "cancel_request")))
    return report(spark, after)
