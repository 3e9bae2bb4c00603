"""Headline acts, ticket sales per act and year, and regular customers.

A gig's headline acts are the acts (found in the act table) of its slots at
the latest ontime among all its slots; tied acts all count.  Acts are grouped
by name, so namesakes merge, and a gig counts once per act name.  A customer
is the exact (customername, customeremail) pair.

Tickets are aggregated per gig (or per gig and customer) before they meet the
headline table, so the large ticket table is reduced by a partial
aggregation before any join.  Global numbering uses the distributed
:func:`encore.functions.ranking.global_rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank
from encore.operators.tickets import distinct_tickets, is_summary, live_gigs, ticket_totals
from encore.sources.storage import materialize
from encore.sources.tables import Dataset

NO_REGULAR = "[None]"
TOTAL = "Total"


def gig_headline(ds: Dataset) -> DataFrame:
    """(gigid, actid, actname, year) of each gig's last-starting acts."""
    latest = Window.partitionBy("gigid")
    last = (ds.act_gig.select("gigid", "actid", "ontime")
            .withColumn("_t", F.max("ontime").over(latest))
            .filter(F.col("ontime") == F.col("_t"))
            .select("gigid", "actid", "ontime").dropDuplicates(["gigid", "actid"]))
    return last.join(ds.act.select("actid", "actname"), "actid").select(
        "gigid", "actid", "actname", F.year("ontime").alias("year"))


def live_headlines(ds: Dataset) -> DataFrame:
    """Headline rows of live gigs."""
    return gig_headline(ds).join(live_gigs(ds.gig), "gigid", "left_semi")


def _headline_names(ds: Dataset) -> DataFrame:
    """(gigid, actname, year) of live gigs, one row per gig and act name."""
    return live_headlines(ds).select("gigid", "actname", "year").distinct()


def gig_tickets_sold(ds: Dataset) -> DataFrame:
    """Distinct tickets per live gig that sold any."""
    return (ticket_totals(ds.ticket).join(live_gigs(ds.gig), "gigid", "left_semi")
            .select("gigid", F.col("tickets_sold").alias("ticket_sold")))


def act_year_sales(ds: Dataset) -> DataFrame:
    """Tickets per headline act name and year over live gigs with tickets."""
    return (_headline_names(ds).join(gig_tickets_sold(ds), "gigid")
            .groupBy("actname", "year")
            .agg(F.sum("ticket_sold").cast("long").alias("year_ticket_sold")))


def act_total_sales(ds: Dataset) -> DataFrame:
    """Total tickets per headline act name, ranked ascending (ties by name)."""
    totals = act_year_sales(ds).groupBy("actname").agg(
        F.sum("year_ticket_sold").cast("long").alias("total"))
    return global_rank(totals, [F.col("total"), F.col("actname")]).select(
        "actname", "total", "rank")


SALES_ORDER = ["_total", "actname", "_is_total", "year"]


def sales_rows(ds: Dataset) -> DataFrame:
    """Detail and 'Total' rows of the sales report with their sort keys
    (_total, _is_total); see :func:`headline_sales`.

    One grouping-sets aggregation produces both the (act, year) rows and the
    per-act totals from a single pass over the per-gig counts; the sort key
    is a window over the aggregated rows of one act (its years plus one).
    """
    per_gig = _headline_names(ds).join(gig_tickets_sold(ds), "gigid")
    sets = per_gig.groupingSets([["actname", "year"], ["actname"]], "actname", "year").agg(
        F.sum("ticket_sold").cast("long").alias("year_ticket_sold"),
        F.grouping("year").alias("_is_total"))
    act_total = F.max(F.when(F.col("_is_total") == 1, F.col("year_ticket_sold"))).over(
        Window.partitionBy("actname"))
    return sets.select(
        "actname",
        F.when(F.col("_is_total") == 1, F.lit(TOTAL))
        .otherwise(F.lpad(F.col("year").cast("string"), 4, "0")).alias("year"),
        "year_ticket_sold", act_total.alias("_total"), F.col("_is_total").cast("int"))


def headline_sales(ds: Dataset) -> DataFrame:
    """Tickets per headline act and year, each act closed by a 'Total' row,
    in order of act total, act name, year."""
    return sales_rows(ds).orderBy(*SALES_ORDER).select("actname", "year", "year_ticket_sold")


def headline_tickets(ds: Dataset) -> DataFrame:
    """Ticket holders of live headline gigs; an unsold gig keeps one row
    without ticket."""
    tickets = distinct_tickets(ds.ticket).select("gigid", "ticketid", "customername",
                                                 "customeremail")
    return live_headlines(ds).join(tickets, "gigid", "left").select(
        "gigid", "actid", "actname", "year", "ticketid", "customername", "customeremail")


def headline_acts(ds: Dataset) -> DataFrame:
    """Distinct names of acts that ever headlined a gig (any status), numbered
    in byte order of the name."""
    names = gig_headline(ds).select("actname").distinct()
    return global_rank(names, [F.col("actname")]).select("rank", "actname")


def act_headline_years(ds: Dataset) -> DataFrame:
    """Years in which each act name headlined a live gig, and how many."""
    pairs = _headline_names(ds).select("actname", "year").distinct()
    per_act = Window.partitionBy("actname")
    return pairs.select("actname", "year", F.count(F.lit(1)).over(per_act).alias("years"))


def _customer_gig_tickets(ds: Dataset) -> DataFrame:
    """Distinct tickets per (gig, customer), both customer fields present."""
    if is_summary(ds.ticket):
        return ds.ticket.dropna(subset=["customername", "customeremail"]).select("gigid", "customername", "customeremail", "tickets")
    tickets = (ds.ticket.filter(F.col("customername").isNotNull()
                                & F.col("customeremail").isNotNull())
               .select("gigid", "ticketid", "customername", "customeremail"))
    per_ticket = tickets.groupBy("gigid", "customername", "customeremail", "ticketid").count()
    return per_ticket.groupBy("gigid", "customername", "customeremail").agg(
        F.count(F.lit(1)).alias("tickets"))


def customer_act_years(ds: Dataset) -> DataFrame:
    """Per headline act name and customer: distinct headline years with a
    ticket, and the number of distinct tickets."""
    held = _headline_names(ds).join(_customer_gig_tickets(ds), "gigid")
    return held.groupBy("actname", "customername", "customeremail").agg(
        F.count_distinct("year").alias("years"),
        F.sum("tickets").cast("long").alias("tickets"))


def regular_customers(ds: Dataset) -> DataFrame:
    """Customers holding a ticket in every year an act headlined a live gig.

    Relational division by equal counts: a customer's distinct years for the
    act equal the act's number of headline years.  Regulars are stored, so that
    acts with years but without any, which get one '[None]' row with 0 tickets,
    are found without reading the tickets again.  No join keeps rows of an act
    together, so the customers of a very popular one are spread over tasks.
    """
    act_years = _headline_names(ds).groupBy("actname").agg(F.count_distinct("year").alias("years"))
    regulars = materialize(customer_act_years(ds).join(act_years, ["actname", "years"]).select(
        "actname", "customername", "customeremail", "tickets"), "regulars")
    nobody = act_years.join(regulars.select("actname").distinct(), "actname", "left_anti").select(
        "actname", F.lit(NO_REGULAR).alias("customername"), F.lit(None).cast("string").alias("customeremail"),
        F.lit(0).cast("long").alias("tickets"))
    return regulars.unionByName(nobody).orderBy(
        F.col("actname"), F.col("tickets").desc(), F.col("customername"), F.col("customeremail"))


def approx_headline_audience(ds: Dataset, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per headline act name and year.

    One HyperLogLog sketch per gig (built with a partial aggregation over the
    tickets, so a hot gig is merged map-side) is unioned per act and year.
    The per-gig sketches are small, mergeable and can be kept for the whole
    ticket history.  lg_config_k = 14 gives about 0.8% relative standard error.
    """
    customer = F.concat(F.char_length("customername").cast("string"), F.lit(":"),
                        F.col("customername"), F.col("customeremail"))
    sketches = (ds.ticket.filter(F.col("customername").isNotNull()
                                 & F.col("customeremail").isNotNull())
                .groupBy("gigid")
                .agg(F.hll_sketch_agg(customer, lg_config_k).alias("_sketch")))
    return (_headline_names(ds).join(sketches, "gigid")
            .groupBy("actname", "year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("double")
                 .alias("audience")))
