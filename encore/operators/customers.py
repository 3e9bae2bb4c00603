"""Who bought which tickets: seats, prices paid, loyalty and a table of customers.

Repeated ticket rows share their ticketid and are one sale.  Seats of a gig are numbered
with :func:`encore.functions.ranking.preceding_count`, which spreads a gig with many
tickets over tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import CANCELLED
from encore.functions.joins import spread_join
from encore.functions.ranking import preceding_count
from encore.operators.audience import live_headlines
from encore.operators.finance import gig_balance
from encore.operators.tickets import distinct_tickets, live_gigs
from encore.sources.tables import Dataset


def gig_profit_by_venue(ds: Dataset) -> DataFrame:
    """Income minus act fees and hire per venue and year of live gigs with slots, and the
    venue's rank in that year; equal profits share a rank."""
    years = ds.act_gig.groupBy("gigid").agg(F.year(F.max("ontime")).alias("year"))
    gigs = (gig_balance(ds).join(live_gigs(ds.gig), "gigid", "left_semi").join(years, "gigid")
            .join(ds.gig.select("gigid", "venueid"), "gigid").join(ds.venue.select("venueid", "venuename"), "venueid"))
    total = lambda column: F.sum(column).cast("long")
    venues = gigs.groupBy("venueid", "venuename", "year").agg(
        F.count(F.lit(1)).alias("gigs"), total("total_ticket_income").alias("income"), total("total_act_fee").alias("fees"),
        total("hirecost").alias("hire"), (-total("cost_to_reimburse")).alias("profit"))
    return venues.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("profit"))).cast("long"))


def customer_loyalty(ds: Dataset) -> DataFrame:
    """Per customer the headline acts, years and gigs attended, and the act seen at most gigs
    (the first by name among equals)."""
    key = ["customername", "customeremail"]
    held = ds.ticket.select("gigid", *key).dropna(subset=key).distinct()
    seen = spread_join(held, live_headlines(ds).select("gigid", "actname", "year").distinct(), on=["gigid"], by=key)
    per_act = seen.groupBy(*key, "actname").agg(F.count(F.lit(1)).alias("n"))
    top = per_act.groupBy(*key).agg(F.count(F.lit(1)).alias("acts"), F.min(F.struct(-F.col("n"), "actname")).alias("top"))
    per_gig = seen.groupBy(*key, "gigid").agg(F.max("year").alias("year"))  # a gig has one headline year
    gigs = per_gig.groupBy(*key, "year").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("years"), F.sum("n").alias("gigs"))
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key]
    return top.alias("a").join(gigs.alias("b"), same).select(
        *(f"a.{k}" for k in key), "acts", "years", "gigs", F.col("top.actname").alias("top_act"),
        (-F.col("top.col1")).alias("top_act_gigs"))


def reconcile_ticket_prices(ds: Dataset) -> DataFrame:
    """Tickets whose price is neither listed for their gig and price type nor a refund.

    Prices are judged once for all tickets of a gig that share price type and cost, which leaves
    few rows however many tickets a gig has sold; only tickets with a fault are then picked out.
    """
    listed = ds.gig_ticket.groupBy("gigid", "pricetype").agg(
        F.min("cost").alias("lowest"), F.collect_set("cost").alias("listed"))
    sale = ["gigid", "pricetype", "cost"]
    paid = (ds.ticket.select(*sale).distinct()
            .join(ds.gig.select("gigid", "gigstatus", F.lit(True).alias("known")), "gigid", "left")
            .join(listed, ["gigid", "pricetype"], "left"))
    refund = (F.col("cost") == 0) & F.coalesce(F.col("gigstatus") == CANCELLED, F.lit(False))
    fault = (F.when(F.col("known").isNull(), "GIG_NOT_FOUND").when(F.col("lowest").isNull(), "PRICETYPE_NOT_FOUND")
             .when(~F.array_contains("listed", F.col("cost")) & ~refund, "PRICE_DIFFERS"))
    faults = paid.withColumn("fault", fault).filter("fault is not null").select(
        *sale, "fault", F.when(F.col("fault") == "PRICE_DIFFERS", F.col("lowest")).alias("list_price"))
    found = spread_join(ds.ticket.select("ticketid", *sale), faults, on=sale, by=["ticketid"])
    return distinct_tickets(found).select("ticketid", "gigid", "fault", "cost", "list_price")


def assign_seats(ds: Dataset) -> DataFrame:
    """A seat for every ticket, in order of sale within its gig; null beyond the venue's
    capacity and for unknown gigs."""
    tickets = distinct_tickets(ds.ticket.select("ticketid", "gigid")).withColumn("sold", F.lit(1))
    numbered = preceding_count(tickets, group="gigid", order="ticketid", flag="sold", name="before")
    gigs = (ds.gig.select("gigid", "venueid").join(ds.venue.select("venueid", "capacity"), "venueid", "left")
            .select("gigid", "capacity", F.lit(True).alias("known")))
    fits = F.col("known") & (F.col("capacity").isNull() | (F.col("before") < F.col("capacity")))
    return numbered.join(gigs, "gigid", "left").select(
        "ticketid", "gigid", F.when(fits, F.col("before") + 1).alias("seatnumber"))


def _folded(column: str) -> Column:
    """Without outer spaces and with A-Z as a-z."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def customer_registry(ticket: DataFrame) -> DataFrame:
    """One row per customer, whose spellings differ only in case and outer spaces, named as on
    the first ticket; its number is the id, so it never changes as tickets are added."""
    key = ["customername", "customeremail"]
    spelled = (distinct_tickets(ticket).dropna(subset=key).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n"), F.min("ticketid").alias("first")))
    return (spelled.groupBy(_folded(key[0]).alias("name"), _folded(key[1]).alias("email"))
            .agg(F.min(F.struct("first", *key)).alias("as"), F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("tickets"))
            .select(F.col("as.first").alias("customerid"), "as.customername", "as.customeremail", "spellings", "tickets"))


def with_customer_ids(ticket: DataFrame, customers: DataFrame) -> DataFrame:
    """``ticket`` with ``customerid`` in place of name and email; null for nobody's tickets."""
    known = customers.select("customerid", _folded("customername").alias("name"), _folded("customeremail").alias("email"))
    return (ticket.withColumn("name", _folded("customername")).withColumn("email", _folded("customeremail"))
            .join(known, ["name", "email"], "left").select("ticketid", "gigid", "pricetype", "cost", "customerid"))
