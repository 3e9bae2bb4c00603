"""Costs, income and break-even reports.

Fees and income are aggregated per gig before any join, so joins never fan
out over slots or tickets.  Money is summed in 64-bit integers and every
division that decides a ticket count is exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import ADULT, ceil_div, is_live
from encore.operators.tickets import live_ticket_totals, ticket_totals
from encore.sources.tables import Dataset


def gig_act_fees(ds: Dataset) -> DataFrame:
    """Total agreed act fees per gigid in the slot table (null fees count 0)."""
    return ds.act_gig.groupBy("gigid").agg(
        F.sum(F.coalesce("actfee", F.lit(0))).cast("long").alias("total_act_fee"))


def gig_venue_fee(ds: Dataset) -> DataFrame:
    """Hire cost of each gig whose venue exists."""
    return ds.gig.select("gigid", "venueid").join(
        ds.venue.select("venueid", "hirecost"), "venueid").select("gigid", "venueid", "hirecost")


def gig_ticket_income(ds: Dataset) -> DataFrame:
    """Income over distinct tickets per gig, 0 when nothing is sold."""
    income = ticket_totals(ds.ticket).select("gigid", "income")
    return ds.gig.select("gigid").join(income, "gigid", "left").select(
        "gigid", F.coalesce("income", F.lit(0)).cast("long").alias("total_ticket_income"))


def gig_balance(ds: Dataset) -> DataFrame:
    """Fees, hire, total cost, income and the amount left to recover per gig
    that has slots and a known venue (cancelled gigs included)."""
    fees = gig_act_fees(ds)
    hire = gig_venue_fee(ds).select("gigid", "hirecost")
    income = ticket_totals(ds.ticket).select("gigid", "income")
    total_cost = F.col("total_act_fee") + F.col("hirecost")
    taken = F.coalesce("income", F.lit(0)).cast("long")
    return (fees.join(hire, "gigid").join(income, "gigid", "left")
            .select("gigid", "total_act_fee", "hirecost",
                    total_cost.cast("long").alias("total_cost"),
                    taken.alias("total_ticket_income"),
                    (total_cost - taken).cast("long").alias("cost_to_reimburse")))


def tickets_to_sell(ds: Dataset, price_type: str = ADULT) -> DataFrame:
    """Adult tickets each gig must still sell to break even, one row per
    distinct adult price; negative once the gig covers its cost, null for a
    zero price.  Exact integer ceiling."""
    prices = (ds.gig_ticket.filter(F.col("pricetype") == F.lit(price_type))
              .select("gigid", F.col("cost").alias("adult_price")).distinct())
    balance = gig_balance(ds).select("gigid", "cost_to_reimburse")
    return (balance.join(prices, "gigid")
            .select("gigid", "adult_price",
                    ceil_div("cost_to_reimburse", "adult_price").cast("long")
                    .alias("adult_ticket_to_sell"))
            .orderBy("gigid", "adult_price"))


def list_prices(ds: Dataset) -> DataFrame:
    """The price a booking pays per gig and exact price type (the lowest
    listed) and how many different prices the list holds for it."""
    return ds.gig_ticket.groupBy("gigid", "pricetype").agg(
        F.min("cost").alias("list_price"), F.count_distinct("cost").alias("prices"))


def average_ticket_price(ds: Dataset) -> DataFrame:
    """One row: income, count and mean price over distinct tickets of live
    gigs; the mean is null when there is no ticket."""
    totals = live_ticket_totals(ds.gig, ds.ticket).agg(
        F.coalesce(F.sum("income"), F.lit(0)).cast("long").alias("total_income"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("long").alias("tickets"))
    return totals.select(
        "total_income", "tickets",
        F.when(F.col("tickets") > 0, F.col("total_income") / F.col("tickets"))
        .cast("double").alias("average_price"))


def act_venue_costs(ds: Dataset) -> DataFrame:
    """Every venue and act pair with the combined cost of hiring both.

    The output is the full product by definition; Spark broadcasts the side
    its size statistics show to be small, and falls back to a partitioned
    product otherwise.
    """
    venue = _spread(ds.venue.select("venueid", "venuename", "hirecost", "capacity"))
    act = _spread(ds.act.select("actid", "actname", "standardfee"))
    return venue.crossJoin(act).select(
        "venueid", "actid", "venuename", "actname", "hirecost", "standardfee",
        (F.col("hirecost").cast("long") + F.col("standardfee").cast("long")).alias("total_cost"),
        "capacity")


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many parts as a shuffle has.  Venues and acts are small tables, often of a
    single part, but all their pairs would then be one task's work.  Either may be broadcast."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.columns[0])


def _dec(name: str):
    return F.col(name).cast("decimal(38,0)")


def feasible_gigs(ds: Dataset) -> DataFrame:
    """Venue and act pairs whose combined cost C can be recovered at the
    average ticket price within the venue's capacity, with the tickets needed.

    With S the income and N the number of distinct tickets of live gigs, a
    pair is feasible when capacity * S >= C * N, and needs ceil(C * N / S)
    tickets, both exact.  Empty when N is 0 or S is not positive.

    The test is rearranged per venue into the highest act fee it can carry,
    floor((capacity * S - hirecost * N) / N), computed once per venue in
    decimal(38,0); the pair condition is then a plain integer comparison,
    and the exact ceiling is computed only for the feasible pairs, in 64-bit
    integers where C * N is sure to fit.
    """
    totals = live_ticket_totals(ds.gig, ds.ticket).agg(
        F.sum("income").cast("decimal(38,0)").alias("_s"),
        F.sum("tickets_sold").cast("decimal(38,0)").alias("_n"))
    usable = totals.filter((F.col("_n") > 0) & (F.col("_s") > 0))
    headroom = _dec("capacity") * F.col("_s") - _dec("hirecost") * F.col("_n")
    # floor(a / n) for n > 0 is -ceil(-a / n).
    venues = (_spread(ds.venue.select("venueid", "venuename", "hirecost", "capacity"))
              .crossJoin(F.broadcast(usable))  # one row
              .withColumn("_max_fee", (-ceil_div(-headroom, F.col("_n"))).cast("long")))
    act = _spread(ds.act.select("actid", "actname", "standardfee"))
    pairs = (venues.withColumn("_long_n", F.col("_n").cast("long")).withColumn("_long_s", F.col("_s").cast("long"))
             .join(act, F.col("standardfee") <= F.col("_max_fee")))
    cost = F.col("hirecost").cast("long") + F.col("standardfee").cast("long")
    exact = ceil_div((_dec("hirecost") + _dec("standardfee")) * F.col("_n"), F.col("_s")).cast("long")
    # Two 32-bit costs add up to less than 2^32 in size, so the product stays below 2^63.
    required = F.when(F.col("_long_n") < 2**31, ceil_div(cost * F.col("_long_n"), F.col("_long_s"))).otherwise(exact)
    return (pairs.select("venueid", "actid", "venuename", "actname", "capacity",
                         required.alias("ticket_required"))
            .orderBy(F.col("venuename"),
                     F.try_divide(F.col("ticket_required"), F.col("capacity")).desc_nulls_last(),
                     F.col("actname"), F.col("venueid"), F.col("actid"))
            .select("venueid", "actid", "venuename", "actname", "ticket_required"))


def venue_utilisation(ds: Dataset) -> DataFrame:
    """Per venue and year of live gigs: gigs held, seats offered (capacity per
    gig), distinct tickets sold and the share of seats sold (null when no seat
    was offered).  Gigs whose venue is missing are left out."""
    sold = ticket_totals(ds.ticket).select("gigid", "tickets_sold")
    gigs = (ds.gig.filter(is_live()).select("gigid", "venueid", F.year("gigdate").alias("year"))
            .join(ds.venue.select("venueid", "venuename", "capacity"), "venueid")
            .join(sold, "gigid", "left"))
    per_venue = gigs.groupBy("venueid", "venuename", "year").agg(
        F.count(F.lit(1)).alias("gigs"),
        F.sum(F.col("capacity").cast("long")).alias("seats"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("long").alias("tickets_sold"))
    return per_venue.select(
        "venueid", "venuename", "year", "gigs", "seats", "tickets_sold",
        F.when(F.col("seats") > 0, F.col("tickets_sold") / F.col("seats")).alias("utilisation"))


def act_earnings(ds: Dataset) -> DataFrame:
    """Per act name and year of live gigs: slots played, distinct gigs and
    the sum of agreed fees (null fees count 0).  Namesakes merge by name."""
    slots = (ds.act_gig.join(ds.gig.filter(is_live()).select("gigid"), "gigid", "left_semi")
             .join(ds.act.select("actid", "actname"), "actid"))
    return slots.groupBy("actname", F.year("ontime").alias("year")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_distinct("gigid").alias("gigs"),
        F.sum(F.coalesce("actfee", F.lit(0))).cast("long").alias("fees"))
