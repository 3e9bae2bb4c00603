"""What audiences paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.audience import live_headlines
from encore.sources.tables import Dataset


def ticket_price_quantiles(ds: Dataset) -> DataFrame:
    """Per headline act name and year of live gigs: distinct tickets, and the lowest price that a
    quarter, half and three quarters of them don't exceed.  Each is a price that somebody paid.

    Tickets are counted per gig and price before they meet the acts, so that quantiles are read
    from a few distinct prices, however many tickets an act has sold.
    """
    tickets = ds.ticket.groupBy("gigid", "ticketid").agg(F.max("cost").alias("cost"))
    per_price = tickets.groupBy("gigid", "cost").agg(F.count(F.lit(1)).alias("tickets"))
    headlines = live_headlines(ds).select("gigid", "actname", "year").distinct()
    prices = headlines.join(per_price, "gigid").groupBy("actname", "year", "cost").agg(F.sum("tickets").alias("n"))
    group = Window.partitionBy("actname", "year")
    up_to = prices.withColumn("up_to", F.sum("n").over(group.orderBy("cost"))).withColumn("tickets", F.sum("n").over(group))
    lowest = lambda quarters: F.min(F.when(4 * F.col("up_to") >= quarters * F.col("tickets"), F.col("cost")))
    return up_to.groupBy("actname", "year").agg(
        F.max("tickets").cast("long").alias("tickets"), lowest(1).alias("lower_quartile"), lowest(2).alias("median"),
        lowest(3).alias("upper_quartile"))
