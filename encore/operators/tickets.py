"""Ticket aggregates shared by the reports.

Repeated ticket rows share their ticketid and are copies of one sale, so
every count and sum here is over distinct ticketid values.  The de-duplication
is an aggregation on (gigid, ticketid) carrying only the cost, followed by a
per-gig aggregation whose partial (map-side) step keeps a hot gig cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import is_live


def distinct_tickets(ticket: DataFrame) -> DataFrame:
    """One row per ticketid (copies dropped)."""
    return ticket.dropDuplicates(["ticketid"])


def sales_by_customer(ticket: DataFrame) -> DataFrame:
    """(gigid, customername, customeremail, tickets, income) over distinct tickets.  The reports
    take this summary in place of the ticket table; null names are a customer like any other."""
    customer = ["gigid", "customername", "customeremail"]
    per_ticket = ticket.groupBy(*customer, "ticketid").agg(F.max("cost").alias("cost"))
    return per_ticket.groupBy(*customer).agg(F.count(F.lit(1)).alias("tickets"), F.sum("cost").cast("long").alias("income"))


def is_summary(ticket: DataFrame) -> bool:
    """Whether ``ticket`` was made by :func:`sales_by_customer`."""
    return "ticketid" not in ticket.columns


def ticket_totals(ticket: DataFrame) -> DataFrame:
    """(gigid, tickets_sold, income) over distinct tickets, for gigs with tickets."""
    if is_summary(ticket):
        return ticket.groupBy("gigid").agg(F.sum("tickets").alias("tickets_sold"), F.sum("income").cast("long").alias("income"))
    per_ticket = ticket.groupBy("gigid", "ticketid").agg(F.max("cost").alias("cost"))
    return per_ticket.groupBy("gigid").agg(
        F.count(F.lit(1)).alias("tickets_sold"),
        F.sum("cost").cast("long").alias("income"))


def live_gigs(gig: DataFrame) -> DataFrame:
    """Ids of live gigs: status present and not exactly 'Cancelled'."""
    return gig.filter(is_live()).select("gigid")


def live_ticket_totals(gig: DataFrame, ticket: DataFrame) -> DataFrame:
    """ticket_totals restricted to live gigs."""
    return ticket_totals(ticket).join(live_gigs(gig), "gigid", "left_semi")
