"""Refund the tickets of cancelled gigs that still carry a price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import CANCELLED
from encore.operators.tickets import distinct_tickets
from encore.plans.cancel import zero_costs
from encore.sources.tables import Dataset


def cancelled_gig_ids(gig: DataFrame) -> DataFrame:
    """Gigs whose status is exactly 'Cancelled'."""
    return gig.filter(F.col("gigstatus") == F.lit(CANCELLED)).select("gigid")


def refund_tickets(ds: Dataset) -> tuple[DataFrame, DataFrame]:
    """(refunds, new ticket table).

    refunds: one row per distinct ticket of a cancelled gig whose cost is not
    0, with the amount refunded and the holder's email.  The new ticket table
    has those costs set to 0 and every other row unchanged.
    """
    cancelled = cancelled_gig_ids(ds.gig)
    refunds = (distinct_tickets(ds.ticket.join(cancelled, "gigid", "left_semi"))
               .filter(F.col("cost") != 0)
               .select("ticketid", "gigid", "customeremail", F.col("cost").alias("refunded")))
    return refunds, zero_costs(ds.ticket, cancelled)
