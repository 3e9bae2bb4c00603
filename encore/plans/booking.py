"""Apply a table of booking requests in call order.

Outcome, the first that applies: GIG_NOT_FOUND, PRICETYPE_NOT_FOUND,
NO_AVAILABLE_SEAT, INVALID_VALUE, ACCEPTED.  All price types share the
venue's capacity; a gig whose venue is missing has no limit; cancelled gigs
still sell.  A rejected request takes no seat, so a request finds a seat
exactly when ``sold + earlier valid requests of the gig < capacity`` -- the
same answer as applying the requests one at a time.

The running count of earlier valid requests per gig is computed with
:func:`encore.functions.ranking.preceding_count`, which splits a hot gig
into chunks instead of sending all its requests to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import longer_than
from encore.functions.ranking import global_rank, preceding_count
from encore.operators.tickets import ticket_totals
from encore.plans import outcomes as O
from encore.plans.outcomes import Keep, as_is
from encore.sources.tables import Dataset, one_per_request


@dataclass(frozen=True)
class Bookings:
    outcomes: DataFrame      # request_id, gigid, pricetype, customer fields, outcome, cost
    new_tickets: DataFrame   # rows appended to ticket, with their request_id
    dataset: Dataset         # the dataset with the new tickets appended


def gig_seats(ds: Dataset, gigs: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """(gigid, capacity, sold) for every gig, or only for the gigids in
    ``gigs``; capacity null when the venue is missing.  ``totals`` may hold
    the ticket totals if they are known.  Tickets are totalled before gigs are
    chosen, so that a gig with many tickets stays spread over tasks."""
    gig, totals = ds.gig, ticket_totals(ds.ticket) if totals is None else totals
    if gigs is not None:
        wanted = gigs.select("gigid").distinct()
        totals = totals.join(wanted, "gigid", "left_semi")
        gig = gig.join(wanted, "gigid", "left_semi")
    sold = totals.select("gigid", F.col("tickets_sold").alias("sold"))
    return (gig.select("gigid", "venueid")
            .join(ds.venue.select("venueid", "capacity"), "venueid", "left")
            .join(sold, "gigid", "left")
            .select("gigid", "capacity", F.coalesce("sold", F.lit(0)).cast("long").alias("sold")))


def price_list(ds: Dataset) -> DataFrame:
    """(gigid, pricetype, price): the lowest listed cost per exact price type."""
    return ds.gig_ticket.groupBy("gigid", "pricetype").agg(F.min("cost").alias("price"))


def judge_bookings(ds: Dataset, requests: DataFrame, keep: Keep = as_is,
                   totals: DataFrame | None = None) -> DataFrame:
    """One outcome row per distinct request_id.  ``keep`` may materialise the
    requests joined to their gig, seats and price, which the running count
    reads three times."""
    req = one_per_request(requests).select("request_id", "gigid", "customername",
                                           "customeremail", "pricetype")
    seats = gig_seats(ds, req, totals).withColumn("_known", F.lit(True))
    r = (req.join(seats, "gigid", "left")
         .join(price_list(ds), ["gigid", "pricetype"], "left"))
    invalid = (F.col("customername").isNull() | F.col("customeremail").isNull()
               | longer_than("customername", O.MAX_TEXT) | longer_than("customeremail", O.MAX_TEXT))
    r = keep(r.withColumn("_invalid", F.coalesce(invalid, F.lit(True))))
    listed = F.col("_known").isNotNull() & F.col("price").isNotNull()
    candidates = preceding_count(
        r.filter(listed).withColumn("_valid", F.when(F.col("_invalid"), 0).otherwise(1)),
        group="gigid", order="request_id", flag="_valid", name="_valid_before").drop("_valid")
    others = r.filter(~listed).withColumn("_valid_before", F.lit(None).cast("long"))
    judged = candidates.unionByName(others)
    full = F.col("capacity").isNotNull() & (F.col("sold") + F.col("_valid_before")
                                            >= F.col("capacity"))
    outcome = (F.when(F.col("_known").isNull(), F.lit(O.GIG_NOT_FOUND))
               .when(F.col("price").isNull(), F.lit(O.PRICETYPE_NOT_FOUND))
               .when(full, F.lit(O.NO_AVAILABLE_SEAT))
               .when(F.col("_invalid"), F.lit(O.INVALID_VALUE))
               .otherwise(F.lit(O.ACCEPTED)))
    return judged.select(
        "request_id", "gigid", "pricetype", "customername", "customeremail",
        outcome.alias("outcome"),
        F.when(outcome == F.lit(O.ACCEPTED), F.col("price")).alias("cost"))


def new_ticket_rows(ticket: DataFrame, accepted: DataFrame) -> DataFrame:
    """Tickets for accepted requests: ids above every existing ticketid,
    increasing with request_id (max existing id + rank of the request)."""
    top = ticket.agg(F.coalesce(F.max("ticketid"), F.lit(0)).alias("_top"))
    ranked = global_rank(accepted.select("request_id", "gigid", "pricetype", "cost",
                                         "customername", "customeremail"),
                         [F.col("request_id")], name="_n")
    return (ranked.crossJoin(F.broadcast(top))  # one row
            .select("request_id", (F.col("_top") + F.col("_n")).alias("ticketid"), "gigid",
                    "pricetype", "cost", "customername", "customeremail"))


def book_tickets(ds: Dataset, requests: DataFrame, keep: Keep = as_is) -> Bookings:
    """Judge every request and append one ticket per accepted request."""
    judged = keep(judge_bookings(ds, requests, keep))
    accepted = judged.filter(F.col("outcome") == F.lit(O.ACCEPTED))
    tickets = new_ticket_rows(ds.ticket, accepted)
    appended = ds.ticket.unionByName(tickets.drop("request_id"))
    return Bookings(judged, tickets, ds.replace(ticket=appended))
