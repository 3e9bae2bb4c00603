"""Replay proposals, bookings and cancellations as one log in request_id order.

The three kinds interact only in two ways, which keeps the replay set-based:

* gigs created by proposals are invisible to bookings and cancellations, and
  cancellations change neither seats nor prices, so proposals and bookings
  are judged exactly as on their own;
* bookings add tickets, which a later cancellation's capacity rule counts and
  which it refunds only when they existed before it.

Tickets added before each cancellation come from a running count over the
merged (booking, cancellation) log per gig, split into chunks for hot gigs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import preceding_count
from encore.plans import outcomes as O
from encore.plans.outcomes import Keep, as_is
from encore.plans.booking import judge_bookings, new_ticket_rows
from encore.plans.cancel import cancelled_gigs, judge_cancellations, set_cancelled, zero_costs
from encore.plans.organise import organise_gigs
from encore.sources.tables import Dataset, one_per_request

PROPOSAL, BOOKING, CANCEL = "proposal", "booking", "cancel"


@dataclass(frozen=True)
class Replayed:
    outcomes: DataFrame   # kind, request_id, outcome
    dataset: Dataset      # final tables
    bookings: DataFrame   # booking outcomes with gigid
    cancels: DataFrame    # cancellation outcomes with gigid


def judge_changes(ds: Dataset, bookings: DataFrame, cancels: DataFrame, keep: Keep = as_is,
                  totals: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Outcomes of bookings and of cancellations in one call order.  ``totals`` may hold
    the ticket totals per gig if they are known."""
    booked = keep(judge_bookings(ds, bookings, keep, totals))
    accepted = booked.filter(F.col("outcome") == F.lit(O.ACCEPTED)).select("request_id", "gigid")
    cancel_rows = one_per_request(cancels)
    log = (accepted.select("gigid", "request_id", F.lit(1).alias("_booking"))
           .unionByName(cancel_rows.select("gigid", "request_id", F.lit(0).alias("_booking"))))
    before = (preceding_count(log, group="gigid", order="request_id", flag="_booking",
                              name="extra")
              .filter(F.col("_booking") == 0).select("request_id", "extra"))
    judged, _ = judge_cancellations(ds, cancel_rows, tickets_before=before, keep=keep, totals=totals)
    return booked, judged


def changed_tables(ds: Dataset, added: Dataset, new_tickets: DataFrame, cancels: DataFrame) -> Dataset:
    """The tables after all changes: rows ``added`` by proposals, ``new_tickets`` with the
    request_id that booked them, and the outcomes of cancellations (with ``actid``)."""
    removed = cancels.filter(F.col("outcome").isin(*O.REMOVING)).select("gigid", "actid")
    act_gig = (ds.act_gig.join(removed, ["gigid", "actid"], "left_anti")
               .unionByName(added.act_gig))
    cancelled = cancelled_gigs(cancels)
    last_cancel = (cancels.filter(F.col("outcome").isin(*O.CANCELLING))
                   .groupBy("gigid").agg(F.max("request_id").alias("_last_cancel")))
    new = new_tickets.join(last_cancel, "gigid", "left").select(
        "ticketid", "gigid", "pricetype",
        F.when(F.col("_last_cancel") > F.col("request_id"), F.lit(0)).otherwise(F.col("cost"))
        .alias("cost"), "customername", "customeremail")
    return ds.replace(gig=set_cancelled(ds.gig, cancelled).unionByName(added.gig), act_gig=act_gig,
                      gig_ticket=ds.gig_ticket.unionByName(added.gig_ticket),
                      ticket=zero_costs(ds.ticket, cancelled).unionByName(new))


def replay(ds: Dataset, proposals: DataFrame, bookings: DataFrame,
           cancels: DataFrame, keep: Keep = as_is) -> Replayed:
    """Outcomes of the whole log and the final tables; ``keep`` may
    materialise the judged requests of each kind."""
    organised = organise_gigs(ds, proposals, keep)
    booked, judged = judge_changes(ds, bookings, cancels, keep)
    tickets = new_ticket_rows(ds.ticket, booked.filter(F.col("outcome") == F.lit(O.ACCEPTED)))
    outcomes = (organised.outcomes.select(F.lit(PROPOSAL).alias("kind"), "request_id", "outcome")
                .unionByName(booked.select(F.lit(BOOKING).alias("kind"), "request_id", "outcome"))
                .unionByName(judged.select(F.lit(CANCEL).alias("kind"), "request_id", "outcome")))
    return Replayed(outcomes, changed_tables(ds, organised.added, tickets, judged), booked, judged)


def touched_gigs(ds: Dataset, replayed: Replayed) -> DataFrame:
    """Existing gigs named by an accepted booking or an effective cancellation."""
    booked = replayed.bookings.filter(F.col("outcome") == F.lit(O.ACCEPTED)).select("gigid")
    cancelled = replayed.cancels.filter(F.col("outcome").isin(*O.REMOVING)).select("gigid")
    return booked.unionByName(cancelled).distinct().join(ds.gig.select("gigid"), "gigid",
                                                         "left_semi")
