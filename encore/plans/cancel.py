"""Apply a table of act cancellations in call order.

Outcome: ACT_NOT_FOUND (no act of exactly that name; the lowest actid wins
among namesakes), GIG_NOT_FOUND (unknown gig, or no slot left), ACT_NOT_IN_GIG,
else the act's slots go and the outcome is CANCELLED_HEADLINE (the act held a
slot at the gig's latest ontime), CANCELLED_RULES (what is left breaks a
rule) or ACT_REMOVED.  Cancelling sets the status to 'Cancelled' and every
ticket of the gig to cost 0.

No loop over requests is needed: a removal always succeeds on the first
request that names an act holding slots in a known gig, so each slot gets
``removed_at`` = that request's id.  Request ``r`` then sees the slots with
``removed_at`` null or ``>= r`` before it acts, and those with ``removed_at``
null or ``> r`` after.  Requests are joined to their gig's slots (line-ups
are short) and the rules run partitioned by request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import CANCELLED
from encore.operators.lookups import act_ids
from encore.operators.schedule import first_violation, flag_rules, sequence_slots
from encore.operators.tickets import distinct_tickets, ticket_totals
from encore.plans import outcomes as O
from encore.plans.outcomes import Keep, as_is
from encore.sources.tables import Dataset, one_per_request


@dataclass(frozen=True)
class Cancellations:
    outcomes: DataFrame  # request_id, gigid, actid, outcome
    refunds: DataFrame   # request_id, gigid, ticketid, customeremail
    dataset: Dataset


def _removals(ds: Dataset, req: DataFrame) -> DataFrame:
    """(gigid, actid, removed_at): the first request naming each act of a known gig."""
    return (req.filter(F.col("actid").isNotNull() & F.col("_known"))
            .groupBy("gigid", "actid").agg(F.min("request_id").alias("removed_at")))


def judge_cancellations(ds: Dataset, requests: DataFrame,
                        tickets_before: DataFrame | None = None,
                        keep: Keep = as_is,
                        totals: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcomes, removals).

    ``tickets_before`` optionally holds (request_id, extra) = tickets added to
    the request's gig by earlier calls, counted by the capacity rule.
    ``keep`` may materialise the judged outcomes, which every change and
    the refund list are derived from.  ``totals`` may hold the ticket totals
    per gig if they are known.
    """
    req = (one_per_request(requests).select("request_id", "gigid", "actname")
           .join(act_ids(ds.act).select("actname", "actid"), "actname", "left")
           .join(ds.gig.select("gigid", "gigdate", "venueid").withColumn("_known", F.lit(True)),
                 "gigid", "left")
           .withColumn("_known", F.coalesce("_known", F.lit(False))))
    removals = _removals(ds, req)
    slots = ds.act_gig.select("gigid", "actid", "ontime", "duration").join(
        removals, ["gigid", "actid"], "left")
    candidates = req.filter(F.col("actid").isNotNull() & F.col("_known")).select(
        "request_id", "gigid", "gigdate", "venueid")
    pairs = candidates.join(slots, "gigid")
    r = F.col("request_id")
    seen_before = F.col("removed_at").isNull() | (F.col("removed_at") >= r)
    own = F.col("removed_at") == r
    per_request = pairs.groupBy("request_id").agg(
        F.count(F.when(seen_before, F.lit(1))).alias("_before"),
        F.max(F.when(seen_before, F.col("ontime"))).alias("_latest"),
        F.max(F.when(own, F.col("ontime"))).alias("_own_latest"))
    headline = F.col("_own_latest") == F.col("_latest")
    to_check = per_request.filter(F.col("_own_latest").isNotNull() & ~headline).select("request_id")
    # Line-up left after the request, counting only slots of existing acts.
    left_after = (pairs.join(to_check, "request_id", "left_semi")
                  .filter(F.col("removed_at").isNull() | (F.col("removed_at") > r))
                  .join(ds.act.select("actid"), "actid", "left_semi"))
    load = _load_at_request(ds, candidates, tickets_before, totals)
    seq = sequence_slots(left_after, key="request_id", start="gigdate").join(
        load, "request_id", "left")
    broken = first_violation(flag_rules(seq, F.col("_overloaded")), key="request_id").select(
        "request_id", F.col("rule").alias("_rule"))
    judged = (req.join(per_request, "request_id", "left").join(broken, "request_id", "left"))
    outcome = (F.when(F.col("actid").isNull(), F.lit(O.ACT_NOT_FOUND))
               .when(~F.col("_known") | (F.coalesce("_before", F.lit(0)) == 0),
                     F.lit(O.GIG_NOT_FOUND))
               .when(F.col("_own_latest").isNull(), F.lit(O.ACT_NOT_IN_GIG))
               .when(headline, F.lit(O.CANCELLED_HEADLINE))
               .when(F.col("_rule").isNotNull(), F.lit(O.CANCELLED_RULES))
               .otherwise(F.lit(O.ACT_REMOVED)))
    outcomes = judged.select("request_id", "gigid", "actid", outcome.alias("outcome"))
    return keep(outcomes), removals


def _load_at_request(ds: Dataset, candidates: DataFrame,
                     tickets_before: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    """(request_id, _overloaded): tickets of the gig at the request > capacity."""
    # Tickets are totalled first, so that a gig with many tickets stays spread over tasks.
    totals = ticket_totals(ds.ticket) if totals is None else totals
    sold = (totals.join(candidates.select("gigid").distinct(), "gigid", "left_semi")
            .select("gigid", F.col("tickets_sold").alias("_sold")))
    load = (candidates.select("request_id", "gigid", "venueid")
            .join(ds.venue.select("venueid", "capacity"), "venueid", "left")
            .join(sold, "gigid", "left"))
    extra = F.lit(0)
    if tickets_before is not None:
        load = load.join(tickets_before.select("request_id", "extra"), "request_id", "left")
        extra = F.coalesce("extra", F.lit(0))
    tickets = F.coalesce("_sold", F.lit(0)) + extra
    return load.select("request_id", F.coalesce(tickets > F.col("capacity"), F.lit(False))
                       .alias("_overloaded"))


def apply_cancellations(ds: Dataset, judged: DataFrame, removals: DataFrame) -> Dataset:
    """The dataset after the removals, status changes and refunds."""
    removed = removals.join(
        judged.filter(F.col("outcome").isin(*O.REMOVING))
        .select(F.col("request_id").alias("removed_at")), "removed_at", "left_semi")
    act_gig = ds.act_gig.join(removed.select("gigid", "actid"), ["gigid", "actid"], "left_anti")
    cancelled = cancelled_gigs(judged)
    gig = set_cancelled(ds.gig, cancelled)
    ticket = zero_costs(ds.ticket, cancelled)
    return ds.replace(act_gig=act_gig, gig=gig, ticket=ticket)


def cancelled_gigs(judged: DataFrame) -> DataFrame:
    """Distinct gigids that some request cancels."""
    return judged.filter(F.col("outcome").isin(*O.CANCELLING)).select("gigid").distinct()


def set_cancelled(gig: DataFrame, cancelled: DataFrame) -> DataFrame:
    """gig with status 'Cancelled' for the given gigids, every other value unchanged."""
    marked = cancelled.select("gigid", F.lit(True).alias("_cancel"))
    return gig.join(marked, "gigid", "left").select(
        "gigid", "venueid", "gigtitle", "gigdate",
        F.when(F.col("_cancel"), F.lit(CANCELLED)).otherwise(F.col("gigstatus")).alias("gigstatus"))


def zero_costs(ticket: DataFrame, gigs: DataFrame) -> DataFrame:
    """ticket with cost 0 for every ticket of the given gigids."""
    marked = gigs.select("gigid", F.lit(True).alias("_zero"))
    return ticket.join(marked, "gigid", "left").select(
        "ticketid", "gigid", "pricetype",
        F.when(F.col("_zero"), F.lit(0)).otherwise(F.col("cost")).alias("cost"),
        "customername", "customeremail")


def refund_list(ticket: DataFrame, judged: DataFrame) -> DataFrame:
    """Per cancelling request, one row per distinct ticket of its gig."""
    cancelling = judged.filter(F.col("outcome").isin(*O.CANCELLING)).select("request_id", "gigid")
    wanted = ticket.join(cancelling.select("gigid").distinct(), "gigid", "left_semi")
    holders = distinct_tickets(wanted).select("gigid", "ticketid", "customeremail")
    return cancelling.join(holders, "gigid").select("request_id", "gigid", "ticketid",
                                                    "customeremail")


def cancel_acts(ds: Dataset, requests: DataFrame, keep: Keep = as_is) -> Cancellations:
    judged, removals = judge_cancellations(ds, requests, keep=keep)
    return Cancellations(judged, refund_list(ds.ticket, judged),
                         apply_cancellations(ds, judged, removals))
