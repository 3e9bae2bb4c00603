"""Apply a table of gig proposals.

Each proposal is judged on its own: EMPTY_LINEUP, VENUE_NOT_FOUND,
INVALID_VALUE, ACT_NOT_FOUND, then the first of schedule rules 1-4 broken by
its line-up (the gig starts at the first *listed* slot), else ACCEPTED.
Nothing is written before every proposal is judged; only accepted proposals
add a gig, one adult price and their slots, so a rejected proposal leaves no
trace -- the set-based form of a transaction rolled back.

Proposals are exploded into one row per listed slot; line-ups are short, so
the rule windows partitioned by request stay small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import ADULT, GOING_AHEAD, longer_than
from encore.functions.ranking import global_rank
from encore.operators.lookups import venue_ids
from encore.operators.schedule import first_violation, flag_rules, sequence_slots
from encore.plans import outcomes as O
from encore.plans.outcomes import Keep, as_is
from encore.sources.tables import Dataset, one_per_request


@dataclass(frozen=True)
class Organised:
    outcomes: DataFrame   # request_id, outcome, gigid (new id when ACCEPTED)
    new_slots: DataFrame  # request_id, slot, actid, actfee, ontime, duration of accepted gigs
    dataset: Dataset
    added: Dataset        # only the appended gig, gig_ticket and act_gig rows


def assign_gig_ids(gig: DataFrame, proposals: DataFrame) -> DataFrame:
    """(request_id, gigid): new keys above every existing gigid, strictly
    increasing with request_id, independent of partitioning."""
    ids = proposals.select("request_id").distinct()
    top = gig.agg(F.coalesce(F.max("gigid"), F.lit(0)).alias("_top"))
    ranked = global_rank(ids, [F.col("request_id")], name="_n")
    return ranked.crossJoin(F.broadcast(top)).select(
        "request_id", (F.col("_top") + F.col("_n")).alias("gigid"))


def listed_slots(proposals: DataFrame) -> DataFrame:
    """One row per listed slot: request_id, slot (1-based), and its fields."""
    return proposals.select("request_id", F.posexplode("slots").alias("_pos", "_s")).select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("slot"),
        F.col("_s.actid").alias("actid"), F.col("_s.actfee").alias("actfee"),
        F.col("_s.ontime").alias("ontime"), F.col("_s.duration").alias("duration"))


def judge_proposals(ds: Dataset, proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(judged proposals, their listed slots)."""
    p = one_per_request(proposals).join(
        venue_ids(ds.venue).select("venuename", "venueid"), "venuename", "left")
    slots = listed_slots(p)
    known_acts = ds.act.select("actid").distinct().withColumn("_act_known", F.lit(True))
    slot_bad = (F.col("actid").isNull() | F.col("actfee").isNull() | F.col("ontime").isNull()
                | F.col("duration").isNull() | (F.col("actfee") < 0) | (F.col("duration") < 0))
    checked = slots.join(known_acts, "actid", "left")
    per_request = checked.groupBy("request_id").agg(
        F.max(F.coalesce(slot_bad, F.lit(True))).alias("_bad_slot"),
        F.max(F.col("_act_known").isNull()).alias("_missing_act"),
        F.min(F.when(F.col("slot") == 1, F.col("ontime"))).alias("_gigdate"))
    fit = per_request.filter(~F.col("_bad_slot") & ~F.col("_missing_act")).select(
        "request_id", "_gigdate")
    seq = sequence_slots(slots.join(fit, "request_id"), key="request_id", start="_gigdate")
    broken = first_violation(flag_rules(seq), key="request_id", rules=4).select(
        "request_id", F.col("rule").alias("_rule"))
    judged = p.join(per_request, "request_id", "left").join(broken, "request_id", "left")
    empty = F.col("slots").isNull() | (F.size("slots") == 0)
    invalid = (F.col("gigtitle").isNull() | longer_than("gigtitle", O.MAX_TEXT)
               | F.col("adult_price").isNull() | (F.col("adult_price") < 0)
               | F.coalesce(F.col("_bad_slot"), F.lit(True)))
    outcome = (F.when(empty, F.lit(O.EMPTY_LINEUP))
               .when(F.col("venueid").isNull(), F.lit(O.VENUE_NOT_FOUND))
               .when(invalid, F.lit(O.INVALID_VALUE))
               .when(F.col("_missing_act"), F.lit(O.ACT_NOT_FOUND))
               .when(F.col("_rule").isNotNull(), F.col("_rule"))
               .otherwise(F.lit(O.ACCEPTED)))
    return judged.withColumn("outcome", outcome), slots


def added_rows(ds: Dataset, accepted: DataFrame) -> Dataset:
    """The gig, adult price and slots of each accepted proposal (with its ``gigid``), in
    the tables they belong to."""
    slots = listed_slots(accepted).join(accepted.select("request_id", "gigid"), "request_id")
    return ds.replace(
        gig=accepted.select("gigid", "venueid", "gigtitle", F.col("_gigdate").alias("gigdate"),
                            F.lit(GOING_AHEAD).alias("gigstatus")),
        gig_ticket=accepted.select("gigid", F.lit(ADULT).alias("pricetype"), F.col("adult_price").alias("cost")),
        act_gig=slots.select("actid", "gigid", "actfee", "ontime", "duration"))


def organise_gigs(ds: Dataset, proposals: DataFrame, keep: Keep = as_is) -> Organised:
    """Judge every proposal and add each accepted gig, its adult price and slots.

    ``keep`` may materialise the judged proposals (for example with an eager
    checkpoint) when several outputs are written from them.
    """
    judged, slots = judge_proposals(ds, proposals)
    ids = assign_gig_ids(ds.gig, judged)
    judged = keep(judged.join(ids, "request_id"))
    is_accepted = F.col("outcome") == F.lit(O.ACCEPTED)
    results = judged.select("request_id", "outcome",
                            F.when(is_accepted, F.col("gigid")).alias("gigid"))
    accepted = judged.filter(is_accepted)
    new_slots = slots.join(accepted.select("request_id"), "request_id", "left_semi")
    added = added_rows(ds, accepted)
    dataset = ds.replace(
        gig=ds.gig.unionByName(added.gig),
        gig_ticket=ds.gig_ticket.unionByName(added.gig_ticket),
        act_gig=ds.act_gig.unionByName(added.act_gig))
    return Organised(results, new_slots.select("request_id", "slot", "actid", "actfee", "ontime",
                                               "duration"), dataset, added)
