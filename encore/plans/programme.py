"""The most profitable set of gig proposals that fit together at each venue.

Proposals are judged as when they are organised; accepted ones that run while a live gig does at
their venue are out.  The others are chosen by weighted interval scheduling: in order of their
end, each either joins the best set that has ended when it starts, or is left out.

A venue's days are cut apart at every midnight at which none of its proposals is running.  What
is best on either side doesn't depend on the other, so days are decided in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import is_live, plus_minutes
from encore.operators.attendance import gig_times
from encore.plans import outcomes as O
from encore.plans.organise import judge_proposals
from encore.sources.storage import materialize
from encore.sources.tables import Dataset


def best_programme(ds: Dataset, proposals: DataFrame) -> DataFrame:
    """Per acceptable proposal: ``request_id``, ``venueid``, ``profit`` of a full house, whether it
    is ``chosen``, and ``best_profit``, the highest total of any programme of its venue."""
    candidates = materialize(_candidates(ds, proposals), "candidates")
    open_ = candidates.join(_clashing(ds, candidates), "request_id", "left_anti")
    chosen = choose(open_).select("request_id", F.lit(True).alias("_chosen"))
    marked = materialize(candidates.join(chosen, "request_id", "left").select(
        "request_id", "venueid", "profit", F.coalesce("_chosen", F.lit(False)).alias("chosen")), "programme")
    totals = marked.groupBy("venueid").agg(
        F.coalesce(F.sum(F.when(F.col("chosen"), F.col("profit"))), F.lit(0)).cast("long").alias("best_profit"))
    return marked.join(totals, "venueid").select("request_id", "venueid", "profit", "chosen", "best_profit")


def _candidates(ds: Dataset, proposals: DataFrame) -> DataFrame:
    """``request_id``, ``venueid``, ``started``, ``ended`` and ``profit`` of accepted proposals."""
    judged, _ = judge_proposals(ds, proposals)
    fees = F.aggregate("slots", F.lit(0).cast("long"), lambda total, slot: total + slot["actfee"])
    ended = F.array_max(F.transform("slots", lambda slot: plus_minutes(slot["ontime"], slot["duration"])))
    house = F.col("capacity").cast("long") * F.col("adult_price")
    return (judged.filter(F.col("outcome") == O.ACCEPTED).join(ds.venue.select("venueid", "capacity", "hirecost"), "venueid")
            .select("request_id", "venueid", F.col("_gigdate").alias("started"), ended.alias("ended"),
                    (house - fees - F.col("hirecost")).alias("profit")))


def _days(start: str, end: str):
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def _clashing(ds: Dataset, candidates: DataFrame) -> DataFrame:
    """Ids of candidates that overlap a live gig at their venue."""
    live = gig_times(ds.gig.filter(is_live()), ds.act_gig).select(
        "venueid", F.col("started").alias("_from"), F.col("ended").alias("_to")).distinct()
    return (candidates.filter("started < ended").withColumn("day", _days("started", "ended"))
            .join(live.withColumn("day", _days("_from", "_to")), ["venueid", "day"])
            .filter("started < _to and _from < ended").select("request_id").distinct())


def choose(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` (``request_id``, ``venueid``, ``started``, ``ended``, ``profit``)
    that earn most together at each venue without overlapping.

    Those that end no later than they start overlap nothing.  None that earns nothing is chosen.
    """
    useful = candidates.filter("profit > 0")
    timed = useful.filter("started < ended").withColumn("day", F.to_date("started"))
    # A day is joined to the next one if a proposal that started on or before it runs past midnight.
    last = F.to_date(F.col("ended") - F.expr("INTERVAL '0.000001' SECOND"))
    in_order = Window.partitionBy("venueid").orderBy("day")  # a row for each day of a venue
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = (timed.groupBy("venueid", "day").agg(F.max(last).alias("last"))
            .withColumn("apart", F.coalesce(F.col("day") > F.max("last").over(before), F.lit(True)))
            .withColumn("part", F.sum(F.col("apart").cast("int")).over(in_order)).select("venueid", "day", "part"))
    parts = (timed.join(days, ["venueid", "day"]).repartition("venueid", "part").sortWithinPartitions("venueid", "part", "ended")
             .select("venueid", "part", "request_id", "profit", "started", "ended"))
    return parts.mapInArrow(_best_sets, "request_id long").union(useful.filter("started >= ended").select("request_id"))


def _best_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the best set of each part; rows of a part follow each other in order of their end."""
    rows = (row for batch in batches for row in zip(*(c.cast(pa.int64()).to_pylist() for c in batch.columns)))
    for _, part in groupby(rows, lambda row: row[:2]):
        _, _, ids, profit, started, ended = zip(*part)
        fits = np.searchsorted(ended, started, side="right")  # how many have ended when each starts
        best = [0]
        for i, worth in enumerate(profit):
            best.append(max(best[i], worth + best[fits[i]]))
        chosen, i = [], len(ids)
        while i:
            if best[i] > best[i - 1]:
                chosen.append(ids[i - 1])
                i = fits[i - 1]
            else:
                i -= 1
        yield pa.record_batch({"request_id": pa.array(chosen, pa.int64())})
