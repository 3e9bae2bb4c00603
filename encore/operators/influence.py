"""Influence of acts, from who plays in support of whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.audience import live_headlines
from encore.operators.tickets import live_gigs
from encore.sources.storage import materialize
from encore.sources.tables import Dataset

PASSED_ON = 0.85


def act_influence(ds: Dataset, accuracy: float = 1e-5) -> DataFrame:
    """``actid``, ``actname`` and ``score`` of every act with a slot in a live gig.

    An act passes 85% of its score on to the headline acts that it supports, by the number of
    gigs; an act that supports nobody passes it on to all acts alike.  All scores add up to 1,
    and each is off by at most about ``accuracy`` of itself.
    """
    playing = (ds.act_gig.select("gigid", "actid").distinct().join(live_gigs(ds.gig), "gigid", "left_semi")
               .join(ds.act, "actid", "left_semi"))
    headline = live_headlines(ds).select("gigid", F.col("actid").alias("headliner"))
    leading = headline.withColumnRenamed("headliner", "actid")
    gigs = (playing.join(leading, ["gigid", "actid"], "left_anti").join(headline, "gigid")
            .groupBy("actid", "headliner").agg(F.count(F.lit(1)).alias("gigs")))
    gigs = materialize(gigs, "support")
    links = materialize(gigs.join(gigs.groupBy("actid").agg(F.sum("gigs").alias("all")), "actid")
                        .select("actid", "headliner", (F.col("gigs") / F.col("all")).alias("share")), "support-shares")
    scores = _passed_on(playing.select("actid").distinct(), links, accuracy)
    return scores.join(ds.act.select("actid", "actname"), "actid").select("actid", "actname", "score")


def _passed_on(acts: DataFrame, links: DataFrame, accuracy: float) -> DataFrame:
    """``actid``, ``score``: every act starts with 1, and what it gets is passed on again and again.

    What acts without links pass to all alike only scales the sums, so it is left out and the
    sums are scaled to 1 at the end.  If every act gets between ``low`` and ``high`` times what
    it got two passes before (acts may support each other in turn), so it does in all later
    passes.  This bounds what is still to come, and the passes end when the bounds are close, or
    when no act gets more than ``accuracy``.
    """
    none, one = F.lit(0.0), F.lit(1.0)
    state = acts.select("actid", one.alias("total"), one.alias("got"), none.alias("before"), none.alias("older"))
    while True:
        received = state.join(links, "actid").select(
            "headliner", none, PASSED_ON * F.col("got") * F.col("share"), none, none)
        kept = state.select("actid", "total", none.alias("got"), F.col("got").alias("before"), F.col("before").alias("older"))
        state = materialize(kept.union(received).groupBy("actid").agg(
            (F.sum("total") + F.sum("got")).alias("total"), *(F.sum(c).alias(c) for c in ("got", "before", "older"))), "influence")
        recent = F.col("got") + F.col("before")
        change = F.when(F.col("older") > 0, F.col("got") / F.col("older"))
        low, high, most, part = state.agg(F.min(change), F.max(change), F.max("got"), F.max(recent / F.col("total"))).first()
        later = 0.0
        if (most or 0) <= accuracy:
            break
        if high is not None and high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            later = (least + greatest) / 2
            if part * (greatest - least) / 2 <= accuracy:
                break
    whole = F.col("total") + recent * later
    everything = state.agg(F.sum(whole).alias("everything"))
    return state.crossJoin(F.broadcast(everything)).select("actid", (whole / F.col("everything")).alias("score"))
