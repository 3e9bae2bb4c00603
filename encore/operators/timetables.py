"""Timetables beyond the rules of a single slot: repaired start times, and acts and venues
that are wanted in two places at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import is_live, plus_minutes
from encore.operators.schedule import MAX_GAP_MINUTES, MAX_SLOT_MINUTES
from encore.sources.storage import materialize
from encore.sources.tables import Dataset


def repair_timetables(ds: Dataset) -> DataFrame:
    """The slots of live gigs with a ``new_ontime`` that leaves no overlap and no long gap.

    Order and durations stay.  Each slot starts as near its own time as it can, which is
    between the new end of the slot before (the gig's start for the first) and 20 minutes
    after it.  ``fits`` tells whether the whole new line-up also keeps to the longest
    duration and to one calendar day per slot.  ``actfee`` and ``duration`` are passed on.
    """
    live = ds.gig.filter(is_live()).select("gigid", "gigdate")
    lineups = (ds.act_gig.join(ds.act, "actid", "left_semi").join(live, "gigid")
               .groupBy("gigid", "gigdate")
               .agg(F.sort_array(F.collect_list(F.struct("ontime", "duration", "actid", "actfee"))).alias("slots"))
               .withColumn("times", _new_times(F.col("slots"), F.col("gigdate"))))
    timed = F.zip_with("slots", "times", lambda slot, time: slot.withField("new_ontime", time))
    return (lineups.select("gigid", timed.alias("slots"))
            .select("gigid", F.forall("slots", _keeps_other_rules).alias("fits"), F.posexplode("slots").alias("at", "slot"))
            .select("gigid", (F.col("at") + 1).alias("position"), "slot.actid", "slot.ontime", "slot.new_ontime", "fits",
                    "slot.actfee", "slot.duration"))


def with_new_times(ds: Dataset, repaired: DataFrame) -> DataFrame:
    """The slot table with the start times of ``repaired``; slots of other gigs, or of acts
    that do not exist, are unchanged."""
    live = ds.gig.filter(is_live()).select("gigid")
    others = ds.act_gig.join(live, "gigid", "left_anti").unionByName(
        ds.act_gig.join(live, "gigid", "left_semi").join(ds.act, "actid", "left_anti"))
    moved = repaired.withColumn("ontime", F.col("new_ontime"))
    return moved.select(ds.act_gig.columns).unionByName(others)


def _new_times(slots: Column, start: Column) -> Column:
    """New start times of a line-up in running order."""
    def place(done: Column, slot: Column) -> Column:
        latest = plus_minutes(done["previous"], F.lit(MAX_GAP_MINUTES))
        time = F.least(F.greatest(slot["ontime"], done["previous"]), latest)
        return F.struct(plus_minutes(time, slot["duration"]).alias("previous"),
                        F.concat(done["times"], F.array(time)).alias("times"))

    none = F.array().cast("array<timestamp_ntz>")
    return F.aggregate(slots, F.struct(start.alias("previous"), none.alias("times")), place, lambda done: done["times"])


def _keeps_other_rules(slot: Column) -> Column:
    end = plus_minutes(slot["new_ontime"], slot["duration"])
    return (slot["duration"] <= MAX_SLOT_MINUTES) & (F.to_date(slot["new_ontime"]) == F.to_date(end))


def double_bookings(ds: Dataset) -> DataFrame:
    """Per act or venue (``kind``, ``id``) and live gig: the number of other live gigs that
    want it at the same time; none without a clash.

    An act is busy during its slots, a venue from the gig's start to the last end of a slot.
    Nearly every gig wants an act or venue for one stretch of time.  Such gigs are counted in
    order of time: those that clash with one are all that start before its end, less those that
    are over by its start.  Only gigs with several stretches are compared one by one.
    """
    live = ds.gig.filter(is_live())
    slots = ds.act_gig.withColumn("end", plus_minutes("ontime", "duration"))
    acts = slots.join(live, "gigid", "left_semi").select(
        F.lit("act").alias("kind"), F.col("actid").alias("id"), "gigid", F.col("ontime").alias("start"), "end")
    venues = live.join(slots.groupBy("gigid").agg(F.max("end").alias("end")), "gigid").select(
        F.lit("venue").alias("kind"), F.col("venueid").alias("id"), "gigid", F.col("gigdate").alias("start"), "end")
    busy = materialize(acts.union(venues).filter("start < end").dropna(subset=["id"]).groupBy("kind", "id", "gigid")
                       .agg(F.collect_set(F.struct("start", "end")).alias("times")), "busy")
    once = busy.filter(F.size("times") == 1).select("kind", "id", "gigid", F.inline("times"))
    return (_clashes_in_order(once).union(_clashes_of_split(busy))
            .groupBy("kind", "id", "gigid").agg(F.sum("n").alias("other_gigs")).filter("other_gigs > 0"))


def _clashes_in_order(once: DataFrame) -> DataFrame:
    """Per gig with one stretch of time the number ``n`` of others with one that overlap it.

    Starts and ends are counted day by day, and within a day in order of time, so that the
    work of an act or venue that is booked very often is spread over its days.
    """
    key = ["kind", "id"]
    # At the same moment ends come first: one who leaves then is gone.
    points = once.select(*key, "gigid", F.inline(F.array(
        F.struct(F.col("end").alias("at"), F.lit(0).alias("starts")), F.struct(F.col("start").alias("at"), F.lit(1).alias("starts")))))
    points = points.withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda total: F.coalesce(F.sum(total).over(earlier), F.lit(0))
    days = (points.groupBy(*key, "day").agg(F.sum("starts").alias("s"), F.sum(1 - F.col("starts")).alias("e"))
            .select(*key, "day", so_far("s").alias("started"), so_far("e").alias("ended")))
    today = Window.partitionBy(*key, "day").orderBy("at", "starts")
    started, ended = F.sum("starts").over(today), F.sum(1 - F.col("starts")).over(today)
    counted = (points.withColumn("s", started).withColumn("e", ended).join(days, [*key, "day"])
               .withColumn("n", F.when(F.col("starts") == 0, F.col("started") + F.col("s")).otherwise(-F.col("ended") - F.col("e"))))
    return counted.groupBy(*key, "gigid").agg((F.sum("n") - 1).alias("n"))


def _clashes_of_split(busy: DataFrame) -> DataFrame:
    """The clashes in which one gig or both want the act or venue for several stretches of time:
    ``n`` per gig, other gigs counted once."""
    by_day = (busy.select("kind", "id", "gigid", (F.size("times") > 1).alias("split"), F.inline("times"))
              .withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))))
    other = by_day.filter("split").select("kind", "id", "day", F.col("gigid").alias("other"), F.col("start").alias("other_start"),
                                          F.col("end").alias("other_end"))
    pairs = (by_day.join(other, ["kind", "id", "day"])
             .filter("gigid <> other and start < other_end and other_start < end")
             .select("kind", "id", "gigid", "other", "split").distinct())
    # A gig with one stretch is only found from the other side.
    back = pairs.filter("not split").select("kind", "id", F.col("other").alias("gigid"), F.col("gigid").alias("other"))
    return pairs.drop("split").union(back).groupBy("kind", "id", "gigid").agg(F.count(F.lit(1)).alias("n"))
