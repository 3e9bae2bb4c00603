"""Line-ups and the five schedule and capacity rules.

A gig's slots are ordered by (ontime, duration, actid).  ``previous`` is the
end of the slot before, or the gig's start for the first slot.  Rules, in
number order:

1. TIME_CONFLICT  -- a slot starts before ``previous``
2. GAP_TOO_LONG   -- a slot starts more than 20 minutes after ``previous``
3. ACT_OVERTIME   -- a slot lasts more than 120 minutes
4. DATE_CROSSED   -- a slot ends on another calendar day than it starts
5. VENUE_OVERLOAD -- the gig has sold more tickets than its venue holds

A gig's first violation is the lowest-numbered rule broken by the earliest
slot that breaks any.  Line-ups are short (a gig has a handful of slots), so
windows partitioned by gig or by request stay small; the rule logic takes the
partition key as an argument so that a line-up can also be judged per
proposal or per cancellation request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import is_live, plus_minutes, time_of_day
from encore.operators.tickets import ticket_totals
from encore.sources.tables import Dataset

RULES = ["TIME_CONFLICT", "GAP_TOO_LONG", "ACT_OVERTIME", "DATE_CROSSED", "VENUE_OVERLOAD"]
FLAG_COLUMNS = ["time_conflict", "gap_too_long", "act_overtime", "date_crossed", "venue_overload"]
MAX_GAP_MINUTES = 20
MAX_SLOT_MINUTES = 120

SLOT_ORDER = ["ontime", "duration", "actid"]


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def sequence_slots(slots: DataFrame, key="gigid", start="gigdate") -> DataFrame:
    """Add position, end, previous and next to slots grouped by ``key``.

    ``slots`` needs ``key``, actid, ontime, duration and the line-up's
    ``start`` time, which is ``previous`` for the first slot.
    """
    order = Window.partitionBy(*_keys(key)).orderBy(*SLOT_ORDER)
    end = plus_minutes("ontime", "duration")
    position = F.row_number().over(order)
    return (slots
            .withColumn("end", end)
            .withColumn("position", position.cast("int"))
            .withColumn("previous", F.when(F.col("position") == 1, F.col(start))
                        .otherwise(F.lag("end").over(order)))
            .withColumn("next", F.lead("ontime").over(order)))


def flag_rules(seq: DataFrame, overload: Column | None = None,
               max_gap_minutes: int = MAX_GAP_MINUTES,
               max_slot_minutes: int = MAX_SLOT_MINUTES) -> DataFrame:
    """Add the five Boolean rule columns to sequenced slots."""
    ontime, previous = F.col("ontime"), F.col("previous")
    gap_limit = previous + F.make_dt_interval(mins=F.lit(max_gap_minutes))
    return seq.select(
        "*",
        F.coalesce(ontime < previous, F.lit(False)).alias("time_conflict"),
        F.coalesce(ontime > gap_limit, F.lit(False)).alias("gap_too_long"),
        F.coalesce(F.col("duration") > max_slot_minutes, F.lit(False)).alias("act_overtime"),
        F.coalesce(F.to_date(ontime) != F.to_date(F.col("end")), F.lit(False))
        .alias("date_crossed"),
        (F.coalesce(overload, F.lit(False)) if overload is not None else F.lit(False))
        .alias("venue_overload"),
    )


def slot_rule_number(rules: int = 5) -> Column:
    """Number (1-5) of the first rule a flagged slot breaks, null if none."""
    branches = [F.when(F.col(c), F.lit(i + 1)) for i, c in enumerate(FLAG_COLUMNS[:rules])]
    return F.coalesce(*branches)


def first_violation(flags: DataFrame, key="gigid", rules: int = 5) -> DataFrame:
    """(key..., rule_no, rule): the first rule broken per line-up, null when none."""
    numbered = flags.withColumn("_rule_no", slot_rule_number(rules))
    first = F.min(F.when(F.col("_rule_no").isNotNull(),
                         F.struct(F.col("position"), F.col("_rule_no"))))
    rule_names = F.array(*[F.lit(r) for r in RULES])
    return (numbered.groupBy(*_keys(key)).agg(first.alias("_first"))
            .select(*_keys(key),
                    F.col("_first._rule_no").alias("rule_no"),
                    F.when(F.col("_first").isNotNull(),
                           F.element_at(rule_names, F.col("_first._rule_no"))).alias("rule")))


def gig_occupancy(ds: Dataset, totals: DataFrame | None = None) -> DataFrame:
    """Capacity, distinct tickets sold and free seats of every gig.  ``totals``
    may hold ``gigid`` and ``tickets_sold`` if they are known."""
    capacity = ds.venue.select("venueid", "capacity")
    sold = (ticket_totals(ds.ticket) if totals is None else totals).select("gigid", "tickets_sold")
    return (ds.gig.select("gigid", "venueid")
            .join(capacity, "venueid", "left")
            .join(sold, "gigid", "left")
            .select("gigid", "capacity",
                    F.coalesce("tickets_sold", F.lit(0)).cast("long").alias("tickets_sold"),
                    (F.col("capacity") - F.coalesce("tickets_sold", F.lit(0))).cast("long")
                    .alias("free_seats")))


def _gig_slots(ds: Dataset, gigs: DataFrame | None = None) -> DataFrame:
    """Slots whose act exists, joined to their gig's start (gig must exist)."""
    gig = gigs if gigs is not None else ds.gig
    return (ds.act_gig.join(ds.act.select("actid"), "actid", "left_semi")
            .join(gig.select("gigid", "gigdate"), "gigid"))


def _overloaded(ds: Dataset, gigs: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    occ = gig_occupancy(ds, totals)
    if gigs is not None:
        occ = occ.join(gigs.select("gigid").distinct(), "gigid", "left_semi")
    return occ.select("gigid", F.coalesce(F.col("tickets_sold") > F.col("capacity"), F.lit(False))
                      .alias("overloaded"))


def slot_sequence(ds: Dataset) -> DataFrame:
    """Each slot's position, the end of the slot before it and the start of the next."""
    seq = sequence_slots(_gig_slots(ds))
    return seq.select("gigid", "position", "actid", "ontime", "duration", "previous", "next")


def rule_flags_for(ds: Dataset, gigs: DataFrame, only_these: bool = False,
                   totals: DataFrame | None = None) -> DataFrame:
    """Sequenced and flagged slots of the given gigs; with ``only_these`` the
    tickets are counted for those gigs only."""
    seq = sequence_slots(_gig_slots(ds, gigs))
    with_load = seq.join(_overloaded(ds, gigs if only_these else None, totals), "gigid", "left")
    return flag_rules(with_load, F.col("overloaded"))


def slot_rule_flags(ds: Dataset) -> DataFrame:
    """The five rules evaluated on every slot of every gig."""
    return rule_flags_for(ds, ds.gig).select("gigid", "position", *FLAG_COLUMNS)


def gig_first_violation(ds: Dataset) -> DataFrame:
    """Per gig with slots (any status): whether it breaks a rule and the first one."""
    first = first_violation(rule_flags_for(ds, ds.gig))
    return first.select("gigid", F.col("rule").isNotNull().alias("violates"), "rule")


def audit(ds: Dataset, gigs: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """(gigid, rule) for live gigs (optionally only ``gigs``) that break a rule;
    ``totals`` as in :func:`gig_occupancy`."""
    live = ds.gig.filter(is_live())
    if gigs is not None:
        live = live.join(gigs.select("gigid"), "gigid", "left_semi")
    first = first_violation(rule_flags_for(ds, live, only_these=gigs is not None, totals=totals))
    return first.filter(F.col("rule").isNotNull()).select("gigid", "rule")


def audit_gigs(ds: Dataset) -> DataFrame:
    """For every live gig, the first of the five rules its line-up breaks."""
    return audit(ds)


def gig_timetable(ds: Dataset) -> DataFrame:
    """Every slot whose act exists, with the act's name and the slot's end time."""
    return (ds.act_gig.join(ds.act.select("actid", "actname"), "actid")
            .select("gigid", "actid", "actname", "ontime",
                    plus_minutes("ontime", "duration").alias("offtime"), "duration"))


def lineup(ds: Dataset, gigid: int | None = None) -> DataFrame:
    """Running order of every gig (or of one gig): act and time of day."""
    slots = ds.act_gig if gigid is None else ds.act_gig.filter(F.col("gigid") == F.lit(gigid))
    named = slots.join(ds.act.select("actid", "actname"), "actid")
    order = Window.partitionBy("gigid").orderBy(*SLOT_ORDER)
    return (named
            .select("gigid", F.row_number().over(order).cast("int").alias("position"), "actname",
                    time_of_day("ontime").alias("ontime"),
                    time_of_day(plus_minutes("ontime", "duration")).alias("offtime"))
            .orderBy("gigid", "position"))


def gig_lineup(ds: Dataset) -> DataFrame:
    return lineup(ds)
