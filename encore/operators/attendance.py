"""How many people are at gigs at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import plus_minutes
from encore.operators.tickets import live_ticket_totals
from encore.sources.storage import materialize
from encore.sources.tables import Dataset


def gig_times(gig: DataFrame, act_gig: DataFrame) -> DataFrame:
    """``gig`` with ``started`` (its date) and ``ended``, the last end of a slot; gigs without
    slots, or whose slots end no later than the gig starts, are left out."""
    ends = act_gig.groupBy("gigid").agg(F.max(plus_minutes("ontime", "duration")).alias("ended"))
    return gig.withColumn("started", F.col("gigdate")).join(ends, "gigid").filter("started < ended")


def levels(changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """``since``, ``until`` and ``level`` from ``changes`` (``moment``, ``change``): the running
    sum of all changes up to each moment, and when it changes next.  The last level, which is
    that after all changes, is left out.

    Moments are cut into ranges.  Each range adds up its own changes and takes over the sum of
    the ranges before, so that no task sees all moments.
    """
    n = partitions or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = materialize(changes.groupBy("moment").agg(F.sum("change").alias("change"))
                          .repartitionByRange(n, "moment").withColumn("range", F.spark_partition_id()), "moments")
    by_range = Window.orderBy("range")  # one row for each of n ranges
    ranges = moments.groupBy("range").agg(F.sum("change").alias("sum"), F.min("moment").alias("first")).select(
        "range", (F.sum("sum").over(by_range) - F.col("sum")).alias("before"), F.lead("first").over(by_range).alias("next"))
    inside = Window.partitionBy("range").orderBy("moment")
    return (moments.join(F.broadcast(ranges), "range")
            .select(F.col("moment").alias("since"), F.coalesce(F.lead("moment").over(inside), "next").alias("until"),
                    (F.col("before") + F.sum("change").over(inside)).cast("long").alias("level"))
            .filter("until is not null"))


def peak_audience(ds: Dataset) -> DataFrame:
    """Per calendar ``day`` on which anybody is at a live gig: the most people at all gigs at one
    moment (``audience``), and the first such moment (``peak_at``).

    The holders of a gig's distinct tickets are there from its start until just before the last
    end of a slot.  A gig that runs past midnight counts on every day it touches.
    """
    gigs = gig_times(ds.gig, ds.act_gig).join(live_ticket_totals(ds.gig, ds.ticket), "gigid")
    change = lambda moment, people: F.struct(F.col(moment).alias("moment"), people.alias("change"))
    changes = gigs.select(F.inline(F.array(change("started", F.col("tickets_sold")), change("ended", -F.col("tickets_sold")))))
    last_day = F.to_date(F.col("until") - F.expr("INTERVAL '0.000001' SECOND"))
    present = levels(changes).filter("level > 0").select(
        "level", "since", F.explode(F.sequence(F.to_date("since"), last_day)).alias("day"))
    first = F.greatest("since", F.col("day").cast("timestamp_ntz"))
    return present.groupBy("day").agg(F.min(F.struct(-F.col("level"), first.alias("moment"))).alias("peak")).select(
        "day", (-F.col("peak.col1")).alias("audience"), F.col("peak.moment").alias("peak_at"))
