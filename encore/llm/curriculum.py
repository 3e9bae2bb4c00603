"""Mixing of sources to target weights that change during training.

Each source has a weight for every phase of training.  The integral of its weight over
time is its share of all words; the running integral is its demand for words so far, and
inverting that curve gives the time at which each of its documents is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.storage import materialize

_SLICES = 4096
_PHASES = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_schedules(sources: DataFrame, weights: list[float]) -> DataFrame:
    """A schedule ``source``, ``until``, ``weight`` of four equal phases for each source.

    ``weights`` are dealt in turn to the sources by code point, null last.  The phases take
    turns too: in its own one a source weighs 1.75 times what it was dealt, in the others 0.75
    times, so that over the whole training it has just the weight it was dealt.
    """
    # One row per source: the number of sources decides the size, not the rows.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = sources.select("source").distinct().select(
        "source", F.pmod(place, F.lit(_PHASES)).alias("own"),
        F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).alias("dealt"))
    phases = dealt.withColumn("phase", F.explode(F.sequence(F.lit(0), F.lit(_PHASES - 1))))
    return phases.select("source", ((F.col("phase") + 1) / _PHASES).alias("until"),
                         (F.col("dealt") * F.when(F.col("phase") == F.col("own"), 1.75).otherwise(0.75)).alias("weight"))


def mix(docs: DataFrame, schedules: DataFrame, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """When and how often each document is read: ``doc_id``, ``source``, ``text_hash``, ``size``,
    ``source_size``, ``target``, ``times``, ``taken`` (``times * size``) and ``positions``,
    the times in (0, 1] at which its copies are due.

    ``schedules`` has a row for each phase of a source: its ``weight`` up to the time
    ``until``; the last phase ends at 1.  The mix holds ``total`` times the words of ``docs``,
    shared by the integrals of the weights.  No target exceeds ``most`` times its source's
    words; the excess goes to the others by weight.  Whole documents are taken in a fixed
    pseudo-random order, again from the first when all have been, until the target is met.
    Documents without words are read once.  A null source is a source like any other; one
    without a schedule is left out of the mix (``target`` 0, ``times`` 0).  Rows that share
    a doc_id are separate documents.
    """
    order = F.xxhash64(F.lit("mix"), "doc_id", "text_hash")
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), 
                    F.xxhash64("text").alias("text_hash"))
        .withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(_SLICES))), "sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    targets = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, total, most)

    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.alias("d")
              .join(slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.col("d.slice") == F.col("s.slice")))
              .select("d.*", "before")
              .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))))
    # The k-th copy of a document covers these words of its source's demand; it is taken
    # if its middle lies below the target.
    middle = F.col("before") + F.col("size") / 2
    copies = F.transform(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1),
                         lambda k: middle + k * F.col("source_size"))
    due = F.filter(copies, lambda x: x < F.col("target"))
    due = F.when((F.col("size") == 0) & (F.col("target") > 0), F.slice(copies, 1, 1)).otherwise(due)
    return (placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("due", due)
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", F.size("due").cast("long").alias("times"),
                    (F.size("due") * F.col("size")).cast("long").alias("taken"),
                    F.transform("due", lambda x: _time(x / F.greatest("target", F.lit(1.0)))).alias("positions")))


def in_training_order(docs: DataFrame, schedules: DataFrame, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it, sorted by the time at
    which it is due.  Rows with the same doc_id, source and text are each taken at the times of
    that of them which is taken most often."""
    plan = (mix(docs, schedules, total, most)
            .groupBy(F.col("doc_id").alias("due_id"), F.col("source").alias("due_source"), F.col("text_hash").alias("due_hash"))
            .agg(F.max(F.struct("times", "positions"))["positions"].alias("positions")))
    own = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in
            (("doc_id", "due_id"), ("text_hash", "due_hash"), ("source", "due_source"))]
    return (own.join(plan, same).select("row", F.explode("positions").alias("due_at"), "due_id")
            .repartitionByRange("due_at", "due_id").sortWithinPartitions("due_at", "due_id").select("row.*"))


def _time(share: Column) -> Column:
    """The time by which ``share`` of a source's words are due: the inverse of its
    cumulative demand, straight between the ends of its phases."""
    phase = F.element_at(F.filter("phases", lambda p: p["share"] >= F.least(share, F.lit(1.0))), 1)
    return phase["until"] - (phase["share"] - F.least(share, F.lit(1.0))) / phase["rate"]


def _targets(sizes: DataFrame, schedules: DataFrame, total: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``phases`` (end, share of the source's
    demand met by then, demand per time).  One row per source throughout."""
    before = Window.partitionBy("source").orderBy("until")
    spent = (schedules.filter("weight > 0")
             .withColumn("from", F.coalesce(F.lag("until").over(before), F.lit(0.0)))
             .withColumn("part", F.col("weight") * (F.col("until") - F.col("from"))))
    spent = (spent.withColumn("so_far", F.sum("part").over(before))
             .withColumn("weight_all", F.sum("part").over(Window.partitionBy("source"))))
    phases = spent.groupBy("source").agg(
        F.first("weight_all").alias("weight"),
        F.sort_array(F.collect_list(F.struct(
            "until", F.when(F.col("so_far") >= F.col("weight_all"), 1.0)
            .otherwise(F.col("so_far") / F.col("weight_all")).alias("share"),
            (F.col("weight") / F.col("weight_all")).alias("rate")))).alias("phases"))
    shares = (sizes.join(phases.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
              .drop("of").withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    # Sources reach their limit in the order of limit / weight.  With those before it held at
    # their limits, a source is held too if its fair part of the rest is above its own limit.
    limit = F.col("source_size") * F.lit(most)
    rank = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).asc_nulls_last(), "source")
    held = F.coalesce(F.sum(limit).over(rank.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(rank.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(Window.partitionBy()) * F.lit(total)
    level = F.when(F.col("weight") > 0, F.greatest(words - held, F.lit(0.0)) / rest)
    ranked = shares.withColumn("limit", limit).withColumn("level", level)
    ranked = ranked.withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    final = F.min(F.when(F.col("open"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "level"))).over(
        Window.partitionBy())["level"]
    target = F.when(F.col("weight") > 0, F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit"))))
    return ranked.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"), "phases")
