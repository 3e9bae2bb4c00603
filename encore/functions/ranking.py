"""Distributed ranking and running counts that hold up under skew.

Spark's ``row_number()`` over a window without ``partitionBy`` moves every
row into one task, and a window partitioned by a hot key (one gig drawing a
third of all bookings) puts that key's rows into one task.  The helpers here
split the work instead:

* :func:`global_rank` numbers rows 1..n in a total order using a range
  partitioning, per-partition counts and a prefix sum over the (bounded)
  partition count.
* :func:`preceding_count` counts, for each row, the flagged rows of its group
  that come before it, splitting each group into chunks of the ordering key so
  that no task holds all rows of a hot group.
* :func:`running_max` finds the largest value so far in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.storage import materialize

_ID_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row index


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (add tie-breakers) for the result to be
    deterministic.  The sorted, numbered rows are written once (see
    :func:`encore.sources.storage.materialize`) so that the per-partition
    counts and the rows they are joined back to come from the same stored
    partitioning, also after a lost executor.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = materialize(df.repartitionByRange(n, *order)
                           .sortWithinPartitions(*order)
                           .withColumn("_rank_part", F.spark_partition_id())
                           .withColumn("_rank_id", F.monotonically_increasing_id()), "rank")
    sizes = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_rows"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    offsets = sizes.select(
        "_rank_part", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).alias("_rank_before"))
    local = F.col("_rank_id") - F.shiftleft(F.col("_rank_part").cast("long"), _ID_SHIFT)
    return (numbered.join(F.broadcast(offsets), "_rank_part")
            .withColumn(name, F.col("_rank_before") + local + F.lit(1))
            .drop("_rank_part", "_rank_id", "_rank_before"))


def preceding_count(df: DataFrame, group: str, order: str, flag: str, name: str,
                    chunks: int | None = None) -> DataFrame:
    """Add ``name`` = number of rows of the same ``group`` with a smaller
    ``order`` value whose integer ``flag`` is 1 (a running count, current row
    excluded).  ``order`` must be unique within a group; rows without a group
    or an order are left out.

    Range partitioning cuts the rows into ``chunks`` of about equal row counts
    (as many as there are shuffle partitions), so a hot group is spread over
    many tasks: per-chunk counts are summed over earlier chunks, then each chunk
    is numbered on its own.  Where the cuts fall affects only balance, never the
    answer; they are stored, so that all steps see the same ones.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = materialize(df.dropna(subset=[group, order]).repartitionByRange(n, order)
                          .withColumn("_pc_chunk", F.spark_partition_id()), "chunks")
    per_chunk = chunked.groupBy(group, "_pc_chunk").agg(F.sum(flag).alias("_pc_n"))
    earlier = Window.partitionBy(group).orderBy("_pc_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_pc_n").over(earlier), F.lit(0)).alias("_pc_before")
    offsets = per_chunk.select(group, "_pc_chunk", before)
    inside = Window.partitionBy(group, "_pc_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (chunked.join(offsets, [group, "_pc_chunk"])
            .withColumn(name, (F.col("_pc_before")
                               + F.coalesce(F.sum(flag).over(inside), F.lit(0))).cast("long"))
            .drop("_pc_chunk", "_pc_before"))


def running_max(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = largest ``value`` among the rows of the same ``group`` up to each row in
    ``order``, which must be unique within a group; rows without a group or an order are left
    out.  Groups are split into chunks as by :func:`preceding_count`."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = materialize(df.dropna(subset=[group, order]).repartitionByRange(n, order)
                          .withColumn("_rm_chunk", F.spark_partition_id()), "chunks")
    earlier = Window.partitionBy(group).orderBy("_rm_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunked.groupBy(group, "_rm_chunk").agg(F.max(value).alias("_rm_max")).select(
        group, "_rm_chunk", F.max("_rm_max").over(earlier).alias("_rm_before"))
    inside = Window.partitionBy(group, "_rm_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (chunked.join(before, [group, "_rm_chunk"])
            .withColumn(name, F.greatest("_rm_before", F.max(value).over(inside))).drop("_rm_chunk", "_rm_before"))
