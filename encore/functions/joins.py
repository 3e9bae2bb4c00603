"""Joins in which one key may have a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8


def spread_join(large: DataFrame, small: DataFrame, on: list[str], by: list[str]) -> DataFrame:
    """Inner join on the columns ``on``.  The rows of ``large`` that share a key are dealt to
    several tasks by their columns ``by``, so that no task gets a hot gig whole; the rows of
    ``small`` are repeated for each of them."""
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int"))
    # Repeating makes the small side larger than Spark takes it for, so it must not be broadcast.
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).hint("merge")
    return dealt.join(repeated, [*on, "_part"]).drop("_part")
