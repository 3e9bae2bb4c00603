"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the undirected ``edges`` (longs ``a``, ``b``):
    the root is the smallest node that can be reached.

    Each pass hangs every node's larger neighbours, then its smaller ones, under the
    smallest node it knows of, until nothing moves; the number of passes grows with the
    logarithm of the longest path.  Every pass is stored, so that a lost executor costs
    one pass at most.  Nodes without an edge to another node have no row.
    """
    links = materialize(_oriented(edges), "links")
    before = None
    while True:
        links = materialize(_hang_smaller(_hang_larger(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _oriented(moved.union(least.select("a", F.col("least").alias("b"))))
