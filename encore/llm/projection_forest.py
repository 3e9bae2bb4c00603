"""Nearest neighbours through a forest of random-projection trees.

Each tree halves a sample of the vectors again and again along random directions.  A query
descends all trees at once: one priority queue holds the branches not taken, nearest first,
until enough leaves are open.  The vectors in them are compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.storage import materialize

_BLOCK = 20_000  # vectors, or queries, that a task compares at once


@dataclass(frozen=True)
class Forest:
    """Directions (trees, nodes, components) and thresholds (trees, nodes), nodes by level."""
    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
        """Trees with 2 ** ``depth`` leaves, whose nodes halve the part of the sample in them."""
        directions = np.random.default_rng(seed).normal(size=(trees, 2 ** depth - 1, sample.shape[1]))
        thresholds = np.zeros(directions.shape[:2])
        for tree in range(trees):
            node = np.zeros(len(sample), int)
            for here in range(2 ** depth - 1):
                inside = np.flatnonzero(node == here)
                along = sample[inside] @ directions[tree, here]
                thresholds[tree, here] = np.median(along) if len(inside) else 0.0
                node[inside] = 2 * here + 1 + (along > thresholds[tree, here])
        return cls(directions, thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vectors, trees); leaves of all trees are
        numbered together."""
        trees, nodes = self.thresholds.shape
        found = np.empty((len(vectors), trees), np.int32)
        rows = np.arange(len(vectors))
        for tree in range(trees):
            right = vectors @ self.directions[tree].T > self.thresholds[tree]
            node = np.zeros(len(vectors), int)
            while len(node) and node[0] < nodes:
                node = 2 * node + 1 + right[rows, node]
            found[:, tree] = node - nodes + tree * (nodes + 1)
        return found

    def search(self, query: np.ndarray, leaves: int, sizes: list[int], least: int) -> list[int]:
        """The ``leaves`` leaves nearest to a query over all trees, and further ones until some
        tree has given ``least`` vectors.  ``sizes`` has the vectors in each leaf; empty leaves
        don't count."""
        trees, nodes = self.thresholds.shape
        away = (self.directions @ query - self.thresholds).tolist()
        queue, found, covered = [(0.0, tree, 0) for tree in range(trees)], [], [0] * trees
        while queue and (len(found) < leaves or max(covered) < least):
            distance, tree, node = heapq.heappop(queue)
            while node < nodes:
                gap = away[tree][node]
                near = 2 * node + 1 + (gap > 0)
                heapq.heappush(queue, (max(distance, abs(gap)), tree, 4 * node + 3 - near))
                node = near
            leaf = node - nodes + tree * (nodes + 1)
            if sizes[leaf]:
                found.append(leaf)
                covered[tree] += sizes[leaf]
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, trees: int = 4, depth: int = 7,
            leaves: int = 160, sample: int = 16_384) -> DataFrame:
    """The ``k`` nearest others found for each row of ``vectors`` (``vec_id``, ``embedding``)
    that ``queries`` selects: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; of equals the smaller vec_id comes first.

    The trees are grown on at most ``sample`` vectors, those with the smallest hash of their
    id; every vector is filed in every tree.  ``leaves`` of the ``trees * 2 ** depth`` leaves
    are searched for each query, so the share of vectors compared, and with it the recall, is
    the same at any size; where they hold fewer than ``k`` others, more are searched.  Vectors that are null, zero or not finite take no part, nor do
    those whose length differs from the most common one in the sample.  Repeats of a vec_id
    count as one vector if they are equal.  Other columns play no part.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    drawn = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not drawn:
        return spark.createDataFrame([], schema)
    lengths = [len(v) for v in drawn]
    size = max(sorted(set(lengths)), key=lengths.count)
    forest = Forest.grow(np.array([v for v in drawn if len(v) == size]), trees, depth)
    rows = rows.filter(F.size("vector") == size)

    # Of equal vectors only those with the first k + 1 ids can be among the nearest of any query.
    first = Window.partitionBy("vector").orderBy("vec_id")
    filed = materialize(
        rows.withColumn("place", F.dense_rank().over(first)).filter(F.col("place") <= k + 1)
        .select("vec_id", "vector").distinct().mapInArrow(lambda b: _file(b, forest), "vec_id long, vector array<double>, leaves array<int>"),
        "forest")
    members = filed.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    counts = dict(map(tuple, members.groupBy("leaf").count().collect()))  # one row per leaf
    sizes = [counts.get(leaf, 0) for leaf in range(trees * 2 ** depth)]
    asked = materialize(rows.filter("asks").select("vec_id", "vector").distinct()
                        .mapInArrow(lambda b: _probe(b, forest, leaves, sizes, k + 1), "vec_id long, vector array<double>, leaves array<int>"),
                        "probes")
    # Leaves and their queries are cut into blocks; each block of one meets each of the other.
    blocks = F.array(*[F.lit(-(-size // _BLOCK)) for size in sizes])
    ask_blocks = max(1, -(-asked.count() // _BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    left = (members.withColumn("block", dealt(F.element_at(blocks, F.col("leaf") + 1)))
            .withColumn("ask_block", F.explode(F.sequence(F.lit(0), F.lit(ask_blocks - 1)))))
    right = (asked.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
             .withColumn("ask_block", dealt(F.lit(ask_blocks)))
             .withColumn("blocks", F.element_at(blocks, F.col("leaf") + 1)).filter("blocks > 0")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    keys = ["leaf", "block", "ask_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda m, q: _compare(m, q, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))


def _file(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaves = forest.leaves(_matrix(batch["vector"]))
            yield batch.append_column("leaves", pa.array(list(leaves), pa.list_(pa.int32())))


def _probe(batches: Iterator[pa.RecordBatch], forest: Forest, most: int, sizes: list[int], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaves = [forest.search(v, most, sizes, least) for v in _matrix(batch["vector"])]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))


def _compare(members: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest members for each query of a block."""
    ids, asks = members["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(ids) and len(asks):
        vectors, wanted = _matrix(members["vector"]), _matrix(queries["vector"])
        squares = (vectors ** 2).sum(axis=1)
        for at in range(0, len(asks), 256):
            some, own = wanted[at:at + 256], asks[at:at + 256]
            near = squares - 2 * some @ vectors.T + (some ** 2).sum(axis=1)[:, None]
            near[own[:, None] == ids] = np.inf
            # The quick sums only choose; what is within rounding of the k-th is measured exactly.
            limit = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            row, column = np.nonzero((near <= limit[:, None] + 1e-9 * (1 + squares.max())) & np.isfinite(near))
            score = np.sqrt(((some[row] - vectors[column]) ** 2).sum(axis=1))
            order = np.lexsort((ids[column], score, row))
            row, column, score = row[order], column[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            out.append(tuple(x[place < k] for x in (own[row], ids[column], score)))
    query, other, score = map(np.concatenate, zip(*out))
    return pa.table({"query_id": query, "vec_id": other, "score": score})
