"""A hash tree over the rows of a dataset, which shows whether any row has changed since.

Every row has a digest.  Within a group, rows in key order are hashed together in runs of
three, then the results, until one digest is left; those of all groups are joined in the same
way to the root.  The runs of all levels are stored as rows that name the run above them.  A
recursive query lets every row climb from run to run, together with the digests beside it,
and so finds the root that the row as it is now would give.

Digests are kept as bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank
from encore.sources.storage import materialize

WIDTH = 3            # digests hashed together
_BYTES = 32          # of a digest
_LEVELS = 6          # built by one shuffle
_BLOCK = WIDTH ** _LEVELS
_TOP = -1            # number of the tree over all groups
_NODE = ["tree", "size", "height", "at", "digest", "first", "last"]  # size: digests of that height in the tree
_RUN_SCHEMA = "tree long, size long, height int, at long, digest binary, first long, last long, children binary"
_ROWS_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB = f"""
WITH RECURSIVE climb (leaf_no, step, above, place, folded, siblings, subroot) AS (
  SELECT leaf_no, 0, above, place, found, CAST(NULL AS BINARY),
         CASE WHEN above IS NULL OR above.tree = {_TOP} THEN digest END
  FROM {{leaves}}
  UNION ALL
  SELECT leaf_no, step + 1, run.above, run.place,
         unhex(sha2(lower(hex(concat(substring(children, 1, {_BYTES} * climb.place), folded,
                                     substring(children, {_BYTES} * climb.place + {_BYTES + 1})))), 256)),
         concat(substring(children, 1, {_BYTES} * climb.place),
                substring(children, {_BYTES} * climb.place + {_BYTES + 1})),
         CASE WHEN climb.above.tree <> {_TOP} AND (run.above IS NULL OR run.above.tree = {_TOP}) THEN digest END
  FROM climb JOIN {{runs}} run ON run.run = climb.above AND run.block = leaf_no div {_BLOCK}
)
SELECT leaf_no, step, siblings, subroot, CASE WHEN above IS NULL THEN folded END AS folded_root FROM climb
"""


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each preceded by its length in bytes; ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    text = F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))
    return F.unhex(F.sha2(text, 256))


def as_text(digest: Column | str) -> Column:
    """A digest in lower-case hexadecimal digits."""
    return F.lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    leaves: DataFrame    # the rows that were hashed, with leaf_no, above and place
    runs: DataFrame      # run, above, place, children, digest; a copy for each block of leaves
    root: bytes | None   # None for no rows

    def check(self, found: Column) -> DataFrame:
        """All leaves with ``folded_root``: the root if the leaf's digest were ``found``, which
        may use any of their columns.  The leaf is unchanged if that is the root.  Also
        ``subroot``, that of the leaf's group, and ``siblings``, the digests beside its path."""
        spark = self.leaves.sparkSession
        with _recursion_of_any_size(spark):
            steps = materialize(spark.sql(
                _CLIMB, leaves=self.leaves.select("leaf_no", "above", "place", "digest", found.alias("found")),
                runs=self.runs), "climb")
        ordered = F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("step", "siblings"))))
        paths = steps.groupBy("leaf_no").agg(
            F.aggregate(ordered, F.lit(b""), lambda all_, s: F.concat(all_, s["siblings"])).alias("siblings"),
            F.max("subroot").alias("subroot"), F.max("folded_root").alias("folded_root"))
        return self.leaves.join(paths, "leaf_no")


@contextmanager
def _recursion_of_any_size(spark: SparkSession) -> Iterator[None]:
    """Lifts Spark's limit on the rows of a recursive query, which is a million."""
    before = spark.conf.get(_ROWS_LIMIT)
    spark.conf.set(_ROWS_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROWS_LIMIT, before)


def build(rows: DataFrame, group: str, key: str) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` is hashed in order of ``key`` in each
    ``group`` (nulls first in both; equal keys by digest).  Repeated rows are leaves of their
    own.  Further columns stay with the leaves; none may be called ``leaf_no``, ``tree``,
    ``at``, ``size``, ``height``, ``first``, ``last``, ``above`` or ``place``."""
    ranked = global_rank(rows, [F.col(group), F.col(key), F.col("digest")], "leaf_no").withColumn(
        "leaf_no", F.col("leaf_no") - 1)
    groups = ranked.groupBy(F.col(group).alias("_group")).agg(
        F.min("leaf_no").alias("_start"), F.count(F.lit(1)).alias("size"))
    groups = materialize(global_rank(groups, [F.col("_start")], "tree").withColumn("tree", F.col("tree") - 1), "groups")
    trees, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    leaves = materialize(ranked.join(groups, F.col(group).eqNullSafe(F.col("_group"))).select(
        *ranked.columns, "tree", "size", F.lit(0).alias("height"), (F.col("leaf_no") - F.col("_start")).alias("at"),
        F.col("leaf_no").alias("first"), F.col("leaf_no").alias("last")).transform(_linked, trees), "leaves")

    grown = _grown(leaves.select(_NODE), largest or 0)
    subroots = _union([f.filter("size = 1").select(_NODE) for f in [leaves, *grown]]).select(
        F.lit(_TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.lit(0).alias("height"),
        F.col("tree").alias("at"), "digest", "first", "last")
    grown += _grown(subroots, trees)
    top = [leaves, *grown][-1].filter("size = 1").first()
    # The runs near the top serve very many leaves, so each block of leaves has its own copy.
    blocks = F.sequence(F.expr(f"first div {_BLOCK}"), F.expr(f"last div {_BLOCK}"))
    runs = _union(grown or [_runs(subroots)]).transform(_linked, trees).select(
        F.struct("tree", "height", "at").alias("run"), "above", "place", "children", "digest", F.explode(blocks).alias("block"))
    return Manifest(leaves.drop(*(c for c in _NODE if c != "digest")), materialize(runs, "runs"), top and bytes(top.digest))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for frame in others:
        first = first.unionByName(frame)
    return first


def _linked(nodes: DataFrame, trees: int) -> DataFrame:
    """``above``, the run that takes in each digest, and its ``place`` there.  The one digest
    left of a group goes to the tree over all groups."""
    run = lambda tree, height, at: F.struct(tree.cast("long").alias("tree"), height.cast("int").alias("height"), at.alias("at"))
    goes_on = F.col("size") > 1
    above = F.when(goes_on, run(F.col("tree"), F.col("height") + 1, F.expr(f"at div {WIDTH}"))).when(
        (F.col("tree") != _TOP) & F.lit(trees > 1), run(F.lit(_TOP), F.lit(1), F.expr(f"tree div {WIDTH}")))
    place = F.when(goes_on, F.col("at")).otherwise(F.col("tree")) % WIDTH
    return nodes.withColumn("above", above).withColumn("place", place.cast("int"))


def _grown(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """All runs above ``nodes``, of which no tree has more than ``largest``."""
    grown, height = [], 0
    while largest > 1:
        grown.append(materialize(_runs(nodes), "runs"))
        largest, height = -(-largest // _BLOCK), height + _LEVELS
        nodes = grown[-1].filter(F.col("height") == height).select(_NODE)
    return grown


def _runs(nodes: DataFrame) -> DataFrame:
    """The next six levels of runs over ``nodes`` of one height."""
    blocks = nodes.filter("size > 1").withColumn("block", F.expr(f"at div {_BLOCK}"))
    return (blocks.repartition("tree", "block").sortWithinPartitions("tree", "at").select(_NODE)
            .mapInArrow(_hashed_runs, _RUN_SCHEMA))


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes = (node for batch in batches for node in zip(*(c.to_pylist() for c in batch.columns)))
    runs: list[tuple] = []
    for (tree, size, height, block), members in groupby(nodes, lambda n: (*n[:3], n[3] // _BLOCK)):
        level, at = [m[4:] for m in members], block * _BLOCK
        for up in range(height + 1, height + _LEVELS + 1):
            if size == 1:
                break
            size, at, below, level = -(-size // WIDTH), at // WIDTH, level, []
            for i in range(0, len(below), WIDTH):
                run = below[i:i + WIDTH]
                children = b"".join(digest for digest, _, _ in run)
                level.append((sha256(children.hex().encode()).digest(), run[0][1], run[-1][2]))
                runs.append((tree, size, up, at + i // WIDTH, *level[-1], children))
        if len(runs) > 10_000:
            yield _batch(runs)
            runs = []
    yield _batch(runs)


def _batch(runs: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*runs) if runs else [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[*_NODE, "children"])
