"""Shards made of thousands of virtual slots, evened out by moving slots.

A record's hash fixes its slot for good: that of its text, so that copies share a slot, or that
of text and doc_id for the few texts whose copies are too many for one slot.  The map lists
these texts, and its later versions keep the list.  Which shard holds a slot is written in a small
map; rebalancing edits the map and stores it under a new version, so only the records of
the slots that moved go to another shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.storage import materialize

SLOTS = 4096
_PARTS = 16  # of each slot, numbered apart, as one may hold very many small rows


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot, and the hashes of the texts whose copies are dealt out."""
    version: int
    shard_of: tuple[int, ...]
    dealt_out: tuple[int, ...] = ()

    @classmethod
    def balanced(cls, sizes: list[int], shards: int, dealt_out: tuple[int, ...] = ()) -> SlotMap:
        """Version 1: slots go to the shard with the fewest bytes so far, the largest first."""
        loads, shard_of = [0] * shards, [0] * len(sizes)
        for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
            shard_of[slot] = min(range(shards), key=lambda s: (loads[s], s))
            loads[shard_of[slot]] += sizes[slot]
        return cls(1, tuple(shard_of), dealt_out)

    def rebalanced(self, sizes: list[int], shards: int) -> SlotMap:
        """The next version: slots move from the fullest shard to the emptiest while that
        narrows the gap between them.  ``shards`` may have grown; it may not shrink."""
        shard_of = list(self.shard_of)
        loads = [0] * shards
        for slot, size in enumerate(sizes):
            loads[shard_of[slot]] += size
        for _ in sizes:
            full, empty = loads.index(max(loads)), loads.index(min(loads))
            gap = loads[full] - loads[empty]
            fits = [s for s, at in enumerate(shard_of) if at == full and 0 < sizes[s] < gap]
            if not fits:
                break
            slot = min(fits, key=lambda s: (abs(2 * sizes[s] - gap), s))
            if abs(gap - 2 * sizes[slot]) >= gap:
                break
            shard_of[slot] = empty
            loads[full] -= sizes[slot]
            loads[empty] += sizes[slot]
        return SlotMap(self.version + 1, tuple(shard_of), self.dealt_out)

    def frame(self, spark: SparkSession) -> DataFrame:
        """``virtual_slot`` and ``shard``, a row for each slot."""
        return spark.createDataFrame(list(enumerate(self.shard_of)), "virtual_slot int, shard int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version beside the earlier ones."""
        rows = self.frame(spark).withColumn("dealt_out", F.lit(list(self.dealt_out)).cast("array<long>"))
        rows.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SlotMap:
        """The latest version in ``folder``."""
        kept = spark.read.parquet(folder)
        version = kept.agg(F.max("version")).first()[0]
        rows = kept.filter(F.col("version") == version).orderBy("virtual_slot").collect()  # one row per slot
        return cls(version, tuple(r.shard for r in rows), tuple(rows[0].dealt_out))


def records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32`` and ``text_hash``.

    A null text is like an empty one; other columns of ``docs`` play no part.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "records")


def heavy_texts(rows: DataFrame, shards: int) -> tuple[int, ...]:
    """Hashes of the texts whose copies together weigh more than a quarter of a shard."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("weight")).filter(F.col("weight") > total / (4 * shards))
    return tuple(sorted(r.text_hash for r in heavy.collect()))  # fewer than 4 * shards


def in_slots(rows: DataFrame, dealt_out: tuple[int, ...] = (), slots: int = SLOTS) -> DataFrame:
    """``rows`` with their ``virtual_slot``, which depends on nothing but the row and ``dealt_out``."""
    hashed = F.when(F.col("text_hash").isin(*dealt_out), F.xxhash64("text_hash", "doc_id")).otherwise(F.col("text_hash"))
    return rows.withColumn("virtual_slot", F.pmod(hashed, F.lit(slots)).cast("int")).drop("text_hash")


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot."""
    found = dict(map(tuple, rows.groupBy("virtual_slot").agg(F.sum("size")).collect()))  # one row per slot
    return [found.get(slot, 0) for slot in range(slots)]


def place(rows: DataFrame, slot_map: SlotMap) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, their place in it, counted from 0."""
    shard_of = slot_map.frame(rows.sparkSession)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)))
    counts = rows.groupBy("virtual_slot", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shard_of.join(counts, "virtual_slot")
              .select("virtual_slot", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["virtual_slot", "part"])  # one row per part of a slot
            .withColumn("slot", F.col("start") + F.col("place")).drop("start", "place", "part"))
