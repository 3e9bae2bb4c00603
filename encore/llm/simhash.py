"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1``
segments, have a segment in which they differ by one bit at most.  So each fingerprint is
filed under every segment with one bit left out, and fingerprints filed together are
compared in full.  Equal fingerprints are merged first; of those filed together, only
links that join new members are passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.sources.storage import materialize

_SEED = 42
_HASHES_AT_ONCE = 1 << 16
_SHORT_RUN = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of the ``shingle``-word runs of ``text``, A-Z as a-z;
    0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _HASHES_AT_ONCE):
        stop = min(count, at + _HASHES_AT_ONCE)
        hashes = np.fromiter((digest(joined[a:b - 1], _SEED) for a, b in
                              zip(ends[at:stop], ends[at + width:stop + width])), np.uint64, stop - at)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int = 4) -> Column:
    """SimHash column (a signed long holding the 64 bits)."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t.as_py(), shingle) for t in texts),
                                    np.uint64, len(texts)).view(np.int64))
    return hashed(text)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``: the smallest doc_id that
    can be reached over links between fingerprints with at most ``distance`` differing bits.

    Null and blank texts have fingerprint 0 and link like any other.  Rows that share a
    doc_id are each returned.  A null doc_id never names a component unless all its
    members are null.  Other columns of ``docs`` play no part.
    """
    hashed = materialize(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")),
                         "simhash")
    placed = _placed(hashed, F.col("doc_id"), distance)
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return (hashed.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each component stays, that with the
    smallest doc_id, null last.  Of rows that share it, the one with the smallest text hash stays."""
    rows = materialize(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_id"),
                                   simhash(F.col("text"), shingle).alias("fingerprint")), "rows")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"),
                     F.xxhash64("row.text").alias("text_hash"), "row_id")
    kept = _placed(rows, order, distance).groupBy("root").agg(F.min("first")["row_id"].alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def _placed(hashed: DataFrame, order: Column, distance: int) -> DataFrame:
    """Each ``fingerprint`` with the ``root`` of its component and the ``first`` of its rows by ``order``."""
    distinct = hashed.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(_links(distinct.select("fingerprint"), distance))
    return (distinct.join(roots, distinct.fingerprint == roots.node, "left")
            .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))


def _links(fingerprints: DataFrame, distance: int, block: int = 50_000) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``distance`` of each other."""
    filed = (fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, _masks(distance)))).alias("mask"))
             .select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("file"),
                     "fingerprint"))
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        filed.repartition(parts, "file").sortWithinPartitions("file")
        .mapInArrow(lambda batches: _compare(batches, distance, block),
                    "a long, b long, file long, part int, members array<long>"), "near")
    near = found.filter("members is null").select("a", "b")
    large = found.filter("members is not null").select("file", "part", "members")
    if large.isEmpty():
        return near
    other = large.select("file", F.col("part").alias("other_part"), F.col("members").alias("others"))
    return near.union(large.join(other, "file").filter("part <= other_part").select("members", "others")
                      .mapInArrow(lambda batches: _compare_blocks(batches, distance), "a long, b long"))


def _masks(distance: int) -> list[int]:
    """For each bit, its segment's bits but that one, as signed longs."""
    cuts = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    masks = [((1 << b) - (1 << a)) ^ (1 << i) for a, b in zip(cuts, cuts[1:]) for i in range(a, b)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _compare(batches: Iterator[pa.RecordBatch], distance: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links within each file of the sorted rows.  A file of over ``block`` members is
    handed on in blocks, to be compared pair by pair of blocks in tasks of their own."""
    held_file, held, part = None, np.empty(0, np.int64), 0
    for batch in batches:
        files, prints = (c.to_numpy() for c in batch.columns)
        if held_file is not None:
            files = np.concatenate([np.full(len(held), held_file), files])
            prints = np.concatenate([held, prints])
        if not len(files):
            continue
        if part and files[0] != files[-1]:
            end = int(np.searchsorted(files, files[0], "right"))
            yield _block_row(files[0], part, prints[:end])
            files, prints, part = files[end:], prints[end:], 0
        last = int(np.searchsorted(files, files[-1], "left"))
        if last:
            yield _edge_rows(*_near(files[:last], prints[:last], distance))
        held_file, held = files[-1], prints[last:]
        if len(held) >= block:
            yield _block_row(held_file, part, held)
            held, part = held[:0], part + 1
    if part and len(held):
        yield _block_row(held_file, part, held)
    elif len(held):
        yield _edge_rows(*_near(np.zeros(len(held)), held, distance))


def _compare_blocks(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mine, other in zip(*batch.columns):
            members = np.unique(np.concatenate([mine.values.to_numpy(), other.values.to_numpy()]))
            yield pa.record_batch(dict(zip("ab", map(pa.array, _forest(members, distance)))))


def _near(files: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
    sizes = np.diff(np.r_[starts, len(files)])
    short = np.repeat((sizes > 1) & (sizes <= _SHORT_RUN), sizes)
    group, member = files[short], prints[short]
    found = []
    for gap in range(1, _SHORT_RUN):
        near = group[gap:] == group[:-gap]
        near &= np.bitwise_count(member[gap:].view(np.uint64) ^ member[:-gap].view(np.uint64)) <= distance
        found.append((member[gap:][near], member[:-gap][near]))
    found += [_forest(prints[at:at + size], distance)
              for at, size in zip(starts, sizes) if size > _SHORT_RUN]
    return tuple(map(np.concatenate, zip(*found)))


def _forest(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what can be reached within ``members``, one for each member that
    is not the first of its group."""
    rest, new, known = members.view(np.uint64), [], []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            here = waiting.pop()
            near = np.bitwise_count(rest ^ here) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                new.append(found)
                known.append(np.full(len(found), here))
                waiting.extend(found)
    empty = np.empty(0, np.uint64)
    return (np.concatenate([empty, *new]).view(np.int64), np.concatenate([empty, *known]).view(np.int64))


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("file", pa.int64()), ("part", pa.int32()),
                    ("members", pa.list_(pa.int64()))])


def _edge_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    none = [pa.nulls(len(a), f.type) for f in list(_FOUND)[2:]]
    return pa.record_batch([pa.array(a), pa.array(b), *none], schema=_FOUND)


def _block_row(file: int, part: int, members: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([int(file)]),
                            pa.array([part], pa.int32()), pa.array([members], pa.list_(pa.int64()))],
                           schema=_FOUND)
