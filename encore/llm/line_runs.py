"""Removal of lines that repeat across documents, with line hashes kept in levelled sorted runs.

A run is a Parquet folder of line hashes in hash order, each with the number of documents
that hold the line and the largest doc_id among them.  Each batch of documents adds a run;
when a level has :data:`FAN_IN` runs they are merged into one run of the next level, so a
hash is rewritten only as often as there are levels.  Lines are dropped by an anti-join of
the documents' line hashes with the runs.  The runs can be kept, and later documents checked
against them (:func:`strip_batch`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.storage import fresh_folder, materialize

FAN_IN = 4
_BLANKS = b" \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class LineRuns:
    """Paths of the runs at each level, newest level first."""
    levels: tuple[tuple[str, ...], ...] = ()

    def add(self, lines: DataFrame) -> LineRuns:
        """With one more run, made of the rows ``line``, ``doc_id`` of a batch."""
        run = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        levels, level = [list(x) for x in self.levels], 0
        new = _write_run(run)
        while True:
            if level == len(levels):
                levels.append([])
            levels[level].append(new)
            if len(levels[level]) < FAN_IN:
                return LineRuns(tuple(map(tuple, levels)))
            new = _write_run(_merged(lines.sparkSession, levels[level]))
            levels[level], level = [], level + 1

    def repeated(self, spark: SparkSession, min_documents: int) -> DataFrame:
        """``line``, ``documents``, ``keeper`` of lines held by at least ``min_documents``."""
        return _merged(spark, [p for level in self.levels for p in level]).filter(
            F.col("documents") >= min_documents)


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (reduce(DataFrame.union, map(spark.read.parquet, paths)).groupBy("line")
            .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")))


def _write_run(run: DataFrame) -> str:
    path = fresh_folder(run.sparkSession, "line-run")
    run.sortWithinPartitions("line").write.parquet(path)
    return path


def strip_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5,
                         batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and columns ``n_lines`` (before)
    and ``n_dropped``.

    Lines end at ``\\n``; they are compared without outer ASCII white space and with A-Z as
    a-z.  A line of at least ``min_chars`` code points that is found in at least
    ``min_documents`` documents stays only in the largest doc_id that holds it.  A null text
    counts as one empty line and becomes an empty text.  Rows that share a doc_id are
    separate documents that keep or lose a line together; a null doc_id never is the
    largest unless all are null.  Columns of ``docs`` named n_lines or n_dropped are replaced.
    """
    return strip_batch(docs, LineRuns(), min_chars, min_documents, batches)[0]


def strip_batch(docs: DataFrame, runs: LineRuns, min_chars: int = 40, min_documents: int = 5,
                batches: int = 1) -> tuple[DataFrame, LineRuns]:
    """:func:`strip_repeated_lines` for documents that follow those whose lines are in ``runs``,
    and the runs with the lines of ``docs`` added, as ``batches`` new ones.

    Earlier documents count towards ``min_documents``.  They are not changed any more, so a
    repeated line that any of them holds stays in none of ``docs``.
    """
    spark = docs.sparkSession
    lines = materialize(
        docs.select("doc_id", "text").mapInArrow(lambda b: _long_lines(b, min_chars),
                                                 "doc_id long, line binary"), "lines")
    before = runs
    for batch in range(batches):
        mine = F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch
        runs = runs.add(lines.filter(mine))
    repeated, held = runs.repeated(spark, min_documents), F.lit(False)
    if before.levels:
        repeated = repeated.join(before.repeated(spark, 1).select("line", F.lit(True).alias("held")), "line", "left")
        held = F.coalesce("held", held)
    # Stored, so that a line of very many documents can be split over tasks in the join.
    repeated = materialize(repeated.select(F.col("line").alias("seen"), "keeper", held.alias("earlier")), "repeated")
    elsewhere = (F.col("line") == F.col("seen")) & (F.col("earlier") | ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    kept = (lines.join(repeated, elsewhere, "left_anti")
            .groupBy(F.col("doc_id").alias("kept_id")).agg(F.collect_set("line").alias("kept_lines")))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, kept_lines: pa.Array) -> pa.Array:
        rows = [_without(t.as_py(), k.as_py(), min_chars) for t, k in zip(texts, kept_lines)]
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()),
                                         ("n_dropped", pa.int64())]))

    own = docs.select(F.struct(*docs.columns).alias("row"))
    done = (own.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")), "left")
            .select("row", without("row.text", "kept_lines").alias("new")))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*(F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in names),
                       "new.n_lines", "new.n_dropped"), runs


def _hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line, or None for a short one."""
    line = line.strip(_BLANKS).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _long_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashes = {_hash(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
            found.extend(hashes)
            ids.extend([doc_id] * len(hashes))
        yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "line": pa.array(found, pa.binary())})


def _without(text: str | None, kept: list[bytes] | None, min_chars: int) -> tuple[str, int, int]:
    lines = (text or "").encode().split(b"\n")
    allowed = {None, *(kept or ())}
    left = [x for x in lines if _hash(x, min_chars) in allowed]
    return b"\n".join(left).decode(), len(lines), len(lines) - len(left)
