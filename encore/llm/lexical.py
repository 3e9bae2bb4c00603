"""Documents ranked for search items by the words they share, without an index of documents.

An Aho-Corasick automaton of all words of the items finds their occurrences in one pass over a
text.  Every word stands in it between two spaces, and so does every word of the text, hence
only whole words match.  A first pass over the documents counts how many hold each word, a
second scores them.  Each task keeps the best documents of every item, and these few are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank

# A-Z become a-z, other ASCII characters but letters and digits become spaces; the rest stays.
_PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_PARTS = 64  # tasks' best documents are merged in so many groups first


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters in UTF-8 ``text``, A-Z lower-cased."""
    return (text or b"").translate(_PLAIN).split()


@dataclass(frozen=True)
class Items:
    """Search items and the automaton of their words, which leads from a word to its items."""

    ids: list[int]
    vocabulary: list[bytes]
    items_of: np.ndarray     # places in ids, word by word
    starts: np.ndarray       # where each word's items start
    automaton: ahocorasick.Automaton

    @staticmethod
    def of(pairs: list[tuple[int, bytes]]) -> Items:
        """From distinct pairs of an item's id and a word of it."""
        ids, vocabulary = sorted({i for i, _ in pairs}), sorted({w for _, w in pairs})
        place, number = {i: n for n, i in enumerate(ids)}, {w: n for n, w in enumerate(vocabulary)}
        links = np.array(sorted((number[w], place[i]) for i, w in pairs))
        automaton = ahocorasick.Automaton()
        for word, n in number.items():
            automaton.add_word(f" {word.decode('latin-1')} ", n)
        automaton.make_automaton()
        return Items(ids, vocabulary, links[:, 1], np.searchsorted(links[:, 0], np.arange(len(vocabulary) + 1)), automaton)

    def occurrences(self, text: bytes | None) -> tuple[Counter, int]:
        """How often each word of the items occurs in ``text``, and how many words that has."""
        plain = (text or b"").translate(_PLAIN)
        found = Counter(n for _, n in self.automaton.iter(f" {plain.decode('latin-1')} "))
        return found, len(plain.split())


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, most_pairs: int = 200_000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents that score
    highest for each item, equal scores by doc_id (null last).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Rows that
    share an item_id are one item; items without an id or a word have no result, nor have
    documents that share no word with them.  Repeated documents are ranked one by one.  Items
    are sent to the tasks in blocks of about ``most_pairs`` distinct words, more only if a single
    item has more, and each block reads the documents twice.
    """
    pairs = items.dropna(subset=["item_id", "text"]).select("item_id", "text").mapInArrow(
        _item_words, "item_id long, word binary").distinct()
    numbered = global_rank(pairs, [F.col("item_id"), F.col("word")], "n")
    blocks = numbered.groupBy("item_id").agg((F.min("n") / most_pairs).cast("int").alias("block"))
    placed = numbered.join(blocks, "item_id")
    found = []
    for row in blocks.select("block").distinct().orderBy("block").toLocalIterator():
        block = Items.of([(r.item_id, bytes(r.word)) for r in placed.filter(F.col("block") == row.block).collect()])
        found.append(_best_of_block(docs, block, k))
    best = found[0] if found else items.sparkSession.createDataFrame([], _BEST)
    for other in found[1:]:
        best = best.union(other)
    for key in (["item_id", F.col("part") % _PARTS], ["item_id"]):
        order = Window.partitionBy(*key).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


_BEST = "item_id long, doc_id long, score long, part int"


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = {(i.as_py(), w) for i, t in zip(*batch.columns) for w in words(t.as_py().encode())}
        yield pa.record_batch({"item_id": pa.array([i for i, _ in pairs], pa.int64()),
                               "word": pa.array([w for _, w in pairs], pa.binary())})


def _best_of_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """Each task's best ``k`` documents per item."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found, length = shared.value.occurrences(text.as_py())
                holding.update(found.keys())
                if length:
                    holding.update({-1: 1, -2: length})
        yield pa.record_batch({"word": pa.array([*holding], pa.int64()), "n": pa.array([*holding.values()], pa.int64())})

    counts = {r.word: r.n for r in texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()}  # as many rows as the items have words
    documents, length_of_all = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(w, 0) + 1))) for w in range(len(items.vocabulary))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        best: list[list[tuple]] = [[] for _ in known.ids]
        least = np.ones(len(known.ids))  # a score below it can't be among an item's best
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found, length = known.occurrences(text.as_py())
                if not found:
                    continue
                scores = _item_scores(known, weights, found, 10 + 90 * length * documents // length_of_all)
                for i in np.flatnonzero(scores >= least):
                    entry = (int(scores[i]), doc_id is not None, -(doc_id or 0))
                    if len(best[i]) < k:
                        heappush(best[i], entry)
                    else:
                        heappushpop(best[i], entry)
                    if len(best[i]) == k:
                        least[i] = best[i][0][0]
        rows = [(known.ids[i], -d if is_id else None, s) for i, top in enumerate(best) for s, is_id, d in top]
        yield pa.record_batch({name: pa.array(column, pa.int64()) for name, column in zip(
            ["item_id", "doc_id", "score"], zip(*rows) if rows else [[]] * 3)})

    return texts.mapInArrow(scored, "item_id long, doc_id long, score long").withColumn("part", F.spark_partition_id())


def _item_scores(items: Items, weights: list[int], found: Counter, length: int) -> np.ndarray:
    """Score of a document for every item.  Sums stay exact: a word adds under 5 * 10 ** 10, and
    doubles hold whole numbers up to 9 * 10 ** 15."""
    numbers = np.fromiter(found, np.int64, len(found))
    worth = [weights[w] * (1_000_000_000 * tf // (1000 * tf + 8 * length)) for w, tf in found.items()]
    starts, ends = items.starts[numbers], items.starts[numbers + 1]
    counts = ends - starts
    links = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
    return np.bincount(items.items_of[links], np.repeat(np.array(worth, float), counts), len(items.ids))
