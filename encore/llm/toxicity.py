"""Toxicity of documents, scored on text restored from disguised spelling.

A model holds, for word beginnings and short whole words, the probability that a document
with them is toxic, learned from labelled documents.  A word's score is that of its most
telling beginning; a document's score is that of its most telling words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import nlargest
from re import Pattern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.letters import LetterModel, count_trigrams, letters_of, spaced_words, split_spellings

_WORDS_KEPT = 300_000  # scores that a task remembers before it starts anew


@dataclass(frozen=True)
class ToxicityModel:
    letters: LetterModel
    marks: dict[str, float]
    least: float  # score of a text without any mark

    @cached_property
    def split(self) -> Pattern:
        return split_spellings(self.marks)

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Probability (0 to 1) that ``text`` is toxic.  ``known`` remembers word scores."""
        text = (text or "").lower()
        found = []
        for token in {*text.split(), *spaced_words(text), *(x for x in self.split.findall(text) if " " in x)}:
            value = known.get(token)
            if value is None:
                value = max((self.marks.get(m, 0.0) for w in letters_of(token, self.letters) for m in _marks(w)),
                            default=0.0)
                if len(known) >= _WORDS_KEPT:
                    known.clear()
                known[token] = value
            if value:
                found.append(value)
        return 1 - (1 - self.least) * math.prod(1 - x for x in nlargest(3, found))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1; other values are left out) of
    ``docs``.  Letter statistics cover every text; marks are learned from at most
    ``most_rows`` labelled rows, those with the smallest hash of their doc_id."""
    letters = LetterModel([tuple(r) for r in count_trigrams(docs).collect()])  # at most 64 ** 3 rows
    sample = (labels.filter("toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "toxic")
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(most_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
            .select("text", F.col("toxic").cast("long").alias("toxic")))

    def marks_of(text: str | None) -> set[str]:
        text = (text or "").lower()
        words = {w for x in {*text.split(), *spaced_words(text)} for w in letters_of(x, letters)}
        return {m for w in words for m in _marks(w)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                (toxic if label else clean).update({"", *marks_of(text.as_py())})
        marks = [*(toxic.keys() | clean.keys())]
        yield pa.record_batch({"mark": pa.array(marks, pa.string()),
                               "toxic": pa.array([toxic[m] for m in marks], pa.int64()),
                               "clean": pa.array([clean[m] for m in marks], pa.int64())})

    counts = (rows.mapInArrow(counted, "mark string, toxic long, clean long")
              .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter("mark = '' or toxic >= 2 and toxic > clean").collect())  # bounded by most_rows texts
    toxic, clean = next(((r.toxic, r.clean) for r in counts if r.mark == ""), (0, 0))
    share = (toxic + 1) / (toxic + clean + 2)
    marks = {r.mark: p for r in counts if r.mark and (p := _telling(r.toxic, r.clean, share)) > 0.01}

    seen = {r.mark: r.toxic for r in counts}
    # "lose" tells no more than "loser." if that is all it was seen in.
    wider = {m[:n] for m in marks for n in range(4, len(m)) if seen[m] >= 0.9 * seen.get(m[:n], math.inf)}
    marks = {m: p for m, p in marks.items() if m not in wider}

    # A word may be found in toxic documents only because they are copies of each other.  Each
    # toxic document's guilt is shared among its marks by their weight of evidence; a mark that
    # gets next to none of it, as others explain its documents, is dropped.
    weight = {m: min(seen[m], 6) for m in marks}

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guilt: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = {m: share ** -weight[m] for m in marks_of(text.as_py()) & weight.keys()}
                for m, w in found.items():
                    guilt[m] += w / sum(found.values())
        yield pa.record_batch({"mark": pa.array([*guilt], pa.string()), "guilt": pa.array([*guilt.values()], pa.float64())})

    guilt = {r.mark: r.guilt for r in rows.filter("toxic = 1").select("text").mapInArrow(
        shared, "mark string, guilt double").groupBy("mark").agg(F.sum("guilt").alias("guilt")).collect()}
    return ToxicityModel(letters, {m: p for m, p in marks.items() if guilt.get(m, 0.0) >= 0.05 * seen[m]}, 0.01)


def _telling(toxic: int, clean: int, share: float, prior: float = 1e-5, rate: float = 0.97) -> float:
    """Probability that a mark found in so many toxic and clean documents goes with toxic
    ones (at ``rate``), rather than with any (``share`` of which are toxic)."""
    odds = np.log(prior / (1 - prior)) + toxic * np.log(rate / share) + clean * np.log((1 - rate) / (1 - share))
    return float(rate / (1 + np.exp(-odds)))


def _marks(word: str) -> list[str]:
    """The beginnings of a word that may tell, and the whole word with its end."""
    return [*(word[:n] for n in (4, 5, 6) if len(word) >= n), f"{word}."]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score column: higher means likelier toxic.  Null and empty texts get the score of a
    text without marks."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pa.array([model.score(t.as_py(), known) for t in texts], pa.float64())
    return scored(text)
