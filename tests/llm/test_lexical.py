"""Ranked documents against the same scores worked out one document at a time."""

import math
import re

from encore.llm import lexical
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    texts = [(i, _words(t)) for i, t in docs]
    total, count = sum(len(w) for _, w in texts), sum(bool(w) for _, w in texts)
    holding = lambda term: sum(term in w for _, w in texts)
    for item, text in items.items():
        weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holding(t) + 1))) for t in set(_words(text))}
        scores = []
        for doc_id, found in texts:
            m = 100 - 90 + 90 * len(found) * count // total
            score = sum(w * (1_000_000_000 * found.count(t) // (1000 * found.count(t) + 8 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc_id, -score


def test_best_documents_match_a_plain_ranking(spark):
    rows = documents()
    rows += [rows[3], rows[3], (None, rows[3][1], "a", 1, 1), (900, "ÀB abc　x, ABC\x00abc's _c_", None, None, None)]
    texts = {0: rows[3][1], 1: "abc ABC àb ÀB c s", 2: "?!", 3: rows[5][1] + " " + rows[8][1], 4: "ab　cd", 5: "", 7: "absent"}
    items = [(i, t, 1) for i, t in texts.items()] + [(None, "abc", 1), (8, None, 1), (0, rows[3][1], 2)]
    frame = spark.createDataFrame(items, "item_id long, text string, score int")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = list(_ranked([r[:2] for r in rows], texts, 10))
    assert {w[0] for w in want} == {0, 1, 3}
    for most_pairs in (200_000, 7):
        got = lexical.best_documents(docs, frame, k=10, most_pairs=most_pairs).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    items = spark.createDataFrame([(1, "abc")], "item_id long, text string")
    assert lexical.best_documents(docs, items.limit(0)).count() == 0
    assert lexical.best_documents(docs.limit(0), items).count() == 0
