"""The manifest against a hash tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from encore.llm import manifest
from tests.llm.rows import SCHEMA, documents

FIELDS = ["doc_id", "source", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climb(level, paths):
    """The root over ``level``; ``paths`` gains the digests beside each member, and their runs."""
    members = [[i] for i in range(len(level))]
    while len(level) > 1:
        up, over = [], []
        for i in range(0, len(level), 3):
            run = level[i:i + 3]
            for j, below in enumerate(members[i:i + 3]):
                for leaf in below:
                    paths[leaf].append((run, j))
            up.append(_hash(*run))
            over.append(sum(members[i:i + 3], []))
        level, members = up, over
    return level[0]


def _expected(rows, change):
    """Per row: leaf, root of its group, root, digests beside its path, root with the changed row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    groups = [sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(_leaf(r))))
              for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    paths = [[[] for _ in g] for g in groups]
    subroots = [_climb([_leaf(r) for r in g], p) for g, p in zip(groups, paths)]
    tops = [[] for _ in groups]
    root = _climb(subroots, tops)
    for group, steps, subroot, top in zip(groups, paths, subroots, tops):
        for row, path in zip(group, steps):
            folded, beside = _leaf(change(row)), ""
            for run, place in path + top:
                folded = _hash(*run[:place], folded, *run[place + 1:])
                beside += "".join(run[:place] + run[place + 1:])
            yield row[0], _leaf(row), subroot, root, beside, folded


def _found(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("digest", manifest.row_digest(*FIELDS)).withColumn(
        "found", manifest.row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit(""))))
    built = manifest.build(frame, "source", "doc_id")
    text = manifest.as_text
    return built, built.check(F.col("found")).select(
        "doc_id", text("digest"), text("subroot"), F.lit(built.root and built.root.hex()), text("siblings"), text("folded_root")).collect()


@pytest.mark.parametrize("count", [2, 60, 2500])
def test_roots_and_paths_match_a_plain_tree(spark, count):
    # The last rows repeat a row, lack an id, and are the only one of their group.
    rows = [r[:2] + (r[2] if i % 4 else None, *r[3:]) for i, r in enumerate(documents(count=count))]
    rows += [rows[0], (None, "a\nb", None, 1, 1), (5, "x", "lone", 1, 1)]
    plain = [(r[0], r[2], r[1]) for r in rows]
    want = list(_expected(plain, lambda r: (*r[:2], r[2] and r[2].replace("\n", ""))))
    _, got = _found(spark, rows)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_one_row_one_group_and_no_rows(spark):
    row = (1, "a\nb", "s", 1, 1)
    built, got = _found(spark, [row])
    assert built.root.hex() == _leaf((1, "s", "a\nb")) and [r[4] for r in got] == [""]
    assert got[0][5] == _leaf((1, "s", "ab"))
    same = _found(spark, [row] * 10)[1]
    assert len(same) == 10 and {r[5] for r in same} == {w[5] for w in _expected([(1, "s", "a\nb")] * 10, lambda r: (1, "s", "ab"))}
    built, got = _found(spark, [])
    assert built.root is None and got == []
