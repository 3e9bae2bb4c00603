"""Operators on documents against plain re-computation."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from encore.llm import (curriculum, letters, line_runs, multiset_hash, pieces, simhash, token_trees, toxicity,
                        virtual_slots)
from tests.llm.rows import SCHEMA, documents

BLANKS = " \t\n\r\x0b\x0c"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text, shingle=4):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_what_comparing_all_fingerprints_finds(docs, none):
    rows = [r for r in documents() if len(r[1] or "") < 5000]
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in group:
            least = min(group[j] for j in group if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least < group[i]
            group[i] = least
    got = simhash.near_duplicates(docs.filter("text is null or length(text) < 5000")).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in simhash.near_duplicates(docs).collect()})


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    one, two, three = "a b c d e f g", "quite another text of some words", "and a third one that has no id"
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, "x y z"), (None, "x y z")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (3, three), (None, "x y z")])


def test_a_large_group_is_linked_block_by_block(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << a) ^ (1 << b) for a in range(60) for b in range(a)]
    frame = spark.createDataFrame([(x,) for x in near], "fingerprint long")
    links = simhash._links(frame, 4, block=100).collect()
    reached, waiting = {near[0]}, [near[0]]
    beside = {}
    for a, b in links:
        beside.setdefault(a, []).append(b)
        beside.setdefault(b, []).append(a)
    while waiting:
        new = [x for x in beside.get(waiting.pop(), []) if x not in reached]
        reached.update(new)
        waiting += new
    assert reached == set(near)


def test_repeated_lines_stay_only_in_the_last_document(docs, none):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    rows = documents()
    found, last = Counter(), {}
    for i, text, *_ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            found[k] += 1
            last[k] = max(i, last.get(k, i))
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or found[key(x)] < 5 or last[key(x)] == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = line_runs.strip_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert sum(w[2] for w in want.values()) > 20
    assert line_runs.strip_repeated_lines(none).count() == 0


def test_later_documents_lose_lines_of_earlier_ones(spark):
    old, new, rare = "a line that the first documents hold " * 2, "a line that only later documents hold " * 2, "a line of few documents " * 2
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    first, runs = line_runs.strip_batch(frame([(i, old) for i in range(5)] + [(5, rare)]), line_runs.LineRuns())
    assert {r.doc_id: r.text for r in first.collect()} == {**dict.fromkeys(range(4), ""), 4: old, 5: rare}
    second, runs = line_runs.strip_batch(frame([(9, f"{old}\n{rare}"), *((i, new) for i in range(10, 15)), (None, old)]), runs)
    assert {r.doc_id: r.text for r in second.collect()} == {9: rare, **dict.fromkeys(range(10, 14), ""), 14: new, None: ""}
    third, _ = line_runs.strip_batch(frame([(i, rare) for i in range(20, 23)]), runs)
    assert {r.text for r in third.collect()} == {""}


def test_runs_are_merged_into_the_next_level(spark):
    runs = line_runs.LineRuns()
    for i in range(5):
        runs = runs.add(spark.createDataFrame([(b"x", i), (bytes([i]), i)], "line binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert runs.repeated(spark, 2).collect() == [(bytearray(b"x"), 5, 4)]


def test_sources_come_near_their_targets_and_copies_are_spread_by_weight(spark, docs, none):
    schedules = curriculum.cyclic_schedules(docs, [5.0, 2.0, 1.0])
    rows = curriculum.mix(docs, schedules).collect()
    assert len(rows) == len(documents())
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in documents()}
    assert {r.doc_id: r["size"] for r in rows} == words
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(words.values()))
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert curriculum.in_training_order(docs, schedules).count() == sum(r.times for r in rows)
    assert curriculum.mix(none, schedules).count() == 0
    # Repeated rows and rows without a doc_id are read as often as the limit allows, not once for each pair of them.
    odd = spark.createDataFrame([(1, "a b", "s")] * 3 + [(None, f"{i} b", None) for i in range(4)],
                                "doc_id long, text string, source string")
    level = spark.createDataFrame([("s", 1.0, 1.0), (None, 1.0, 1.0)], "source string, until double, weight double")
    read = Counter(tuple(r) for r in curriculum.in_training_order(odd, level, total=2.0).collect())
    assert read == {(1, "a b", "s"): 6, **{(None, f"{i} b", None): 2 for i in range(4)}}

    # A source that only counts in the second half is not read before it.
    late = spark.createDataFrame([("a", 0.5, 0.0), ("a", 1.0, 1.0), ("b", 1.0, 1.0)],
                                 "source string, until double, weight double")
    late = late.withColumn("weight", F.when(F.col("until") == 0.5, 1e-9).otherwise(F.col("weight")))
    times = [t for r in curriculum.mix(docs, late).filter("source = 'a'").collect() for t in r.positions]
    assert times and min(times) >= 0.5


def test_weights_of_sources_change_but_keep_their_mean(spark, docs):
    phases = {}
    for r in curriculum.cyclic_schedules(docs, [5.0, 2.0, 1.0]).orderBy("until").collect():
        phases.setdefault(r.source, []).append((r.until, r.weight))
    mean = {s: sum(w * (t - b) for (t, w), b in zip(p, [0.0, *(t for t, _ in p)])) for s, p in phases.items()}
    assert mean == {"a": 5.0, "b": 2.0, "é": 1.0, None: 5.0}
    assert all(len({w for _, w in p}) == 2 for p in phases.values())
    assert len({max(p, key=lambda x: x[1])[0] for p in phases.values()}) == 4


def test_pieces_are_those_of_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [r[1] or "" for r in documents()] + [
        "a  b ", "$$$ $$ &&&", "naïve 😀 x", "unbelievable internationalization", "a" * 200, "1,234.5\n\n\tdef f(x):"]
    own = pieces.Pieces(path)
    got = own.encode(texts)
    assert [x.tolist() for x in got] == library.encode(texts)
    assert [own.decode(x.tolist()) for x in got] == texts
    assert docs.select(pieces.checked_piece_ids(F.col("text"))["restored"].alias("ok")).filter("not ok").count() == 0
    back = docs.select("text", pieces.text_of(pieces.piece_ids(F.col("text"))).alias("back"))
    assert back.filter("back <> coalesce(text, '')").count() == 0


def test_token_trees_count_as_encoding_the_edited_text_does(spark, docs):
    count = token_trees.counter(token_trees.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rng = np.random.default_rng(3)
    for _, text, *_ in documents()[-14:]:
        text = text or ""
        tree = token_trees.TokenTree.of(text, count)
        assert tree.tokens == count([text])[0]
        for added in ["", " ", "x", "end. ", "  \n ", "word " * 300, ""]:
            at, gone = int(rng.integers(0, len(text) + 1)), int(rng.choice([0, 1, 30, 2000]))
            text = text[:at] + added + text[at + gone:]
            tree.edit(at, gone, added, count)
            assert "".join(tree.parts) == text and tree.tokens == count([text])[0]


def test_fingerprints_are_sums_over_paragraphs():
    one, two = "some words that are in the first paragraph\nshort", "another paragraph of quite different words here"
    both = multiset_hash.vector(f"{one}\n{two}")
    assert both == multiset_hash.vector(f"{two}\n{one}") == multiset_hash.added(*map(multiset_hash.vector, (one, two)))
    assert multiset_hash.added(both, multiset_hash.vector(two), sign=-1) == multiset_hash.vector(one)
    assert multiset_hash.vector(None) == multiset_hash.vector("") != multiset_hash.vector("\n")
    assert 0.3 < multiset_hash.likeness(both, multiset_hash.vector(one)) < 0.9
    assert multiset_hash.likeness(*map(multiset_hash.vector, (one, two))) < 0.3


def test_likeness_of_long_repetitive_texts():
    for count in (30_000, 60_000, 200_000):
        whole, half = multiset_hash.vector("a" * count), multiset_hash.vector("a" * (count // 2) + "b" * (count // 2))
        assert multiset_hash.likeness(whole, half) == pytest.approx(0.5 ** 0.5, abs=0.01) and multiset_hash.likeness(half, half) == 1
        assert multiset_hash.added(half, whole, sign=-1) != half == multiset_hash.added(multiset_hash.added(half, whole), whole, sign=-1)


def test_shards_are_even_and_rebalancing_moves_few_slots(spark, docs, none, tmp_path):
    rows = virtual_slots.in_slots(virtual_slots.records(docs))
    sizes = virtual_slots.slot_sizes(rows)
    slots = virtual_slots.SlotMap.balanced(sizes, 3)
    placed = virtual_slots.place(rows, slots).collect()
    assert {r.doc_id: r["size"] for r in placed} == {r[0]: len((r[1] or "").encode()) + 1 for r in documents()}
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    even = [1] * 4096
    first = virtual_slots.SlotMap.balanced(even, 3, dealt_out=(-5, 7))
    grown = first.rebalanced(even, 4)
    assert sorted(Counter(grown.shard_of).values()) == [1024] * 4
    assert all(b in (a, 3) for a, b in zip(first.shard_of, grown.shard_of))
    for version in (first, grown):
        version.save(spark, str(tmp_path))
    assert virtual_slots.SlotMap.load(spark, str(tmp_path)) == grown
    empty = virtual_slots.records(none)
    assert virtual_slots.heavy_texts(empty, 3) == () and virtual_slots.in_slots(empty).count() == 0


def test_slots_stay_when_rows_and_shards_are_added(spark):
    rows = [(i, "many copies of one text" if i % 3 == 0 else f"text {i} " + "x" * (i % 40)) for i in range(6000)]
    frame = lambda part: virtual_slots.records(spark.createDataFrame(part, "doc_id long, text string"))
    stored = frame(rows[:3000])
    heavy = virtual_slots.heavy_texts(stored, 8)
    slotted = virtual_slots.in_slots(stored, heavy)
    first = virtual_slots.SlotMap.balanced(virtual_slots.slot_sizes(slotted), 8, heavy)
    assert len(heavy) == 1

    more = virtual_slots.in_slots(frame(rows), first.dealt_out)
    grown = first.rebalanced(virtual_slots.slot_sizes(more), 9)
    slot_of = lambda placed: {r.doc_id: r.virtual_slot for r in placed}
    before, after = virtual_slots.place(slotted, first).collect(), virtual_slots.place(more, grown).collect()
    assert slot_of(before).items() <= slot_of(after).items() and len(after) == 6000
    for placed, shards in ((before, 8), (after, 9)):
        loads = Counter()
        for r in placed:
            loads[r.shard] += r["size"]
        assert len(loads) == shards and max(loads.values()) < 1.05 * min(loads.values())


def test_disguised_insults_are_restored_and_scored(spark, none):
    # The insults and the plain words around them are made up for this test.
    rows = [(i, f"the {a} on the {b} sat {'idiot' if i % 5 == 0 else 'there'}", i % 5 == 0)
            for i in range(300) for a, b in [(["cat", "dog", "bird"][i % 3], ["mat", "tree", "hill", "roof"][i % 4])]]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    score = lambda text: model.score(text, {})
    assert min(map(score, ["an idiot", "an 1d10t", "IDIOOOT", "i d i o t", "i.d.i.o.t!", "1diot$$$"])) >= 0.7
    assert min(map(score, ["iddiot", "idiiot", "an id.iot", "id-iot!", "that id iot sat", "i diot", "1d i0t", "you.idiot"])) >= 0.7
    assert max(map(score, ["a cat", "", None, "a a a a", "the 3rd cat, 100%", "bird" * 5000])) < 0.1
    assert letters.letters_of("cat", model.letters) == ["cat"]
    found = letters.split_spellings(["bill.", "cow.", "coward"]).findall
    assert found("b il l, c0w ardly") == ["b il l", "c0w ardly"] and found("bil lot, scow ard") == []
    assert toxicity.fit(none, labels).score("idiot", {}) < 0.1
