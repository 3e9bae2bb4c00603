"""The forest against brute force, and archives against the pages they were made from."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from encore.llm import projection_forest, warc


def test_nearest_vectors_are_mostly_found_and_measured_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [1.0, None] * 8, 1),
           (2004, [1.0], 1), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = projection_forest.nearest(frame, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(r.score == distance[r.vec_id] for r in mine)
        assert sorted(mine, key=lambda r: (r.score, r.vec_id)) == mine
        hits += len({r.vec_id for r in mine} & set(want))
        if query in (0, 100):
            assert [r.vec_id for r in mine] == want
    assert hits >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 1500, 100))
    assert projection_forest.nearest(frame.filter("vec_id > 2000"), F.lit(True)).filter("query_id <> 2004").count() == 0


def test_small_tables_and_repeated_rows_give_every_candidate(spark):
    rng = np.random.default_rng(2)
    for count in (1, 2, 12, 20):
        vectors = rng.normal(size=(count, 8))
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(count, vectors[0].tolist())] + [(0, vectors[0].tolist())] * 15
        got = projection_forest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
        everything = np.vstack([vectors, vectors[:1]])
        for query in range(count + 1):
            distance = np.sqrt(((everything - everything[query]) ** 2).sum(axis=1))
            near = [i for i in np.lexsort((np.arange(count + 1), distance)) if i != query][:10]
            mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
            assert [rank for rank, _ in mine] == list(range(1, len(near) + 1))
            assert count > 12 or [i for _, i in mine] == near


def test_captures_hold_what_was_written(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, None, None), (4, "http://a/4", ""),
             (5, "http://a/ü", "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\nüber"), (6, "http://a/6", "x" * 300_000),
             (None, "http://a/0", "<p>one</p>"), (4, "http://a/4", "")]
    frame = spark.createDataFrame([(*p, "kept out") for p in pages], "page_id long, url string, html string, record_id string")
    warc.write_pages(frame, str(tmp_path / "archives"))
    rows = warc.captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()
    by_id = {r.metadata.fields.get("page-id"): r for r in rows}
    assert len(rows) == len(by_id) == 7
    for page_id, url, html in pages:
        row, payload = by_id[None if page_id is None else str(page_id)], (html or "").encode()
        assert (row.response.payload_bytes, row.response.uri) == (len(payload), url)
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.request.concurrent_to == row.metadata.concurrent_to == row.capture_id
        if row.response.type == "response":
            assert bytes(row.response.payload) == payload
    assert {i for i, r in by_id.items() if r.response.type == "revisit"} == {None, "2", "4"}
    assert by_id["2"].response.refers_to == by_id[None].response.refers_to == by_id["1"].capture_id
