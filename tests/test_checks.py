"""Ingest with quarantine, audience estimates and plan shape."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import audience
from encore.plans import ingest, reports
from encore.sources.tables import load_dataset
from tests import golden
from tests.helpers import assert_same_rows, data_dir, duck


def test_ingest_quarantines_planted_rows(spark):
    # Made-up bad rows planted into the golden tables.
    acts = golden.ACT + [golden.ACT[0], (6, "X" * 101, "rock", 1, 10), (4, "Dup", "pop", 1, 1),
                         (7, "Zero", "pop", 0, 10)]
    slots = golden.ACT_GIG + [golden.ACT_GIG[0], (99, 1, 5, golden.ts("2019-03-01 19:00"), 5)]
    tickets = golden.TICKET + [golden.TICKET[0], (11, 1, "A", -5, "Ann", "ann@example.com")]
    folder = golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d",
                          act=acts, act_gig=slots, ticket=tickets)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    report = {r.table_name: tuple(r)[1:] for r in ingest.ingest(spark, folder, out).collect()}
    assert report["act"] == (9, 1, 4, 4)       # copy dropped; long name, zero members, 2 x id 4
    assert report["act_gig"] == (10, 0, 1, 9)  # repeated slot kept; act 99 missing
    assert report["ticket"] == (12, 1, 1, 10)  # copy dropped; negative cost
    assert report["gig"] == (6, 0, 0, 6)
    quarantine = spark.read.parquet(f"{out}/quarantine.parquet").collect()
    reasons = {(q.table_name, json.loads(q.row).get("actid")): q.reasons for q in quarantine}
    assert reasons[("act", 6)] == ["actname:length"]
    assert reasons[("act", 7)] == ["members:range"]
    assert reasons[("act_gig", 99)] == ["actid:missing_act"]
    clean = load_dataset(spark, f"{out}/clean")
    assert clean.act.count() == 4 and clean.act_gig.count() == 9


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_audience_estimate_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    got = {(r.actname, r.year): r.audience
           for r in reports.approx_headline_audience(spark, folder).collect()}
    exact = dict(((a, y), n) for a, y, n in duck(folder, """
        WITH m AS (SELECT gigid, max(ontime) t FROM act_gig GROUP BY gigid),
        h AS (SELECT DISTINCT ag.gigid, a.actname, CAST(year(m.t) AS INTEGER) AS year
              FROM act_gig ag JOIN m ON m.gigid = ag.gigid AND m.t = ag.ontime
              JOIN act a ON a.actid = ag.actid
              WHERE ag.gigid IN (SELECT gigid FROM gig WHERE gigstatus IS NOT NULL
                                 AND gigstatus <> 'Cancelled'))
        SELECT h.actname, h.year, count(DISTINCT (t.customername, t.customeremail))
        FROM h JOIN ticket t ON t.gigid = h.gigid
        WHERE t.customername IS NOT NULL AND t.customeremail IS NOT NULL
        GROUP BY h.actname, h.year"""))
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("name", ["audit_gigs", "headline_sales", "regular_customers",
                                  "feasible_gigs", "tickets_to_sell", "customer_act_years"])
def test_reports_run_without_python(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark):
    ds = load_dataset(spark, data_dir("sf0.001"))
    plan = audience.gig_tickets_sold(ds)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(gigstatus), Not(EqualTo(gigstatus,Cancelled))" in plan
    lineup = reports.gig_lineup(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<actid:bigint,gigid:bigint,ontime:timestamp_ntz,duration:int>" in \
        lineup._jdf.queryExecution().executedPlan().toString()


def test_hot_gig_bookings_are_split(spark):
    # One gig takes every request, one of them with a far-off id: the running count must be
    # exact, and no chunk may hold most of the rows.
    from encore.functions.ranking import preceding_count
    rid = F.when(F.col("id") == 4999, F.lit(1 << 60)).otherwise(F.col("id") * 7)
    rows = spark.range(0, 5000).select(F.lit(1).alias("gigid"), rid.alias("rid"),
                                       (F.col("id") % 3 != 0).cast("int").alias("ok"))
    out = preceding_count(rows, "gigid", "rid", "ok", "before", chunks=10)
    got = {r.rid: r.before for r in out.collect()}
    running, expected = 0, {}
    for i in range(5000):
        expected[1 << 60 if i == 4999 else i * 7] = running
        running += 1 if i % 3 != 0 else 0
    assert got == expected
    chunks = [path for path in out.inputFiles() if "/chunks-" in path]
    assert max(spark.read.parquet(path).count() for path in set(chunks)) < 1500


def test_nightly_reports_equal_their_own_queries(spark):
    from encore.plans import nightly
    from encore.sources.storage import fresh_folder
    folder, target = data_dir("odd"), fresh_folder(spark, "nightly-test")
    counts = {r.report_name: r.rows for r in nightly.run_nightly(spark, folder, target).collect()}
    assert set(counts) == set(nightly.REPORTS)
    for name in nightly.REPORTS:
        own = getattr(reports, name)(spark, folder).collect()
        assert counts[name] == len(own) > 0
        assert_same_rows(spark.read.parquet(f"{target}/{name}.parquet").collect(), own, name)


def test_ingest_judges_rows_and_keeps_their_nulls(spark):
    from encore.plans.ingest import _quarantined, _summary, judge
    # Made-up rows: a copy, two acts with one id, and an act without a name.
    act = spark.createDataFrame(
        [(1, "A", "pop", 2, 10), (1, "A", "pop", 2, 10), (2, "B", "pop", 2, 10), (2, "C", "pop", 2, 10),
         (3, None, "pop", 2, 10)], schemas.ACT)
    judged = judge("act", {"act": act})
    assert {(r.actid, r.actname): (r._copies, r._reasons) for r in judged.collect()} == {
        (1, "A"): (2, []), (2, "B"): (1, ["actid:duplicate_key"]), (2, "C"): (1, ["actid:duplicate_key"]),
        (3, None): (1, ["actname:not_null"])}
    assert tuple(_summary("act", judged).first()) == ("act", 5, 1, 3, 1)
    assert any('"actname":null' in r.row for r in _quarantined("act", judged, act.columns).collect())
