"""The repaired slot table, against the one it was made from."""

import datetime as dt
import random

from pyspark.sql import functions as F

from encore.operators import schedule, timetables
from encore.sources.tables import load_dataset
from tests.helpers import as_multiset, data_dir


def test_repaired_slots_break_no_time_rule_and_other_slots_stay(spark):
    ds = load_dataset(spark, data_dir("odd"))
    repaired = timetables.repair_timetables(ds)
    written = timetables.with_new_times(ds, repaired)
    assert written.schema.simpleString() == ds.act_gig.schema.simpleString()

    live = {r.gigid for r in ds.gig.collect() if r.gigstatus not in (None, "Cancelled")}
    acts = {r.actid for r in ds.act.collect()}
    before, after = ds.act_gig.collect(), written.collect()
    moves = lambda r: r.gigid in live and r.actid in acts
    assert as_multiset(r for r in before if not moves(r)) == as_multiset(r for r in after if not moves(r))
    keep = lambda rows: as_multiset((r.gigid, r.actid, r.actfee, r.duration) for r in rows if moves(r))
    assert keep(before) == keep(after)

    start = {r.gigid: r.gigdate for r in ds.gig.collect()}
    end, moved = {}, 0
    for r in sorted(repaired.collect(), key=lambda r: (r.gigid, r.position)):
        wait = r.new_ontime - end.get(r.gigid, start[r.gigid])
        assert dt.timedelta() <= wait <= dt.timedelta(minutes=schedule.MAX_GAP_MINUTES)
        end[r.gigid] = r.new_ontime + dt.timedelta(minutes=r.duration)
        moved += r.new_ontime != r.ontime
    assert moved


def test_clashes_of_busy_acts_and_venues(spark):
    # Made-up gigs, many at a time, around midnight; some acts play twice in a gig.
    rng, day = random.Random(3), dt.datetime(2024, 5, 1, 20)
    gigs = [(i, rng.randint(1, 2), "t", day + dt.timedelta(minutes=10 * rng.randint(0, 200)), "GoingAhead") for i in range(150)]
    slots = [(a, g[0], 5, g[3] + dt.timedelta(minutes=10 * rng.randint(0, 12)), rng.choice([-10, 0, 10, 30, 60]))
             for g in gigs for a in rng.choices([1, 2, 3], k=3)]
    stored = load_dataset(spark, data_dir("sf0.001"))
    order = {name: i for i, name in enumerate(["actid", "gigid", "actfee", "ontime", "duration"])}
    ds = stored.replace(gig=spark.createDataFrame(gigs, stored.gig.schema), act_gig=spark.createDataFrame(
        [tuple(s[order[c]] for c in stored.act_gig.columns) for s in slots], stored.act_gig.schema))
    ends = {}
    busy = {("act", a, g, t, t + dt.timedelta(minutes=n)) for a, g, _, t, n in slots}
    for _, _, g, _, end in busy:
        ends[g] = max(ends.get(g, end), end)
    busy = {b for b in busy | {("venue", g[1], g[0], g[3], ends[g[0]]) for g in gigs} if b[3] < b[4]}
    want = {}
    for a in busy:
        for b in busy:
            if a[:2] == b[:2] and a[2] != b[2] and a[3] < b[4] and b[3] < a[4]:
                want.setdefault(a[:3], set()).add(b[2])
    got = {tuple(r)[:3]: r.other_gigs for r in timetables.double_bookings(ds).collect()}
    assert got == {k: len(v) for k, v in want.items()} and len(got) > 300

    # 30,000 gigs at one venue at one time are 900 million pairs.
    crowd = spark.range(30_000).select(F.lit("venue").alias("kind"), F.lit(1).alias("id"), F.col("id").alias("gigid"),
                                       F.lit(day).cast("timestamp_ntz").alias("start"), F.lit(ends[0]).cast("timestamp_ntz").alias("end"))
    crowd = crowd.withColumn("end", F.greatest("end", F.col("start") + F.expr("interval 1 hour")))
    assert {r.n for r in timetables._clashes_in_order(crowd).select("n").distinct().collect()} == {29_999}
