"""Programmes against all sets of a few proposals, and against a plain recount of the data."""

import datetime as dt
import random
from bisect import bisect_right
from itertools import combinations

from encore.operators.attendance import gig_times
from encore.plans import organise, programme
from encore.sources.tables import load_dataset, load_requests
from tests.helpers import data_dir

SCHEMA = "request_id long, venueid long, started timestamp_ntz, ended timestamp_ntz, profit long"


def _overlap(a, b):
    return a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]


def test_chosen_proposals_earn_as_much_as_any_set(spark):
    rng, start, rows = random.Random(3), dt.datetime(2024, 3, 30, 18), []
    for venue in range(25):  # times made up so that some run past one or more midnights
        for _ in range(rng.randint(1, 9)):
            begin = start + dt.timedelta(minutes=30 * rng.randint(0, 120))
            rows.append((len(rows), venue, begin, begin + dt.timedelta(minutes=30 * rng.choice([0, 1, 3, 8, 13, 60])), rng.randint(-2, 9)))
    chosen = {r.request_id for r in programme.choose(spark.createDataFrame(rows, SCHEMA)).collect()}
    for venue in range(25):
        own = [r for r in rows if r[1] == venue]
        fits = lambda some: not any(_overlap(a, b) for a, b in combinations(some, 2))
        best = max(sum(r[4] for r in some) for n in range(len(own) + 1) for some in combinations(own, n) if fits(some))
        taken = [r for r in own if r[0] in chosen]
        assert fits(taken) and sum(r[4] for r in taken) == best
    assert programme.choose(spark.createDataFrame([], SCHEMA)).collect() == []


def test_programmes_of_the_data_match_a_plain_recount(spark):
    for name in ("odd", "sf0.01"):
        ds, proposals = load_dataset(spark, data_dir(name)), load_requests(spark, data_dir(name), "gig_proposal")
        got = {r.request_id: r for r in programme.best_programme(ds, proposals).collect()}
        accepted = {r.request_id for r in organise.organise_gigs(ds, proposals).outcomes.collect() if r.outcome == "ACCEPTED"}
        assert got.keys() == accepted and accepted

        venues = {r.venueid: r for r in ds.venue.collect()}
        live = {}
        for r in gig_times(ds.gig, ds.act_gig).collect():
            if r.gigstatus not in (None, "Cancelled"):
                live.setdefault(r.venueid, []).append((0, 0, r.started, r.ended))
        own = {}
        for p in {r.request_id: r for r in proposals.collect()}.values():
            if p.request_id in accepted:
                at = venues[got[p.request_id].venueid]
                ended = max(s.ontime + dt.timedelta(minutes=s.duration) for s in p.slots)
                profit = at.capacity * p.adult_price - sum(s.actfee for s in p.slots) - at.hirecost
                assert (got[p.request_id].profit, at.venuename) == (profit, p.venuename)
                own.setdefault(at.venueid, []).append((p.request_id, at.venueid, p.slots[0].ontime, ended, profit))
        for venue, rows in own.items():
            free = sorted((r for r in rows if not any(_overlap(r, g) for g in live.get(venue, []))), key=lambda r: r[3])
            timed, best = [r for r in free if r[2] < r[3]], [0]
            for r in timed:
                best.append(max(best[-1], r[4] + best[bisect_right([t[3] for t in timed], r[2])]))
            total = best[-1] + sum(max(r[4], 0) for r in free if r[2] >= r[3])
            taken = [r for r in rows if got[r[0]].chosen]
            assert {got[r[0]].best_profit for r in rows} == {total} == {sum(r[4] for r in taken)}
            assert set(taken) <= set(free) and not any(_overlap(a, b) for a, b in combinations(taken, 2))
