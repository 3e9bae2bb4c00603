"""Influence of acts against a plain solution of the same equations."""

import numpy as np
import pytest

from encore.operators.influence import act_influence
from encore.sources.tables import load_dataset
from tests import golden
from tests.helpers import data_dir


def _solved(ds):
    names = {r.actid: r.actname for r in ds.act.collect()}
    live = {r.gigid for r in ds.gig.collect() if r.gigstatus not in (None, "Cancelled")}
    slots = {}
    for r in ds.act_gig.collect():
        if r.gigid in live:
            slots.setdefault(r.gigid, []).append((r.ontime, r.actid))
    acts = sorted({a for gig in slots.values() for _, a in gig if a in names})
    place = {a: i for i, a in enumerate(acts)}
    gigs = np.zeros((len(acts), len(acts)))  # by headline act and supporting act
    for gig in slots.values():
        leading = {a for t, a in gig if t == max(gig)[0] and a in names}
        for a in {a for _, a in gig if a in names} - leading:
            for b in leading:
                gigs[place[b], place[a]] += 1
    out = gigs.sum(axis=0)
    passed = np.where(out > 0, gigs / np.where(out > 0, out, 1), 1 / max(len(acts), 1))
    scores = np.linalg.solve(np.eye(len(acts)) - 0.85 * passed, np.full(len(acts), 0.15 / max(len(acts), 1)))
    return {a: (names[a], s) for a, s in zip(acts, scores)}


def _check(ds):
    got, want = act_influence(ds).collect(), _solved(ds)
    assert len(got) == len(want) and {r.actid: r.actname for r in got} == {a: n for a, (n, _) in want.items()}
    for r in got:
        assert r.score == pytest.approx(want[r.actid][1], rel=1e-4)
    return got


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_scores_solve_the_equations(spark, name):
    assert sum(r.score for r in _check(load_dataset(spark, data_dir(name)))) == pytest.approx(1)


def test_acts_that_support_each_other_in_turn(spark, tmp_path):
    # Gig 1: act 2 supports act 1; gig 2: act 1 supports act 2; gig 3: act 4 supports act 1; act 3 plays alone.
    at = golden.ts
    slots = [(2, 1, 5, at("2019-03-01 19:00"), 30), (1, 1, 5, at("2019-03-01 19:30"), 30),
             (1, 2, 5, at("2020-06-01 20:00"), 30), (2, 2, 5, at("2020-06-01 20:30"), 30),
             (4, 3, 5, at("2020-06-01 20:00"), 30), (1, 3, 5, at("2020-06-01 20:30"), 30), (3, 4, 5, at("2021-01-01 20:00"), 30)]
    assert len(_check(load_dataset(spark, golden.write(spark, str(tmp_path), act_gig=slots)))) == 4


def test_no_slots_no_scores(spark, tmp_path):
    assert act_influence(load_dataset(spark, golden.write(spark, str(tmp_path), act_gig=[]))).collect() == []
