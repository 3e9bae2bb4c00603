"""Set-based changes equal applying the requests one at a time."""

import pytest
from pyspark.sql import functions as F

from encore.plans import apply
from encore.plans import outcomes as O
from tests import brute
from tests.helpers import data_dir

SETS = ["odd", "sf0.01"]


@pytest.mark.parametrize("dataset", SETS)
def test_book_tickets_matches_one_at_a_time(spark, dataset):
    folder = data_dir(dataset)
    got = {r.request_id: (r.outcome, r.cost) for r in apply.book_tickets(spark, folder).collect()}
    assert got == brute.bookings(folder)


@pytest.mark.parametrize("dataset", SETS)
def test_cancel_acts_matches_one_at_a_time(spark, dataset):
    folder = data_dir(dataset)
    got = {r.request_id: r.outcome for r in apply.cancel_acts(spark, folder).collect()}
    expected, _ = brute.cancellations(folder)
    assert got == expected


@pytest.mark.parametrize("dataset", SETS)
def test_organise_gigs_matches_one_at_a_time(spark, dataset):
    folder = data_dir(dataset)
    got = {r.request_id: r.outcome for r in apply.organise_gigs(spark, folder).collect()}
    assert got == brute.proposals(folder)


@pytest.mark.parametrize("dataset", SETS)
def test_replay_matches_one_at_a_time(spark, dataset):
    folder = data_dir(dataset)
    got = {r.request_id: (r.kind, r.outcome)
           for r in apply.replay_request_log(spark, folder).collect()}
    expected, _ = brute.replay(folder)
    assert got == expected


def test_update_and_delete_rows_follow_cancellations(spark):
    folder = data_dir("odd")
    expected, state = brute.cancellations(folder)
    gigs = {r.gigid: r.gigstatus for r in apply.update_rows(spark, folder).collect()}
    assert gigs == {g: v["gigstatus"] for g, v in state.gigs.items()}
    slots = sorted((r.gigid, r.actid, r.ontime, r.duration)
                   for r in apply.delete_rows(spark, folder).collect())
    kept = sorted((s["gigid"], s["actid"], s["ontime"], s["duration"])
                  for line in state.lineup.values() for s in line)
    assert slots == kept


def test_new_ids_are_fresh_and_ordered(spark):
    folder = data_dir("odd")
    ids = apply.assign_ids(spark, folder).orderBy("request_id").collect()
    gig_max = spark.read.parquet(f"{folder}/gig.parquet").agg(F.max("gigid")).first()[0]
    values = [r.gigid for r in ids]
    assert values == sorted(set(values)) and values[0] > gig_max
    tickets = apply.append_rows(spark, folder).orderBy("request_id").collect()
    ticket_max = spark.read.parquet(f"{folder}/ticket.parquet").agg(F.max("ticketid")).first()[0]
    tids = [r.ticketid for r in tickets]
    assert tids == sorted(set(tids)) and tids[0] > ticket_max


def test_accepted_rows_only_lists_slots_of_accepted(spark):
    folder = data_dir("odd")
    accepted = {k for k, v in brute.proposals(folder).items() if v == O.ACCEPTED}
    rows = apply.accepted_rows_only(spark, folder).collect()
    assert {r.request_id for r in rows} == accepted
