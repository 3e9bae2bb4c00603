"""Streams over several micro-batches, with a stop and restart, end where the
batch jobs end."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from encore.plans import apply, booking, cancel, organise, replay
from encore.sources.tables import load_dataset, load_requests, write_dataset
from encore.streaming import audit as stream_audit
from encore.streaming import bursts, requests
from tests import brute
from tests.helpers import assert_same_rows, data_dir


def _split(folder, name, target, parts, first=0, last=None):
    """Copy a table into ``parts`` files in stored order, writing only the
    parts numbered ``first`` up to ``last`` (exclusive)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    out = os.path.join(target, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(first, parts if last is None else last):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _state():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _assert_same_tables(got, want, start):
    """Equal but for the ids of new tickets and gigs, which only have to be new and unique."""
    tops = {"ticketid": start.ticket.agg(F.max("ticketid")).first()[0], "gigid": start.gig.agg(F.max("gigid")).first()[0]}
    for name, table in got.tables().items():
        def rows(df):
            ids = [c for c in tops if c in df.columns]
            return df.select(*(F.when(F.col(c) <= tops[c], F.col(c)).alias(c) if c in ids else c
                               for c in want.tables()[name].columns)).collect()
        assert_same_rows(rows(table), rows(want.tables()[name]), name)
    new = got.ticket.filter(F.col("ticketid") > tops["ticketid"])
    assert new.count() == new.select("ticketid").distinct().count()
    assert got.gig.count() == got.gig.select("gigid").distinct().count()


def test_stream_bookings_equal_batch_after_restart(spark):
    folder = data_dir("odd")
    source = _state()
    _split(folder, "booking_request", source, 6, last=3)
    state = _state()
    requests.start_bookings(spark, folder, state, source=source,
                            max_files_per_trigger=1).awaitTermination()
    # The rest arrives after a stop; the restarted query resumes from its checkpoint.
    _split(folder, "booking_request", source, 6, first=3)
    requests.start_bookings(spark, folder, state, source=source,
                            max_files_per_trigger=1).awaitTermination()
    got = {r.request_id: (r.outcome, r.cost)
           for r in requests.booking_outcomes(spark, state).collect()}
    assert got == brute.bookings(folder)
    ds = load_dataset(spark, folder)
    result = booking.book_tickets(ds, load_requests(spark, folder, "booking_request"))
    _assert_same_tables(requests.current_tables(spark, folder, state), result.dataset, ds)


def test_stream_cancellations_equal_batch(spark):
    folder = data_dir("odd")
    source = _state()
    _split(folder, "cancel_request", source, 4)
    state = _state()
    requests.start_cancellations(spark, folder, state, source=source,
                                 max_files_per_trigger=1).awaitTermination()
    got = {r.request_id: r.outcome for r in requests.cancel_outcomes(spark, state).collect()}
    expected, _ = brute.cancellations(folder)
    assert got == expected
    assert_same_rows(requests.current_refunds(spark, state).collect(),
                     apply.cancellation_refunds(spark, folder).collect(), "refunds")
    sent = requests.read_upto(spark, state, "refunds", requests.REFUND_OUT)
    assert sent.count() == sent.select("request_id", "ticketid").distinct().count()
    ds = load_dataset(spark, folder)
    result = cancel.cancel_acts(ds, load_requests(spark, folder, "cancel_request"))
    _assert_same_tables(requests.current_tables(spark, folder, state), result.dataset, ds)


def test_stream_proposals_add_each_gig_once(spark):
    folder = data_dir("odd")
    source = _state()
    paths = _split(folder, "gig_proposal", source, 3)
    # Redeliver the first part: its requests must not be judged twice.
    with open(paths[0], "rb") as f:
        data = f.read()
    with open(paths[0].replace("part-000", "part-009"), "wb") as f:
        f.write(data)
    state = _state()
    requests.start_proposals(spark, folder, state, source=source,
                             max_files_per_trigger=1).awaitTermination()
    rows = requests.proposal_outcomes(spark, state).collect()
    assert {r.request_id: r.outcome for r in rows} == brute.proposals(folder)
    ids = [r.gigid for r in rows if r.gigid is not None]
    assert len(ids) == len(set(ids))
    ds = load_dataset(spark, folder)
    result = organise.organise_gigs(ds, load_requests(spark, folder, "gig_proposal"))
    _assert_same_tables(requests.current_tables(spark, folder, state), result.dataset, ds)


def test_stream_request_log_equals_replay(spark):
    folder = data_dir("odd")
    source = _state()
    for name in ("gig_proposal", "booking_request", "cancel_request"):
        _split(folder, name, source, 3)
    state = _state()
    requests.start_request_log(spark, folder, state, source=source,
                               max_files_per_trigger=1).awaitTermination()
    got = {r.request_id: (r.kind, r.outcome)
           for r in requests.log_outcomes(spark, state).collect()}
    expected, _ = brute.replay(folder)
    assert got == expected
    ds = load_dataset(spark, folder)
    result = replay.replay(ds, *(load_requests(spark, folder, name) for name in (
        "gig_proposal", "booking_request", "cancel_request")))
    tables = requests.current_tables(spark, folder, state)
    _assert_same_tables(tables, result.dataset, ds)
    board = requests.gig_board(spark, folder, state).agg(
        F.count("*"), F.sum("slots"), F.sum("tickets"), F.sum("income")).first()
    assert board[0] == tables.gig.count() and board[1] == tables.act_gig.join(tables.gig, "gigid", "left_semi").count()
    tickets = tables.ticket.join(tables.gig, "gigid", "left_semi").dropDuplicates(["ticketid"])
    assert tuple(board[2:]) == tuple(tickets.agg(F.count("*"), F.sum("cost")).first())


def test_stream_audit_equals_batch_audit(spark, monkeypatch):
    monkeypatch.setattr(stream_audit, "MERGE_EVERY", 2)
    folder = data_dir("odd")
    source = _state()
    state = _state()
    for first, last in ((0, 3), (3, 5)):  # the stream stops in between
        _split(folder, "act_gig", source, 5, first, last)
        _split(folder, "ticket", source, 5, first, last)
        stream_audit.start_audit(spark, folder, state, source=source,
                                 max_files_per_trigger=1).awaitTermination()
    merged = spark.read.parquet(f"{state}/merged").filter("batch = 4 and kind = 'ticket'")
    assert merged.count() == merged.select("gigid").distinct().count() > 0
    from encore.plans import reports
    assert_same_rows(stream_audit.current_verdicts(spark, state).collect(),
                     reports.audit_gigs(spark, folder).collect(), "stream audit")


def test_full_gigs_and_late_requests_are_booked_as_in_one_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(requests, "SUMS_EVERY", 2)
    ds = load_dataset(spark, data_dir("odd"))
    few = ds.gig.orderBy("gigid").limit(40)
    prices = few.select("gigid", F.lit("A").alias("pricetype"), F.lit(5).alias("cost"))
    small = ds.replace(gig=few, venue=ds.venue.withColumn("capacity", F.lit(25)), gig_ticket=prices, ticket=ds.ticket.limit(0))
    write_dataset(small, str(tmp_path))
    asked = load_requests(spark, data_dir("odd"), "booking_request").withColumn(
        "gigid", F.element_at(F.lit([r.gigid for r in few.collect()]), (F.col("request_id") % 7 + 1).cast("int")))
    mixed = asked.union(asked.sample(0.1, seed=1)).orderBy(F.xxhash64("request_id", F.rand(2)))  # most rows arrive late, some twice
    pq.write_table(mixed.toArrow(), str(tmp_path / "booking_request.parquet"))
    source, state = _state(), _state()
    _split(str(tmp_path), "booking_request", source, 6)
    requests.start_bookings(spark, str(tmp_path), state, source=source, max_files_per_trigger=1).awaitTermination()
    want = booking.judge_bookings(load_dataset(spark, str(tmp_path)), asked).select("request_id", "outcome", "cost").collect()
    assert_same_rows(requests.booking_outcomes(spark, state).collect(), want)
    assert {"ACCEPTED", "NO_AVAILABLE_SEAT"} <= {r.outcome for r in want}
    assert os.path.isdir(f"{state}/accepted_before")


def test_bursts_over_several_batches_and_a_restart(spark):
    source, state = _state(), _state()
    _split(data_dir("odd"), "booking_request", source, 5, last=2)
    bursts.start_bursts(spark, source, state, max_files_per_trigger=1).awaitTermination()
    _split(data_dir("odd"), "booking_request", source, 5, first=2)
    bursts.start_bursts(spark, source, state, max_files_per_trigger=1).awaitTermination()
    calls = {r.request_id: (r.gigid, r.requested_at) for r in load_requests(spark, data_dir("odd"), "booking_request").collect()}
    runs = []
    for gigid, at in sorted(calls.values()):
        if runs and runs[-1][0] == gigid and at - runs[-1][2] < dt.timedelta(minutes=60):
            runs[-1][2:] = [at, runs[-1][3] + 1]
        else:
            runs.append([gigid, at, at, 1])
    assert_same_rows(bursts.bursts(spark, state).collect(), runs)
    assert max(r[3] for r in runs) > 1
