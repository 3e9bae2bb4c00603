"""Hand-made cases with known answers, row order included."""

import datetime as dt
import tempfile

import pytest

from encore.plans import apply, reports
from tests import brute, golden


def _folder(spark, **tables):
    return golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/data", **tables)


@pytest.fixture(scope="module")
def gold(spark):
    return _folder(spark)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_lineup_times(spark, gold):
    rows = [r for r in _rows(reports.gig_lineup(spark, gold)) if r[0] == 1]
    assert rows == [(1, 1, "Bravo", "19:00:00", "19:30:00"), (1, 2, "Delta", "19:30:00", "19:40:00"),
                    (1, 3, "Alpha", "19:50:00", "21:50:00")]


def test_break_even_keeps_negative_and_cancelled(spark, gold):
    rows = [(g, n) for g, _, n in _rows(reports.tickets_to_sell(spark, gold))]
    assert rows == [(1, 39), (2, -1), (3, 43), (4, 43), (5, 12)]


def test_headline_sales_per_gig_not_per_instant(spark, gold):
    assert _rows(reports.headline_sales(spark, gold)) == [
        ("O'Cello", "2020", 1), ("O'Cello", "2021", 1), ("O'Cello", "Total", 2),
        ("Alpha", "2019", 4), ("Alpha", "2020", 3), ("Alpha", "Total", 7)]


def test_regulars_by_exact_customer_with_placeholders(spark, gold):
    rows = [(a, c, t) for a, c, _, t in _rows(reports.regular_customers(spark, gold))]
    assert rows == [("Alpha", "Ann", 3), ("Alpha", "Tom", 2), ("Bravo", "[None]", 0),
                    ("O'Cello", "[None]", 0)]


def test_feasible_pairs_exact_ceiling(spark, gold):
    rows = [(v, a, n) for _, _, v, a, n in _rows(reports.feasible_gigs(spark, gold))]
    assert rows == [("Cellar", "Bravo", 3), ("Hall", "O'Cello", 63), ("Hall", "Alpha", 27),
                    ("Hall", "Delta", 20), ("Hall", "Bravo", 19)]


def test_audit_passes_boundaries(spark, gold):
    assert _rows(reports.audit_gigs(spark, gold)) == []


def test_bookings_in_call_order(spark, gold):
    got = dict((r, o) for r, o, _ in _rows(apply.book_tickets(spark, gold)))
    assert got == {1: "GIG_NOT_FOUND", 2: "PRICETYPE_NOT_FOUND", 3: "NO_AVAILABLE_SEAT",
                   4: "ACCEPTED", 5: "ACCEPTED", 6: "ACCEPTED", 7: "NO_AVAILABLE_SEAT",
                   8: "ACCEPTED"}


CALL = golden.CALL


@pytest.mark.parametrize("gigid,actname,outcome", [
    (1, "Delta", "ACT_REMOVED"), (1, "Bravo", "CANCELLED_RULES"),
    (1, "Alpha", "CANCELLED_HEADLINE"), (1, "Echo", "ACT_NOT_IN_GIG"),
    (1, "Zed", "ACT_NOT_FOUND"), (99, "Alpha", "GIG_NOT_FOUND")])
def test_single_cancellation(spark, gigid, actname, outcome):
    folder = _folder(spark, cancel_request=[(1, CALL, gigid, actname)])
    assert _rows(apply.cancel_acts(spark, folder)) == [(1, outcome)]
    refunds = sorted(e for _, _, _, e in _rows(apply.cancellation_refunds(spark, folder)))
    if outcome.startswith("CANCELLED"):
        assert refunds == ["ann@example.com", "ann@example.com", "tom1@example.com",
                           "tom2@example.com"]
    else:
        assert refunds == []


def test_several_cancellations_of_one_gig_see_earlier_ones(spark):
    requests = [(1, CALL, 1, "Delta"), (2, CALL, 1, "Delta"), (3, CALL, 1, "Bravo"),
                (4, CALL, 1, "Alpha"), (5, CALL, 1, "Alpha"), (6, CALL, 4, "O'Cello"),
                (7, CALL, 4, "O'Cello"), (8, CALL, 1, None)]
    folder = _folder(spark, cancel_request=requests)
    got = dict(_rows(apply.cancel_acts(spark, folder)))
    expected, _ = brute.cancellations(folder)
    assert got == expected
    assert got == {1: "ACT_REMOVED", 2: "ACT_NOT_IN_GIG", 3: "CANCELLED_RULES",
                   4: "CANCELLED_HEADLINE", 5: "GIG_NOT_FOUND", 6: "CANCELLED_HEADLINE",
                   7: "GIG_NOT_FOUND", 8: "ACT_NOT_FOUND"}


BOUNDARIES = [  # gig start, slots as (offset minutes, duration), tickets, first violation
    ("19:00", [(0, 30), (30, 120)], 3, None),
    ("19:00", [(0, 30), (29, 30)], 0, "TIME_CONFLICT"),
    ("19:00", [(-1, 30)], 0, "TIME_CONFLICT"),
    ("19:00", [(20, 30), (70, 30)], 0, None),
    ("19:00", [(21, 30)], 0, "GAP_TOO_LONG"),
    ("19:00", [(0, 30), (51, 30)], 0, "GAP_TOO_LONG"),
    ("19:00", [(0, 121)], 0, "ACT_OVERTIME"),
    ("23:00", [(0, 59)], 0, None),
    ("23:00", [(0, 60)], 0, "DATE_CROSSED"),
    ("23:00", [(0, 55), (65, 30)], 0, None),
    ("19:00", [(0, 121)], 4, "ACT_OVERTIME"),
    ("19:00", [(0, 30), (29, 30)], 4, "VENUE_OVERLOAD"),
    ("19:00", [], 4, None),
]


def test_rule_boundaries(spark):
    gigs, slots, tickets = [], [], []
    ticketid = 0
    for gigid, (start, spans, sold, _) in enumerate(BOUNDARIES, start=1):
        begin = golden.ts(f"2022-05-05 {start}")
        gigs.append((gigid, 2, f"case {gigid}", begin, "GoingAhead"))
        for offset, length in spans:
            slots.append((1, gigid, 10, begin + dt.timedelta(minutes=offset), length))
        for _ in range(sold):
            ticketid += 1
            tickets.append((ticketid, gigid, "A", 5, "Ann", "ann@example.com"))
    folder = _folder(spark, gig=gigs, act_gig=slots, ticket=tickets, booking_request=[])
    got = dict(_rows(reports.audit_gigs(spark, folder)))
    expected = {i: rule for i, (_, _, _, rule) in enumerate(BOUNDARIES, start=1) if rule}
    assert got == expected


def test_proposals_judged_in_rule_order(spark):
    def slot(actid, t, d, fee=10):
        return {"actid": actid, "actfee": fee, "ontime": golden.ts(t), "duration": d}

    proposals = [
        (1, CALL, "Hall", "ok", 10, [slot(1, "2025-01-01 19:00", 30),
                                     slot(2, "2025-01-01 19:30", 30)]),
        (2, CALL, "Hall", "empty", 10, []),
        (3, CALL, "Nowhere", "x", 10, [slot(1, "2025-01-01 19:00", 30)]),
        (4, CALL, "Hall", None, 10, [slot(1, "2025-01-01 19:00", 30)]),
        (5, CALL, "Hall", "x", 10, [slot(42, "2025-01-01 19:00", 30)]),
        (6, CALL, "Hall", "x", 10, [slot(1, "2025-01-01 19:30", 30),
                                    slot(2, "2025-01-01 19:00", 30)]),
        (7, CALL, "Hall", "x", 10, [slot(1, "2025-01-01 19:00", 30),
                                    slot(2, "2025-01-01 19:51", 30)]),
        (8, CALL, "Hall", "x", -1, [slot(1, "2025-01-01 19:00", 30)]),
        (9, CALL, "Hall ", "x", 10, [slot(1, "2025-01-01 19:00", 30)]),
        (10, CALL, "Hall", "x", 10, [slot(1, "2025-01-01 23:30", 30)]),
    ]
    folder = _folder(spark, gig_proposal=proposals)
    got = {r: (o, g) for r, o, g in _rows(apply.organise_gigs(spark, folder))}
    assert {r: o for r, (o, _) in got.items()} == {
        1: "ACCEPTED", 2: "EMPTY_LINEUP", 3: "VENUE_NOT_FOUND", 4: "INVALID_VALUE",
        5: "ACT_NOT_FOUND", 6: "TIME_CONFLICT", 7: "GAP_TOO_LONG", 8: "INVALID_VALUE",
        9: "VENUE_NOT_FOUND", 10: "DATE_CROSSED"}
    assert got[1][1] > 6 and all(g is None for r, (o, g) in got.items() if r != 1)
