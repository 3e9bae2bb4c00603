"""Property tests: on random small tables (namesakes, copies, nulls, missing
venues, several requests per gig), a whole request table gives the same
outcomes as applying the requests one at a time."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.plans import apply
from tests import brute, golden

BASE = dt.datetime(2023, 3, 3, 19, 0)
SETTINGS = settings(max_examples=6, deadline=None, derandomize=True,
                    suppress_health_check=list(HealthCheck))

names = st.sampled_from(["Ann", "Bo", "X" * 101, None])
price_types = st.sampled_from(["A", "C", "a", None])


@st.composite
def tables(draw):
    venues = [(1, "Hall", 10, draw(st.integers(0, 3))), (2, "Hall", 20, draw(st.integers(0, 2)))]
    acts = [(1, "Alpha", "rock", 1, 5), (2, "Alpha", "rock", 1, 5), (3, "Bravo", "jazz", 1, 5),
            (4, "Cello", "folk", 1, 5)]
    gigs, slots, prices, tickets = [], [], [], []
    ticketid = 0
    for gigid in (1, 2, 3):
        venue = draw(st.sampled_from([1, 2, 7]))  # 7: no such venue
        status = draw(st.sampled_from(["GoingAhead", "Cancelled", "cancelled", None]))
        gigs.append((gigid, venue, f"gig {gigid}", BASE, status))
        start = 0
        for _ in range(draw(st.integers(0, 3))):
            start += draw(st.sampled_from([0, 10, 25, -5]))
            length = draw(st.sampled_from([20, 60, 130]))
            actid = draw(st.sampled_from([1, 2, 3, 4, 9]))  # 9: missing act
            slots.append((actid, gigid, 10, BASE + dt.timedelta(minutes=start), length))
            start += length
        for pt in draw(st.lists(st.sampled_from(["A", "C"]), max_size=3)):
            prices.append((gigid, pt, draw(st.integers(0, 9))))
        for _ in range(draw(st.integers(0, 3))):
            ticketid += 1
            row = (ticketid, gigid, "A", 5, "Ann", "ann@example.com")
            tickets += [row] * draw(st.integers(1, 2))  # a repeated row is one ticket
    return venues, acts, gigs, slots, prices, tickets


@st.composite
def bookings(draw):
    rows = []
    for rid in draw(st.lists(st.integers(1, 40), min_size=1, max_size=12)):
        row = (rid, BASE, draw(st.sampled_from([1, 2, 3, 4])), draw(names),
               draw(st.sampled_from(["e@example.com", None])), draw(price_types))
        rows.append(row)
    first = {}
    for r in rows:  # copies of one call are identical rows
        first.setdefault(r[0], r)
    return [first[r[0]] for r in rows]


@st.composite
def cancellations(draw):
    rows = {}
    for rid in draw(st.lists(st.integers(1, 40), min_size=1, max_size=10)):
        rows.setdefault(rid, (rid, BASE, draw(st.sampled_from([1, 2, 3, 5])),
                              draw(st.sampled_from(["Alpha", "Bravo", "Cello", "Zed", None]))))
    return list(rows.values())


def _write(spark, data, **requests):
    venues, acts, gigs, slots, prices, tickets = data
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d"
    return golden.write(spark, folder, venue=venues, act=acts, gig=gigs, act_gig=slots,
                        gig_ticket=prices, ticket=tickets, **requests)


@SETTINGS
@given(data=tables(), requests=bookings())
def test_bookings_equal_one_at_a_time(spark, data, requests):
    folder = _write(spark, data, booking_request=requests)
    got = {r.request_id: (r.outcome, r.cost) for r in apply.book_tickets(spark, folder).collect()}
    assert got == brute.bookings(folder)


@SETTINGS
@given(data=tables(), requests=cancellations())
def test_cancellations_equal_one_at_a_time(spark, data, requests):
    folder = _write(spark, data, booking_request=[], cancel_request=requests)
    got = {r.request_id: r.outcome for r in apply.cancel_acts(spark, folder).collect()}
    expected, _ = brute.cancellations(folder)
    assert got == expected
