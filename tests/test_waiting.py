"""Queues, last sales, similar customers and shared fans against plain Python."""

import datetime as dt
import tempfile

from encore.operators import fans, namesakes
from encore.operators.audience import live_headlines
from encore.operators.customers import customer_registry
from encore.plans import booking, waiting
from encore.sources.storage import materialize
from encore.sources.tables import load_dataset, load_requests
from tests import golden
from tests.helpers import data_dir


def test_last_sale_before_each_cancellation(spark):
    ds = load_dataset(spark, data_dir("odd"))
    bookings, cancels = (load_requests(spark, data_dir("odd"), name) for name in ("booking_request", "cancel_request"))
    asked = {r.request_id: r for r in bookings.collect()}
    sold = {}
    for r in sorted(booking.judge_bookings(ds, bookings).collect(), key=lambda r: r.request_id):
        if r.outcome == "ACCEPTED":
            sold.setdefault(r.gigid, []).append(r.request_id)
    want = {}
    for r in cancels.collect():
        last = max((i for i in sold.get(r.gigid, []) if i < r.request_id), default=None)
        want[r.request_id] = (r.gigid, last, last and asked[last].requested_at, last and asked[last].customeremail)
    got = waiting.sales_before_cancellation(ds, bookings, cancels).collect()
    assert {r.request_id: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert any(w[1] for w in want.values()) and any(w[1] is None for w in want.values())


def test_each_request_waits_for_those_before_it(spark):
    bookings = load_requests(spark, data_dir("odd"), "booking_request")
    day = 86_400  # a service so long that gigs have queues
    free, want = {}, {}
    for r in sorted({r.request_id: r for r in bookings.collect()}.values(), key=lambda r: (r.requested_at, r.request_id)):
        served = max(r.requested_at, free.get(r.gigid, r.requested_at))
        free[r.gigid] = served + dt.timedelta(seconds=day)
        want[r.request_id] = (served, (served - r.requested_at).total_seconds())
    got = waiting.booking_waits(bookings, seconds=day).collect()
    assert {r.request_id: (r.served_at, r.waited) for r in got} == want and len(got) == len(want)
    assert max(w for _, w in want.values()) > day


def _one_error(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_customers_one_typing_error_apart(spark):
    # Made-up customers besides those of the data: one error of each kind, two errors, and accents.
    names = ["Ann Bee", "An Bee", "Ann Bbee", "Anm Bee", "Ann eBe", " ANN BEE ", "Ánn Bee", "nAn eBe", "Annn Beee", "A", "", "AB", "BA", "💃 Bee", "🕺 Bee"]
    extra = [(10**12 + i, 1, "A", 5, name, "a@example.com") for i, name in enumerate(names)]
    extra += [(2 * 10**12 + i, 1, "A", 5, "Cid", mail) for i, mail in enumerate(["c@example.com", "c@exmaple.com", "C@EXAMPLE.COM ", "d@example.cm"])]
    stored = load_dataset(spark, data_dir("odd")).ticket
    ticket = stored.union(spark.createDataFrame(extra, stored.schema))
    fold = lambda text: text.strip(" ").translate({i: i + 32 for i in range(65, 91)})
    people = [(r.customerid, fold(r.customername), fold(r.customeremail)) for r in customer_registry(ticket).collect()]
    want = set()
    for same, near in ((1, 2), (2, 1)):
        groups = {}
        for person in people:
            groups.setdefault(person[same], []).append(person)
        for group in groups.values():
            want |= {(a[0], b[0], "email" if near == 2 else "name") for a in group for b in group if a[0] < b[0] and _one_error(a[near], b[near])}
    got = namesakes.similar_customers(ticket).collect()
    assert {(r.ticketid, r.similar_ticketid, r.differs) for r in got} == want and len(got) == len(want) > 10


def test_shortened_spellings_are_not_broadcast(spark):
    customers = materialize(spark.createDataFrame([(1, "ann", "a@example.com")], "ticketid long, name string, email string"), "customers")
    joined = namesakes._candidates(customers, "name", "email")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_acts_that_share_fans(spark):
    ds = load_dataset(spark, data_dir("sf0.01"))
    people = {}
    for r in live_headlines(ds).join(ds.ticket, "gigid").dropna(subset=["customername", "customeremail"]).select(
            "actname", "customername", "customeremail").distinct().collect():
        people.setdefault(r.actname, set()).add(tuple(r[1:]))
    want = {}
    for a in people:
        for b in people:
            both = len(people[a] & people[b]) if a < b else 0
            if both and both / len(people[a] | people[b]) >= 0.1:
                want[a, b] = (len(people[a]), len(people[b]), both)
    got = {(r.actname, r.other_actname): (r.fans, r.other_fans, r.shared) for r in fans.acts_with_shared_fans(ds, least=0.1).collect()}
    assert got.items() <= want.items() and len(got) >= 0.99 * len(want) > 0


def test_samples_of_fans_find_the_pairs_that_all_fans_do(spark, monkeypatch):
    ds = load_dataset(spark, data_dir("sf0.01"))
    every = set(fans.acts_with_shared_fans(ds).collect())
    monkeypatch.setattr(fans, "BLOCK", 60)
    sampled = fans.acts_with_shared_fans(ds, sample=50).collect()
    assert set(sampled) <= every and len(set(sampled)) == len(sampled) >= 0.99 * len(every) > 0


def test_acts_that_share_only_frequent_buyers_are_not_counted_one_by_one(spark, monkeypatch):
    # Made-up customers: 36 go to every gig, 264 to a single one, except that the last two gigs share 100.
    gigs = range(1, 31)
    who = lambda gig, n: f"all {n}" if n < 36 else f"both {n}" if gig > 28 and n < 136 else f"{gig} {n}"
    tickets = [(gig * 1000 + n, gig, "A", 5, who(gig, n), "a@example.com") for gig in gigs for n in range(300)]
    start = golden.ts("2020-06-01 20:00")
    folder = golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d", ticket=tickets,
                          act=[(gig, f"Act {gig}", "pop", 1, 5) for gig in gigs], gig=[(gig, 1, "Gig", start, "GoingAhead") for gig in gigs],
                          act_gig=[(gig, gig, 5, start, 60) for gig in gigs])
    stored = {}
    monkeypatch.setattr(fans, "materialize", lambda df, label: stored.setdefault(label, materialize(df, label)))
    got = fans.acts_with_shared_fans(load_dataset(spark, folder)).collect()
    assert [tuple(r)[:5] for r in got] == [("Act 29", "Act 30", 300, 300, 136)]
    assert stored["pairs"].count() == 1
