"""Brute-force check: apply requests one at a time in plain Python.

This follows the rules as a sequential application would, with no set-based
tricks, so it is an independent check of the Spark plans on small tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

MAX_TEXT = 100
RULES = ["TIME_CONFLICT", "GAP_TOO_LONG", "ACT_OVERTIME", "DATE_CROSSED", "VENUE_OVERLOAD"]


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def unique_requests(folder, name):
    seen = {}
    for r in rows(folder, name):
        seen.setdefault(r["request_id"], r)
    return [seen[k] for k in sorted(seen)]


class State:
    def __init__(self, folder):
        self.acts = rows(folder, "act")
        self.act_ids = {a["actid"] for a in self.acts}
        self.act_by_name = {}
        for a in self.acts:
            if a["actname"] is not None:
                n = a["actname"]
                self.act_by_name[n] = min(self.act_by_name.get(n, a["actid"]), a["actid"])
        self.venues = {v["venueid"]: v for v in rows(folder, "venue")}
        self.venue_by_name = {}
        for v in rows(folder, "venue"):
            if v["venuename"] is not None:
                n = v["venuename"]
                self.venue_by_name[n] = min(self.venue_by_name.get(n, v["venueid"]), v["venueid"])
        self.gigs = {g["gigid"]: dict(g) for g in rows(folder, "gig")}
        self.lineup = {}
        for s in rows(folder, "act_gig"):
            self.lineup.setdefault(s["gigid"], []).append(s)
        self.prices = {}
        for p in rows(folder, "gig_ticket"):
            k = (p["gigid"], p["pricetype"])
            self.prices[k] = min(self.prices.get(k, p["cost"]), p["cost"])
        self.tickets = {}
        for t in rows(folder, "ticket"):
            self.tickets.setdefault(t["ticketid"], dict(t))
        self.sold = {}
        for t in self.tickets.values():
            self.sold[t["gigid"]] = self.sold.get(t["gigid"], 0) + 1

    def capacity(self, gigid):
        v = self.venues.get(self.gigs[gigid]["venueid"])
        return None if v is None else v["capacity"]


def _too_long(s):
    return s is None or len(s) > MAX_TEXT


def book(state, r):
    g, pt = r["gigid"], r["pricetype"]
    if g not in state.gigs:
        return "GIG_NOT_FOUND", None
    if pt is None or (g, pt) not in state.prices:
        return "PRICETYPE_NOT_FOUND", None
    cap = state.capacity(g)
    if cap is not None and state.sold.get(g, 0) >= cap:
        return "NO_AVAILABLE_SEAT", None
    if _too_long(r["customername"]) or _too_long(r["customeremail"]):
        return "INVALID_VALUE", None
    state.sold[g] = state.sold.get(g, 0) + 1
    return "ACCEPTED", state.prices[(g, pt)]


def first_rule(slots, start, overloaded, rules=5):
    ordered = sorted(slots, key=lambda s: (s["ontime"], s["duration"], s["actid"]))
    previous = start
    for s in ordered:
        end = s["ontime"] + dt.timedelta(minutes=s["duration"])
        flags = [s["ontime"] < previous,
                 s["ontime"] - previous > dt.timedelta(minutes=20),
                 s["duration"] > 120,
                 s["ontime"].date() != end.date(),
                 overloaded]
        for i, f in enumerate(flags[:rules]):
            if f:
                return RULES[i]
        previous = end
    return None


def cancel(state, r):
    a = state.act_by_name.get(r["actname"]) if r["actname"] is not None else None
    if a is None:
        return "ACT_NOT_FOUND"
    g = r["gigid"]
    line = state.lineup.get(g, [])
    if g not in state.gigs or not line:
        return "GIG_NOT_FOUND"
    if all(s["actid"] != a for s in line):
        return "ACT_NOT_IN_GIG"
    latest = max(s["ontime"] for s in line)
    head = any(s["actid"] == a and s["ontime"] == latest for s in line)
    line = [s for s in line if s["actid"] != a]
    state.lineup[g] = line
    if head:
        outcome = "CANCELLED_HEADLINE"
    else:
        cap = state.capacity(g)
        over = cap is not None and state.sold.get(g, 0) > cap
        kept = [s for s in line if s["actid"] in state.act_ids]
        outcome = "CANCELLED_RULES" if first_rule(kept, state.gigs[g]["gigdate"], over) else \
            "ACT_REMOVED"
    if outcome != "ACT_REMOVED":
        state.gigs[g]["gigstatus"] = "Cancelled"
        for t in state.tickets.values():
            if t["gigid"] == g:
                t["cost"] = 0
    return outcome


def organise(state, p):
    slots = p["slots"]
    if not slots:
        return "EMPTY_LINEUP"
    if p["venuename"] is None or p["venuename"] not in state.venue_by_name:
        return "VENUE_NOT_FOUND"
    bad = any(s is None or any(s[k] is None for k in ("actid", "actfee", "ontime", "duration"))
              or s["actfee"] < 0 or s["duration"] < 0 for s in slots)
    if (_too_long(p["gigtitle"]) or p["adult_price"] is None or p["adult_price"] < 0 or bad):
        return "INVALID_VALUE"
    if any(s["actid"] not in state.act_ids for s in slots):
        return "ACT_NOT_FOUND"
    return first_rule(slots, slots[0]["ontime"], False, rules=4) or "ACCEPTED"


def bookings(folder):
    state = State(folder)
    return {r["request_id"]: book(state, r) for r in unique_requests(folder, "booking_request")}


def cancellations(folder):
    state = State(folder)
    out = {r["request_id"]: cancel(state, r) for r in unique_requests(folder, "cancel_request")}
    return out, state


def proposals(folder):
    state = State(folder)
    return {p["request_id"]: organise(state, p) for p in unique_requests(folder, "gig_proposal")}


def replay(folder):
    """All three logs in one request_id order; returns {request_id: (kind, outcome)}."""
    state = State(folder)
    log = ([("proposal", r) for r in unique_requests(folder, "gig_proposal")]
           + [("booking", r) for r in unique_requests(folder, "booking_request")]
           + [("cancel", r) for r in unique_requests(folder, "cancel_request")])
    out = {}
    for kind, r in sorted(log, key=lambda x: x[1]["request_id"]):
        if kind == "proposal":
            out[r["request_id"]] = (kind, organise(state, r))
        elif kind == "booking":
            out[r["request_id"]] = (kind, book(state, r)[0])
        else:
            out[r["request_id"]] = (kind, cancel(state, r))
    return out, state
