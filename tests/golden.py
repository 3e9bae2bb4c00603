"""A small hand-made dataset with known answers, written as Parquet tables."""

from __future__ import annotations

import datetime as dt

from encore import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


VENUE = [(1, "Hall", 1000, 100), (2, "Cellar", 100, 3)]
ACT = [(1, "Alpha", "rock", 4, 500), (2, "Bravo", "jazz", 3, 20), (3, "O'Cello", "folk", 1, 2500),
       (4, "Delta", "pop", 2, 100), (5, "Echo", "pop", 5, 5000)]
GIG = [(1, 1, "Three acts", ts("2019-03-01 19:00"), "GoingAhead"),
       (2, 2, "Sold out", ts("2020-06-01 20:00"), "GoingAhead"),
       (3, 1, "Same instant", ts("2020-06-01 20:00"), "GoingAhead"),
       (4, 1, "New year", ts("2021-01-01 20:00"), "GoingAhead"),
       (5, 2, "Called off", ts("2021-05-01 20:00"), "Cancelled"),
       (6, 2, "Unsold", ts("2021-07-01 20:00"), "GoingAhead")]
ACT_GIG = [(2, 1, 100, ts("2019-03-01 19:00"), 30), (4, 1, 100, ts("2019-03-01 19:30"), 10),
           (1, 1, 500, ts("2019-03-01 19:50"), 120), (1, 2, 50, ts("2020-06-01 20:00"), 60),
           (3, 3, 300, ts("2020-06-01 20:00"), 60), (3, 4, 300, ts("2021-01-01 20:00"), 60),
           (5, 5, 200, ts("2021-05-01 20:00"), 60), (2, 6, 20, ts("2021-07-01 20:00"), 45)]
GIG_TICKET = [(1, "A", 40), (1, "C", 20), (2, "A", 100), (3, "A", 30), (4, "A", 30), (5, "A", 25),
              (6, "C", 10)]
TICKET = [(1, 1, "A", 40, "Ann", "ann@example.com"), (2, 1, "A", 40, "Ann", "ann@example.com"),
          (3, 1, "A", 40, "Tom", "tom1@example.com"), (4, 1, "C", 20, "Tom", "tom2@example.com"),
          (5, 2, "A", 100, "Ann", "ann@example.com"), (6, 2, "A", 100, "Tom", "tom1@example.com"),
          (7, 2, "A", 100, "Bob", "bob@example.com"), (8, 3, "A", 30, "Bob", "bob@example.com"),
          (9, 4, "A", 30, "Ann", "ann@example.com"), (10, 5, "A", 0, "Bob", "bob@example.com")]

CALL = ts("2024-01-01 00:00")
BOOKINGS = [(1, CALL, 99, "Kim", "kim@example.com", "A"), (2, CALL, 6, "Kim", "kim@example.com", "A"),
            (3, CALL, 2, "Kim", "kim@example.com", "A"), (4, CALL, 6, "Kim", "kim@example.com", "C"),
            (5, CALL, 6, "Lee", "lee@example.com", "C"), (6, CALL, 6, "Max", "max@example.com", "C"),
            (7, CALL, 6, "Ned", "ned@example.com", "C"), (8, CALL, 5, "Kim", "kim@example.com", "A")]


def write(spark, folder: str, **tables) -> str:
    """Write the golden tables (overridden by ``tables``) under ``folder``."""
    data = {"venue": VENUE, "act": ACT, "gig": GIG, "act_gig": ACT_GIG, "gig_ticket": GIG_TICKET,
            "ticket": TICKET, "booking_request": BOOKINGS, "cancel_request": [],
            "gig_proposal": []}
    data.update(tables)
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.ALL_TABLES[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
