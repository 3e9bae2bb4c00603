"""Declared schemas of the booking tables and the request tables.

Ids are 64-bit, money, counts and minutes 32-bit, and every time is a
zone-less wall-clock timestamp (``TIMESTAMP_NTZ``) so that results never
depend on the session time zone.
"""

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TIME = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


VENUE = _struct(("venueid", ID), ("venuename", TEXT), ("hirecost", INT), ("capacity", INT))
ACT = _struct(("actid", ID), ("actname", TEXT), ("genre", TEXT), ("members", INT),
              ("standardfee", INT))
GIG = _struct(("gigid", ID), ("venueid", ID), ("gigtitle", TEXT), ("gigdate", TIME),
              ("gigstatus", TEXT))
ACT_GIG = _struct(("actid", ID), ("gigid", ID), ("actfee", INT), ("ontime", TIME),
                  ("duration", INT))
GIG_TICKET = _struct(("gigid", ID), ("pricetype", TEXT), ("cost", INT))
TICKET = _struct(("ticketid", ID), ("gigid", ID), ("pricetype", TEXT), ("cost", INT),
                 ("customername", TEXT), ("customeremail", TEXT))

SLOT = _struct(("actid", ID), ("actfee", INT), ("ontime", TIME), ("duration", INT))
GIG_PROPOSAL = _struct(("request_id", ID), ("requested_at", TIME), ("venuename", TEXT),
                       ("gigtitle", TEXT), ("adult_price", INT),
                       ("slots", T.ArrayType(SLOT, True)))
BOOKING_REQUEST = _struct(("request_id", ID), ("requested_at", TIME), ("gigid", ID),
                          ("customername", TEXT), ("customeremail", TEXT), ("pricetype", TEXT))
CANCEL_REQUEST = _struct(("request_id", ID), ("requested_at", TIME), ("gigid", ID),
                         ("actname", TEXT))

# The six data tables, in the order they are declared.
DATA_TABLES = {
    "venue": VENUE,
    "act": ACT,
    "gig": GIG,
    "act_gig": ACT_GIG,
    "gig_ticket": GIG_TICKET,
    "ticket": TICKET,
}

# The three request tables: one row per call of the booking application.
REQUEST_TABLES = {
    "gig_proposal": GIG_PROPOSAL,
    "booking_request": BOOKING_REQUEST,
    "cancel_request": CANCEL_REQUEST,
}

ALL_TABLES = {**DATA_TABLES, **REQUEST_TABLES}

# Declared column rules of the data tables: maximum text lengths in characters
# and columns that must not be negative (members must be positive).
MAX_LENGTH = {
    ("act", "actname"): 100,
    ("act", "genre"): 20,
    ("gig", "gigtitle"): 100,
    ("gig", "gigstatus"): 10,
    ("venue", "venuename"): 100,
    ("gig_ticket", "pricetype"): 2,
    ("ticket", "pricetype"): 2,
    ("ticket", "customername"): 100,
    ("ticket", "customeremail"): 100,
}
NON_NEGATIVE = [
    ("act", "standardfee"),
    ("act_gig", "actfee"),
    ("act_gig", "duration"),
    ("venue", "hirecost"),
    ("venue", "capacity"),
    ("gig_ticket", "cost"),
    ("ticket", "cost"),
]
POSITIVE = [("act", "members")]

# Primary keys and declared foreign keys (child table, column, parent table, column).
PRIMARY_KEYS = {"act": "actid", "gig": "gigid", "venue": "venueid", "ticket": "ticketid"}
FOREIGN_KEYS = {
    "act_gig_act_fk": ("act_gig", "actid", "act", "actid"),
    "act_gig_gig_fk": ("act_gig", "gigid", "gig", "gigid"),
    "gig_ticket_gig_fk": ("gig_ticket", "gigid", "gig", "gigid"),
}
