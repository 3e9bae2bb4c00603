"""Column expressions shared by the reports.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text that marks a gig as called off.  Any other value, except null,
# is a live gig: case and spaces matter.
CANCELLED = "Cancelled"
GOING_AHEAD = "GoingAhead"
# Price type code of an adult ticket.
ADULT = "A"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status="gigstatus") -> Column:
    """A gig is live when its status is present and not exactly 'Cancelled'."""
    s = col(status)
    return s.isNotNull() & (s != F.lit(CANCELLED))


def plus_minutes(ts, minutes) -> Column:
    """Zone-less timestamp plus a (possibly negative) number of minutes."""
    return col(ts) + F.make_dt_interval(mins=col(minutes))


def time_of_day(ts) -> Column:
    """Wall-clock 'HH:MM:SS' of a zone-less timestamp, with no time zone shift."""
    t = col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def ceil_div(a, b) -> Column:
    """Exact ceiling of a / b for integers of any sign; null when b is 0.

    Works on integral or decimal(38,0) operands, so the answer is exact where
    a ceiling over a rounded floating-point quotient can be one too high.
    """
    a, b = col(a), col(b)
    divisor = F.when(b != 0, b)
    truncated = F.call_function("div", a, divisor)  # rounds toward zero
    rem = a % divisor
    bump = (rem != 0) & ((rem > 0) == (divisor > 0))
    return truncated + F.when(bump, F.lit(1)).otherwise(F.lit(0))


def longer_than(text, limit: int) -> Column:
    """True when ``text`` has more than ``limit`` characters (code points)."""
    return F.char_length(col(text)) > F.lit(limit)


def csv_field(value) -> Column:
    """One CSV field: quoted, with inner quotes doubled, only when it holds a
    comma, double quote, carriage return or line feed."""
    v = col(value).cast("string")
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(v)
