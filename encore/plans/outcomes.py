"""Outcome codes returned for each request, in the order they are tested."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# A step that may materialise an intermediate result, e.g. ``DataFrame.checkpoint``.
Keep = Callable[[DataFrame], DataFrame]


def as_is(df: DataFrame) -> DataFrame:
    return df


# Bookings
GIG_NOT_FOUND = "GIG_NOT_FOUND"
PRICETYPE_NOT_FOUND = "PRICETYPE_NOT_FOUND"
NO_AVAILABLE_SEAT = "NO_AVAILABLE_SEAT"
INVALID_VALUE = "INVALID_VALUE"
ACCEPTED = "ACCEPTED"

# Proposals (besides INVALID_VALUE, ACCEPTED and the rule names)
EMPTY_LINEUP = "EMPTY_LINEUP"
VENUE_NOT_FOUND = "VENUE_NOT_FOUND"
ACT_NOT_FOUND = "ACT_NOT_FOUND"

# Cancellations (besides ACT_NOT_FOUND and GIG_NOT_FOUND)
ACT_NOT_IN_GIG = "ACT_NOT_IN_GIG"
CANCELLED_HEADLINE = "CANCELLED_HEADLINE"
CANCELLED_RULES = "CANCELLED_RULES"
ACT_REMOVED = "ACT_REMOVED"

CANCELLING = [CANCELLED_HEADLINE, CANCELLED_RULES]
REMOVING = [ACT_REMOVED, CANCELLED_HEADLINE, CANCELLED_RULES]

MAX_TEXT = 100  # longest name, title or email the tables accept
