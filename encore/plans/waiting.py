"""Requests in the order in which they reach a gig: what was sold last, and who has to wait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import preceding_count, running_max
from encore.plans import outcomes as O
from encore.plans.booking import judge_bookings
from encore.sources.storage import materialize
from encore.sources.tables import Dataset, one_per_request


def sales_before_cancellation(ds: Dataset, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per request to cancel an act: the last accepted booking of the same gig before it in call
    order (``booking_id``, ``booked_at``, ``customeremail``), all null if there is none."""
    accepted = judge_bookings(ds, bookings, materialize).filter(F.col("outcome") == O.ACCEPTED).select(
        "request_id", "gigid", "customeremail")
    booked = accepted.join(one_per_request(bookings).select("request_id", "requested_at"), "request_id")
    sale = F.struct(F.col("request_id").alias("id"), F.col("requested_at").alias("at"), F.col("customeremail").alias("email"))
    log = booked.select("request_id", "gigid", sale.alias("sale"), F.lit(False).alias("cancels")).unionByName(
        one_per_request(cancels).select("request_id", "gigid", F.lit(True).alias("cancels")), allowMissingColumns=True)
    # The last sale is the one with the largest request_id.
    return running_max(log, group="gigid", order="request_id", value="sale", name="last").filter("cancels").select(
        "request_id", "gigid", F.col("last.id").alias("booking_id"), F.col("last.at").alias("booked_at"),
        F.col("last.email").alias("customeremail"))


def booking_waits(bookings: DataFrame, seconds: int = 30) -> DataFrame:
    """When each booking request is served (``served_at``), and how many seconds it has waited
    (``waited``), if a gig serves one request at a time and takes ``seconds`` for each.

    Requests queue up in call time, then request_id.  The n-th is served n services after the
    latest of the times ``arrival - place * service`` up to its own, so that running counts and
    maxima, which split a busy gig over tasks, take the place of a walk through the queue.
    """
    queue = (one_per_request(bookings).select("request_id", "gigid", "requested_at", F.lit(1).alias("one"))
             .withColumn("turn", F.struct("requested_at", "request_id")))
    placed = preceding_count(queue, group="gigid", order="turn", flag="one", name="place")
    service = F.make_dt_interval(mins=F.lit(0), secs=F.col("place") * seconds)
    served = running_max(placed.withColumn("free", F.col("requested_at") - service), group="gigid", order="turn", value="free", name="latest")
    waited = served.withColumn("served_at", F.col("latest") + service).withColumn("wait", F.col("served_at") - F.col("requested_at"))
    whole = F.expr("extract(DAY FROM wait) * 86400L + extract(HOUR FROM wait) * 3600 + extract(MINUTE FROM wait) * 60")
    return waited.select("request_id", "gigid", "requested_at", "served_at",
                         (whole + F.expr("extract(SECOND FROM wait)")).cast("double").alias("waited"))
