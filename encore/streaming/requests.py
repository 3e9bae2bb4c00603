"""Apply booking, cancellation and proposal requests arriving as streams.

Requests may arrive late (after calls with a higher request_id) or twice.
Every micro-batch stores its rows, then re-judges only the gigs it touches
against every request of those gigs seen so far; requests of different gigs
never affect each other, so the outcome of every other request stands.  The
re-judged outcomes are saved as that batch's delta, and a request's current
outcome is the one from its latest delta.  Once every row has arrived, the
outcomes equal the batch job over the whole table.

Proposals do not depend on each other, so each proposal is judged once, in
the batch where it first arrives.

A new ticket or gig has the largest id of its table at the start plus the
request_id (a positive number) that adds it, so it keeps its id however often
its request is judged.  The saved outcomes hold all that the requests change;
:func:`current_tables` applies them to the tables of the start.

All state lives in batch-keyed folders (see :mod:`encore.streaming.state`)
and the stream's checkpoint, so a stopped query resumes where it left off and
a replayed batch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions.expressions import ADULT
from encore.operators.tickets import ticket_totals
from encore.plans import booking, cancel, organise, replay
from encore.plans import outcomes as O
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import Dataset, load_dataset, write_table
from encore.streaming.state import (BATCH, exists, latest, read_gigs_upto, read_upto, save, save_by_gig,
                                    table_stream)

def _fields(*names: str) -> T.StructType:
    kinds = {"gigid": T.LongType(), "actid": T.LongType(), "ticketid": T.LongType(), "venueid": T.LongType(),
             "request_id": T.LongType(), "cost": T.IntegerType(), "adult_price": T.IntegerType(),
             "_gigdate": T.TimestampNTZType(), "slots": schemas.GIG_PROPOSAL["slots"].dataType}
    return T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in names])


BOOKING_OUT = _fields("request_id", "gigid", "pricetype", "customername", "customeremail", "outcome", "cost")
CANCEL_OUT = _fields("request_id", "gigid", "actid", "outcome")
REFUND_OUT = _fields("request_id", "gigid", "ticketid", "customeremail")
ACCEPTED_STATE = T.StructType([T.StructField(n, T.LongType()) for n in ("gigid", "accepted", "last_id")])
SUMS_EVERY = 20  # batches
PROPOSAL_OUT = _fields("request_id", "outcome", "gigid", "venueid", "gigtitle", "_gigdate", "adult_price", "slots")


def _ticket_totals(spark: SparkSession, ds: Dataset, state: str) -> DataFrame:
    """Tickets sold per gig before the stream, saved when it first starts."""
    path = f"{state}/totals"
    if not exists(spark, f"{path}/_SUCCESS"):
        ticket_totals(ds.ticket).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _above(table: DataFrame, key: str) -> Column:
    """An id for the row that a request adds to ``table``."""
    top = table.agg(F.max(key)).first()[0] or 0
    return F.col("request_id") + F.lit(top)


def current_tables(spark: SparkSession, folder: str, state: str) -> Dataset:
    """The tables of ``folder`` after all requests that the stream has judged so far."""
    ds = load_dataset(spark, folder)
    bookings = latest(read_upto(spark, state, "bookings", BOOKING_OUT), ["request_id"])
    tickets = bookings.filter(F.col("outcome") == O.ACCEPTED).withColumn("ticketid", _above(ds.ticket, "ticketid"))
    cancels = latest(read_upto(spark, state, "cancels", CANCEL_OUT), ["request_id"])
    accepted = read_upto(spark, state, "proposals", PROPOSAL_OUT).filter(F.col("outcome") == O.ACCEPTED)
    return replay.changed_tables(ds, organise.added_rows(ds, accepted), tickets, cancels)


def _write_tables(spark: SparkSession, folder: str, state: str, *names: str) -> None:
    tables = current_tables(spark, folder, state).tables()
    for name in names:
        write_table(tables[name], f"{state}/tables", name)


def _seen_for_gigs(spark, state, name, batch_id, touched: DataFrame) -> DataFrame:
    return read_gigs_upto(spark, state, f"arrived/{name}", schemas.ALL_TABLES[name], batch_id,
                          touched)


def _run(stream: DataFrame, handle, state: str, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Bookings ---------------------------------------------------------------

def _accepted_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Accepted bookings and the last request_id per gig before a batch.  The batches save what
    they add; every so often the sums are saved too, from which later batches start."""
    def since(first: int) -> DataFrame:
        start = read_upto(spark, state, "accepted_before", ACCEPTED_STATE, first).filter(F.col(BATCH) == first)
        later = read_upto(spark, state, "accepted", ACCEPTED_STATE, batch_id - 1).filter(F.col(BATCH) >= first)
        return start.unionByName(later).groupBy("gigid").agg(
            F.sum("accepted").alias("accepted"), F.max("last_id").alias("last_id"))

    start = batch_id - batch_id % SUMS_EVERY
    if start == batch_id > 0:
        save(since(start - SUMS_EVERY), state, "accepted_before", batch_id)
    return since(start)


def booking_batch(spark: SparkSession, ds: Dataset, state: str):
    """Judge a batch by the number of seats left.  Who gets them depends on earlier requests only
    in a gig that fills up and gets a late request; the requests of such gigs are judged again."""
    totals = _ticket_totals(spark, ds, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_by_gig(batch, state, "arrived/booking_request", batch_id)
        new = read_upto(spark, state, "arrived/booking_request", schemas.ALL_TABLES["booking_request"], batch_id).filter(
            F.col(BATCH) == batch_id).drop(BATCH)
        touched = new.groupBy("gigid").agg(F.count(F.lit(1)).alias("new"), F.min("request_id").alias("first_id"),
                                           F.max("request_id").alias("last_new_id"))
        before = materialize(touched.join(_accepted_before(spark, state, batch_id), "gigid", "left")
                             .fillna(0, ["accepted"]), "accepted")
        sold = (totals.select("gigid", "tickets_sold").join(before, "gigid", "left_semi")
                .unionByName(before.select("gigid", F.col("accepted").alias("tickets_sold")))
                .groupBy("gigid").agg(F.sum("tickets_sold").alias("tickets_sold")))
        again = materialize(booking.gig_seats(ds, before, sold).join(before, "gigid")
                            .filter("sold + new > capacity and first_id < last_id").select("gigid"), "again")
        judged = booking.judge_bookings(ds, new.join(again, "gigid", "left_anti"), totals=sold)
        if not again.isEmpty():
            judged = judged.unionByName(booking.judge_bookings(
                ds, _seen_for_gigs(spark, state, "booking_request", batch_id, again), totals=totals))
        save(judged.select(*BOOKING_OUT.fieldNames()), state, "bookings", batch_id)

        accepted = (read_upto(spark, state, "bookings", BOOKING_OUT, batch_id).filter(F.col(BATCH) == batch_id)
                    .groupBy("gigid").agg(F.count(F.when(F.col("outcome") == O.ACCEPTED, 1)).alias("now")))
        counted_again = again.select("gigid", F.lit(True).alias("again"))
        added = before.join(accepted, "gigid").join(counted_again, "gigid", "left").select(
            "gigid", (F.col("now") - F.when(F.col("again"), F.col("accepted")).otherwise(0)).alias("accepted"),
            F.col("last_new_id").alias("last_id"))
        save(added, state, "accepted", batch_id)
    return handle


def start_bookings(spark: SparkSession, folder: str, state: str, source: str | None = None,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Book tickets from ``<source>/booking_request.parquet`` as a stream;
    the tables come from ``folder`` and all state lives under ``state``."""
    stream = table_stream(spark, source or folder, "booking_request", max_files_per_trigger).dropDuplicates(["request_id"])
    return _run(stream, booking_batch(spark, load_dataset(spark, folder), state), state,
                available_now)


def booking_outcomes(spark: SparkSession, state: str) -> DataFrame:
    current = latest(read_upto(spark, state, "bookings", BOOKING_OUT), ["request_id"])
    return current.select("request_id", "outcome", "cost")


def stream_book_tickets(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "stream_book_tickets")
    start_bookings(spark, folder, state).awaitTermination()
    _write_tables(spark, folder, state, "ticket")
    return booking_outcomes(spark, state)


# Cancellations ----------------------------------------------------------

def _save_cancels(spark: SparkSession, ds: Dataset, state: str, judged: DataFrame, batch_id: int) -> None:
    """Save outcomes, and the refund lists that no earlier batch has sent."""
    save(judged.select(*CANCEL_OUT.fieldNames()), state, "cancels", batch_id)
    before = read_upto(spark, state, "cancels", CANCEL_OUT, batch_id)
    cancelling = before.filter(F.col("outcome").isin(*O.CANCELLING))
    sent = cancelling.filter(F.col("batch") < batch_id).select("request_id")
    new = cancelling.filter(F.col("batch") == batch_id).join(sent, "request_id", "left_anti")
    save(cancel.refund_list(ds.ticket, new), state, "refunds", batch_id)


def cancel_batch(spark: SparkSession, ds: Dataset, state: str):
    totals = _ticket_totals(spark, ds, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_by_gig(batch, state, "arrived/cancel_request", batch_id)
        touched = batch.select("gigid").distinct()
        seen = _seen_for_gigs(spark, state, "cancel_request", batch_id, touched)
        judged, _ = cancel.judge_cancellations(ds, seen, totals=totals)
        _save_cancels(spark, ds, state, judged, batch_id)
    return handle


def start_cancellations(spark: SparkSession, folder: str, state: str, source: str | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    stream = table_stream(spark, source or folder, "cancel_request", max_files_per_trigger)
    return _run(stream, cancel_batch(spark, load_dataset(spark, folder), state), state,
                available_now)


def cancel_outcomes(spark: SparkSession, state: str) -> DataFrame:
    current = latest(read_upto(spark, state, "cancels", CANCEL_OUT), ["request_id"])
    return current.select("request_id", "outcome")


def current_refunds(spark: SparkSession, state: str) -> DataFrame:
    """Refund rows sent for requests that, as now judged, cancel their gig."""
    cancelling = cancel_outcomes(spark, state).filter(F.col("outcome").isin(*O.CANCELLING))
    return read_upto(spark, state, "refunds", REFUND_OUT).join(cancelling, "request_id", "left_semi").drop("batch")


def stream_cancel_acts(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "stream_cancel_acts")
    start_cancellations(spark, folder, state).awaitTermination()
    _write_tables(spark, folder, state, "act_gig", "gig", "ticket")
    return cancel_outcomes(spark, state)


# Proposals --------------------------------------------------------------

def _judge_new_proposals(spark, ds: Dataset, state: str, batch: DataFrame,
                         batch_id: int, name: str = "proposals") -> None:
    earlier = read_upto(spark, state, name, PROPOSAL_OUT, batch_id - 1)
    fresh = batch.dropDuplicates(["request_id"]).join(earlier.select("request_id"),
                                                      "request_id", "left_anti")
    judged, _ = organise.judge_proposals(ds, fresh)
    gigid = F.when(F.col("outcome") == O.ACCEPTED, _above(ds.gig, "gigid"))
    save(judged.withColumn("gigid", gigid).select(*PROPOSAL_OUT.fieldNames()), state, name, batch_id)


def proposal_batch(spark: SparkSession, ds: Dataset, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _judge_new_proposals(spark, ds, state, batch, batch_id)
    return handle


def start_proposals(spark: SparkSession, folder: str, state: str, source: str | None = None,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    stream = table_stream(spark, source or folder, "gig_proposal", max_files_per_trigger)
    return _run(stream, proposal_batch(spark, load_dataset(spark, folder), state), state,
                available_now)


def proposal_outcomes(spark: SparkSession, state: str) -> DataFrame:
    return read_upto(spark, state, "proposals", PROPOSAL_OUT).select("request_id", "outcome", "gigid")


def stream_organise_gigs(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "stream_organise_gigs")
    start_proposals(spark, folder, state).awaitTermination()
    _write_tables(spark, folder, state, "gig", "gig_ticket", "act_gig")
    return proposal_outcomes(spark, state)


# The whole request log --------------------------------------------------

LOG_COLUMNS = {  # wide row shared by the three request kinds
    "request_id": T.LongType(), "requested_at": T.TimestampNTZType(), "gigid": T.LongType(),
    "customername": T.StringType(), "customeremail": T.StringType(),
    "pricetype": T.StringType(), "actname": T.StringType(), "venuename": T.StringType(),
    "gigtitle": T.StringType(), "adult_price": T.IntegerType(),
    "slots": schemas.GIG_PROPOSAL["slots"].dataType,
}
KIND_OF = {"gig_proposal": replay.PROPOSAL, "booking_request": replay.BOOKING,
           "cancel_request": replay.CANCEL}


def _widen(df: DataFrame, name: str) -> DataFrame:
    cols = [F.lit(KIND_OF[name]).alias("kind")]
    for c, t in LOG_COLUMNS.items():
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def log_batch(spark: SparkSession, ds: Dataset, state: str):
    totals = _ticket_totals(spark, ds, state)
    wide = T.StructType([T.StructField("kind", T.StringType())]
                        + [T.StructField(c, t) for c, t in LOG_COLUMNS.items()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_by_gig(batch, state, "arrived/log", batch_id)
        _judge_new_proposals(
            spark, ds, state,
            batch.filter(F.col("kind") == replay.PROPOSAL).select(
                *schemas.GIG_PROPOSAL.fieldNames()), batch_id)
        touched = (batch.filter(F.col("kind") != replay.PROPOSAL).select("gigid")
                   .filter(F.col("gigid").isNotNull()).distinct())
        seen = read_gigs_upto(spark, state, "arrived/log", wide, batch_id, touched)
        bookings = seen.filter(F.col("kind") == replay.BOOKING).select(
            *schemas.BOOKING_REQUEST.fieldNames())
        cancels = seen.filter(F.col("kind") == replay.CANCEL).select(
            *schemas.CANCEL_REQUEST.fieldNames())
        booked, judged = replay.judge_changes(ds, bookings, cancels, materialize, totals)
        save(booked.select(*BOOKING_OUT.fieldNames()), state, "bookings", batch_id)
        save(judged.select(*CANCEL_OUT.fieldNames()), state, "cancels", batch_id)
    return handle


def start_request_log(spark: SparkSession, folder: str, state: str, source: str | None = None,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    streams = [_widen(table_stream(spark, source or folder, name, max_files_per_trigger), name)
               for name in KIND_OF]
    merged = streams[0].unionByName(streams[1]).unionByName(streams[2])
    return _run(merged, log_batch(spark, load_dataset(spark, folder), state), state,
                available_now)


def log_outcomes(spark: SparkSession, state: str) -> DataFrame:
    kind = lambda df, name: df.select(F.lit(name).alias("kind"), "request_id", "outcome")
    return (kind(booking_outcomes(spark, state), replay.BOOKING)
            .unionByName(kind(cancel_outcomes(spark, state), replay.CANCEL))
            .unionByName(kind(proposal_outcomes(spark, state), replay.PROPOSAL)))


def stream_request_log(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "stream_request_log")
    start_request_log(spark, folder, state).awaitTermination()
    _write_tables(spark, folder, state, "gig", "gig_ticket", "act_gig", "ticket")
    return log_outcomes(spark, state)


def gig_board(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Every gig's status, slots, lowest adult price, tickets and income as the request log
    has left them so far.  Gigs added by proposals go by their request_id."""
    tables = current_tables(spark, folder, state)
    proposed = (read_upto(spark, state, "proposals", PROPOSAL_OUT).filter(F.col("outcome") == O.ACCEPTED)
                .select("gigid", "request_id"))
    slots = tables.act_gig.groupBy("gigid").agg(F.count(F.lit(1)).alias("slots"))
    prices = (tables.gig_ticket.filter(F.col("pricetype") == ADULT)
              .groupBy("gigid").agg(F.min("cost").alias("adult_price")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (tables.gig.join(proposed, "gigid", "left").join(slots, "gigid", "left").join(prices, "gigid", "left")
            .join(ticket_totals(tables.ticket), "gigid", "left")
            .select(F.when(F.col("request_id").isNull(), "existing").otherwise("proposed").alias("origin"),
                    F.coalesce("request_id", "gigid").alias("id"), "gigstatus", count("slots").alias("slots"),
                    "adult_price", count("tickets_sold").alias("tickets"), count("income").alias("income")))


def live_gig_board(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "live_gig_board")
    start_request_log(spark, folder, state).awaitTermination()
    _write_tables(spark, folder, state, "gig", "gig_ticket", "act_gig", "ticket")
    return gig_board(spark, folder, state)
