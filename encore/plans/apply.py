"""Change jobs: read the tables and a request table from ``folder``, apply the
requests, write the results to a fresh folder under the shared work folder,
and return the written outcome (or row) table.

Reading the written table back cuts the lineage, so callers of the returned
DataFrame do not re-run the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import booking, cancel, organise, refunds, replay
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import (Dataset, load_dataset, load_requests, table_path,
                                   write_dataset, write_table)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise once in the shared work folder; later outputs reuse it."""
    return materialize(df)


def _written(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    write_table(df, folder, name)
    return spark.read.parquet(table_path(folder, name))


def _write_tables(ds: Dataset, folder: str, names: list[str]) -> None:
    tables = ds.tables()
    for name in names:
        write_table(tables[name], folder, name)


def book_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Sell tickets for booking requests; writes ticket and outcomes."""
    ds = load_dataset(spark, folder)
    out = fresh_folder(spark, "book_tickets")
    judged = _written(spark, booking.judge_bookings(
        ds, load_requests(spark, folder, "booking_request"), keep=_checkpointed),
        out, "booking_outcomes")
    accepted = judged.filter(F.col("outcome") == "ACCEPTED")
    tickets = booking.new_ticket_rows(ds.ticket, accepted)
    write_table(ds.ticket.unionByName(tickets.drop("request_id")), out, "ticket")
    return judged.select("request_id", "outcome", "cost")


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket rows booking requests add, appended to a copy of ticket."""
    ds = load_dataset(spark, folder)
    out = fresh_folder(spark, "append_rows")
    judged = booking.judge_bookings(ds, load_requests(spark, folder, "booking_request"),
                                    keep=_checkpointed)
    accepted = judged.filter(F.col("outcome") == "ACCEPTED")
    added = _written(spark, booking.new_ticket_rows(ds.ticket, accepted), out, "new_ticket")
    write_table(ds.ticket.unionByName(added.drop("request_id")), out, "ticket")
    return added


def _organised(spark: SparkSession, folder: str):
    ds = load_dataset(spark, folder)
    return ds, organise.organise_gigs(ds, load_requests(spark, folder, "gig_proposal"),
                                      keep=_checkpointed)


def organise_gigs(spark: SparkSession, folder: str) -> DataFrame:
    """Add valid proposed gigs; writes the new dataset and the outcomes."""
    _, result = _organised(spark, folder)
    out = fresh_folder(spark, "organise_gigs")
    outcomes = _written(spark, result.outcomes, out, "proposal_outcomes")
    write_dataset(result.dataset, out)
    return outcomes


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New gig keys for every proposal, above existing keys, in request order."""
    ds = load_dataset(spark, folder)
    return organise.assign_gig_ids(ds.gig, load_requests(spark, folder, "gig_proposal"))


def accepted_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Slot rows that accepted proposals add; rejected proposals add none."""
    _, result = _organised(spark, folder)
    return result.new_slots


def _cancelled(spark: SparkSession, folder: str):
    ds = load_dataset(spark, folder)
    judged, removals = cancel.judge_cancellations(
        ds, load_requests(spark, folder, "cancel_request"))
    return ds, judged, removals


def cancel_acts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove acts from gigs; writes act_gig, gig, ticket, refunds and outcomes."""
    ds = load_dataset(spark, folder)
    out = fresh_folder(spark, "cancel_acts")
    judged, removals = cancel.judge_cancellations(
        ds, load_requests(spark, folder, "cancel_request"),
        keep=lambda df: _written(spark, df, out, "cancel_outcomes"))
    changed = cancel.apply_cancellations(ds, judged, removals)
    _write_tables(changed, out, ["act_gig", "gig", "ticket"])
    write_table(cancel.refund_list(ds.ticket, judged), out, "refunds")
    return judged.select("request_id", "outcome")


def cancellation_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket holders to notify, per request that cancels a gig."""
    ds, judged, _ = _cancelled(spark, folder)
    return cancel.refund_list(ds.ticket, judged)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The slot table after the cancellation requests."""
    ds, judged, removals = _cancelled(spark, folder)
    return cancel.apply_cancellations(ds, judged, removals).act_gig


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The gig table after the status changes of the cancellation requests."""
    ds, judged, _ = _cancelled(spark, folder)
    return cancel.set_cancelled(ds.gig, cancel.cancelled_gigs(judged))


def refund_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Zero the tickets of cancelled gigs; writes the ticket table, returns the refunds."""
    ds = load_dataset(spark, folder)
    out = fresh_folder(spark, "refund_tickets")
    refunded, ticket = refunds.refund_tickets(ds)
    listed = _written(spark, refunded, out, "refunds")
    write_table(ticket, out, "ticket")
    return listed


def _replayed(spark: SparkSession, folder: str):
    ds = load_dataset(spark, folder)
    return ds, replay.replay(ds, load_requests(spark, folder, "gig_proposal"),
                             load_requests(spark, folder, "booking_request"),
                             load_requests(spark, folder, "cancel_request"), keep=_checkpointed)


def replay_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all three request tables in one call order; writes the final tables."""
    _, result = _replayed(spark, folder)
    out = fresh_folder(spark, "replay_request_log")
    outcomes = _written(spark, result.outcomes, out, "outcomes")
    write_dataset(result.dataset, out)
    return outcomes


def audit_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Re-audit the existing gigs the replayed log touched."""
    ds, result = _replayed(spark, folder)
    from encore.operators.schedule import audit
    return audit(result.dataset, replay.touched_gigs(ds, result))
