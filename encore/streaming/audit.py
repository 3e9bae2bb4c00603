"""Keep every gig's rule verdict current as slots and tickets arrive.

The slot and ticket streams are merged into one tagged stream.  Each
micro-batch stores its slots and, per gig, the number of its new tickets, and
re-audits only the gigs it touches.  Every so often the rows of all batches are
merged, so that a gig has one count of tickets and a batch reads the merged rows
and those of few batches after them.  Repeated tickets are dropped by the
stream's own state, so tickets of earlier batches are never read again.  A
batch saves one verdict per touched gig -- the first rule broken, or null when
the gig now passes -- so a later batch replaces or clears an earlier verdict.
The current verdicts are the latest per gig with a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.operators.schedule import audit
from encore.sources.storage import fresh_folder
from encore.sources.tables import Dataset, load_dataset
from encore.streaming.state import (BATCH, latest, read_gigs_upto, read_upto, save, save_by_gig,
                                    state_on_disk, table_stream)

SLOT, TICKET = "slot", "ticket"
MERGE_EVERY = 20  # batches
# A slot, or the tickets of a gig (other columns null), and how many rows arrived of it.
ARRIVED = T.StructType([T.StructField("kind", T.StringType()), *schemas.ACT_GIG.fields,
                        T.StructField("rows", T.LongType())])
VERDICT = T.StructType([T.StructField("gigid", T.LongType()),
                        T.StructField("rule", T.StringType())])


def _widen(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for f in schemas.ACT_GIG.fields:
        cols.append(F.col(f.name) if f.name in df.columns else
                    F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _merge(spark: SparkSession, state: str, batch_id: int) -> None:
    """Save the rows of all batches before ``batch_id``, starting from those merged last."""
    first = batch_id - MERGE_EVERY
    merged = read_upto(spark, state, "merged", ARRIVED, first).filter(F.col(BATCH) == first)
    later = read_upto(spark, state, "arrived", ARRIVED, batch_id - 1).filter(F.col(BATCH) >= first)
    rows = merged.select(*ARRIVED.fieldNames()).union(later.select(*ARRIVED.fieldNames()))
    counted = rows.groupBy(*(c for c in rows.columns if c != "rows")).agg(F.sum("rows").alias("rows"))
    save_by_gig(counted, state, "merged", batch_id)


def audit_batch(spark: SparkSession, ds: Dataset, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        save_by_gig(batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("rows")),
                    state, "arrived", batch_id)
        touched = (read_upto(spark, state, "arrived", ARRIVED, batch_id)
                   .filter(F.col(BATCH) == batch_id).select("gigid").distinct())
        start = batch_id - batch_id % MERGE_EVERY
        if start == batch_id > 0:
            _merge(spark, state, batch_id)
        seen = read_gigs_upto(spark, state, "merged", ARRIVED, start, touched, first=start).unionByName(
            read_gigs_upto(spark, state, "arrived", ARRIVED, batch_id, touched, first=start))
        slots = (seen.filter(F.col("kind") == SLOT)
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
                 .select(*schemas.ACT_GIG.fieldNames()))
        sold = (seen.filter(F.col("kind") == TICKET).groupBy("gigid")
                .agg(F.sum("rows").alias("tickets_sold")))
        verdicts = touched.join(audit(ds.replace(act_gig=slots), touched, sold), "gigid", "left")
        save(verdicts.select("gigid", "rule"), state, "verdicts", batch_id)
    return handle


def start_audit(spark: SparkSession, folder: str, state: str, source: str | None = None,
                max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Audit gigs as ``act_gig`` and ``ticket`` arrive from ``source``; gigs,
    acts and venues come from ``folder``."""
    slots = _widen(table_stream(spark, source or folder, "act_gig", max_files_per_trigger), SLOT)
    tickets = table_stream(spark, source or folder, "ticket", max_files_per_trigger)
    tickets = _widen(tickets.dropDuplicates(["gigid", "ticketid"]).select("gigid"), TICKET)
    writer = (slots.unionByName(tickets).writeStream
              .foreachBatch(audit_batch(spark, load_dataset(spark, folder), state))
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def current_verdicts(spark: SparkSession, state: str) -> DataFrame:
    current = latest(read_upto(spark, state, "verdicts", VERDICT), ["gigid"])
    return current.filter(F.col("rule").isNotNull()).select("gigid", "rule")


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "stream_audit")
    start_audit(spark, folder, state).awaitTermination()
    return current_verdicts(spark, state)
