"""Rushes for tickets: runs of booking requests for a gig without a long pause, from a stream.

Two requests within half a pause of each other always belong to one run.  Each micro-batch
therefore stores only the first, last and number of its requests per gig and half pause.  Such
cells can be merged in any order, so late requests need no special care, no batch reads earlier
ones, and runs are put together from the cells when somebody asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.sources.storage import fresh_folder
from encore.streaming.state import read_upto, save, table_stream

PAUSE_MINUTES = 60
CELLS = T.StructType([T.StructField("gigid", T.LongType()), T.StructField("cell", T.TimestampNTZType()),
                      T.StructField("started", T.TimestampNTZType()), T.StructField("ended", T.TimestampNTZType()),
                      T.StructField("requests", T.LongType())])


def _save_cells(state: str, pause: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("requested_at").cast("timestamp_ntz")
        minute = F.hour("requested_at") * 60 + F.minute("requested_at")
        cell = day + F.make_dt_interval(mins=minute - minute % (pause // 2))
        cells = batch.groupBy("gigid", cell.alias("cell")).agg(
            F.min("requested_at").alias("started"), F.max("requested_at").alias("ended"), F.count(F.lit(1)).alias("requests"))
        save(cells, state, "cells", batch_id)
    return handle


def start_bursts(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Follow ``<folder>/booking_request.parquet``.  The stream remembers the ids it has seen, so
    that repeated requests count once."""
    requests = table_stream(spark, folder, "booking_request", max_files_per_trigger).select("request_id", "gigid", "requested_at")
    writer = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(_save_cells(state, PAUSE_MINUTES))
              .option("checkpointLocation", f"{state}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def bursts(spark: SparkSession, state: str) -> DataFrame:
    """``gigid``, ``started``, ``ended`` and ``requests`` of every run so far: requests less than
    an hour after the one before.  A gig has at most one cell for each half hour, however many
    requests it draws."""
    cells = read_upto(spark, state, "cells", CELLS).groupBy("gigid", "cell").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"))
    in_order = Window.partitionBy("gigid").orderBy("started")
    apart = F.col("started") >= F.lag("ended").over(in_order) + F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    runs = cells.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(in_order))
    return runs.groupBy("gigid", "run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").cast("long").alias("requests")).drop("run")


def booking_bursts(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_folder(spark, "booking_bursts")
    start_bursts(spark, folder, state).awaitTermination()
    return bursts(spark, state)
