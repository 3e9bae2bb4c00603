"""Batch-keyed state folders for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<state>/<name>/batch=<id>`` with mode
overwrite, so a batch replayed after a failure rewrites the same folder and
changes nothing.  Readers take the folders up to a batch id, and the current
value of a key is its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.sources.tables import table_path

BATCH = "batch"
BUCKET = "gig_bucket"
GIG_BUCKETS = 64  # arrived rows are split by a hash of gigid into this many folders


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table stored as ``<folder>/<name>.parquet`` (a file or a folder
    of part files) with its declared schema."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a one-file glob under its folder.
    return reader.option("basePath", folder).parquet(f"{path[:-1]}[{path[-1]}]")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that are started within keep their state in RocksDB, so that it may outgrow
    the memory of executors."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def save(df: DataFrame, state: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state}/{name}/{BATCH}={batch_id}")


def read_upto(spark: SparkSession, state: str, name: str, schema: T.StructType,
              batch_id: int | None = None) -> DataFrame:
    """Rows of every saved batch up to ``batch_id`` (all when None)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    path = f"{state}/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if batch_id is None else df.filter(F.col(BATCH) <= F.lit(batch_id))


def gig_bucket(column: str = "gigid"):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(GIG_BUCKETS)).cast("int")


def save_by_gig(df: DataFrame, state: str, name: str, batch_id: int) -> None:
    """Save a batch split into gig-hash folders, so that later reads of a few
    gigs only open the folders of their buckets.  Rebalancing gathers a bucket
    in few files, yet splits one that is large."""
    (df.withColumn(BUCKET, gig_bucket()).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET)
     .parquet(f"{state}/{name}/{BATCH}={batch_id}"))


def touched_buckets(batch: DataFrame) -> list[int]:
    """Gig buckets a batch touches; at most GIG_BUCKETS small integers."""
    return [r[0] for r in batch.select(gig_bucket().alias("b")).distinct().collect()]


def read_gigs_upto(spark: SparkSession, state: str, name: str, schema: T.StructType,
                   batch_id: int, touched: DataFrame, first: int = 0) -> DataFrame:
    """Rows saved by :func:`save_by_gig` from batch ``first`` to ``batch_id`` for the
    gigs in ``touched``; only the touched buckets' folders are read."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()),
                                               T.StructField(BUCKET, T.IntegerType())])
    path = f"{state}/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    buckets = touched_buckets(touched)
    rows = (spark.read.schema(full).parquet(path)
            .filter(F.col(BATCH).between(first, batch_id) & F.col(BUCKET).isin(buckets)))
    return rows.join(touched.select("gigid").distinct(), "gigid", "left_semi").select(
        *schema.fieldNames())


def latest(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    values = [c for c in df.columns if c not in key and c != BATCH]
    return (df.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
            .select(*key, "_v.*"))
