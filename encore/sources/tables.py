"""Typed reads and writes of the booking tables.

Every table is read with its declared schema and never inferred.  The file's
own schema (from the Parquet footer, no data read) is compared with the
declaration first, so a file whose columns or types differ fails loudly
instead of being cast silently.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _shape(schema):
    # Compare names and types only; Parquet files mark every column nullable.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema, failing on any difference."""
    declared = schemas.ALL_TABLES[name]
    path = table_path(folder, name)
    if check:
        stored = spark.read.parquet(path).schema
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(
                f"{path}: stored columns {_shape(stored)} differ from declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """The six data tables as lazy DataFrames.  Changes return a new Dataset."""

    venue: DataFrame
    act: DataFrame
    gig: DataFrame
    act_gig: DataFrame
    gig_ticket: DataFrame
    ticket: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "Dataset":
        return Dataset(**{**self.tables(), **changes})


def load_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Read the six data tables from ``folder``."""
    return Dataset(**{name: read_table(spark, folder, name) for name in schemas.DATA_TABLES})


def load_requests(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one request table; rows repeating a request_id are copies of one call."""
    return read_table(spark, folder, name)


def one_per_request(requests: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per request_id."""
    return requests.dropDuplicates(["request_id"])


def write_dataset(ds: Dataset, folder: str) -> dict[str, str]:
    """Write every table of ``ds`` as ``<folder>/<name>.parquet``; returns the paths."""
    paths = {}
    for name, df in ds.tables().items():
        path = table_path(folder, name)
        df.select([F.col(f.name).cast(f.dataType) for f in schemas.DATA_TABLES[name].fields]) \
            .write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path
