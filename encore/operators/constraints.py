"""Checks of the declared column and key rules of the six data tables.

Each table is scanned once: all of its column checks are counted in a single
aggregation, and the one-row result is turned into one row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.expressions import longer_than
from encore.sources.tables import Dataset


def column_checks(table: str) -> list[tuple[str, str, Column]]:
    """(column, check, "row breaks it") for every declared rule of ``table``."""
    checks = []
    for field in schemas.DATA_TABLES[table].fields:
        checks.append((field.name, "not_null", F.col(field.name).isNull()))
    for t, c in schemas.POSITIVE:
        if t == table:
            checks.append((c, "range", F.col(c) <= 0))
    for t, c in schemas.NON_NEGATIVE:
        if t == table:
            checks.append((c, "range", F.col(c) < 0))
    for (t, c), limit in schemas.MAX_LENGTH.items():
        if t == table:
            checks.append((c, "length", longer_than(c, limit)))
    return checks


def row_breaks_column_rule(table: str) -> Column:
    """True when a row breaks any column check of ``table``."""
    conds = [F.coalesce(cond, F.lit(False)) for _, _, cond in column_checks(table)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def column_violations(table: str, df: DataFrame) -> DataFrame:
    checks = column_checks(table)
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"c{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                              F.col(f"c{i}").cast("long").alias("violations"))
                     for i, (col, check, _) in enumerate(checks)])
    return counts.select(F.inline(rows)).select(
        F.lit(table).alias("table_name"), "column_name", "check_name", "violations")


def check_column_constraints(ds: Dataset) -> DataFrame:
    """Violations of every declared not-null, range and length rule (zeros kept)."""
    parts = [column_violations(name, df) for name, df in ds.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row (copies included)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.filter(F.col(key).isNull() | (F.col("_rows") > 1))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose reference is null or absent from the parent column."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return child.join(keys, column, "left_anti")


def check_key_constraints(ds: Dataset) -> DataFrame:
    """Exactly seven rows: duplicate primary keys and orphan foreign keys."""
    tables = ds.tables()
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        dup = duplicate_key_rows(tables[table], key)
        parts.append(dup.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"))
                     .select(F.lit(f"{table}_pk").alias("check_name"), "violations"))
    for name, (child, column, parent, parent_column) in schemas.FOREIGN_KEYS.items():
        orphans = orphan_rows(tables[child], column, tables[parent], parent_column)
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))
                     .select(F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
