"""Typed scans, round trips and the CSV export."""

import csv
import glob
import io
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from encore import schemas
from encore.plans import views
from encore.sources import export
from encore.sources.tables import SchemaMismatch, read_table
from tests import golden


def _counts(folder, names):
    return {n: pq.ParquetFile(os.path.join(folder, f"{n}.parquet")).metadata.num_rows
            for n in names}


def test_scan_rejects_a_changed_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wrong = T.StructType([T.StructField("venueid", T.IntegerType())] + schemas.VENUE.fields[1:])
    spark.createDataFrame([(1, "Hall", 10, 5)], wrong).write.parquet(f"{folder}/venue.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "venue")


def test_csv_export_quotes_only_when_needed(spark):
    # Made-up act names with a comma and a double quote.
    acts = golden.ACT[:2] + [(3, 'O"Cello, Jr', "folk", 1, 2500)] + golden.ACT[3:]
    folder = golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d", act=acts)
    rows = export.sales_csv(golden_ds(spark, folder)).orderBy("line_no").collect()
    lines = [r.line for r in rows]
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    assert lines[0] == "actname,year,year_ticket_sold"
    assert lines[1] == '"O""Cello, Jr",2020,1'
    assert lines[4] == "Alpha,2019,4"
    parsed = list(csv.reader(io.StringIO("\n".join(lines))))
    assert parsed[1] == ['O"Cello, Jr', "2020", "1"]


def golden_ds(spark, folder):
    from encore.sources.tables import load_dataset
    return load_dataset(spark, folder)


def test_export_writes_one_text_file(spark):
    folder = golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d")
    lines = export.export_report(spark, folder).orderBy("line_no").collect()
    from encore.sources.storage import work_root
    written = sorted(glob.glob(f"{work_root(spark)}/export_report-*/headline_sales.csv/part-*"))
    with open(written[-1], encoding="utf-8") as f:
        assert f.read().splitlines() == [r.line for r in lines]


def test_bound_parameter_lineup(spark):
    folder = golden.write(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/d")
    rows = [tuple(r) for r in views.sql_views(spark, folder).collect()]
    assert rows == [(1, 1, "Bravo", "19:00:00", "19:30:00"), (1, 2, "Delta", "19:30:00", "19:40:00"),
                    (1, 3, "Alpha", "19:50:00", "21:50:00")]
    assert [r.actname for r in views.lineup_of(spark, 4).collect()] == ["O'Cello"]
