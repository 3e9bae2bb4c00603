"""Sales kept up to date against the report over the tables that the same logs leave behind."""

from pyspark.sql import functions as F

from encore.operators.audience import headline_sales
from encore.plans import replay, sales_update
from encore.sources.storage import materialize
from encore.sources.tables import load_dataset, load_requests
from tests.helpers import data_dir


def test_two_logs_after_each_other_give_the_report_over_all_tickets(spark, tmp_path):
    ds = load_dataset(spark, data_dir("odd"))
    logs = [load_requests(spark, data_dir("odd"), name) for name in ("gig_proposal", "booking_request", "cancel_request")]
    middle = logs[1].agg(F.percentile_approx("request_id", 0.5)).first()[0]
    sales_update.start(ds, f"{tmp_path}/0")
    reports = [headline_sales(ds).collect()]
    assert sales_update.report(spark, f"{tmp_path}/0").collect() == reports[0]
    for n, part in enumerate([F.col("request_id") <= middle, F.col("request_id") > middle, F.lit(False)]):
        log = [requests.filter(part) for requests in logs]
        sales_update.update(spark, f"{tmp_path}/{n}", f"{tmp_path}/{n + 1}", *log)
        left = replay.replay(ds, *log, keep=materialize).dataset
        ds = ds.replace(**{name: materialize(table, name) for name, table in left.tables().items()})
        reports.append(headline_sales(ds).collect())
        assert sales_update.report(spark, f"{tmp_path}/{n + 1}").collect() == reports[-1]
    assert reports[0] != reports[1] != reports[2] == reports[3]


def test_an_update_never_reads_the_ticket_table(spark, tmp_path):
    sales_update.start(load_dataset(spark, data_dir("odd")), f"{tmp_path}/state")
    assert not (tmp_path / "state" / "ticket.parquet").exists()
