"""Work on hot keys and small tables is spread over tasks."""

from pyspark.sql import functions as F

from encore.functions.joins import spread_join
from encore.operators import customers, finance
from encore.operators.tickets import is_summary, sales_by_customer, ticket_totals
from encore.sources.tables import load_dataset
from tests.helpers import assert_same_rows, data_dir


def test_rows_of_a_hot_key_go_to_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        large = spark.range(4000).select(F.lit(1).alias("gigid"), "id")
        small = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "gigid int, name string")
        joined = spread_join(large, small, on=["gigid"], by=["id"])
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 8000 and max(r["count"] for r in tasks) < 6000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert joined.distinct().count() == 8000


def test_prices_and_fans_of_a_hot_gig_are_not_joined_in_one_task(spark):
    ds = load_dataset(spark, data_dir("odd"))
    for report in (customers.reconcile_ticket_prices, customers.customer_loyalty):
        assert "_part" in report(ds)._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_of_venues_and_acts_are_made_by_many_tasks(spark):
    ds = load_dataset(spark, data_dir("odd"))
    assert finance.act_venue_costs(ds).rdd.getNumPartitions() >= 8


def test_reports_read_sums_as_they_read_tickets(spark):
    ds = load_dataset(spark, data_dir("odd"))
    sales = sales_by_customer(ds.ticket)
    assert is_summary(sales) and not is_summary(ds.ticket)
    assert_same_rows(ticket_totals(sales).select("gigid", "tickets_sold", "income").collect(),
                     ticket_totals(ds.ticket).select("gigid", "tickets_sold", "income").collect())
