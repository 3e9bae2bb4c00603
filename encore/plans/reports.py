"""Report jobs: each reads the tables from a folder and returns one report.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per table, and returns a DataFrame.  Most are lazy; those
that number rows or write tables run jobs when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import attendance, audience, constraints, customers, fans, finance, influence, lookups, namesakes, prices, schedule, timetables
from encore.plans import programme, waiting
from encore.sources.storage import fresh_folder, materialize
from encore.sources.tables import load_dataset, load_requests, write_table


def _ds(spark, folder):
    return load_dataset(spark, folder)


# Schedule
def repair_timetables(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the slot table with the new start times to a fresh folder."""
    ds, out = _ds(spark, folder), fresh_folder(spark, "repair_timetables")
    repaired = materialize(timetables.repair_timetables(ds), "new-times")
    write_table(timetables.with_new_times(ds, repaired), out, "act_gig")
    return repaired.drop("actfee", "duration")


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return timetables.double_bookings(_ds(spark, folder))


def gig_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.gig_timetable(_ds(spark, folder))


def slot_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.slot_sequence(_ds(spark, folder))


def slot_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.slot_rule_flags(_ds(spark, folder))


def gig_first_violation(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.gig_first_violation(_ds(spark, folder))


def audit_gigs(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.audit_gigs(_ds(spark, folder))


def gig_lineup(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.gig_lineup(_ds(spark, folder))


def gig_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.gig_occupancy(_ds(spark, folder))


# Finance
def gig_act_fees(spark: SparkSession, folder: str) -> DataFrame:
    return finance.gig_act_fees(_ds(spark, folder))


def gig_venue_fee(spark: SparkSession, folder: str) -> DataFrame:
    return finance.gig_venue_fee(_ds(spark, folder))


def gig_ticket_income(spark: SparkSession, folder: str) -> DataFrame:
    return finance.gig_ticket_income(_ds(spark, folder))


def gig_balance(spark: SparkSession, folder: str) -> DataFrame:
    return finance.gig_balance(_ds(spark, folder))


def tickets_to_sell(spark: SparkSession, folder: str) -> DataFrame:
    return finance.tickets_to_sell(_ds(spark, folder))


def list_prices(spark: SparkSession, folder: str) -> DataFrame:
    return finance.list_prices(_ds(spark, folder))


def average_ticket_price(spark: SparkSession, folder: str) -> DataFrame:
    return finance.average_ticket_price(_ds(spark, folder))


def act_venue_costs(spark: SparkSession, folder: str) -> DataFrame:
    return finance.act_venue_costs(_ds(spark, folder))


def feasible_gigs(spark: SparkSession, folder: str) -> DataFrame:
    return finance.feasible_gigs(_ds(spark, folder))


def venue_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return finance.venue_utilisation(_ds(spark, folder))


def act_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return finance.act_earnings(_ds(spark, folder))


# Audience
def gig_headline(spark: SparkSession, folder: str) -> DataFrame:
    return audience.gig_headline(_ds(spark, folder))


def gig_tickets_sold(spark: SparkSession, folder: str) -> DataFrame:
    return audience.gig_tickets_sold(_ds(spark, folder))


def act_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audience.act_year_sales(_ds(spark, folder))


def act_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audience.act_total_sales(_ds(spark, folder))


def headline_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audience.headline_sales(_ds(spark, folder))


def headline_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return audience.headline_tickets(_ds(spark, folder))


def headline_acts(spark: SparkSession, folder: str) -> DataFrame:
    return audience.headline_acts(_ds(spark, folder))


def act_headline_years(spark: SparkSession, folder: str) -> DataFrame:
    return audience.act_headline_years(_ds(spark, folder))


def customer_act_years(spark: SparkSession, folder: str) -> DataFrame:
    return audience.customer_act_years(_ds(spark, folder))


def regular_customers(spark: SparkSession, folder: str) -> DataFrame:
    return audience.regular_customers(_ds(spark, folder))


def approx_headline_audience(spark: SparkSession, folder: str) -> DataFrame:
    return audience.approx_headline_audience(_ds(spark, folder))


# Lookups and checks
def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.resolve_names(_ds(spark, folder))


def check_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_column_constraints(_ds(spark, folder))


def check_key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_key_constraints(_ds(spark, folder))


# Customers
def gig_profit_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.gig_profit_by_venue(_ds(spark, folder))


def customer_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_loyalty(_ds(spark, folder))


def reconcile_ticket_prices(spark: SparkSession, folder: str) -> DataFrame:
    return customers.reconcile_ticket_prices(_ds(spark, folder))


def assign_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the ticket table with its seats to a fresh folder."""
    ds, out = _ds(spark, folder), fresh_folder(spark, "assign_seats")
    seats = materialize(customers.assign_seats(ds), "seats")
    write_table(ds.ticket.join(seats.select("ticketid", "seatnumber"), "ticketid"), out, "ticket")
    return seats


def customer_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the customer table, and tickets that refer to it, to a fresh folder."""
    ds, out = _ds(spark, folder), fresh_folder(spark, "customer_registry")
    registry = spark.read.parquet(write_table(customers.customer_registry(ds.ticket), out, "customer"))
    write_table(customers.with_customer_ids(ds.ticket, registry), out, "ticket")
    return registry


def peak_audience(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.peak_audience(_ds(spark, folder))


def ticket_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return prices.ticket_price_quantiles(_ds(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    return namesakes.similar_customers(_ds(spark, folder).ticket)


def acts_with_shared_fans(spark: SparkSession, folder: str) -> DataFrame:
    return fans.acts_with_shared_fans(_ds(spark, folder))


def act_influence(spark: SparkSession, folder: str) -> DataFrame:
    return influence.act_influence(_ds(spark, folder))


# Planning
def best_programme(spark: SparkSession, folder: str) -> DataFrame:
    return programme.best_programme(_ds(spark, folder), load_requests(spark, folder, "gig_proposal"))


# Requests
def sales_before_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.sales_before_cancellation(
        _ds(spark, folder), load_requests(spark, folder, "booking_request"), load_requests(spark, folder, "cancel_request"))


def booking_waits(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.booking_waits(load_requests(spark, folder, "booking_request"))
