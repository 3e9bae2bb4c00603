"""Every report with an SQL statement returns the same multiset of rows
as DuckDB running that statement over the same files."""

import pytest

from encore.operators import attendance_sql, audience_sql, checks_sql, customers_sql, finance_sql, schedule_sql, timetables_sql
from encore.plans import reports
from tests.helpers import assert_same_rows, data_dir, duck

CASES = {
    "gig_timetable": schedule_sql.GIG_TIMETABLE,
    "slot_sequence": schedule_sql.SLOT_SEQUENCE,
    "slot_rule_flags": schedule_sql.SLOT_RULE_FLAGS,
    "gig_first_violation": schedule_sql.GIG_FIRST_VIOLATION,
    "audit_gigs": schedule_sql.AUDIT_GIGS,
    "gig_lineup": schedule_sql.GIG_LINEUP,
    "gig_occupancy": schedule_sql.GIG_OCCUPANCY,
    "gig_act_fees": finance_sql.GIG_ACT_FEES,
    "gig_venue_fee": finance_sql.GIG_VENUE_FEE,
    "gig_ticket_income": finance_sql.GIG_TICKET_INCOME,
    "gig_balance": finance_sql.GIG_BALANCE,
    "tickets_to_sell": finance_sql.TICKETS_TO_SELL,
    "list_prices": finance_sql.LIST_PRICES,
    "average_ticket_price": finance_sql.AVERAGE_TICKET_PRICE,
    "act_venue_costs": finance_sql.ACT_VENUE_COSTS,
    "feasible_gigs": finance_sql.FEASIBLE_GIGS,
    "venue_utilisation": finance_sql.VENUE_UTILISATION,
    "act_earnings": finance_sql.ACT_EARNINGS,
    "gig_headline": audience_sql.GIG_HEADLINE,
    "gig_tickets_sold": audience_sql.GIG_TICKETS_SOLD,
    "act_year_sales": audience_sql.ACT_YEAR_SALES,
    "act_total_sales": audience_sql.ACT_TOTAL_SALES,
    "headline_sales": audience_sql.HEADLINE_SALES,
    "headline_tickets": audience_sql.HEADLINE_TICKETS,
    "headline_acts": audience_sql.HEADLINE_ACTS,
    "act_headline_years": audience_sql.ACT_HEADLINE_YEARS,
    "customer_act_years": audience_sql.CUSTOMER_ACT_YEARS,
    "regular_customers": audience_sql.REGULAR_CUSTOMERS,
    "gig_profit_by_venue": customers_sql.GIG_PROFIT_BY_VENUE,
    "customer_loyalty": customers_sql.CUSTOMER_LOYALTY,
    "reconcile_ticket_prices": customers_sql.RECONCILE_TICKET_PRICES,
    "assign_seats": customers_sql.ASSIGN_SEATS,
    "customer_registry": customers_sql.CUSTOMER_REGISTRY,
    "repair_timetables": timetables_sql.REPAIR_TIMETABLES,
    "double_bookings": timetables_sql.DOUBLE_BOOKINGS,
    "peak_audience": attendance_sql.PEAK_AUDIENCE,
    "ticket_price_quantiles": attendance_sql.TICKET_PRICE_QUANTILES,
    "resolve_names": checks_sql.RESOLVE_NAMES,
    "check_column_constraints": checks_sql.CHECK_COLUMN_CONSTRAINTS,
    "check_key_constraints": checks_sql.CHECK_KEY_CONSTRAINTS,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    actual = getattr(reports, name)(spark, folder).collect()
    expected = duck(folder, CASES[name])
    assert_same_rows(actual, expected, f"{name} on {dataset}")
