"""The rental and billing reports against their SQL statements, on clean and dirty tables."""

import pytest

from support import assert_matches_sql
from rollbook.plans import billing, rental
from rollbook.sources.tables import read_table


def _rental_inputs(spark, folder):
    r = rental.standard_rentals(read_table(spark, folder, "rental_units"))
    s = rental.standard_segments(read_table(spark, folder, "product_segments"))
    return r, s


def _billing_inputs(spark, folder):
    return read_table(spark, folder, "hospital_bills"), read_table(spark, folder, "age_bands")


RENTAL_CASES = [
    (rental.rental_report, rental.RENTAL_REPORT_SQL, True),
    (rental.rental_report_per_site, rental.RENTAL_REPORT_PER_SITE_SQL, True),
    (rental.units_by_segment_product, rental.UNITS_BY_SEGMENT_PRODUCT_SQL, True),
    (rental.rental_report_unique_lines, rental.RENTAL_REPORT_UNIQUE_LINES_SQL, True),
    (rental.rental_report_monthly, rental.RENTAL_REPORT_MONTHLY_SQL, True),
    (lambda r, s: rental.rental_arrival_lag(r), rental.RENTAL_ARRIVAL_LAG_SQL, True),
    (rental.marketplace_segment_grid, rental.MARKETPLACE_SEGMENT_GRID_SQL, False),
    (lambda r, s: rental.clean_rentals(r, s), rental.CLEAN_RENTALS_SQL, False),
    (lambda r, s: rental.site_segment_units(rental.clean_rentals(r, s)), rental.SITE_SEGMENT_UNITS_SQL, False),
]

BILLING_CASES = [
    (billing.billing_report, billing.BILLING_REPORT_SQL, True),
    (billing.billing_report_closed_bands, billing.BILLING_REPORT_CLOSED_BANDS_SQL, True),
    (billing.billing_report_unique_bills, billing.BILLING_REPORT_UNIQUE_BILLS_SQL, True),
    (billing.billing_report_by_hospital, billing.BILLING_REPORT_BY_HOSPITAL_SQL, True),
    (billing.bills_by_province_hospital, billing.BILLS_BY_PROVINCE_HOSPITAL_SQL, True),
    (billing.billing_report_monthly, billing.BILLING_REPORT_MONTHLY_SQL, True),
    (billing.billing_two_value_pivot, billing.BILLING_TWO_VALUE_PIVOT_SQL, False),
    (billing.clean_bills, billing.CLEAN_BILLS_SQL, False),
    (lambda b, a: billing.bill_submission_lag(b), billing.BILL_SUBMISSION_LAG_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql,ordered", RENTAL_CASES)
def test_rental_queries_match_sql(spark, data_root, folder_name, build, sql, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(build(*_rental_inputs(spark, folder)), sql, folder, ordered=ordered)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql,ordered", BILLING_CASES)
def test_billing_queries_match_sql(spark, data_root, folder_name, build, sql, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(build(*_billing_inputs(spark, folder)), sql, folder, ordered=ordered)
