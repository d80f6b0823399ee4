"""Rental and billing checks against their SQL statements, plus the approximate queries' error bounds."""

import math

import pytest

from support import assert_matches_sql, duck, rows_of
from rollbook.plans import billing_checks as bc
from rollbook.plans import rental
from rollbook.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _rentals(spark, folder):
    return rental.standard_rentals(read_table(spark, folder, "rental_units"))


def _segments(spark, folder):
    return rental.standard_segments(read_table(spark, folder, "product_segments"))
BILLS_ONLY = [
    (bc.bills_per_patient, bc.BILLS_PER_PATIENT_SQL),
    (bc.bill_amount_stats, bc.BILL_AMOUNT_STATS_SQL),
    (bc.bill_amount_iqr_by_province, bc.BILL_AMOUNT_IQR_BY_PROVINCE_SQL),
    (bc.largest_bill_by_hospital, bc.LARGEST_BILL_BY_HOSPITAL_SQL),
]
BILLS_AND_AGES = [
    (bc.billing_drop_audit, bc.BILLING_DROP_AUDIT_SQL),
    (bc.bills_age_natural_join, bc.BILLS_AGE_NATURAL_JOIN_SQL),
]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("build,sql", BILLS_ONLY)
def test_billing_checks(spark, data_root, folder_name, build, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(build(read_table(spark, folder, "hospital_bills")), sql, folder, rel=1e-6)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("build,sql", BILLS_AND_AGES)
def test_billing_lookup_checks(spark, data_root, folder_name, build, sql):
    folder = f"{data_root}/{folder_name}"
    bills, ages = read_table(spark, folder, "hospital_bills"), read_table(spark, folder, "age_bands")
    assert_matches_sql(build(bills, ages), sql, folder)


def test_quantiles_within_one_percent_rank(spark, sf_dir):
    got = {r[0]: (r[1], r[2]) for r in rows_of(bc.bill_amount_quantiles_approx(read_table(spark, sf_dir, "hospital_bills")))}
    from rollbook.functions.amounts import amount_sql
    con = duck(sf_dir)
    amounts = con.execute(
        f"SELECT Province, list({amount_sql('BillAmount')} ORDER BY {amount_sql('BillAmount')}) "
        f"FILTER (WHERE {amount_sql('BillAmount')} IS NOT NULL) FROM hospital_bills WHERE Province IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {p for p, _ in amounts}
    for province, values in amounts:
        values = values or []
        n = len(values)
        if n == 0:
            assert got[province] == (None, None)
            continue
        for value, p in zip(got[province], (0.5, 0.9)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (province, p, value)
