"""Every query as a function of (spark, folder): it reads the named Parquet tables
stored in ``folder`` and returns the result DataFrame, lazily where possible.

The report jobs publish into their report's own output root (see
:func:`rollbook.session.report_root`), so each run adds a version; the other
jobs that write use a fresh folder under the session's ``spark.checkpoint.dir``
(shared storage on a cluster).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import (
    bill_history,
    bill_loading,
    billing,
    billing_checks,
    key_repair,
    landing_jobs,
    publishing,
    rental,
    rental_checks,
    rental_prices,
    site_bands,
)
from rollbook.plans.quality import amount_quality_profile as _amount_quality_profile
from rollbook.session import fresh_folder, report_root
from rollbook.sinks import month_store
from rollbook.sources.tables import read_table

OWN_TABLES = ("rental_units", "hospital_bills", "product_segments", "age_bands", "landing_files")


def _rentals(spark: SparkSession, folder: str) -> DataFrame:
    return rental.standard_rentals(read_table(spark, folder, "rental_units"))


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return rental.standard_segments(read_table(spark, folder, "product_segments"))


def _bills(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hospital_bills")


def _ages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "age_bands")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


# Rental reports
def rental_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer site groups per marketplace and units band, by product segment, with totals."""
    return rental.rental_report(_rentals(spark, folder), _segments(spark, folder))


def rental_report_unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report counting each rental line once, ignoring repeated deliveries."""
    return rental.rental_report_unique_lines(_rentals(spark, folder), _segments(spark, folder))


def rental_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report for every month of rental start, each month on its own rentals."""
    return rental.rental_report_monthly(_rentals(spark, folder), _segments(spark, folder))


def rental_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per marketplace by days between rental start and arrival, with totals."""
    return rental.rental_arrival_lag(_rentals(spark, folder))


def rental_report_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Sites per marketplace and units band, a site's units in both segments counted together."""
    return rental.rental_report_per_site(_rentals(spark, folder), _segments(spark, folder))


def clean_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualifying rented unit with marketplace, product, segment and site."""
    return rental.clean_rentals(_rentals(spark, folder), _segments(spark, folder))


def site_segment_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per marketplace, site and segment with the band of each group."""
    return rental.site_segment_units(clean_rentals(spark, folder))


def units_by_segment_product(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying units per segment and product with subtotals and a grand total."""
    return rental.units_by_segment_product(_rentals(spark, folder), _segments(spark, folder))


def marketplace_segment_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying units for every marketplace and listed segment, zero when none."""
    return rental.marketplace_segment_grid(_rentals(spark, folder), _segments(spark, folder))


# Rental checks
def rental_amount_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental row's raw monthly amount and the number read from it."""
    return rental_checks.rental_amount_parse(_rentals(spark, folder))


def rentals_not_standard_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals whose amount is not 25, unreadable amounts included."""
    return rental_checks.rentals_not_standard_rate(_rentals(spark, folder))


def rentals_with_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental with each matching lookup segment, NULL when the product is unknown."""
    return rental_checks.rentals_with_segment(_rentals(spark, folder), _segments(spark, folder))


def segment_product_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup row with the number of rental rows using its code."""
    return rental_checks.segment_product_usage(_rentals(spark, folder), _segments(spark, folder))


def rental_product_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes found in rentals, in the lookup, or in both, with row counts."""
    return rental_checks.rental_product_reconciliation(_rentals(spark, folder), _segments(spark, folder))


def units_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per marketplace and site, whatever their amount or product."""
    return rental_checks.units_per_site(_rentals(spark, folder))


def site_amount_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: any amount of 1000 or more, and whether every readable amount meets 25."""
    return rental_checks.site_amount_flags(_rentals(spark, folder))


def first_last_rental_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, start and amount of its earliest and latest rental."""
    return rental_checks.first_last_rental_by_site(_rentals(spark, folder))


def duplicate_rental_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rental line ids delivered more than once and whether the copies are identical."""
    return rental_checks.duplicate_rental_lines(_rentals(spark, folder))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes listed more than once in the lookup and whether segments conflict."""
    return rental_checks.lookup_key_conflicts(_segments(spark, folder))


def rental_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per fate in the rental report: counted or the first reason left out."""
    return rental_checks.rental_drop_audit(_rentals(spark, folder), _segments(spark, folder))


def rentals_segment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental with the segment its product had at the rental's start."""
    return rental_checks.rentals_segment_as_of(_rentals(spark, folder), _segments(spark, folder))


def site_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sites per marketplace (within a few percent)."""
    return rental_checks.site_count_approx(_rentals(spark, folder))


# Billing reports
def billing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bills per province and amount band by age group, with totals."""
    return billing.billing_report(_bills(spark, folder), _ages(spark, folder))


def billing_report_unique_bills(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report counting each bill id once, ignoring repeated deliveries."""
    return billing.billing_report_unique_bills(_bills(spark, folder), _ages(spark, folder))


def billing_report_closed_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report with amount bands that leave no gap."""
    return billing.billing_report_closed_bands(_bills(spark, folder), _ages(spark, folder))


def billing_report_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report keyed by hospital instead of province."""
    return billing.billing_report_by_hospital(_bills(spark, folder), _ages(spark, folder))


def bills_by_province_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying bills per province and hospital by age group, with totals."""
    return billing.bills_by_province_hospital(_bills(spark, folder), _ages(spark, folder))


def billing_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report for every month of service date, each month on its own bills."""
    return billing.billing_report_monthly(_bills(spark, folder), _ages(spark, folder))


def billing_two_value_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Child and Adult bills per province and band, bills without a province kept."""
    return billing.billing_two_value_pivot(_bills(spark, folder), _ages(spark, folder))


def bill_submission_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Bills per province by days between service date and submission, with totals."""
    return billing.bill_submission_lag(_bills(spark, folder))


def clean_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualifying bill with province, age label, patient, amount and band."""
    return billing.clean_bills(_bills(spark, folder), _ages(spark, folder))


# Billing checks
def bills_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Bill rows per patient."""
    return billing_checks.bills_per_patient(_bills(spark, folder))


def bill_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of readable bill amounts per province."""
    return billing_checks.bill_amount_stats(_bills(spark, folder))


def bill_amount_iqr_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and interquartile range of bill amounts per province."""
    return billing_checks.bill_amount_iqr_by_province(_bills(spark, folder))


def bill_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of bill amounts per province."""
    return billing_checks.bill_amount_quantiles_approx(_bills(spark, folder))


def largest_bill_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital, the bills with the largest and smallest amounts."""
    return billing_checks.largest_bill_by_hospital(_bills(spark, folder))


def billing_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bills per fate in the billing report: counted or the first reason left out."""
    return billing_checks.billing_drop_audit(_bills(spark, folder), _ages(spark, folder))


def bills_age_natural_join(spark: SparkSession, folder: str) -> DataFrame:
    """Bills joined to age bands on their shared columns, with label and age limits."""
    return billing_checks.bills_age_natural_join(_bills(spark, folder), _ages(spark, folder))


# Both fact tables
def amount_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unreadable, readable and under-threshold amounts of both fact tables."""
    return _amount_quality_profile(read_table(spark, folder, "rental_units"), _bills(spark, folder))


def segment_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price level of the same products per segment, chained from 100."""
    return rental_prices.segment_price_index(_rentals(spark, folder), _segments(spark, folder))


# Landing folder
def scan_rental_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the rental CSV exports in the landing folder."""
    return landing_jobs.scan_rental_csv(_files(spark, folder))


def scan_billing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the billing CSV exports in the landing folder."""
    return landing_jobs.scan_billing_csv(_files(spark, folder))


def scan_billing_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Bill rows of the first sheet of every landing workbook."""
    return landing_jobs.scan_billing_workbooks(_files(spark, folder))


def combined_rental_units(spark: SparkSession, folder: str) -> DataFrame:
    """Rental table rows and CSV export records stacked by column name."""
    return landing_jobs.combined_rental_units(_rentals(spark, folder), _files(spark, folder))


def combined_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Bill table rows, workbook and CSV export records stacked by column name."""
    return landing_jobs.combined_bills(_bills(spark, folder), _files(spark, folder))


def billing_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report built from the landing folder's billing files and age lookup file."""
    return landing_jobs.billing_report_from_files(_files(spark, folder))


def rental_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report built from the landing folder's rental exports and segment lookup file."""
    return landing_jobs.rental_report_from_files(_files(spark, folder))


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file loaded as a named table, and what each gave (format, records, header fields, table)."""
    return landing_jobs.ingest_landing_files(_files(spark, folder), fresh_folder(spark, "landing-records"))


def partner_rental_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rental exports of partner companies in their own formats and dialects as one table."""
    return landing_jobs.partner_rental_intake(read_table(spark, folder, "partner_files"), fresh_folder(spark, "partner-rentals"))


def infer_landing_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every column of every landing CSV file."""
    return landing_jobs.infer_landing_csv_types(_files(spark, folder))


def header_normalization_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every input column with its normalised name and whether it collides."""
    tables = {name: read_table(spark, folder, name) for name in OWN_TABLES}
    return landing_jobs.header_normalization_check(tables, _files(spark, folder))


# Loading and following bills
def validated_bills_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bills loaded into a clean table and a quarantine; returns the quarantine with every fault."""
    return bill_loading.validated_bills_load(_bills(spark, folder), _ages(spark, folder), fresh_folder(spark, "bills"))


def report_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the billing report from one published version to the next as bills arrived."""
    return bill_loading.report_version_changes(_bills(spark, folder), _ages(spark, folder), fresh_folder(spark, "report-versions"))


# History of rentals and bills
def site_band_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customer sites moved between the units-rented bands from 2024 to 2025, per marketplace."""
    return site_bands.site_band_migration(_rentals(spark, folder), _segments(spark, folder))


def bill_accrual_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Each service month's final billed amount, estimated while late bills are still to come."""
    return bill_history.bill_accrual_estimate(_bills(spark, folder))


def patient_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's episodes of care with their days, bills, hospitals and cost."""
    return bill_history.patient_episodes(_bills(spark, folder))


def rental_month_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals stored by month in two deliveries, split at July 2025; returns the months and which the second one wrote."""
    rentals, root = read_table(spark, folder, "rental_units"), fresh_folder(spark, "rental-months")
    is_early = F.col("loaded_at") < F.lit(dt.datetime(2025, 7, 1))
    for name, rows in (("first", rentals.where(is_early)), ("second", rentals.where(~is_early))):
        month_store.add_delivery(rows, root, name, key="rental_line_id", date="rental_start")
    return month_store.stored_months(month_store.read_store(spark, root, rentals.schema), "second")


def key_spelling_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The fact tables and the segment lookup written with one spelling per key; returns every repair."""
    tables = {name: read_table(spark, folder, name) for name in key_repair.REPORT_KEYS}
    return key_repair.repair_keys(tables, fresh_folder(spark, "repaired-keys"))


# Publishing
def billing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Billing report published as a new version plus latest, read back in report order."""
    root = report_root(spark, "billing_report")
    return publishing.billing_job(spark, _bills(spark, folder), _ages(spark, folder), root)


def rental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rental report published as a new version plus latest, read back in report order."""
    rentals = read_table(spark, folder, "rental_units")
    segments = read_table(spark, folder, "product_segments")
    return publishing.rental_job(spark, rentals, segments, report_root(spark, "rental_report"))


def publish_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Two publishes into a fresh root and the resulting version history."""
    return publishing.publish_snapshot(spark, _bills(spark, folder), _ages(spark, folder), fresh_folder(spark, "publish"))


def rebuild_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recovered from the newest version after an interrupted publish."""
    root = fresh_folder(spark, "rebuild")
    return publishing.rebuild_latest_snapshot(spark, _bills(spark, folder), _ages(spark, folder), root)


def export_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report as one workbook per marketplace, each read back."""
    out = fresh_folder(spark, "workbooks")
    return publishing.export_report_workbooks(spark, _rentals(spark, folder), _segments(spark, folder), out)


def export_billing_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The billing report as one workbook per province, each read back."""
    return publishing.export_billing_workbooks(_bills(spark, folder), _ages(spark, folder), fresh_folder(spark, "bill-workbooks"))
