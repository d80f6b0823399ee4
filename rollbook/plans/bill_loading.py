"""Loading hospital bills through validation, and following the billing report as bills arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.changes import mark_repeats, measure_changes
from rollbook.operators.crosstab import ROW_TOTAL
from rollbook.operators.relational import broadcast_if_small, col
from rollbook.plans import billing
from rollbook.sinks import publish as sink

CLEAN, QUARANTINE = "clean", "quarantine"
# Faults of a bill, in the order in which they are listed.
FAULTS = ("missing_amount", "unreadable_amount", "unknown_age_range", "missing_province", "repeated_bill")


def bill_faults(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Add ``faults``: everything for which the billing report would lose a bill or count it twice.

    A bill's amount is missing or can't be read, its age range isn't in the lookup, it has no
    province, or another row already delivered it.  Small and negative amounts are no fault.
    """
    require_columns(bills, [billing.BILL_ID, billing.PROVINCE, billing.AGE_ID, billing.AMOUNT])
    known = ages.select(col(billing.AGE_ID).alias("_age")).where("_age IS NOT NULL").distinct()
    known = broadcast_if_small(known, billing.LOOKUP_BROADCAST_ROWS)
    marked = mark_repeats(bills, billing.BILL_ID, "_repeated").join(known, col(billing.AGE_ID) == F.col("_age"), "left")
    amount = amount_column(bills, billing.AMOUNT)
    found = (
        col(billing.AMOUNT).isNull(),
        col(billing.AMOUNT).isNotNull() & amount.isNull(),
        F.col("_age").isNull(),
        col(billing.PROVINCE).isNull(),
        F.col("_repeated"),
    )
    faults = F.array_compact(F.array(*[F.when(is_fault, name) for is_fault, name in zip(found, FAULTS, strict=True)]))
    return marked.select(*map(col, bills.columns), faults.alias("faults"))


def load_bills(bills: DataFrame, ages: DataFrame, root: str) -> str:
    """Write all bills under ``root``, sound ones apart from faulty ones, and return the version's name.

    Both tables are written in one pass and become visible together, so they always hold exactly the rows
    of one delivery.  Loading the same bills again leaves both as they were.
    """
    checked = bill_faults(bills, ages)
    table = F.when(F.size("faults") == 0, CLEAN).otherwise(QUARANTINE)
    return sink.publish(checked.withColumn("table", table), root, partition_by=["table"])


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The sound bills of the last load, each once."""
    return sink.read_latest(spark, root).where(F.col("table") == CLEAN).drop("table", "faults")


def quarantined_bills(spark: SparkSession, root: str) -> DataFrame:
    """The faulty bills of the last load with all their ``faults``, ready for correction."""
    return sink.read_latest(spark, root).where(F.col("table") == QUARANTINE).drop("table")


def validated_bills_load(bills: DataFrame, ages: DataFrame, root: str) -> DataFrame:
    """Load bills and return those in quarantine."""
    load_bills(bills, ages, root)
    return quarantined_bills(bills.sparkSession, root)


# Days before which bills were submitted, for each early version of the report.
REPORT_DAYS = (dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1))


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each published version of a billing report changed, compared with the one before it.

    ``version`` counts from 1 in the order of publishing; see
    :func:`~rollbook.operators.changes.measure_changes` for the other columns.  Versions are only read.
    """
    counts = [*sorted(billing.REPORT_LABELS), ROW_TOTAL]
    names = sink.list_versions(spark, root)
    steps = [
        measure_changes(sink.read_version(spark, root, older), sink.read_version(spark, root, newer), [billing.PROVINCE, billing.BAND], counts)
        .select(F.lit(number).cast("long").alias("version"), "*")
        for number, (older, newer) in enumerate(zip(names, names[1:], strict=False), 2)
    ]
    if not steps:
        raise ValueError(f"{root!r} holds fewer than two versions")
    changes = reduce(DataFrame.unionByName, steps)
    return changes.select("version", billing.PROVINCE, billing.BAND, "change", *map(col, counts))


def report_version_changes(bills: DataFrame, ages: DataFrame, root: str, days: Sequence[dt.datetime] = REPORT_DAYS) -> DataFrame:
    """Publish the billing report as it stood on each of ``days`` and as it is now, and compare the versions."""
    for day in days:
        sink.publish(billing.billing_report(bills.where(col(billing.SUBMITTED) < F.lit(day)), ages), root)
    sink.publish(billing.billing_report(bills, ages), root)
    return report_changes(bills.sparkSession, root)


# DuckDB statements stating what the jobs return.
VALIDATED_BILLS_LOAD_SQL = f"""
WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY BillID) > 1 AS repeated, {amount_sql('BillAmount')} AS amount FROM hospital_bills
), listed AS (
    SELECT * EXCLUDE (repeated, amount), list_filter([
        CASE WHEN BillAmount IS NULL THEN 'missing_amount' END,
        CASE WHEN BillAmount IS NOT NULL AND amount IS NULL THEN 'unreadable_amount' END,
        CASE WHEN AgeRangeID IS NULL OR AgeRangeID NOT IN (SELECT AgeRangeID FROM age_bands WHERE AgeRangeID IS NOT NULL) THEN 'unknown_age_range' END,
        CASE WHEN Province IS NULL THEN 'missing_province' END,
        CASE WHEN repeated THEN 'repeated_bill' END], lambda x: x IS NOT NULL) AS faults
    FROM checked
)
SELECT * FROM listed WHERE len(faults) > 0
"""


def _report_before(day: str) -> str:
    return billing.report_sql("Province", "Bill_Amt_Cat", source=f"(SELECT * FROM hospital_bills WHERE SubmittedAt < TIMESTAMP '{day}')")


def _change_sql(version: int, older: str, newer: str) -> str:
    counts = ", ".join(f"coalesce(n.{c}, 0) - coalesce(o.{c}, 0) AS {c}" for c in ("Adult", "Child", "Elderly", "Grand_Total"))
    return f"""
SELECT CAST({version} AS BIGINT) AS version, coalesce(n.Province, o.Province) AS Province, coalesce(n.Bill_Amt_Cat, o.Bill_Amt_Cat) AS Bill_Amt_Cat,
       CASE WHEN o.Province IS NULL THEN 'added' WHEN n.Province IS NULL THEN 'removed' ELSE 'changed' END AS change, {counts}
FROM {older} o FULL JOIN {newer} n ON o.Province = n.Province AND o.Bill_Amt_Cat = n.Bill_Amt_Cat
WHERE (o.Adult, o.Child, o.Elderly, o.Grand_Total) IS DISTINCT FROM (n.Adult, n.Child, n.Elderly, n.Grand_Total)"""


REPORT_VERSION_CHANGES_SQL = f"""
WITH v1 AS ({_report_before('2025-01-01')}), v2 AS ({_report_before('2025-07-01')}), v3 AS ({billing.BILLING_REPORT_SQL})
{_change_sql(2, 'v1', 'v2')} UNION ALL {_change_sql(3, 'v2', 'v3')}
"""
