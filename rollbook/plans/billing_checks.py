"""Billing data checks and statistics.

Per-province amount statistics, per-hospital extremes, repeat patients, the
fate of every bill in the billing report, and the natural join to the age
lookup.  Exact moments use Spark's mergeable aggregates and exact quantiles are selected
among the values near them; the approximate ones use fixed-size
sketches so they stay cheap on the full billing history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.aggregate import adjusted_skew, group_count, sample_sem
from rollbook.operators.quantiles import exact_quantiles, quantile_brackets, select_quantiles, value_counts
from rollbook.operators.relational import col, join_tables
from rollbook.plans.billing import (
    AGE_ID,
    AGE_LABEL,
    AMOUNT,
    BILL_THRESHOLD,
    HOSPITAL,
    LOOKUP_BROADCAST_ROWS,
    PATIENT,
    PROVINCE,
    REPORT_LABELS,
)

BILL_ID = "BillID"


def _amounts(bills: DataFrame, key: str, *extra: str) -> DataFrame:
    return bills.select(col(key), *[col(c) for c in extra], amount_column(bills, AMOUNT).alias("amount"))


def bills_per_patient(bills: DataFrame) -> DataFrame:
    """Bill rows per patient, repeats counted; bills without a patient are left out."""
    return group_count(bills, [PATIENT], "bills")


def bill_amount_stats(bills: DataFrame) -> DataFrame:
    """Descriptive statistics of readable amounts per province, over all its bills.

    The distinct amounts are counted apart, so the other aggregates stay one row per province and
    task, and the median is selected among the few amounts near it.
    """
    rows = _amounts(bills, PROVINCE).filter(col(PROVINCE).isNotNull())
    a = F.col("amount")
    stats = rows.groupBy(col(PROVINCE)).agg(
        F.count(F.lit(1)).alias("bills"),
        F.count(a).alias("amounts"),
        F.coalesce(F.sum(a), F.lit(0.0)).alias("total"),
        F.avg(a).alias("mean"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
        F.var_samp(a).alias("var"),
        F.stddev_samp(a).alias("std"),
        sample_sem(a).alias("sem"),
        adjusted_skew(a).alias("skew"),
        quantile_brackets(a, [0.5]).alias("brackets"),
    )
    counts = value_counts(rows, PROVINCE, a)
    medians = select_quantiles(counts, stats, PROVINCE, ["median"])
    distinct = counts.groupBy(col(PROVINCE)).agg(F.count("*").alias("distinct_amounts"))
    found = stats.join(medians, PROVINCE, "left").join(distinct, PROVINCE, "left")
    shown = (PROVINCE, "bills", "amounts", "total", "mean", "min", "max", "median", "var", "std", "sem", "skew")
    return found.select(*map(col, shown), F.coalesce("distinct_amounts", F.lit(0)).alias("distinct_amounts"))


def interquartile_range(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """A user-defined aggregate: exact lower and upper quartile of ``value`` per key, and their distance."""
    quartiles = exact_quantiles(rows, key, value, {"q1": 0.25, "q3": 0.75})
    return quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))


def bill_amount_iqr_by_province(bills: DataFrame) -> DataFrame:
    """Per province: readable amounts, lower and upper quartile and interquartile range."""
    rows = _amounts(bills, PROVINCE).filter(col(PROVINCE).isNotNull())
    amounts = rows.groupBy(col(PROVINCE)).agg(F.count("amount").alias("amounts"))
    return amounts.join(interquartile_range(rows, PROVINCE, F.col("amount")), PROVINCE, "left")


def bill_amount_quantiles_approx(bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per province (rank error about 1/accuracy)."""
    rows = _amounts(bills, PROVINCE).filter(col(PROVINCE).isNotNull())
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9], accuracy)
    per = rows.groupBy(col(PROVINCE)).agg(q.alias("_q"))
    return per.select(col(PROVINCE), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def largest_bill_by_hospital(bills: DataFrame) -> DataFrame:
    """Per hospital, the bill with the largest and the smallest readable amount (lowest id on ties).

    The extreme amounts are found first; the bills that hold them are then looked up, so no bill
    is sorted.
    """
    rows = _amounts(bills, HOSPITAL, BILL_ID)
    a = F.col("amount")
    extremes = rows.groupBy(col(HOSPITAL)).agg(F.max(a).alias("max_amount"), F.min(a).alias("min_amount"))
    joined = join_tables(rows, extremes, HOSPITAL, "inner", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    found = joined.groupBy(col(HOSPITAL), "max_amount", "min_amount").agg(
        F.min(F.when(a == F.col("max_amount"), col(BILL_ID))).alias("max_bill_id"),
        F.min(F.when(a == F.col("min_amount"), col(BILL_ID))).alias("min_bill_id"),
    )
    return found.select(col(HOSPITAL), "max_bill_id", "max_amount", "min_bill_id", "min_amount")


def billing_drop_audit(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Bills per fate in the billing report: counted, or the first reason it was left out."""
    require_columns(bills, [PROVINCE, AGE_ID, AMOUNT])
    flags = ages.groupBy(col(AGE_ID)).agg(
        F.bool_or(F.coalesce(col(AGE_LABEL).isin(list(REPORT_LABELS)), F.lit(False))).alias("_listed"),
        F.lit(True).alias("_known"),
    )
    rows = bills.select(col(PROVINCE), col(AGE_ID), amount_column(bills, AMOUNT).alias("_a"))
    joined = join_tables(rows, flags, AGE_ID, "left", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    reason = (
        F.when(F.col("_a").isNull(), F.lit("amount_missing"))
        .when(F.col("_a") < BILL_THRESHOLD, F.lit("below_threshold"))
        .when(F.col("_known").isNull(), F.lit("unknown_age_range"))
        .when(col(PROVINCE).isNull(), F.lit("missing_province"))
        .when(~F.col("_listed"), F.lit("unlisted_label"))
        .otherwise(F.lit("counted"))
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def bills_age_natural_join(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Bills joined to age bands on every shared column name, with label and age limits."""
    joined = join_tables(bills, ages, None, "inner", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    return joined.select(col(BILL_ID), col(AGE_ID), col(AGE_LABEL), col("MinAge"), col("MaxAge"))


# DuckDB statements stating what the checks return.
_AMOUNT = amount_sql("BillAmount")

BILLS_PER_PATIENT_SQL = """
SELECT PatientID, CAST(count(*) AS BIGINT) AS bills FROM hospital_bills
WHERE PatientID IS NOT NULL GROUP BY PatientID"""

BILL_AMOUNT_STATS_SQL = f"""WITH b AS (SELECT Province, {_AMOUNT} AS a FROM hospital_bills WHERE Province IS NOT NULL)
SELECT Province, CAST(count(*) AS BIGINT) AS bills, CAST(count(a) AS BIGINT) AS amounts,
       coalesce(sum(a), 0.0) AS total, avg(a) AS mean, min(a) AS min, max(a) AS max,
       median(a) AS median, var_samp(a) AS var, stddev_samp(a) AS std,
       stddev_samp(a) / sqrt(count(a)) AS sem,
       CASE WHEN count(a) < 3 THEN NULL WHEN max(a) = min(a) THEN 0.0 ELSE skewness(a) END AS skew,
       CAST(count(DISTINCT a) AS BIGINT) AS distinct_amounts
FROM b GROUP BY Province"""

BILL_AMOUNT_IQR_BY_PROVINCE_SQL = f"""WITH b AS (SELECT Province, {_AMOUNT} AS a FROM hospital_bills WHERE Province IS NOT NULL)
SELECT Province, CAST(count(a) AS BIGINT) AS amounts, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.75) AS q3,
       quantile_cont(a, 0.75) - quantile_cont(a, 0.25) AS iqr
FROM b GROUP BY Province"""

LARGEST_BILL_BY_HOSPITAL_SQL = f"""WITH b AS (SELECT Hospital, BillID, {_AMOUNT} AS a FROM hospital_bills),
r AS (SELECT Hospital, arg_min(BillID, (-a, BillID)) AS max_bill_id, max(a) AS max_amount,
             arg_min(BillID, (a, BillID)) AS min_bill_id, min(a) AS min_amount
      FROM b WHERE a IS NOT NULL GROUP BY Hospital)
SELECT h.Hospital, r.max_bill_id, r.max_amount, r.min_bill_id, r.min_amount
FROM (SELECT DISTINCT Hospital FROM hospital_bills) h LEFT JOIN r ON r.Hospital IS NOT DISTINCT FROM h.Hospital"""

BILLING_DROP_AUDIT_SQL = f"""WITH flags AS (
  SELECT AgeRangeID, bool_or(coalesce(AgeRangeLabel IN ('Child', 'Adult', 'Elderly'), false)) AS listed
  FROM age_bands GROUP BY AgeRangeID),
r AS (
  SELECT CASE WHEN {_AMOUNT} IS NULL THEN 'amount_missing'
              WHEN {_AMOUNT} < 1000 THEN 'below_threshold'
              WHEN f.listed IS NULL THEN 'unknown_age_range'
              WHEN b.Province IS NULL THEN 'missing_province'
              WHEN NOT f.listed THEN 'unlisted_label'
              ELSE 'counted' END AS reason
  FROM hospital_bills b LEFT JOIN flags f ON b.AgeRangeID IS NOT DISTINCT FROM f.AgeRangeID)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY reason"""

BILLS_AGE_NATURAL_JOIN_SQL = """
SELECT b.BillID, b.AgeRangeID, a.AgeRangeLabel, a.MinAge, a.MaxAge
FROM hospital_bills b JOIN age_bands a ON b.AgeRangeID IS NOT DISTINCT FROM a.AgeRangeID"""
