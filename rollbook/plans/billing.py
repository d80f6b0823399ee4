"""Hospital-billing reports.

The billing report counts bills by province, bill-amount band and patient age
group.  Steps: normalise headers, read the amount leniently, attach the age
label (equal age range id, missing matching missing), keep bills of at least
1000, band the amount and cross-tab the bands against Child, Adult and Elderly
with a subtotal per province and a grand total.  Bills are counted, not
patients.

The amount bands are closed ranges with gaps between them: a bill of 5000.50
or 9999.50 matches no range and falls into the default top band.
``CLOSED_AMOUNT_RANGES`` gives bands without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.crosstab import GRAND_TOTAL, ROW_TOTAL, count_rollup_report, crosstab_report, pivot_two_values, rollup_report
from rollbook.operators.relational import bucket_column, col, join_tables

PROVINCE = "Province"
PATIENT = "PatientID"
AGE_ID = "AgeRangeID"
HOSPITAL = "Hospital"
AMOUNT = "BillAmount"
AGE_LABEL = "AgeRangeLabel"
BAND = "Bill_Amt_Cat"
BILL_DATE = "BillDate"
BILL_ID = "BillID"
SUBMITTED = "SubmittedAt"
MONTH = "month"

REQUIRED_COLUMNS = (PROVINCE, PATIENT, AGE_ID, HOSPITAL, AMOUNT)

# Business rules of the billing report: threshold, amount bands (first closed
# range wins, gaps fall to the default), and the age labels reported.
BILL_THRESHOLD = 1000
AMOUNT_RANGES = ((1000, 5000), (5001, 9999))
CLOSED_AMOUNT_RANGES = ((1000, 5000), (5000, 10000))
AMOUNT_LABELS = ("1.0-5k", "2.5k-10k")
AMOUNT_DEFAULT = "3.10k +"
REPORT_LABELS = ("Child", "Adult", "Elderly")

# An age lookup beyond this many rows is joined with a shuffle instead of a broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def age_lookup(ages: DataFrame, columns=(AGE_ID, AGE_LABEL)) -> DataFrame:
    """The lookup columns the reports join on."""
    require_columns(ages, columns)
    return ages.select(*[col(c) for c in columns])


def qualifying_bills(
    bills: DataFrame,
    ages: DataFrame,
    *,
    ranges=AMOUNT_RANGES,
    threshold: float = BILL_THRESHOLD,
) -> DataFrame:
    """Bills of at least ``threshold`` joined to their age label, with the amount band.

    Keeps every column of ``bills`` except the raw amount, which is replaced by
    its parsed value; adds AgeRangeLabel and Bill_Amt_Cat.  Missing provinces
    and unreported labels stay; repeated bills stay.
    """
    require_columns(bills, [AGE_ID, AMOUNT])
    others = [c for c in bills.columns if c != AMOUNT]
    parsed = bills.select(*[col(c) for c in others], amount_column(bills, AMOUNT).alias(AMOUNT))
    kept = parsed.filter(col(AMOUNT) >= threshold)
    joined = join_tables(kept, age_lookup(ages), AGE_ID, "inner", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    band = bucket_column(col(AMOUNT), ranges, AMOUNT_LABELS, AMOUNT_DEFAULT)
    return joined.select("*", band.alias(BAND))


def clean_bills(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Each qualifying bill: Province, AgeRangeLabel, PatientID, parsed BillAmount, Bill_Amt_Cat."""
    require_columns(bills, REQUIRED_COLUMNS)
    rows = qualifying_bills(bills, ages)
    return rows.select(col(PROVINCE), col(AGE_LABEL), col(PATIENT), col(AMOUNT), col(BAND))


def billing_report(
    bills: DataFrame, ages: DataFrame, *, ranges=AMOUNT_RANGES, key: str = PROVINCE, grand_total_label: str | None = GRAND_TOTAL
) -> DataFrame:
    """Bills per (``key``, amount band) by age label, with a Total per key and a Grand Total.

    Columns: key, Bill_Amt_Cat, Adult, Child, Elderly, Grand_Total.
    """
    require_columns(bills, [key, AGE_ID, AMOUNT])
    rows = qualifying_bills(bills.select(col(key), col(AGE_ID), col(AMOUNT)), ages, ranges=ranges)
    return crosstab_report(rows, key, BAND, AGE_LABEL, REPORT_LABELS, grand_total_label=grand_total_label)


def billing_report_unique_bills(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """The billing report counting each bill once, ignoring repeated deliveries of a bill.

    Deliveries are copies; bills below the threshold are left out before copies are compared.
    """
    require_columns(bills, [BILL_ID, PROVINCE, AGE_ID, AMOUNT])
    qualifying = bills.filter(amount_column(bills, AMOUNT) >= BILL_THRESHOLD)
    return billing_report(qualifying.select(*[col(c) for c in (BILL_ID, PROVINCE, AGE_ID, AMOUNT)]).distinct(), ages)


def billing_report_closed_bands(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """The billing report with gap-free amount bands (5000.50 and 9999.50 land in '2.5k-10k')."""
    return billing_report(bills, ages, ranges=CLOSED_AMOUNT_RANGES)


def billing_report_by_hospital(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """The billing report keyed by hospital instead of province."""
    return billing_report(bills, ages, key=HOSPITAL)


def bills_by_province_hospital(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Qualifying bills by province and hospital (instead of band), by age label, with totals."""
    require_columns(bills, [PROVINCE, HOSPITAL, AGE_ID, AMOUNT])
    rows = qualifying_bills(bills.select(col(PROVINCE), col(HOSPITAL), col(AGE_ID), col(AMOUNT)), ages)
    return crosstab_report(rows, PROVINCE, HOSPITAL, AGE_LABEL, REPORT_LABELS)


def billing_report_monthly(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """The billing report for each calendar month of service date, each month on its own bills.

    One scan, one detail aggregation for every month: the month is an extra
    grouping key in front of the roll-up, so totals never cross months.  Bills
    that do not count keep their month but lose their keys, so they form a
    zero (month, NULL, NULL) group: every month with bills gets at least its
    Grand Total row, zeros when all its bills drop out.
    """
    require_columns(bills, [PROVINCE, AGE_ID, AMOUNT, BILL_DATE])
    month = F.date_format(col(BILL_DATE), "yyyy-MM").alias(MONTH)
    dated = bills.select(month, col(PROVINCE), col(AGE_ID), amount_column(bills, AMOUNT).alias(AMOUNT))
    joined = join_tables(dated, age_lookup(ages), AGE_ID, "left", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    label = col(AGE_LABEL)
    counts_row = (col(AMOUNT) >= BILL_THRESHOLD) & col(PROVINCE).isNotNull() & label.isin(list(REPORT_LABELS))
    band = bucket_column(col(AMOUNT), AMOUNT_RANGES, AMOUNT_LABELS, AMOUNT_DEFAULT)
    rows = joined.select(
        col(MONTH),
        F.when(counts_row, col(PROVINCE)).alias(PROVINCE),
        F.when(counts_row, band).alias(BAND),
        F.when(counts_row, label).alias(AGE_LABEL),
    )
    ordered = sorted(REPORT_LABELS)
    counts = rows.groupBy(col(MONTH), col(PROVINCE), col(BAND)).agg(
        *[F.count_if(label == F.lit(v)).alias(v) for v in ordered],
        F.count(label).alias(ROW_TOTAL),
    )
    return rollup_report(counts, PROVINCE, BAND, measures=[*ordered, ROW_TOTAL], by=[MONTH])


def submission_lag_band(service, submitted) -> F.Column:
    """Days from service date to submission, by calendar date: 'before service', '0-1 days', '2-59 days', '60+ days' ('unknown' without dates)."""
    days = F.datediff(F.to_date(submitted), F.to_date(service))
    return (
        F.when(service.isNull() | submitted.isNull(), F.lit("unknown"))
        .when(days < 0, F.lit("before service"))
        .when(days <= 1, F.lit("0-1 days"))
        .when(days <= 59, F.lit("2-59 days"))
        .otherwise(F.lit("60+ days"))
    )


def bill_submission_lag(bills: DataFrame) -> DataFrame:
    """Bills per province by how long after the service date they were submitted, with totals.

    Late bills still count in every billing report; this shows how late they
    come, which a streaming report has to accept.  Columns: Province, lag, bills.
    """
    require_columns(bills, [PROVINCE, BILL_DATE, SUBMITTED])
    rows = bills.select(col(PROVINCE), submission_lag_band(col(BILL_DATE), col(SUBMITTED)).alias("lag"))
    return count_rollup_report(rows, PROVINCE, "lag", "bills")


def billing_two_value_pivot(bills: DataFrame, ages: DataFrame) -> DataFrame:
    """Child and Adult bills per (province, band), missing provinces as their own group.

    Labelled counts every bill with a label, Elderly and Unknown included.
    """
    rows = qualifying_bills(bills.select(col(PROVINCE), col(AGE_ID), col(AMOUNT)), ages)
    return pivot_two_values(rows, PROVINCE, BAND, AGE_LABEL, "Child", "Adult", total_column="Labelled")


# DuckDB statements stating what the billing queries return, over the raw
# tables registered as views under their own names.
def _bills_cte(ranges=AMOUNT_RANGES, source: str = "hospital_bills") -> str:
    (lo1, hi1), (lo2, hi2) = ranges
    return f"""bills AS (
  SELECT b.*, a.AgeRangeLabel, {amount_sql('b.BillAmount')} AS amount
  FROM {source} b JOIN age_bands a ON b.AgeRangeID IS NOT DISTINCT FROM a.AgeRangeID),
qualifying AS (
  SELECT *, CASE WHEN amount BETWEEN {lo1} AND {hi1} THEN '1.0-5k'
                 WHEN amount BETWEEN {lo2} AND {hi2} THEN '2.5k-10k' ELSE '3.10k +' END AS Bill_Amt_Cat
  FROM bills WHERE amount >= 1000)"""


def report_sql(key1: str, key2: str, ranges=AMOUNT_RANGES, source: str = "hospital_bills") -> str:
    """DuckDB statement of the billing report keyed by (key1, key2) over the bills of ``source``."""
    return f"""WITH {_bills_cte(ranges, source)}
SELECT CASE WHEN grouping({key1}) = 1 THEN 'Grand Total' ELSE {key1} END AS {key1},
       CASE WHEN grouping({key2}) = 1 THEN 'Total' ELSE {key2} END AS {key2},
       CAST(count(*) FILTER (WHERE AgeRangeLabel = 'Adult') AS BIGINT) AS Adult,
       CAST(count(*) FILTER (WHERE AgeRangeLabel = 'Child') AS BIGINT) AS Child,
       CAST(count(*) FILTER (WHERE AgeRangeLabel = 'Elderly') AS BIGINT) AS Elderly,
       CAST(count(*) AS BIGINT) AS Grand_Total
FROM qualifying
WHERE AgeRangeLabel IN ('Child', 'Adult', 'Elderly') AND {key1} IS NOT NULL AND {key2} IS NOT NULL
GROUP BY ROLLUP ({key1}, {key2})
ORDER BY grouping({key1}), {key1}, grouping({key2}), {key2}"""


BILLING_REPORT_SQL = report_sql("Province", "Bill_Amt_Cat")
BILLING_REPORT_UNIQUE_BILLS_SQL = report_sql("Province", "Bill_Amt_Cat", source="(SELECT DISTINCT * FROM hospital_bills)")
BILLING_REPORT_CLOSED_BANDS_SQL = report_sql("Province", "Bill_Amt_Cat", CLOSED_AMOUNT_RANGES)
BILLING_REPORT_BY_HOSPITAL_SQL = report_sql("Hospital", "Bill_Amt_Cat")
BILLS_BY_PROVINCE_HOSPITAL_SQL = report_sql("Province", "Hospital")

CLEAN_BILLS_SQL = f"""WITH {_bills_cte()}
SELECT Province, AgeRangeLabel, PatientID, amount AS BillAmount, Bill_Amt_Cat FROM qualifying"""

BILLING_TWO_VALUE_PIVOT_SQL = f"""WITH {_bills_cte()}
SELECT Province, Bill_Amt_Cat,
       CAST(count(*) FILTER (WHERE AgeRangeLabel = 'Child') AS BIGINT) AS Child,
       CAST(count(*) FILTER (WHERE AgeRangeLabel = 'Adult') AS BIGINT) AS Adult,
       CAST(count(AgeRangeLabel) AS BIGINT) AS Labelled
FROM qualifying GROUP BY Province, Bill_Amt_Cat"""

BILLING_REPORT_MONTHLY_SQL = f"""WITH {_bills_cte()},
months AS (SELECT DISTINCT strftime(BillDate, '%Y-%m') AS month FROM hospital_bills),
rows AS (
  SELECT strftime(BillDate, '%Y-%m') AS month, Province, Bill_Amt_Cat, AgeRangeLabel FROM qualifying
  WHERE AgeRangeLabel IN ('Child', 'Adult', 'Elderly') AND Province IS NOT NULL
  UNION ALL
  SELECT month, NULL, NULL, NULL FROM months),
rolled AS (
  SELECT month, Province, Bill_Amt_Cat, grouping(Province) AS g1, grouping(Bill_Amt_Cat) AS g2,
         count(*) FILTER (WHERE AgeRangeLabel = 'Adult') AS Adult,
         count(*) FILTER (WHERE AgeRangeLabel = 'Child') AS Child,
         count(*) FILTER (WHERE AgeRangeLabel = 'Elderly') AS Elderly,
         count(AgeRangeLabel) AS Grand_Total
  FROM rows
  GROUP BY GROUPING SETS ((month, Province, Bill_Amt_Cat), (month, Province), (month)))
SELECT month, CASE WHEN g1 = 1 THEN 'Grand Total' ELSE Province END AS Province,
       CASE WHEN g2 = 1 THEN 'Total' ELSE Bill_Amt_Cat END AS Bill_Amt_Cat,
       CAST(Adult AS BIGINT) AS Adult, CAST(Child AS BIGINT) AS Child,
       CAST(Elderly AS BIGINT) AS Elderly, CAST(Grand_Total AS BIGINT) AS Grand_Total
FROM rolled WHERE g1 = 1 OR (Province IS NOT NULL AND (g2 = 1 OR Bill_Amt_Cat IS NOT NULL))
ORDER BY month, g1, Province, g2, Bill_Amt_Cat"""

BILL_SUBMISSION_LAG_SQL = """WITH b AS (
  SELECT Province,
         CASE WHEN BillDate IS NULL OR SubmittedAt IS NULL THEN 'unknown'
              WHEN date_diff('day', CAST(BillDate AS DATE), CAST(SubmittedAt AS DATE)) < 0 THEN 'before service'
              WHEN date_diff('day', CAST(BillDate AS DATE), CAST(SubmittedAt AS DATE)) <= 1 THEN '0-1 days'
              WHEN date_diff('day', CAST(BillDate AS DATE), CAST(SubmittedAt AS DATE)) <= 59 THEN '2-59 days'
              ELSE '60+ days' END AS lag
  FROM hospital_bills WHERE Province IS NOT NULL)
SELECT CASE WHEN grouping(Province) = 1 THEN 'Grand Total' ELSE Province END AS Province,
       CASE WHEN grouping(lag) = 1 THEN 'Total' ELSE lag END AS lag,
       CAST(count(*) AS BIGINT) AS bills
FROM b GROUP BY ROLLUP (Province, lag)
ORDER BY grouping(Province), Province, grouping(lag), lag"""
