"""Bills over time: what late bills will still add to a month, and patients' episodes of care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.relational import col
from rollbook.plans import billing

PATIENT = "PatientID"
HOSPITAL = "Hospital"
BILL_DATE = "BillDate"

# The last month whose submissions the estimate knows.
LAST_KNOWN_MONTH = dt.date(2025, 12, 1)
# Days from one service day to the next within an episode.
EPISODE_GAP_DAYS = 30
# Bills that one task sorts or adds up, so its memory stays the same however many bills there are.
BILLS_PER_TASK = 1 << 18


def finite_amount(bills: DataFrame) -> Column:
    """The bill's amount; NULL when it is missing, unreadable or infinite."""
    amount = amount_column(bills, billing.AMOUNT)
    return F.when(F.abs(amount) < float("inf"), amount)


def _spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys``; later steps that group by these keys and others stay in their tasks."""
    return rows.repartition(tasks, *map(col, keys))


def _tasks_for(bills: DataFrame) -> int:
    """A number of tasks that grows with the number of bills."""
    return bills.sparkSession.sparkContext.defaultParallelism + bills.count() // BILLS_PER_TASK


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def billed_by_age(bills: DataFrame, last_month: dt.date = LAST_KNOWN_MONTH) -> DataFrame:
    """Amounts by service month and by how many months later the bills were submitted.

    ``reach`` is the number of months from the service month to ``last_month``, so bills up to that
    ``age`` are known by then.  Each bill counts once.  The result has one row for each month and age.
    """
    require_columns(bills, [billing.BILL_ID, billing.AMOUNT, BILL_DATE, billing.SUBMITTED])
    served = _month_number(col(BILL_DATE))
    once = bills.select(
        col(billing.BILL_ID),
        F.date_format(col(BILL_DATE), "yyyy-MM").alias("month"),
        (last_month.year * 12 + last_month.month - served).alias("reach"),
        F.greatest(_month_number(col(billing.SUBMITTED)) - served, F.lit(0)).alias("age"),
        finite_amount(bills).alias("amount"),
    ).where("amount IS NOT NULL AND reach >= 0")
    return _spread(once, _tasks_for(bills), billing.BILL_ID).distinct().groupBy("month", "reach", "age").agg(F.sum("amount").alias("amount"))


def bill_accrual_estimate(bills: DataFrame, last_month: dt.date = LAST_KNOWN_MONTH) -> DataFrame:
    """Each service month's final amount, estimated from the bills submitted up to ``last_month``.

    The amounts ``received`` so far grow as those of earlier months did from the same age on: from one month
    of age to the next by the ratio of all months that are known at both.  ``billed`` is what came in the end.
    """
    triangle = billed_by_age(bills, last_month)
    known = F.col("age") <= F.col("reach")
    months = triangle.groupBy("month", "reach").agg(
        F.sum(F.when(known, F.col("amount"))).alias("received"),
        F.sum("amount").alias("billed"),
        F.map_from_entries(F.collect_list(F.struct("age", "amount"))).alias("by_age"),
    ).where("received IS NOT NULL")

    # From here on there is one row for each month and age, whatever the number of bills.
    by_age = Window.partitionBy("month").orderBy("age")
    ages = months.select("month", "by_age", F.explode(F.sequence(F.lit(0), "reach")).alias("age"))
    paid = ages.withColumn("so_far", F.sum(F.coalesce(F.col("by_age")[F.col("age")], F.lit(0.0))).over(by_age))
    steps = paid.withColumn("later", F.lead("so_far").over(by_age)).where("later IS NOT NULL")
    growth = steps.groupBy("age").agg(F.sum("so_far").alias("before"), F.sum("later").alias("after"))
    growth = growth.withColumn("factor", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0))
    oldest_first = Window.partitionBy(F.lit(0)).orderBy(F.desc("age"))
    remaining = growth.select(F.col("age").alias("reach"), F.product("factor").over(oldest_first).alias("growth"))

    expected = F.col("received") * F.coalesce("growth", F.lit(1.0))
    return months.join(remaining, "reach", "left").select("month", "received", expected.alias("expected"), "billed")


def patient_episodes(bills: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's bills grouped into episodes of care, numbered from the earliest.

    An episode goes on as long as each service day is at most ``gap_days`` after the one before.  Each bill
    counts once; bills without a patient are left out.  Bills are added up by patient, day and hospital
    before a patient's days are put in order, so no task holds all bills of a patient.  More bills
    take more tasks, not larger ones.
    """
    require_columns(bills, [billing.BILL_ID, PATIENT, HOSPITAL, BILL_DATE, billing.AMOUNT])
    patient = col(PATIENT)
    day = col(BILL_DATE).cast("date").alias("day")
    once = bills.where(patient.isNotNull()).select(col(billing.BILL_ID), patient, col(HOSPITAL), day, finite_amount(bills).alias("amount"))
    tasks = _tasks_for(bills)
    once = _spread(once, tasks, PATIENT, "day", HOSPITAL).distinct()
    days = once.groupBy(patient, "day", col(HOSPITAL)).agg(F.count("*").alias("bills"), F.sum("amount").alias("amount"))
    days = _spread(days, tasks, PATIENT)

    in_order = Window.partitionBy(patient).orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_order))
    starts = days.withColumn("starts", F.when(gap <= gap_days, 0).otherwise(1))
    # Rows of one day share the running sum, as the window's frame ends with the day.
    numbered = starts.withColumn("episode", F.sum("starts").over(in_order))
    return numbered.groupBy(patient, "episode").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("bills").alias("bills"),
        F.count_distinct(col(HOSPITAL)).alias("hospitals"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )


_AMOUNT_SQL = amount_sql("BillAmount")

BILL_ACCRUAL_ESTIMATE_SQL = f"""
WITH bills AS (
    SELECT DISTINCT BillID, date_trunc('month', BillDate)::DATE AS served, {_AMOUNT_SQL} AS amount,
           greatest(date_diff('month', BillDate, SubmittedAt), 0) AS age, date_diff('month', BillDate, TIMESTAMP '2025-12-01') AS reach
    FROM hospital_bills
), kept AS (
    SELECT * FROM bills WHERE isfinite(amount) AND reach >= 0
), months AS (
    SELECT served, reach, sum(amount) FILTER (WHERE age <= reach) AS received, sum(amount) AS billed
    FROM kept GROUP BY ALL HAVING count(*) FILTER (WHERE age <= reach) > 0
), sums AS (
    SELECT m.served, m.reach, k.age, (SELECT coalesce(sum(amount), 0) FROM kept b WHERE b.served = m.served AND b.age <= k.age) AS so_far
    FROM months m, (SELECT unnest(range(0, 1 + (SELECT max(reach) FROM months))) AS age) k WHERE k.age <= m.reach
), factors AS (
    SELECT a.age, CASE WHEN sum(a.so_far) > 0 THEN sum(b.so_far) / sum(a.so_far) ELSE 1 END AS factor
    FROM sums a JOIN sums b ON a.served = b.served AND b.age = a.age + 1 GROUP BY a.age
)
SELECT strftime(served, '%Y-%m') AS month, received,
       received * coalesce((SELECT product(factor) FROM factors f WHERE f.age >= m.reach), 1) AS expected, billed
FROM months m
"""

PATIENT_EPISODES_SQL = f"""
WITH bills AS (
    SELECT DISTINCT BillID, PatientID, Hospital, BillDate::DATE AS day, {_AMOUNT_SQL} AS amount FROM hospital_bills WHERE PatientID IS NOT NULL
), days AS (
    SELECT DISTINCT PatientID, day FROM bills
), gaps AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY PatientID ORDER BY day) > 30, true) AS starts FROM days
), episodes AS (
    SELECT PatientID, day, count(*) FILTER (WHERE starts) OVER (PARTITION BY PatientID ORDER BY day) AS episode FROM gaps
)
SELECT PatientID, episode, min(day) AS first_day, max(day) AS last_day, count(*) AS bills, count(DISTINCT Hospital) AS hospitals,
       coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0) AS amount
FROM bills JOIN episodes USING (PatientID, day) GROUP BY PatientID, episode
"""
