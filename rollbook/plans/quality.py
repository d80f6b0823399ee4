"""Profile of the raw amount text of both fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_sql, parse_amount
from rollbook.operators.relational import col, union_by_name
from rollbook.plans.billing import BILL_THRESHOLD
from rollbook.plans.rental import RENTAL_THRESHOLD


def amount_profile(df: DataFrame, source: str, column: str, threshold: float) -> DataFrame:
    """One row: rows, NULL text, unreadable text, readable amounts and readable amounts under ``threshold``."""
    text = col(column)
    amount = parse_amount(text)
    return df.select(text.alias("_t"), amount.alias("_a")).agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_t").isNull()).alias("null_text"),
        F.count_if(F.col("_t").isNotNull() & F.col("_a").isNull()).alias("unparseable"),
        F.count(F.col("_a")).alias("parsed"),
        F.count_if(F.col("_a") < threshold).alias("below_threshold"),
    )


def amount_quality_profile(rental_units: DataFrame, hospital_bills: DataFrame) -> DataFrame:
    """Amount text profile of the rental table (threshold 25) and the billing table (threshold 1000)."""
    return union_by_name(
        amount_profile(rental_units, "rental_units", "equipment_rental_payment_month", RENTAL_THRESHOLD),
        amount_profile(hospital_bills, "hospital_bills", "BillAmount", BILL_THRESHOLD),
    )


def _profile_sql(source: str, table: str, column: str, threshold: float) -> str:
    a = amount_sql(column)
    return f"""SELECT '{source}' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_text,
       CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {a} IS NULL) AS BIGINT) AS unparseable,
       CAST(count({a}) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE {a} < {threshold}) AS BIGINT) AS below_threshold
FROM {table}"""


# DuckDB statement stating what the profile returns.
AMOUNT_QUALITY_PROFILE_SQL = (
    _profile_sql("rental_units", "rental_units", "equipment_rental_payment_month", RENTAL_THRESHOLD)
    + "\nUNION ALL\n"
    + _profile_sql("hospital_bills", "hospital_bills", "BillAmount", BILL_THRESHOLD)
)
