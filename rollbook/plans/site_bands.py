"""How customer sites move between the units-rented bands from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.relational import col, join_tables
from rollbook.plans import rental

NO_UNITS = "none"


def band_or_none(units: Column) -> Column:
    """The units-rented band of the rental report, or 'none' where nothing was rented."""
    return F.when(units == 0, NO_UNITS).otherwise(rental.unit_band(units))


def site_band_migration(rentals: DataFrame, segments: DataFrame, years: tuple[int, int] = (2024, 2025)) -> DataFrame:
    """How many sites of each marketplace went from which band in the first year to which in the second.

    Counts the rental report's qualifying units, both segments together, by year of rental start.  A site
    without a unit in either year is left out; one in two marketplaces counts once in each.
    """
    require_columns(rentals, [rental.MARKET_PLACE, rental.SITE, rental.PRODUCT, rental.PAYMENT, rental.START])
    site = [col(rental.MARKET_PLACE), col(rental.SITE)]
    units = rentals.where(F.year(col(rental.START)).isin(*years) & site[0].isNotNull() & site[1].isNotNull())
    units = units.where(amount_column(rentals, rental.PAYMENT) >= rental.RENTAL_THRESHOLD)
    units = units.select(*site, col(rental.PRODUCT), F.year(col(rental.START)).alias("_year"))
    reported = rental.segment_lookup(segments).where(col(rental.SEGMENT).isin(*rental.REPORT_SEGMENTS))
    joined = join_tables(units, reported, rental.PRODUCT, "inner", broadcast_right_rows=rental.LOOKUP_BROADCAST_ROWS)

    counts = joined.groupBy(*site).agg(*[F.count_if(F.col("_year") == year).alias(f"_{year}") for year in years])
    bands = [band_or_none(F.col(f"_{year}")).alias(f"band_{year}") for year in years]
    return counts.groupBy(site[0], *bands).agg(F.count("*").alias("sites"))


SITE_BAND_MIGRATION_SQL = f"""
WITH units AS (
    SELECT market_place, customer_site_id,
           count(*) FILTER (WHERE year(rental_start) = 2024) AS n_2024, count(*) FILTER (WHERE year(rental_start) = 2025) AS n_2025
    FROM rental_units r JOIN product_segments s ON r.product_code IS NOT DISTINCT FROM s.product_code
    WHERE {amount_sql('equipment_rental_payment_month')} >= 25 AND segment IN ('Seg 1-3', 'Seg 4-6')
      AND market_place IS NOT NULL AND customer_site_id IS NOT NULL
    GROUP BY ALL
), bands AS (
    SELECT market_place AS MARKET_PLACE,
           CASE WHEN n_2024 = 0 THEN 'none' WHEN n_2024 <= 2 THEN '1-2' WHEN n_2024 <= 5 THEN '3-5' ELSE '6 or more' END AS band_2024,
           CASE WHEN n_2025 = 0 THEN 'none' WHEN n_2025 <= 2 THEN '1-2' WHEN n_2025 <= 5 THEN '3-5' ELSE '6 or more' END AS band_2025
    FROM units WHERE n_2024 + n_2025 > 0
)
SELECT *, count(*) AS sites FROM bands GROUP BY ALL
"""
