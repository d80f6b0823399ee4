"""How rental prices develop: a chained index of the same products' monthly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import require_columns
from rollbook.operators.relational import broadcast_if_small, col
from rollbook.plans import rental


def product_month_prices(rentals: DataFrame) -> DataFrame:
    """The mean monthly rate of each product's qualifying rentals by month of rental start.

    Columns: product code, ``month`` (its first day) and ``price``.  Infinite amounts don't count.
    """
    require_columns(rentals, [rental.PRODUCT, rental.START, rental.PAYMENT])
    amount = amount_column(rentals, rental.PAYMENT)
    rows = rentals.select(col(rental.PRODUCT), F.trunc(col(rental.START).cast("date"), "month").alias("month"), amount.alias("amount"))
    priced = rows.where((F.col("amount") >= rental.RENTAL_THRESHOLD) & (F.col("amount") < float("inf")) & F.col("month").isNotNull())
    return priced.groupBy(col(rental.PRODUCT), "month").agg(F.avg("amount").alias("price"))


def segment_price_index(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """The price level of each reported segment by month, 100 in its first month.

    From one month to the next, only products with a price in both are compared: ``products`` of them, whose
    price ratios have the geometric mean ``link``.  ``price_index`` multiplies all links so far, so a changing
    range of products doesn't move it.  Months without a comparison keep the level.  A product counts
    once in every segment that lists it.
    """
    by_month = Window.partitionBy(col(rental.PRODUCT)).orderBy("month")
    before = F.lag(F.struct("month", "price")).over(by_month)
    prices = product_month_prices(rentals).withColumn("before", before)
    ratio = F.when(F.add_months("before.month", 1) == F.col("month"), F.col("price") / F.col("before.price"))

    lookup = rental.segment_lookup(segments).where(col(rental.SEGMENT).isin(list(rental.REPORT_SEGMENTS))).distinct()
    lookup = broadcast_if_small(lookup.withColumnRenamed(rental.PRODUCT, "_code"), rental.LOOKUP_BROADCAST_ROWS)
    changes = prices.select(col(rental.PRODUCT), "month", F.ln(ratio).alias("change"))
    by_segment = changes.join(lookup, col(rental.PRODUCT).eqNullSafe(F.col("_code")))
    links = by_segment.groupBy(col(rental.SEGMENT), "month").agg(F.count("change").alias("products"), F.avg("change").alias("change"))

    # Every month up to the segment's next one with a price gets a row.
    in_segment = Window.partitionBy(col(rental.SEGMENT)).orderBy("month")
    following = F.coalesce(F.add_months(F.lead("month").over(in_segment), -1), F.col("month"))
    months = F.explode(F.sequence("month", "following", F.expr("INTERVAL 1 MONTH")))
    filled = links.withColumn("following", following).select(col(rental.SEGMENT), months.alias("m"), "month", "products", "change")
    is_own = F.col("m") == F.col("month")
    rows = filled.select(
        col(rental.SEGMENT),
        F.col("m").alias("month"),
        F.when(is_own, F.col("products")).otherwise(0).alias("products"),
        F.when(is_own, F.coalesce("change", F.lit(0.0))).otherwise(0.0).alias("change"),
    )
    return rows.select(
        col(rental.SEGMENT),
        F.date_format("month", "yyyy-MM").alias("month"),
        "products",
        F.exp("change").alias("link"),
        (100 * F.exp(F.sum("change").over(in_segment))).alias("price_index"),
    )


SEGMENT_PRICE_INDEX_SQL = f"""
WITH rows AS (
    SELECT product_code, date_trunc('month', rental_start)::DATE AS month, {amount_sql('equipment_rental_payment_month')} AS amount FROM rental_units
), prices AS (
    SELECT product_code, month, avg(amount) AS price FROM rows
    WHERE amount >= 25 AND isfinite(amount) AND month IS NOT NULL GROUP BY ALL
), segments AS (
    SELECT DISTINCT product_code, segment FROM product_segments WHERE segment IN ('Seg 1-3', 'Seg 4-6')
), listed AS (
    SELECT s.segment, p.* FROM prices p JOIN segments s ON p.product_code IS NOT DISTINCT FROM s.product_code
), months AS (
    SELECT segment, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM listed GROUP BY segment
), links AS (
    SELECT m.segment, m.month, count(b.price) AS products, coalesce(exp(avg(ln(a.price / b.price))), 1) AS link
    FROM months m
    LEFT JOIN listed a ON a.segment = m.segment AND a.month = m.month
    LEFT JOIN listed b ON b.segment = m.segment AND b.product_code IS NOT DISTINCT FROM a.product_code AND b.month = m.month - INTERVAL 1 MONTH
    GROUP BY m.segment, m.month
)
SELECT segment AS Segment, strftime(month, '%Y-%m') AS month, products, link,
       100 * exp(sum(ln(link)) OVER (PARTITION BY segment ORDER BY month)) AS price_index
FROM links
"""
