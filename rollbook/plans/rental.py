"""Equipment-rental reports.

The rental report counts customer sites by marketplace, units-rented band and
product segment.  Steps: normalise headers, read the monthly amount leniently,
keep rentals of at least 25 a month, attach the product segment (exact code
text, missing codes matching each other), count units per (marketplace, site,
segment), band the counts, then cross-tab the bands against the two segments
with a subtotal per marketplace and a grand total.

The lookup is small and broadcast once its size is proven, so the fact table is
scanned once and shuffled only by the per-site count, which is partially
aggregated on the map side (a national account holding a tenth of all rows
collapses to one row per task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import amount_column, amount_sql
from rollbook.functions.names import normalize_columns, require_columns
from rollbook.operators.crosstab import GRAND_TOTAL, ROW_TOTAL, count_rollup_report, crosstab_report, rollup_report
from rollbook.operators.relational import bucket_column, col, join_tables

# Export headers behind the lower-case rental table columns; normalising them
# gives the job's column names (MARKET PLACE -> MARKET_PLACE, ...).
RENTAL_HEADERS = {
    "rental_line_id": "Rental Line ID",
    "market_place": "MARKET PLACE",
    "customer_site_id": "Customer Site ID",
    "product_code": "Product Code",
    "equipment_rental_payment_month": "Equipment Rental Payment/Month",
    "rental_start": "Rental Start",
    "loaded_at": "Loaded At",
    "notes": "Notes",
}
# Headers behind the lower-case segment lookup columns.
SEGMENT_HEADERS = {
    "product_code": "Product Code",
    "segment": "Segment",
    "product_name": "Product Name",
    "updated_at": "Updated At",
}

LINE_ID = "Rental_Line_ID"
MARKET_PLACE = "MARKET_PLACE"
SITE = "Customer_Site_ID"
PRODUCT = "Product_Code"
PAYMENT = "Equipment_Rental_Payment_Month"
SEGMENT = "Segment"
CATEGORY = "Category"
START = "Rental_Start"
LOADED = "Loaded_At"
MONTH = "month"

# Business rules of the rental report.
RENTAL_THRESHOLD = 25
REPORT_SEGMENTS = ("Seg 1-3", "Seg 4-6")
UNIT_RANGES = ((1, 2), (3, 5))
UNIT_LABELS = ("1-2", "3-5")
UNIT_DEFAULT = "6 or more"

# A segment lookup beyond this many rows is joined with a shuffle instead of a broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def standard_rentals(rental_units: DataFrame) -> DataFrame:
    """Rental rows under the job's column names, rejecting colliding headers."""
    return normalize_columns(rental_units, RENTAL_HEADERS)


def standard_segments(product_segments: DataFrame) -> DataFrame:
    """Segment lookup under the job's column names."""
    return normalize_columns(product_segments, SEGMENT_HEADERS)


def segment_lookup(segments: DataFrame) -> DataFrame:
    """The two lookup columns the reports join on."""
    require_columns(segments, [PRODUCT, SEGMENT])
    return segments.select(col(PRODUCT), col(SEGMENT))


def clean_rentals(rentals: DataFrame, segments: DataFrame, *, threshold: float = RENTAL_THRESHOLD) -> DataFrame:
    """Each qualifying rented unit with its marketplace, product, segment and site.

    Amount at least ``threshold`` (missing fails), joined to every lookup row
    with the identical product code (missing matching missing), duplicate lookup
    rows multiplying.  Missing marketplaces, sites and segments are kept here.
    """
    require_columns(rentals, [MARKET_PLACE, SITE, PRODUCT, PAYMENT])
    qualifying = rentals.select(
        col(MARKET_PLACE), col(PRODUCT), col(SITE), amount_column(rentals, PAYMENT).alias("_amount")
    ).filter(F.col("_amount") >= threshold)
    joined = join_tables(
        qualifying, segment_lookup(segments), PRODUCT, "inner", broadcast_right_rows=LOOKUP_BROADCAST_ROWS
    )
    return joined.select(col(MARKET_PLACE), col(PRODUCT), col(SEGMENT), col(SITE))


def unit_band(units) -> F.Column:
    """Units-rented band: '1-2', '3-5' or '6 or more'."""
    return bucket_column(units, UNIT_RANGES, UNIT_LABELS, UNIT_DEFAULT)


def site_segment_units(clean: DataFrame) -> DataFrame:
    """Units per (marketplace, site, segment) with the band each group falls in.

    Groups need all three keys; every segment value is kept.
    """
    keyed = clean.filter(col(MARKET_PLACE).isNotNull() & col(SITE).isNotNull() & col(SEGMENT).isNotNull())
    counts = keyed.groupBy(col(MARKET_PLACE), col(SITE), col(SEGMENT)).agg(F.count(F.lit(1)).alias("UnitCount"))
    return counts.select("*", unit_band(F.col("UnitCount")).alias(CATEGORY))


def rental_report(rentals: DataFrame, segments: DataFrame, *, grand_total_label: str | None = GRAND_TOTAL) -> DataFrame:
    """Customer (site, segment) groups per marketplace and units band, by segment, with totals.

    Columns: MARKET_PLACE, Category, Seg 1-3, Seg 4-6, Grand_Total.  A site
    renting in both segments counts once in each.
    """
    groups = site_segment_units(clean_rentals(rentals, segments))
    return crosstab_report(
        groups, MARKET_PLACE, CATEGORY, SEGMENT, REPORT_SEGMENTS, grand_total_label=grand_total_label
    )


def rental_report_unique_lines(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """The rental report counting each rental line once, ignoring repeated deliveries.

    Repeated deliveries are copies, so distinct rows of the columns that count, the line id
    included, leave each line once.  Rentals below the threshold are left out before that
    shuffle.  Duplicate lookup rows still multiply, as in the report.
    """
    require_columns(rentals, [LINE_ID, MARKET_PLACE, SITE, PRODUCT, PAYMENT])
    qualifying = rentals.filter(amount_column(rentals, PAYMENT) >= RENTAL_THRESHOLD)
    lines = qualifying.select(*[col(c) for c in (LINE_ID, MARKET_PLACE, SITE, PRODUCT, PAYMENT)]).distinct()
    return rental_report(lines, segments)


def rental_report_monthly(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """The rental report for each calendar month of rental start, each month on its own rentals.

    One scan and one per-site aggregation for every month: rentals that do not
    count keep their month but lose their keys, so they form a zero
    (month, NULL, ...) group, and every month with rentals gets at least its
    Grand Total row.  Rentals without a start have no month and are left out.
    """
    require_columns(rentals, [MARKET_PLACE, SITE, PRODUCT, PAYMENT, START])
    dated = rentals.filter(col(START).isNotNull()).select(
        F.date_format(col(START), "yyyy-MM").alias(MONTH),
        col(MARKET_PLACE),
        col(SITE),
        col(PRODUCT),
        amount_column(rentals, PAYMENT).alias("_amount"),
    )
    joined = join_tables(dated, segment_lookup(segments), PRODUCT, "left", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    counts_row = (
        (F.col("_amount") >= RENTAL_THRESHOLD)
        & col(MARKET_PLACE).isNotNull()
        & col(SITE).isNotNull()
        & col(SEGMENT).isin(list(REPORT_SEGMENTS))
    )
    keyed = joined.select(
        col(MONTH),
        *[F.when(counts_row, col(c)).alias(c) for c in (MARKET_PLACE, SITE, SEGMENT)],
        counts_row.alias("_counts"),
    )
    groups = keyed.groupBy(col(MONTH), col(MARKET_PLACE), col(SITE), col(SEGMENT)).agg(
        F.count_if(F.col("_counts")).alias("_units")
    )
    banded = groups.select(
        col(MONTH),
        col(MARKET_PLACE),
        F.when(col(MARKET_PLACE).isNotNull(), unit_band(F.col("_units"))).alias(CATEGORY),
        col(SEGMENT),
    )
    ordered = sorted(REPORT_SEGMENTS)
    counts = banded.groupBy(col(MONTH), col(MARKET_PLACE), col(CATEGORY)).agg(
        *[F.count_if(col(SEGMENT) == F.lit(v)).alias(v) for v in ordered],
        F.count(col(SEGMENT)).alias(ROW_TOTAL),
    )
    return rollup_report(counts, MARKET_PLACE, CATEGORY, measures=[*ordered, ROW_TOTAL], by=[MONTH])


def arrival_lag_band(start, loaded) -> F.Column:
    """Days from rental start to arrival, by calendar date: 'no start', 'before start', '0-1 days', '2-29 days', '30+ days'."""
    days = F.datediff(F.to_date(loaded), F.to_date(start))
    return (
        F.when(start.isNull(), F.lit("no start"))
        .when(days < 0, F.lit("before start"))
        .when(days <= 1, F.lit("0-1 days"))
        .when(days <= 29, F.lit("2-29 days"))
        .otherwise(F.lit("30+ days"))
    )


def rental_arrival_lag(rentals: DataFrame) -> DataFrame:
    """Rental rows per marketplace by how long after their start they arrived, with totals.

    Shows how late rows reach the landing zone, which is what a streaming
    lateness allowance has to cover.  Columns: MARKET_PLACE, lag, rentals.
    """
    require_columns(rentals, [MARKET_PLACE, START, LOADED])
    rows = rentals.select(col(MARKET_PLACE), arrival_lag_band(col(START), col(LOADED)).alias("lag"))
    return count_rollup_report(rows, MARKET_PLACE, "lag", "rentals")


def rental_report_per_site(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """Sites per marketplace and units band, counting a site's units in both segments together.

    Columns: MARKET_PLACE, Category, Sites, with a Total row per marketplace and
    a Grand Total row.
    """
    clean = clean_rentals(rentals, segments).filter(
        col(SEGMENT).isin(list(REPORT_SEGMENTS)) & col(MARKET_PLACE).isNotNull() & col(SITE).isNotNull()
    )
    per_site = clean.groupBy(col(MARKET_PLACE), col(SITE)).agg(F.count(F.lit(1)).alias("_units"))
    banded = per_site.select(col(MARKET_PLACE), unit_band(F.col("_units")).alias(CATEGORY))
    return count_rollup_report(banded, MARKET_PLACE, CATEGORY, "Sites")


def units_by_segment_product(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """Qualifying units per segment and product, a subtotal per segment and a grand total."""
    clean = clean_rentals(rentals, segments)
    return count_rollup_report(clean, SEGMENT, PRODUCT, "units")


def marketplace_segment_grid(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """Every (marketplace, listed segment) pair with its qualifying units, zero when none.

    The marketplaces are those of all rentals, whatever their amount or product.
    One pass: every rental is left-joined to its lookup rows, one aggregate per
    marketplace counts qualifying units per segment, and the per-segment columns
    are unpivoted into rows, so no pairs are ever generated by a join.
    """
    require_columns(rentals, [MARKET_PLACE, PRODUCT, PAYMENT])
    rows = rentals.filter(col(MARKET_PLACE).isNotNull()).select(
        col(MARKET_PLACE), col(PRODUCT), amount_column(rentals, PAYMENT).alias("_amount")
    )
    joined = join_tables(rows, segment_lookup(segments), PRODUCT, "left", broadcast_right_rows=LOOKUP_BROADCAST_ROWS)
    qualifies = F.col("_amount") >= RENTAL_THRESHOLD
    per_market = joined.groupBy(col(MARKET_PLACE)).agg(
        *[F.count_if(qualifies & (col(SEGMENT) == F.lit(s))).alias(f"_u{i}") for i, s in enumerate(REPORT_SEGMENTS)]
    )
    cells = F.array(
        *[F.struct(F.lit(s).alias(SEGMENT), F.col(f"_u{i}").alias("units")) for i, s in enumerate(REPORT_SEGMENTS)]
    )
    return per_market.select(col(MARKET_PLACE), F.inline(cells))


# DuckDB statements stating what the rental queries return, over the raw
# tables registered as views under their own names.
def rentals_cte(source: str = "rental_units") -> str:
    return f"""rentals AS (
  SELECT rental_line_id AS Rental_Line_ID, market_place AS MARKET_PLACE,
         customer_site_id AS Customer_Site_ID, product_code AS Product_Code,
         equipment_rental_payment_month AS raw,
         {amount_sql('equipment_rental_payment_month')} AS amount,
         rental_start AS Rental_Start
  FROM {source})"""


RENTALS_CTE = rentals_cte()


def clean_rentals_cte(source: str = "rental_units") -> str:
    return f"""{rentals_cte(source)},
clean AS (
  SELECT r.MARKET_PLACE, r.Product_Code, s.segment AS Segment, r.Customer_Site_ID
  FROM rentals r JOIN product_segments s ON r.Product_Code IS NOT DISTINCT FROM s.product_code
  WHERE r.amount >= 25)"""


CLEAN_RENTALS_CTE = clean_rentals_cte()


def site_segment_units_cte(source: str = "rental_units") -> str:
    return f"""{clean_rentals_cte(source)},
groups AS (
  SELECT MARKET_PLACE, Customer_Site_ID, Segment, CAST(count(*) AS BIGINT) AS UnitCount,
         CASE WHEN count(*) BETWEEN 1 AND 2 THEN '1-2' WHEN count(*) BETWEEN 3 AND 5 THEN '3-5'
              ELSE '6 or more' END AS Category
  FROM clean
  WHERE MARKET_PLACE IS NOT NULL AND Customer_Site_ID IS NOT NULL AND Segment IS NOT NULL
  GROUP BY MARKET_PLACE, Customer_Site_ID, Segment)"""


SITE_SEGMENT_UNITS_CTE = site_segment_units_cte()

CLEAN_RENTALS_SQL = f"WITH {CLEAN_RENTALS_CTE} SELECT * FROM clean"

SITE_SEGMENT_UNITS_SQL = f"WITH {SITE_SEGMENT_UNITS_CTE} SELECT * FROM groups"

def rental_report_sql(source: str = "rental_units") -> str:
    """DuckDB statement of the rental report over the rentals of ``source``."""
    return f"""WITH {site_segment_units_cte(source)}
SELECT CASE WHEN grouping(MARKET_PLACE) = 1 THEN 'Grand Total' ELSE MARKET_PLACE END AS MARKET_PLACE,
       CASE WHEN grouping(Category) = 1 THEN 'Total' ELSE Category END AS Category,
       CAST(count(*) FILTER (WHERE Segment = 'Seg 1-3') AS BIGINT) AS "Seg 1-3",
       CAST(count(*) FILTER (WHERE Segment = 'Seg 4-6') AS BIGINT) AS "Seg 4-6",
       CAST(count(*) AS BIGINT) AS Grand_Total
FROM groups WHERE Segment IN ('Seg 1-3', 'Seg 4-6')
GROUP BY ROLLUP (MARKET_PLACE, Category)
ORDER BY grouping(MARKET_PLACE), MARKET_PLACE, grouping(Category), Category"""


RENTAL_REPORT_SQL = rental_report_sql()
RENTAL_REPORT_UNIQUE_LINES_SQL = rental_report_sql("(SELECT DISTINCT * FROM rental_units)")

RENTAL_REPORT_PER_SITE_SQL = f"""WITH {CLEAN_RENTALS_CTE},
sites AS (
  SELECT MARKET_PLACE,
         CASE WHEN count(*) BETWEEN 1 AND 2 THEN '1-2' WHEN count(*) BETWEEN 3 AND 5 THEN '3-5'
              ELSE '6 or more' END AS Category
  FROM clean
  WHERE Segment IN ('Seg 1-3', 'Seg 4-6') AND MARKET_PLACE IS NOT NULL AND Customer_Site_ID IS NOT NULL
  GROUP BY MARKET_PLACE, Customer_Site_ID)
SELECT CASE WHEN grouping(MARKET_PLACE) = 1 THEN 'Grand Total' ELSE MARKET_PLACE END AS MARKET_PLACE,
       CASE WHEN grouping(Category) = 1 THEN 'Total' ELSE Category END AS Category,
       CAST(count(*) AS BIGINT) AS Sites
FROM sites
GROUP BY ROLLUP (MARKET_PLACE, Category)
ORDER BY grouping(MARKET_PLACE), MARKET_PLACE, grouping(Category), Category"""

UNITS_BY_SEGMENT_PRODUCT_SQL = f"""WITH {CLEAN_RENTALS_CTE}
SELECT CASE WHEN grouping(Segment) = 1 THEN 'Grand Total' ELSE Segment END AS Segment,
       CASE WHEN grouping(Product_Code) = 1 THEN 'Total' ELSE Product_Code END AS Product_Code,
       CAST(count(*) AS BIGINT) AS units
FROM clean WHERE Segment IS NOT NULL AND Product_Code IS NOT NULL
GROUP BY ROLLUP (Segment, Product_Code)
ORDER BY grouping(Segment), Segment, grouping(Product_Code), Product_Code"""

MARKETPLACE_SEGMENT_GRID_SQL = f"""WITH {CLEAN_RENTALS_CTE},
markets AS (SELECT DISTINCT MARKET_PLACE FROM rentals WHERE MARKET_PLACE IS NOT NULL),
segs AS (SELECT * FROM (VALUES ('Seg 1-3'), ('Seg 4-6')) v(Segment)),
units AS (SELECT MARKET_PLACE, Segment, count(*) AS n FROM clean GROUP BY ALL)
SELECT m.MARKET_PLACE, s.Segment, CAST(coalesce(u.n, 0) AS BIGINT) AS units
FROM markets m CROSS JOIN segs s
LEFT JOIN units u ON u.MARKET_PLACE = m.MARKET_PLACE AND u.Segment = s.Segment"""

RENTAL_REPORT_MONTHLY_SQL = f"""WITH {rentals_cte()},
months AS (SELECT DISTINCT strftime(Rental_Start, '%Y-%m') AS month FROM rentals WHERE Rental_Start IS NOT NULL),
clean AS (
  SELECT strftime(r.Rental_Start, '%Y-%m') AS month, r.MARKET_PLACE, r.Customer_Site_ID, s.segment AS Segment
  FROM rentals r JOIN product_segments s ON r.Product_Code IS NOT DISTINCT FROM s.product_code
  WHERE r.amount >= 25 AND r.Rental_Start IS NOT NULL AND r.MARKET_PLACE IS NOT NULL
    AND r.Customer_Site_ID IS NOT NULL AND s.segment IN ('Seg 1-3', 'Seg 4-6')),
groups AS (
  SELECT month, MARKET_PLACE, Segment,
         CASE WHEN count(*) BETWEEN 1 AND 2 THEN '1-2' WHEN count(*) BETWEEN 3 AND 5 THEN '3-5'
              ELSE '6 or more' END AS Category
  FROM clean GROUP BY month, MARKET_PLACE, Customer_Site_ID, Segment
  UNION ALL SELECT month, NULL, NULL, NULL FROM months),
rolled AS (
  SELECT month, MARKET_PLACE, Category, grouping(MARKET_PLACE) AS g1, grouping(Category) AS g2,
         count(*) FILTER (WHERE Segment = 'Seg 1-3') AS s1, count(*) FILTER (WHERE Segment = 'Seg 4-6') AS s2,
         count(Segment) AS n
  FROM groups GROUP BY GROUPING SETS ((month, MARKET_PLACE, Category), (month, MARKET_PLACE), (month)))
SELECT month, CASE WHEN g1 = 1 THEN 'Grand Total' ELSE MARKET_PLACE END AS MARKET_PLACE,
       CASE WHEN g2 = 1 THEN 'Total' ELSE Category END AS Category,
       CAST(s1 AS BIGINT) AS "Seg 1-3", CAST(s2 AS BIGINT) AS "Seg 4-6", CAST(n AS BIGINT) AS Grand_Total
FROM rolled WHERE g1 = 1 OR (MARKET_PLACE IS NOT NULL AND (g2 = 1 OR Category IS NOT NULL))
ORDER BY month, g1, MARKET_PLACE, g2, Category"""

RENTAL_ARRIVAL_LAG_SQL = """WITH r AS (
  SELECT market_place AS MARKET_PLACE,
         CASE WHEN rental_start IS NULL THEN 'no start'
              WHEN date_diff('day', CAST(rental_start AS DATE), CAST(loaded_at AS DATE)) < 0 THEN 'before start'
              WHEN date_diff('day', CAST(rental_start AS DATE), CAST(loaded_at AS DATE)) <= 1 THEN '0-1 days'
              WHEN date_diff('day', CAST(rental_start AS DATE), CAST(loaded_at AS DATE)) <= 29 THEN '2-29 days'
              ELSE '30+ days' END AS lag
  FROM rental_units WHERE market_place IS NOT NULL)
SELECT CASE WHEN grouping(MARKET_PLACE) = 1 THEN 'Grand Total' ELSE MARKET_PLACE END AS MARKET_PLACE,
       CASE WHEN grouping(lag) = 1 THEN 'Total' ELSE lag END AS lag,
       CAST(count(*) AS BIGINT) AS rentals
FROM r GROUP BY ROLLUP (MARKET_PLACE, lag)
ORDER BY grouping(MARKET_PLACE), MARKET_PLACE, grouping(lag), lag"""
