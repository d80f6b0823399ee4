"""Repairing keys that differ only in case or outer spaces.

Such spellings split a report's rows and lose rows in a lookup join.  The spelling in most rows wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import require_columns
from rollbook.operators.relational import broadcast_if_small, col, union_by_name

# The keys of each table that the reports group by or join on.
REPORT_KEYS = {
    "rental_units": ("market_place", "customer_site_id", "product_code"),
    "product_segments": ("product_code",),
    "hospital_bills": ("Province",),
}
REPAIRS = "repairs"
BROADCAST_REPAIRS = 1_000_000


def bare_spelling(key: Column) -> Column:
    """What all spellings of a key share: no outer spaces, lower case."""
    return F.lower(F.trim(key))


def find_repairs(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = REPORT_KEYS) -> DataFrame:
    """Every spelling to replace: ``key``, the value as ``written``, the one it is ``repaired`` to and its ``rows``.

    A key's name stands for the same key in every table that has it, so its spellings are counted over all of them.
    Ties go to the spelling that comes first by code point.  Each table is read once.
    """
    counts = []
    for table, names in keys.items():
        require_columns(tables[table], list(names))
        values = F.explode(F.array(*[F.struct(F.lit(name).alias("key"), col(name).alias("written")) for name in names]))
        spelled = tables[table].select(values.alias("value")).select("value.*").where("written IS NOT NULL")
        counts.append(spelled.groupBy("key", "written").agg(F.count("*").alias("rows")))
    spellings = union_by_name(*counts).groupBy("key", "written").agg(F.sum("rows").alias("rows"))

    groups = spellings.groupBy("key", bare_spelling(F.col("written"))).agg(
        F.min(F.struct((-F.col("rows")).alias("rank"), "written"))["written"].alias("repaired"),
        F.collect_list(F.struct("written", "rows")).alias("spellings"),
    )
    found = groups.where(F.size("spellings") > 1).select("key", "repaired", F.inline("spellings"))
    return found.where("written != repaired").select("key", "written", "repaired", "rows")


def apply_repairs(df: DataFrame, keys: Sequence[str], repairs: DataFrame) -> DataFrame:
    """``df`` with every replaced spelling of its ``keys`` repaired; all else stays."""
    columns = df.columns
    for name in keys:
        own = repairs.where(F.col("key") == name).select(F.col("written").alias("_written"), F.col("repaired").alias("_repaired"))
        joined = df.join(broadcast_if_small(own, BROADCAST_REPAIRS), col(name) == F.col("_written"), "left")
        df = joined.withColumn(name, F.coalesce("_repaired", col(name))).select(*map(col, columns))
    return df


def repair_keys(tables: Mapping[str, DataFrame], root: str, keys: Mapping[str, Sequence[str]] = REPORT_KEYS) -> DataFrame:
    """Write each table with its keys repaired as ``<root>/<table>.parquet`` and return the list of repairs.

    The list itself is written first, as ``<root>/repairs.parquet``, so all tables are repaired alike.  ``root``
    must be new.  Repairing the written tables again finds nothing.
    """
    path = f"{root}/{REPAIRS}.parquet"
    found = find_repairs(tables, keys)
    found.write.parquet(path)
    repairs = found.sparkSession.read.schema(found.schema).parquet(path)
    for table, names in keys.items():
        apply_repairs(tables[table], names, repairs).write.parquet(f"{root}/{table}.parquet")
    return repairs


KEY_SPELLING_REPAIR_SQL = """
WITH spelled AS (
    SELECT 'market_place' AS key, market_place AS written FROM rental_units
    UNION ALL SELECT 'customer_site_id', customer_site_id FROM rental_units
    UNION ALL SELECT 'product_code', product_code FROM rental_units
    UNION ALL SELECT 'product_code', product_code FROM product_segments
    UNION ALL SELECT 'Province', Province FROM hospital_bills
), counts AS (
    SELECT key, written, count(*) AS rows FROM spelled WHERE written IS NOT NULL GROUP BY ALL
), best AS (
    SELECT *, first_value(written) OVER (PARTITION BY key, lower(trim(written, ' ')) ORDER BY rows DESC, written) AS repaired FROM counts
)
SELECT key, written, repaired, rows FROM best WHERE written <> repaired
"""
