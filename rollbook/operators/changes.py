"""What changed between two states of a table, and which rows repeat a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.relational import broadcast_if_small, col

ADDED, REMOVED, CHANGED = "added", "removed", "changed"

# Keys with repeated rows are sent to the table up to this many; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def measure_changes(older: DataFrame, newer: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows of two tables that differ: ``keys``, ``change`` and each measure as newer minus older.

    ``change`` is 'added', 'removed' or 'changed'; an absent row counts as 0 and equal rows are left out.
    Both tables have one row per combination of keys, and missing keys equal each other.  The older
    rows are subtracted in one aggregate, so nothing is joined.
    """
    signed = [
        table.select(*map(col, keys), *[(col(m) * sign).alias(m) for m in measures], F.lit(sign).alias("_sign"))
        for table, sign in ((older, -1), (newer, 1))
    ]
    sums = [F.coalesce(F.sum(col(m)), F.lit(0)).alias(m) for m in measures]
    side = F.sum("_sign").alias("_side")
    change = F.when(F.col("_side") > 0, ADDED).when(F.col("_side") < 0, REMOVED).otherwise(CHANGED)
    compared = signed[0].unionByName(signed[1]).groupBy(*map(col, keys)).agg(*sums, side)
    differs = F.col("_side") != 0
    for m in measures:
        differs = differs | (col(m) != 0)
    return compared.where(differs).select(*map(col, keys), change.alias("change"), *map(col, measures))


def mark_repeats(df: DataFrame, key: str, marker: str) -> DataFrame:
    """Add ``marker``: true for every row of a key but one.  Rows without a key never repeat one.

    Only rows whose key occurs again are shuffled.  Each task's rows of a key are numbered first and one of
    them goes on, so a key with very many rows is not gathered anywhere.
    """
    repeated = df.groupBy(col(key)).agg(F.count("*").alias("_rows")).where((F.col("_rows") > 1) & col(key).isNotNull())
    repeated = broadcast_if_small(repeated.select(col(key)), BROADCAST_KEYS)
    in_task = Window.partitionBy(col(key), F.col("_task")).orderBy(F.col("_task"))
    several = df.join(repeated, key, "left_semi").withColumn("_task", F.spark_partition_id())
    several = several.withColumn("_later", F.row_number().over(in_task) > 1)
    first_of_task = several.where(~F.col("_later"))
    over_tasks = Window.partitionBy(col(key)).orderBy(F.col("_task"))
    marked = first_of_task.withColumn(marker, F.row_number().over(over_tasks) > 1)
    marked = marked.unionByName(several.where(F.col("_later")).withColumn(marker, F.lit(True)))
    single = df.join(repeated, key, "left_anti").withColumn(marker, F.lit(False))
    return single.unionByName(marked.drop("_task", "_later"))
