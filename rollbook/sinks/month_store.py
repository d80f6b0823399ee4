"""A table kept by month, to which each delivery adds the rows that are new.

Layout: ``<root>/stored_month=2025-03/delivery=<name>/*.parquet``.  Rows without a date share a month of
their own.  Files are only ever added, so months without new rows stay as they are.  If a delivery stops midway,
delivering it again adds what is missing.  One delivery at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.names import require_columns
from rollbook.operators.changes import mark_repeats
from rollbook.operators.relational import broadcast_if_small, col

STORED_MONTH = "stored_month"
DELIVERY = "delivery"
BROADCAST_KEYS = 1_000_000


def read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All stored rows, of columns ``schema``, with their ``stored_month`` and ``delivery``."""
    kept = [f for f in schema.fields if f.name not in (STORED_MONTH, DELIVERY)]
    folders = [T.StructField(STORED_MONTH, T.StringType()), T.StructField(DELIVERY, T.StringType())]
    return spark.read.schema(T.StructType(kept + folders)).parquet(root)


def add_delivery(rows: DataFrame, root: str, name: str, *, key: str, date: str) -> None:
    """Store the rows whose ``key`` isn't stored yet, each key once, under the month of their ``date``.

    Rows that share a key are copies.  Rows without a key can't be told apart from stored ones, so they are refused.
    Stored keys are read only from the months that the delivery touches.  The delivery itself is shuffled once,
    to give each month few files of even size.
    """
    require_columns(rows, [key, date])
    if {STORED_MONTH, DELIVERY} & set(rows.columns):
        raise ValueError(f"columns {STORED_MONTH!r} and {DELIVERY!r} belong to the store")
    spark = rows.sparkSession
    dated = rows.withColumn(STORED_MONTH, F.date_format(col(date), "yyyy-MM"))
    seen = dated.groupBy(STORED_MONTH).agg(F.count_if(col(key).isNull()).alias("no_key")).collect()
    if any(month["no_key"] for month in seen):
        raise ValueError(f"delivery {name!r} has rows without {key!r}")

    # An empty write creates the folder of a new store and adds nothing to an old one.
    empty = spark.createDataFrame([], dated.schema).withColumn(DELIVERY, F.lit(name))
    empty.write.mode("append").partitionBy(STORED_MONTH, DELIVERY).parquet(root)
    months = [month[STORED_MONTH] for month in seen]
    touched = F.col(STORED_MONTH).isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col(STORED_MONTH).isNull()
    stored = read_store(spark, root, rows.schema).where(touched).select(col(key))
    again = rows.select(col(key)).join(stored, key, "left_semi").distinct()
    new = dated.join(broadcast_if_small(again, BROADCAST_KEYS), key, "left_anti")
    once = mark_repeats(new, key, "_repeated").where("NOT _repeated").drop("_repeated")
    even = once.withColumn(DELIVERY, F.lit(name)).hint("rebalance", STORED_MONTH)
    even.write.mode("append").partitionBy(STORED_MONTH, DELIVERY).parquet(root)


def stored_months(store: DataFrame, delivery: str) -> DataFrame:
    """One row per month: its stored ``lines`` and whether ``delivery`` wrote to it."""
    months = store.groupBy(F.col(STORED_MONTH).alias("month"))
    return months.agg(F.count("*").alias("lines"), F.bool_or(F.col(DELIVERY) == delivery).alias("rewritten"))
