"""Exact quantiles of large groups, without holding a group's values in one task.

A sketch first brackets each quantile between two values that are close in rank.  Everything
below the bracket is only counted, so just the few values inside it are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.relational import broadcast_if_small, col

# The sketch's ranks are off by at most one in ACCURACY; a bracket reaches MARGIN to both sides.
ACCURACY = 10_000
MARGIN = 0.001
# Smaller groups are ordered whole, as their ranks are too coarse for a bracket.
SMALL_GROUP = 10_000
BROADCAST_GROUPS = 100_000


def quantile_brackets(value: Column, probabilities: Sequence[float]) -> Column:
    """An aggregate of ``value`` that :func:`select_quantiles` needs: count and a bracket for each probability."""
    edges = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-MARGIN, MARGIN)]
    found = F.percentile_approx(value, edges, ACCURACY)
    small = F.count(value) < SMALL_GROUP
    positions = [(F.count(value) - 1) * p for p in probabilities]
    brackets = [
        F.struct(
            F.lit(i).alias("quantile"),
            F.when(~small, found[2 * i]).alias("low"),
            F.when(~small, found[2 * i + 1]).alias("high"),
            position.alias("position"),
        )
        for i, position in enumerate(positions)
    ]
    return F.array(*brackets)


def value_counts(df: DataFrame, key: str, value: Column) -> DataFrame:
    """``key``, each distinct non-null ``value`` of it and its number of rows ``n``."""
    return df.select(col(key), value.alias("value")).where("value IS NOT NULL").groupBy(col(key), "value").agg(F.count("*").alias("n"))


def select_quantiles(counts: DataFrame, brackets: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """``key`` and one column per quantile, linearly interpolated between neighbouring values.

    ``counts`` comes from :func:`value_counts`; ``brackets`` has ``key`` and a column ``brackets`` of
    :func:`quantile_brackets` over the same values.  Keys without a value have no row.
    """
    wanted = broadcast_if_small(brackets.select(col(key).alias("_key"), F.inline("brackets")), BROADCAST_GROUPS)
    near = counts.join(wanted, col(key).eqNullSafe(F.col("_key"))).where("high IS NULL OR value <= high")
    # All values below a bracket become one row without a value, which comes first.
    inside = F.when(F.col("low").isNull() | (F.col("value") >= F.col("low")), F.col("value"))
    ranked = near.groupBy(col(key), "quantile", "position", inside.alias("value")).agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy(col(key), "quantile").orderBy(F.asc_nulls_first("value"))
    ranked = ranked.withColumn("end", F.sum("n").over(in_order))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") - F.col("n") <= rank) & (rank < F.col("end")), F.col("value")))

    found = ranked.groupBy(col(key), "quantile", "position").agg(
        value_at(F.floor("position")).alias("lower"), value_at(F.ceil("position")).alias("upper")
    )
    part = F.col("position") - F.floor("position")
    exact = F.when(F.col("lower") == F.col("upper"), F.col("lower")).otherwise((1 - part) * F.col("lower") + part * F.col("upper"))
    return found.groupBy(col(key)).agg(*[F.max(F.when(F.col("quantile") == i, exact)).alias(name) for i, name in enumerate(names)])


def exact_quantiles(df: DataFrame, key: str, value: Column, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``key``: a column for each name in ``quantiles``."""
    brackets = df.groupBy(col(key)).agg(quantile_brackets(value, list(quantiles.values())).alias("brackets"))
    return select_quantiles(value_counts(df, key, value), brackets, key, list(quantiles))
