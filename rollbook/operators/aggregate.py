"""Grouped aggregation with a named result column.

``group_aggregate`` accepts a function name (``count``, ``mean``, ``median``,
``skew`` ...) or any callable from Column to Column, which is how users plug in
their own aggregates: a composition of built-ins stays on the JVM with partial
(map-side) aggregation, and a grouped-aggregate ``pandas_udf`` is also a
Column-to-Column callable.  Rows whose group key is missing are left out unless
``keep_null_keys`` is set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators.relational import col, nan_as_null


def _truthy(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = nan_as_null(df, column)
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.NumericType):
        return c != 0
    return F.length(c.cast("string")) > 0


def adjusted_skew(c: Column) -> Column:
    """Sample skewness sqrt(n(n-1))/(n-2) * m3/m2^1.5; NULL below 3 values, 0 when constant."""
    n = F.count(c)
    return (
        F.when(n < 3, F.lit(None).cast(T.DoubleType()))
        .when(F.max(c) == F.min(c), F.lit(0.0))
        .otherwise(F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def sample_sem(c: Column) -> Column:
    """Standard error of the mean: sample deviation over the square root of the count."""
    return F.stddev_samp(c) / F.sqrt(F.count(c))


def aggregate_expression(
    df: DataFrame,
    column: str,
    func: str | Callable[[Column], Column],
    *,
    order_column: str | None = None,
    id_column: str | None = None,
) -> Column:
    """The aggregate Column for ``func`` applied to ``column``.

    ``first`` and ``last`` need ``order_column`` (row order is not a property of
    a distributed table); ``idxmin`` and ``idxmax`` need ``id_column`` and give
    the id of the extreme row, the lowest id winning ties.  NaN counts as missing.
    """
    c = nan_as_null(df, column)
    if callable(func):
        return func(c)
    if func in ("first", "last"):
        if order_column is None:
            raise ValueError(f"{func!r} needs an order column")
        order = F.when(c.isNotNull(), col(order_column))
        return F.min_by(c, order) if func == "first" else F.max_by(c, order)
    if func in ("idxmin", "idxmax"):
        if id_column is None:
            raise ValueError(f"{func!r} needs an id column")
        ident = col(id_column)
        key = c if func == "idxmin" else -c
        return F.min_by(ident, F.when(c.isNotNull(), F.struct(key, ident)))
    simple: dict[str, Callable[[], Column]] = {
        "count": lambda: F.count(c),
        "size": lambda: F.count(F.lit(1)),
        "sum": lambda: F.coalesce(F.sum(c), F.lit(0).cast(df.schema[column].dataType)),
        "mean": lambda: F.avg(c),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "median": lambda: F.median(c),
        "quantile": lambda: F.percentile(c, 0.5),
        "std": lambda: F.stddev_samp(c),
        "var": lambda: F.var_samp(c),
        "sem": lambda: sample_sem(c),
        "skew": lambda: adjusted_skew(c),
        "nunique": lambda: F.count_distinct(c),
        "prod": lambda: F.coalesce(F.product(c), F.lit(1.0)),
        "any": lambda: F.coalesce(F.bool_or(_truthy(df, column)), F.lit(False)),
        "all": lambda: F.coalesce(F.bool_and(_truthy(df, column)), F.lit(True)),
    }
    if func not in simple:
        raise ValueError(f"unknown aggregate function {func!r}")
    return simple[func]()


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = nan_as_null(df, k).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def group_count(df: DataFrame, keys: Sequence[str], name: str, *, keep_null_keys: bool = False) -> DataFrame:
    """Rows per group into column ``name``."""
    rows = df if keep_null_keys else _drop_null_keys(df, keys)
    return rows.groupBy(*[nan_as_null(rows, k).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    column: str,
    func: str | Callable[[Column], Column],
    *,
    order_column: str | None = None,
    id_column: str | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """One named aggregate of one column per group; see :func:`aggregate_expression`."""
    rows = df if keep_null_keys else _drop_null_keys(df, keys)
    expr = aggregate_expression(rows, column, func, order_column=order_column, id_column=id_column)
    return rows.groupBy(*[nan_as_null(rows, k).alias(k) for k in keys]).agg(expr.alias(name))
