"""Row-level relational operators: projection, filters, range buckets, joins, unions.

Every operator is a pure function from DataFrame to DataFrame, so steps compose
with ``df.transform`` and Catalyst sees one declarative plan: filters reach the
Parquet scan, unused columns are pruned, and joins pick their strategy at run
time under adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.amounts import nan_to_null, quote

COMPARISONS = (">=", "<=", ">", "<", "==", "!=")


def col(name: str) -> Column:
    """Column by its literal name (spaces, dots and slashes allowed)."""
    return F.col(quote(name))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` in the given order; an unknown name raises ``KeyError``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns {missing}; present: {df.columns}")
    return df.select(*[col(c) for c in columns])


def nan_as_null(df: DataFrame, column: str) -> Column:
    """A column in which NaN counts as missing, like NULL."""
    is_float = isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))
    return nan_to_null(col(column)) if is_float else col(column)


def comparison(df: DataFrame, column: str, operator: str, value) -> Column:
    """Predicate ``column operator value`` with missing-value rules of the reports.

    Missing values (NULL, and NaN in float columns) fail ``>=``, ``<=``, ``>``,
    ``<`` and ``==`` but pass ``!=``: inequality keeps what it cannot compare.
    """
    if operator not in COMPARISONS:
        raise ValueError(f"Invalid operator {operator!r}; expected one of {COMPARISONS}")
    c = nan_as_null(df, column)
    v = F.lit(value)
    if operator == ">=":
        return c >= v
    if operator == "<=":
        return c <= v
    if operator == ">":
        return c > v
    if operator == "<":
        return c < v
    if operator == "==":
        return c == v
    return ~c.eqNullSafe(v)


def filter_compare(df: DataFrame, column: str, operator: str, value) -> DataFrame:
    """Keep rows where ``column operator value``; see :func:`comparison` for NULL rules."""
    if column not in df.columns:
        raise KeyError(f"unknown column {column!r}")
    return df.filter(comparison(df, column, operator, value))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values`` (NULL never is)."""
    return df.filter(col(column).isin(list(values)))


def bucket_column(value: Column, ranges: Sequence[tuple], labels: Sequence[str], default: str) -> Column:
    """Label of the first closed range ``[lo, hi]`` holding the value, else ``default``.

    Ranges are tried in order, so overlaps go to the earlier range, and values
    in gaps between ranges, or missing, get the default.
    """
    if len(ranges) != len(labels):
        raise ValueError(f"{len(ranges)} ranges need as many labels, not {len(labels)}")
    if not ranges:
        return F.lit(default)
    lo, hi = ranges[0]
    expr = F.when(value.between(lo, hi), F.lit(labels[0]))
    for (lo, hi), label in zip(ranges[1:], labels[1:]):
        expr = expr.when(value.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit(default))


def bucket_ranges(
    df: DataFrame,
    value_column: str,
    ranges: Sequence[tuple],
    labels: Sequence[str],
    default_label: str,
    new_column: str,
    columns_to_keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``new_column`` holding the range label of ``value_column``.

    ``columns_to_keep`` optionally projects the other columns first; the value
    column itself need not be among them.
    """
    label = bucket_column(nan_as_null(df, value_column), ranges, labels, default_label)
    kept = [col(c) for c in (columns_to_keep if columns_to_keep is not None else df.columns)]
    return df.select(*kept, label.alias(new_column))


# Largest side broadcast to every executor, in bytes of its projected columns.
BROADCAST_MAX_BYTES = 64 << 20
# Tables whose estimated size exceeds this are not even measured for a broadcast.
BROADCAST_ESTIMATE_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame (from file sizes and statistics), if known.

    Sources without statistics report a huge default; that counts as unknown.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        size = int(size if isinstance(size, int) else str(size))
    except Exception:
        return None
    return None if size >= 1 << 62 else size


def _row_bytes(df: DataFrame) -> Column:
    """Bytes a row of ``df`` takes: value lengths of text and binary columns, 8 per other column."""
    total = F.lit(0)
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(col(f.name)), F.lit(0))
        else:
            total = total + F.lit(8)
    return total


def broadcast_if_small(
    df: DataFrame,
    max_rows: int,
    max_bytes: int = BROADCAST_MAX_BYTES,
    max_estimate_bytes: int = BROADCAST_ESTIMATE_BYTES,
) -> DataFrame:
    """Hint a broadcast only after proving the table is within ``max_rows`` rows and ``max_bytes``.

    A table the optimizer already estimates above ``max_estimate_bytes`` is left
    to a shuffle join without running anything.  Otherwise one aggregate over
    at most ``max_rows + 1`` rows measures the row count and the bytes of the
    columns that would be broadcast, so the proof stays cheap however large the
    table is; a table over either bound is left to a shuffle join.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate > max_estimate_bytes:
        return df
    # A table already known to be small on disk is measured whole (one stage);
    # otherwise the measurement stops after max_rows + 1 rows.
    bounded = df if estimate is not None and estimate <= max_bytes else df.limit(max_rows + 1)
    measured = bounded.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    if measured["n"] <= max_rows and (measured["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def _join_keys(left: DataFrame, right: DataFrame, on) -> list[str]:
    if on is None:
        keys = [c for c in left.columns if c in right.columns]
        if not keys:
            raise ValueError("no shared columns to join on")
        return keys
    keys = [on] if isinstance(on, str) else list(on)
    for k in keys:
        if k not in left.columns or k not in right.columns:
            raise KeyError(f"join key {k!r} must exist on both sides")
    return keys


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    for k in keys:
        lt, rt = left.schema[k].dataType, right.schema[k].dataType
        both_numeric = isinstance(lt, T.NumericType) and isinstance(rt, T.NumericType)
        if lt != rt and not both_numeric:
            raise TypeError(f"join key {k!r} has type {lt.simpleString()} on the left and {rt.simpleString()} on the right")


def join_tables(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | None = None,
    how: str = "inner",
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast_right_rows: int | None = None,
) -> DataFrame:
    """Equi-join on shared column names with bag semantics.

    ``how`` is ``inner``, ``left``, ``right`` or ``outer`` (full); a cartesian
    product is deliberately not offered.  ``on=None`` joins on every column the
    two sides share.  With ``null_safe``
    (the default) missing keys (NULL or NaN) match each other; pass ``False`` for SQL rules.
    Each key appears once, in its left-hand position (the right key for a right
    join, the coalesced key for a full join); other shared names get the
    suffixes.  ``broadcast_right_rows`` hints a broadcast of the right side once
    its size is proven to be within that many rows.
    """
    kinds = {"inner": "inner", "left": "left", "right": "right", "outer": "full", "full": "full"}
    if how not in kinds:
        raise ValueError(f"unknown join type {how!r}; expected one of {sorted(kinds)}")
    keys = _join_keys(left, right, on)
    _check_key_types(left, right, keys)

    lnames = [f"_l{i}" for i in range(len(left.columns))]
    rnames = [f"_r{i}" for i in range(len(right.columns))]
    lside = left.select(*[(nan_as_null(left, c) if c in keys else col(c)).alias(n) for c, n in zip(left.columns, lnames)])
    rside = right.select(*[(nan_as_null(right, c) if c in keys else col(c)).alias(n) for c, n in zip(right.columns, rnames)])
    if broadcast_right_rows is not None:
        rside = broadcast_if_small(rside, broadcast_right_rows)
    lpos = dict(zip(left.columns, lnames))
    rpos = dict(zip(right.columns, rnames))

    cond = None
    for k in keys:
        lc, rc = F.col(lpos[k]), F.col(rpos[k])
        term = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = term if cond is None else cond & term
    joined = lside.join(rside, cond, kinds[how])

    out = []
    shared = set(left.columns) & set(right.columns)
    for c in left.columns:
        if c in keys:
            if how == "right":
                out.append(F.col(rpos[c]).alias(c))
            elif how in ("outer", "full"):
                out.append(F.coalesce(F.col(lpos[c]), F.col(rpos[c])).alias(c))
            else:
                out.append(F.col(lpos[c]).alias(c))
        elif c in shared:
            out.append(F.col(lpos[c]).alias(c + suffixes[0]))
        else:
            out.append(F.col(lpos[c]).alias(c))
    for c in right.columns:
        if c in keys:
            continue
        name = c + suffixes[1] if c in shared else c
        out.append(F.col(rpos[c]).alias(name))
    return joined.select(*out)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; a column absent on one side is NULL there."""
    if not frames:
        raise ValueError("nothing to union")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f, allowMissingColumns=True)
    return result
