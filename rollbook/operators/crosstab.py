"""Ordered cross-tabs: counts per (key 1, key 2) with one column per listed value,
a subtotal per key 1 and a grand total.

Plan shape, chosen for large inputs: one grouped count over the detail rows
(``count_if`` per listed value, partially aggregated before the shuffle, so a
hot key collapses to one row per map task), then a roll-up over that small
aggregate, not over the fact rows.  A zero seed row keeps the grand total
present even when nothing qualifies.  The final ordering uses the ``grouping()``
flags, so real key values that look like labels cannot be misplaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators.relational import col

GRAND_TOTAL = "Grand Total"
TOTAL = "Total"
ROW_TOTAL = "Grand_Total"


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


def pivot_counts(
    df: DataFrame,
    key1: str,
    key2: str,
    value_column: str,
    values: Sequence,
    *,
    total_column: str = ROW_TOTAL,
) -> DataFrame:
    """Count rows per (key1, key2) with one column per listed value.

    Only rows whose value is listed count, and only key pairs holding such rows
    appear; missing keys are left out.  Value columns come sorted by value, an
    unseen value gives an all-zero column, and ``total_column`` sums them.
    """
    ordered = sorted(values)
    rows = df.filter(_not_null([key1, key2]) & col(value_column).isin(list(ordered)))
    counts = [F.count_if(col(value_column) == F.lit(v)).alias(str(v)) for v in ordered]
    return rows.groupBy(col(key1), col(key2)).agg(*counts, F.count(F.lit(1)).alias(total_column))


def pivot_two_values(
    df: DataFrame,
    key1: str,
    key2: str,
    value_column: str,
    value_1,
    value_2,
    *,
    total_column: str = ROW_TOTAL,
) -> DataFrame:
    """Count two values per (key1, key2), keeping missing keys as their own group.

    ``total_column`` counts every non-null value of the group, listed or not.
    Columns come in the order given: value 1, value 2, total.
    """
    v = col(value_column)
    return df.groupBy(col(key1), col(key2)).agg(
        F.count_if(v == F.lit(value_1)).alias(str(value_1)),
        F.count_if(v == F.lit(value_2)).alias(str(value_2)),
        F.count(v).alias(total_column),
    )


def row_total(df: DataFrame, columns: Sequence[str], name: str = ROW_TOTAL) -> DataFrame:
    """Append ``name``: the sum across ``columns`` (NULL cells count as 0)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(col(c), F.lit(0))
    return df.withColumn(name, total)


def _measures(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, T.NumericType)]


def _seed_row(df: DataFrame, by: Sequence[str], key1: str, key2: str, measures: Sequence[str], seeds: DataFrame | None) -> DataFrame:
    """Zero row with a missing key 1: invisible in detail and subtotals, present in the grand total."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    base = seeds.select(*[col(b) for b in by]) if by else df.sparkSession.range(1).select()
    return base.select(
        *[col(b) for b in by],
        F.lit(None).cast(schema[key1]).alias(key1),
        F.lit(None).cast(schema[key2]).alias(key2),
        *[F.lit(0).cast(schema[m]).alias(m) for m in measures],
    )


def rollup_report(
    counts: DataFrame,
    key1: str,
    key2: str,
    *,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
    seeds: DataFrame | None = None,
    include_detail: bool = True,
    total_label: str = TOTAL,
    grand_total_label: str | None = GRAND_TOTAL,
) -> DataFrame:
    """Detail rows, a subtotal per key 1 and a grand total, in report order.

    ``counts`` holds one row per (``by``..., key1, key2) with numeric measures
    (all numeric non-key columns by default).  Keys are never summed; they are
    cast to text so the labels fit.  A row with a missing key 1 has no detail or
    subtotal row but counts in the grand total.  The grand total row always
    exists (zeros for empty input).  With ``by``, each section present in
    ``counts`` gets its totals, and ``seeds`` (one column per ``by`` key) can
    add sections that must appear with zeros.  Order: ``by``, then key 1, its
    subtotal after its rows, and the grand total last; text sorts by code point.
    """
    by = list(by)
    keys = [*by, key1, key2]
    measures = list(measures) if measures is not None else _measures(counts, keys)
    data = counts.select(*[col(k) for k in keys], *[col(m) for m in measures])
    seeded = data if by and seeds is None else data.unionByName(_seed_row(data, by, key1, key2, measures, seeds))
    rolled = seeded.groupingSets(
        [[*by, key1, key2], [*by, key1], list(by)],
        *[col(k) for k in keys],
    ).agg(
        *[F.sum(col(m)).alias(m) for m in measures],
        F.grouping(col(key1)).alias("_g1"),
        F.grouping(col(key2)).alias("_g2"),
    )
    keep = (F.col("_g1") == 1) | (col(key1).isNotNull() & ((F.col("_g2") == 1) | col(key2).isNotNull()))
    if not include_detail:
        keep = keep & (F.col("_g2") == 1)
    labelled = rolled.filter(keep).select(
        *[col(b) for b in by],
        F.when(F.col("_g1") == 1, F.lit(grand_total_label)).otherwise(col(key1).cast("string")).alias(key1),
        F.when(F.col("_g2") == 1, F.lit(total_label)).otherwise(col(key2).cast("string")).alias(key2),
        *[col(m) for m in measures],
        F.col("_g1"),
        F.col("_g2"),
        col(key1).alias("_k1"),
        col(key2).alias("_k2"),
    )
    ordered = labelled.orderBy(
        *[col(b).asc_nulls_last() for b in by],
        F.col("_g1"),
        F.col("_k1").asc_nulls_last(),
        F.col("_g2"),
        F.col("_k2").asc_nulls_last(),
    )
    return ordered.select(*[col(b) for b in by], col(key1), col(key2), *[col(m) for m in measures])


def rollup_totals(
    counts: DataFrame,
    key1: str,
    key2: str,
    *,
    grand_total_label: str = GRAND_TOTAL,
    total_label: str = TOTAL,
) -> DataFrame:
    """Only the total rows: a subtotal per key 1 and the grand total.

    Sums every numeric non-key column; empty input gives one zero grand-total row.
    """
    return rollup_report(
        counts,
        key1,
        key2,
        include_detail=False,
        total_label=total_label,
        grand_total_label=grand_total_label,
    )


def order_hierarchy(
    df: DataFrame,
    key1: str,
    key2: str,
    *,
    total_label: str = TOTAL,
    grand_total_label: str = GRAND_TOTAL,
) -> DataFrame:
    """Sort a labelled report: rows of each key 1, then its subtotal, grand total last.

    Total rows are recognised by their labels; keys sort by code point with
    missing values last.
    """
    g1 = (col(key1) == F.lit(grand_total_label)).alias("_o1")
    g2 = (col(key2) == F.lit(total_label)).alias("_o2")
    return (
        df.select("*", g1, g2)
        .orderBy(
            F.coalesce(F.col("_o1"), F.lit(False)),
            col(key1).asc_nulls_last(),
            F.coalesce(F.col("_o2"), F.lit(False)),
            col(key2).asc_nulls_last(),
        )
        .drop("_o1", "_o2")
    )


def crosstab_report(
    rows: DataFrame,
    key1: str,
    key2: str,
    value_column: str,
    values: Sequence,
    *,
    by: Sequence[str] = (),
    seeds: DataFrame | None = None,
    total_column: str = ROW_TOTAL,
    total_label: str = TOTAL,
    grand_total_label: str | None = GRAND_TOTAL,
) -> DataFrame:
    """The full report: count per listed value, row total, subtotals and grand total, ordered.

    Rows need a listed value and non-null keys to count.  ``by`` splits the
    report into independent sections (for instance one per month), each with
    its own totals; ``seeds`` lists every section that must appear.
    """
    by = list(by)
    ordered = sorted(values)
    keys = [*by, key1, key2]
    qualifying = rows.filter(_not_null(keys) & col(value_column).isin(list(ordered)))
    counts = qualifying.groupBy(*[col(k) for k in keys]).agg(
        *[F.count_if(col(value_column) == F.lit(v)).alias(str(v)) for v in ordered],
        F.count(F.lit(1)).alias(total_column),
    )
    measures = [str(v) for v in ordered] + [total_column]
    return rollup_report(
        counts,
        key1,
        key2,
        measures=measures,
        by=by,
        seeds=seeds,
        total_label=total_label,
        grand_total_label=grand_total_label,
    )


def count_rollup_report(
    rows: DataFrame,
    key1: str,
    key2: str,
    count_column: str,
    *,
    total_label: str = TOTAL,
    grand_total_label: str = GRAND_TOTAL,
) -> DataFrame:
    """Rows per (key1, key2) with subtotals and a grand total, for one plain count column."""
    counts = rows.filter(_not_null([key1, key2])).groupBy(col(key1), col(key2)).agg(
        F.count(F.lit(1)).alias(count_column)
    )
    return rollup_report(
        counts, key1, key2, measures=[count_column], total_label=total_label, grand_total_label=grand_total_label
    )
