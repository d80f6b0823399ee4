"""DataFrame-to-DataFrame operators that compose with ``df.transform``."""

from rollbook.operators.aggregate import aggregate_expression, group_aggregate, group_count
from rollbook.operators.crosstab import (
    GRAND_TOTAL,
    ROW_TOTAL,
    TOTAL,
    count_rollup_report,
    crosstab_report,
    order_hierarchy,
    pivot_counts,
    pivot_two_values,
    rollup_report,
    rollup_totals,
    row_total,
)
from rollbook.operators.relational import (
    broadcast_if_small,
    bucket_column,
    bucket_ranges,
    col,
    comparison,
    filter_compare,
    filter_in,
    join_tables,
    select_columns,
    union_by_name,
)

__all__ = [
    "GRAND_TOTAL",
    "ROW_TOTAL",
    "TOTAL",
    "aggregate_expression",
    "broadcast_if_small",
    "bucket_column",
    "bucket_ranges",
    "col",
    "comparison",
    "count_rollup_report",
    "crosstab_report",
    "filter_compare",
    "filter_in",
    "group_aggregate",
    "group_count",
    "join_tables",
    "order_hierarchy",
    "pivot_counts",
    "pivot_two_values",
    "rollup_report",
    "rollup_totals",
    "row_total",
    "select_columns",
    "union_by_name",
]
