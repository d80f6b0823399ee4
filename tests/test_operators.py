"""Operator rules on small rows built here, odd rows included (missing values, repeats, gaps)."""

import math

import pytest
from pyspark.sql import functions as F

from rollbook.functions.amounts import parse_amount
from rollbook.functions.names import NameCollisionError, normalize_columns
from rollbook.operators import (
    bucket_ranges,
    crosstab_report,
    filter_compare,
    filter_in,
    group_aggregate,
    group_count,
    join_tables,
    order_hierarchy,
    pivot_counts,
    pivot_two_values,
    rollup_totals,
    row_total,
    select_columns,
    union_by_name,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_amount_rule_values(spark):
    good = {"1,000": 1000.0, "1,5": 15.0, "1e3": 1000.0, "+5": 5.0, ".5": 0.5, "  12  ": 12.0, "25.": 25.0,
            "inf": math.inf, "-Infinity": -math.inf, "1.200,00": 1.2}
    bad = ["$5", "(5)", "1d", "0x1p3", "1_000", "True", "nan", "", "2 500", "4,500.00 CAD", "-nan", None]
    df = spark.createDataFrame([(k,) for k in list(good) + bad], "x string")
    got = dict(rows(df.select("x", parse_amount(F.col("x")))))
    for k, v in good.items():
        assert got[k] == v, k
    for k in bad:
        assert got[k] is None, k


def test_filter_nan_and_null_fail_comparisons(spark):
    df = spark.createDataFrame([(30.0,), (float("nan"),), (None,)], "v double")
    assert rows(filter_compare(df, "v", ">=", 25)) == [(30.0,)]


def test_not_equal_keeps_missing(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v bigint")
    assert sorted(rows(filter_compare(df, "v", "!=", 1)), key=str) == sorted([(2,), (None,)], key=str)


def test_unknown_operator_raises(spark):
    df = spark.createDataFrame([(1,)], "v bigint")
    with pytest.raises(ValueError):
        filter_compare(df, "v", "<>", 1)


def test_select_and_filter_in(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k bigint, v string")
    assert select_columns(df, ["v", "k"]).columns == ["v", "k"]
    with pytest.raises(KeyError):
        select_columns(df, ["missing"])
    assert rows(filter_in(df, "v", ["a", "b"]).select("k")) == [(1,), (3,)]


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(1,), (None,), (None,)], "k bigint")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k bigint, r string")
    assert join_tables(left, right, "k").count() == 3
    assert join_tables(left, right, "k", null_safe=False).count() == 1


def test_join_suffixes_and_key_position(spark):
    left = spark.createDataFrame([("a", 1)], "v string, k bigint")
    right = spark.createDataFrame([(1, "b")], "k bigint, v string")
    assert join_tables(left, right, "k").columns == ["v_x", "k", "v_y"]


def test_join_kinds(spark):
    left = spark.createDataFrame([(1, "l1"), (2, "l2")], "k bigint, a string")
    right = spark.createDataFrame([(2, "r2"), (3, "r3")], "k bigint, b string")
    assert sorted(rows(join_tables(left, right, "k", "left")), key=str) == [(1, "l1", None), (2, "l2", "r2")]
    assert sorted(rows(join_tables(left, right, "k", "right")), key=str) == [(2, "l2", "r2"), (3, None, "r3")]
    assert sorted(rows(join_tables(left, right, "k", "outer")), key=str) == [
        (1, "l1", None), (2, "l2", "r2"), (3, None, "r3")]
    assert join_tables(left, right, None, "inner").count() == 1
    with pytest.raises(ValueError):
        join_tables(left, right, "k", "cross")


def test_join_rejects_text_against_number(spark):
    left = spark.createDataFrame([("1",)], "k string")
    right = spark.createDataFrame([(1,)], "k bigint")
    with pytest.raises(TypeError):
        join_tables(left, right, "k")


def test_missing_group_keys_are_dropped(spark):
    df = spark.createDataFrame([("a", None), (None, 1)], "g string, v bigint")
    assert rows(group_aggregate(df, ["g"], "s", "v", "sum")) == [("a", 0)]
    assert rows(group_count(df, ["g"], "n")) == [("a", 1)]


def test_aggregate_functions(spark):
    df = spark.createDataFrame(
        [("g", 1.0, 1), ("g", 2.0, 2), ("g", 4.0, 3), ("g", None, 4), ("h", 5.0, 5)], "g string, v double, i bigint"
    )
    def one(func, **kw):
        return dict(rows(group_aggregate(df, ["g"], "r", "v", func, **kw)))
    assert one("count") == {"g": 3, "h": 1}
    assert one("size") == {"g": 4, "h": 1}
    assert one("mean")["g"] == pytest.approx(7 / 3)
    assert one("median")["g"] == 2.0
    assert one("nunique")["g"] == 3
    assert one("prod")["g"] == 8.0
    assert one("std")["h"] is None
    assert one("skew")["h"] is None
    assert one("first", order_column="i")["g"] == 1.0
    assert one("last", order_column="i")["g"] == 4.0
    assert one("idxmax", id_column="i")["g"] == 3
    assert one("idxmin", id_column="i")["g"] == 1
    assert one("any") == {"g": True, "h": True}
    assert one(lambda c: F.max(c) - F.min(c))["g"] == 3.0
    with pytest.raises(ValueError):
        one("first")


def test_skew_of_constant_group_is_zero(spark):
    df = spark.createDataFrame([("g", 2.0)] * 4, "g string, v double")
    assert rows(group_aggregate(df, ["g"], "s", "v", "skew")) == [("g", 0.0)]


def test_bucket_gaps_and_missing_get_default(spark):
    df = spark.createDataFrame([(5.0,), (11.0,), (None,), (5.5,)], "v double")
    out = rows(bucket_ranges(df, "v", [(1, 5), (5, 10)], ["x", "y"], "z", "b"))
    assert out == [(5.0, "x"), (11.0, "z"), (None, "z"), (5.5, "y")]
    with pytest.raises(ValueError):
        bucket_ranges(df, "v", [(1, 5)], ["x", "y"], "z", "b")


def test_pivot_columns_sorted_and_absent_value_zero(spark):
    df = spark.createDataFrame([("a", "1", "q"), ("a", "1", "q"), ("a", "1", "r")], "k1 string, k2 string, v string")
    out = pivot_counts(df, "k1", "k2", "v", ["q", "p"])
    assert out.columns == ["k1", "k2", "p", "q", "Grand_Total"]
    assert rows(out) == [("a", "1", 0, 2, 2)]


def test_two_value_pivot_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, "b", "x"), (None, "b", "z"), ("a", "b", None)], "k1 string, k2 string, v string")
    out = sorted(rows(pivot_two_values(df, "k1", "k2", "v", "x", "y", total_column="n")), key=str)
    assert out == sorted([(None, "b", 1, 0, 2), ("a", "b", 0, 0, 0)], key=str)


def test_row_total(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b bigint")
    assert rows(row_total(df, ["a", "b"], "t")) == [(1, None, 1)]


def test_rollup_of_empty_input_is_one_zero_row(spark):
    df = spark.createDataFrame([], "k1 bigint, k2 string, n bigint")
    assert rows(rollup_totals(df, "k1", "k2")) == [("Grand Total", "Total", 0)]


def test_rollup_casts_numeric_keys_and_skips_null_key1(spark):
    df = spark.createDataFrame([(1, "x", 2), (1, "y", 3), (None, "x", 4)], "k1 bigint, k2 string, n bigint")
    assert rows(rollup_totals(df, "k1", "k2")) == [("1", "Total", 5), ("Grand Total", "Total", 9)]


def test_order_hierarchy_code_point_order_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("10",), ("2",), ("Grand Total",)], "k string")
    df = df.withColumn("k2", F.when(F.col("k") == "Grand Total", "Total").otherwise("x"))
    assert [r[0] for r in rows(order_hierarchy(df, "k", "k2"))] == ["10", "2", "B", "b", None, "Grand Total"]


def test_crosstab_report_totals_add_up(spark):
    data = [("E", "1-2", "S1"), ("E", "1-2", "S2"), ("E", "3-5", "S1"), ("W", "1-2", "S1"), ("W", None, "S1"),
            (None, "1-2", "S1"), ("W", "1-2", "other")]
    df = spark.createDataFrame(data, "k1 string, k2 string, v string")
    out = rows(crosstab_report(df, "k1", "k2", "v", ["S2", "S1"]))
    assert out == [
        ("E", "1-2", 1, 1, 2), ("E", "3-5", 1, 0, 1), ("E", "Total", 2, 1, 3),
        ("W", "1-2", 1, 0, 1), ("W", "Total", 1, 0, 1), ("Grand Total", "Total", 3, 1, 4),
    ]


def test_crosstab_report_empty_gives_grand_total_only(spark):
    df = spark.createDataFrame([], "k1 string, k2 string, v string")
    assert rows(crosstab_report(df, "k1", "k2", "v", ["a"])) == [("Grand Total", "Total", 0, 0)]


def test_header_normalisation_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`MARKET PLACE` bigint, `Payment/Month` bigint")
    assert normalize_columns(df).columns == ["MARKET_PLACE", "Payment_Month"]
    clash = spark.createDataFrame([(1, 2)], "`a b` bigint, `a/b` bigint")
    with pytest.raises(NameCollisionError):
        normalize_columns(clash)
    case_clash = spark.createDataFrame([(1, 2)], "`A_b` bigint, `a b` bigint")
    with pytest.raises(NameCollisionError):
        normalize_columns(case_clash)


def test_transformations_are_lazy_and_pure(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    before = df.schema
    filter_compare(df, "k", ">=", 0)
    bucket_ranges(df, "k", [(0, 1)], ["x"], "y", "b")
    assert df.schema == before


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    b = spark.createDataFrame([("y",)], "v string")
    assert rows(union_by_name(a, b)) == [(1, "x"), (None, "y")]


def test_broadcast_only_with_proven_size(spark):
    from rollbook.operators.relational import broadcast_if_small, estimated_bytes

    small = spark.range(10)
    assert estimated_bytes(small) is not None
    hinted = broadcast_if_small(small, 100)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    too_many = broadcast_if_small(small, 5)
    assert "broadcast" not in too_many._jdf.queryExecution().analyzed().toString().lower()
    not_counted = broadcast_if_small(small, 100, max_estimate_bytes=1)
    assert "broadcast" not in not_counted._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_refused_when_rows_are_too_wide(spark):
    from rollbook.operators.relational import broadcast_if_small

    wide = spark.createDataFrame([("k", "x" * 1000)] * 5, "k string, v string")
    assert "broadcast" in broadcast_if_small(wide, 100)._jdf.queryExecution().analyzed().toString().lower()
    refused = broadcast_if_small(wide, 100, max_bytes=1000)
    assert "broadcast" not in refused._jdf.queryExecution().analyzed().toString().lower()


def test_grouped_pandas_udf_as_custom_aggregate(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    df = spark.createDataFrame([("g", 1.0), ("g", 4.0), ("h", 2.0), (None, 9.0)], "g string, v double")
    assert sorted(rows(group_aggregate(df, ["g"], "s", "v", spread))) == [("g", 3.0), ("h", 0.0)]


def test_more_aggregate_functions_by_hand(spark):
    df = spark.createDataFrame(
        [("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 6.0), ("n", None), (None, 4.0)], "g string, v double"
    )

    def one(func, **kw):
        return dict(rows(group_aggregate(df, ["g"], "r", "v", func, **kw)))

    assert one("sum") == {"g": 12.0, "n": 0.0}
    assert one("var")["g"] == pytest.approx(14 / 3)
    assert one("sem")["g"] == pytest.approx(math.sqrt(14 / 3) / 2)
    assert one("quantile")["g"] == 2.5
    assert one("all") == {"g": True, "n": True}
    assert one("mean")["n"] is None
    assert one("count", keep_null_keys=True) == {"g": 4, "n": 0, None: 1}
    with pytest.raises(ValueError):
        one("mode")


def test_nan_is_missing_in_aggregates_and_keys(spark):
    nan = math.nan
    df = spark.createDataFrame([(1.0, 2.0), (1.0, nan), (nan, 5.0), (None, 6.0)], "k double, v double")
    assert rows(group_aggregate(df, ["k"], "s", "v", "sum")) == [(1.0, 2.0)]
    assert rows(group_aggregate(df, ["k"], "n", "v", "count")) == [(1.0, 1)]
    assert sorted(rows(group_count(df, ["k"], "n", keep_null_keys=True)), key=str) == [(1.0, 2), (None, 2)]
    other = spark.createDataFrame([(None, "missing")], "k double, label string")
    assert sorted(rows(join_tables(df, other, "k"))) == [(None, 5.0, "missing"), (None, 6.0, "missing")]
