"""Validated loading of bills, changes between report versions, and latest snapshots; expected rows are worked out by hand."""

import datetime as dt

import pytest

from rollbook import jobs
from rollbook.operators.changes import mark_repeats, measure_changes
from rollbook.plans import bill_loading
from rollbook.session import fresh_folder
from rollbook.sinks import publish as sink
from support import assert_matches_sql

BILLS = "BillID bigint, Province string, AgeRangeID bigint, BillAmount string, SubmittedAt timestamp_ntz"
AGES = [(1, "Child"), (6, "Adult"), (None, "Unknown")]


def day(month: int) -> dt.datetime:
    return dt.datetime(2025, month, 15)


@pytest.fixture(scope="module")
def ages(spark):
    return spark.createDataFrame(AGES, "AgeRangeID bigint, AgeRangeLabel string")


def test_bills_are_split_into_clean_and_quarantined(spark, ages):
    rows = [
        (1, "Arvale", 1, "1,000", day(1)),
        (2, "Arvale", 1, "-5", day(1)),
        (3, None, 7, None, day(1)),
        (4, "Arvale", None, "$3", day(2)),
        (5, "Boreen", 6, "2000", day(2)),
        (5, "Boreen", 6, "2000", day(2)),
        (5, "Boreen", 6, "2000", day(2)),
        (6, None, 6, "x", day(3)),
        (6, None, 6, "x", day(3)),
        (None, "Arvale", 6, "7", day(3)),
        (None, "Arvale", 6, "7", day(3)),
    ]
    bills, root = spark.createDataFrame(rows, BILLS), fresh_folder(spark, "t-load")
    expected = [
        (3, ["missing_amount", "unknown_age_range", "missing_province"]),
        (4, ["unreadable_amount", "unknown_age_range"]),
        (5, ["repeated_bill"]),
        (5, ["repeated_bill"]),
        (6, ["unreadable_amount", "missing_province"]),
        (6, ["unreadable_amount", "missing_province", "repeated_bill"]),
    ]
    for _ in range(2):
        found = bill_loading.validated_bills_load(bills, ages, root)
        assert sorted((r.BillID, r.faults) for r in found.collect()) == expected
        clean = bill_loading.clean_table(spark, root)
        assert clean.columns == bills.columns
        assert sorted((r.BillID or 0, r.BillAmount) for r in clean.collect()) == [(0, "7"), (0, "7"), (1, "1,000"), (2, "-5"), (5, "2000")]
        assert sink.same_rows(clean.unionByName(found.drop("faults")), bills)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_load_and_changes_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(jobs.validated_bills_load(spark, folder), bill_loading.VALIDATED_BILLS_LOAD_SQL, folder)
    assert_matches_sql(jobs.report_version_changes(spark, folder), bill_loading.REPORT_VERSION_CHANGES_SQL, folder)


def test_one_row_of_a_hot_key_is_kept(spark):
    rows = spark.range(0, 10_000, 1, 16).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    marked = mark_repeats(rows, "key", "again").groupBy("key").agg({"again": "count"}).count()
    kept = mark_repeats(rows, "key", "again").where("NOT again")
    assert (marked, kept.count(), kept.select("key").distinct().count()) == (6667 - 1, 6667 - 1, 6667 - 1)


def test_report_changes_as_bills_arrive(spark, ages):
    rows = [
        (1, "Arvale", 1, "1500", dt.datetime(2024, 12, 31)),
        (2, "Boreen", 6, "1500", dt.datetime(2024, 12, 31)),
        (3, "Arvale", 1, "2000", day(3)),
        (4, "Arvale", 6, "20000", day(3)),
        (5, "Boreen", 6, "900", day(8)),
    ]
    root = fresh_folder(spark, "t-changes")
    found = bill_loading.report_version_changes(spark.createDataFrame(rows, BILLS), ages, root)
    assert found.columns == ["version", "Province", "Bill_Amt_Cat", "change", "Adult", "Child", "Elderly", "Grand_Total"]
    assert sorted(map(tuple, found.collect())) == [
        (2, "Arvale", "1.0-5k", "changed", 0, 1, 0, 1),
        (2, "Arvale", "3.10k +", "added", 1, 0, 0, 1),
        (2, "Arvale", "Total", "changed", 1, 1, 0, 2),
        (2, "Grand Total", "Total", "changed", 1, 1, 0, 2),
    ]
    assert len(sink.list_versions(spark, root)) == 3


def test_changes_with_removed_rows_and_missing_keys(spark):
    older = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n bigint")
    newer = spark.createDataFrame([("a", 1), (None, 5), ("c", 0)], "k string, n bigint")
    found = {tuple(r) for r in measure_changes(older, newer, ["k"], ["n"]).collect()}
    assert found == {("b", "removed", -2), (None, "changed", 2), ("c", "added", 0)}


def test_latest_is_always_a_whole_version(spark):
    root = fresh_folder(spark, "t-latest")
    with pytest.raises(FileNotFoundError):
        sink.read_latest(spark, root)
    first = sink.publish(spark.createDataFrame([("a",)], "k string"), root)
    reader = sink.read_latest(spark, root)
    second = sink.publish(spark.createDataFrame([("b",)], "k string"), root)
    # A reader that began before the second publish finishes on the rows it began with.
    assert [r.k for r in reader.collect()] == ["a"]
    assert [r.k for r in sink.read_latest(spark, root).collect()] == ["b"]
    # A publisher that was overtaken doesn't turn latest back.
    sink.make_latest(spark, root, first)
    assert sink.latest_version(spark, root) == second
