"""Publishing: versions are immutable, latest follows the last publish, recovery, workbook export."""

import datetime as dt
import os

import pytest
from rollbook.session import fresh_folder
from rollbook.sinks import publish as sink
from rollbook.sources.tables import read_table


def fixed_clock():
    return dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)


def test_two_publishes_same_second_make_two_versions(spark):
    root = fresh_folder(spark, "t-publish")
    first = spark.createDataFrame([("a", 1)], "k string, n bigint")
    second = spark.createDataFrame([("b", 2), ("c", 3)], "k string, n bigint")
    v1 = sink.publish(first, root, clock=fixed_clock)
    v2 = sink.publish(second, root, clock=fixed_clock)
    assert (v1, v2) == ("v_20250304_050607", "v_20250304_050607_1")
    assert sink.list_versions(spark, root) == [v1, v2]
    assert [tuple(r) for r in sink.read_latest(spark, root).collect()] == [("b", 2), ("c", 3)]
    assert [tuple(r) for r in sink.read_version(spark, root, v1).collect()] == [("a", 1)]
    history = [tuple(r) for r in sink.version_history(spark, root).collect()]
    assert history == [(1, 1, False), (2, 2, True)]


def test_rebuild_latest_after_interrupted_publish(spark):
    root = fresh_folder(spark, "t-rebuild")
    sink.publish(spark.createDataFrame([("old",)], "k string"), root)
    sink.write_version(spark.createDataFrame([("new",)], "k string"), root)
    assert [r[0] for r in sink.read_latest(spark, root).collect()] == ["old"]
    versions = sink.list_versions(spark, root)
    assert sink.rebuild_latest(spark, root) == versions[-1]
    assert sink.rebuild_latest(spark, root) == versions[-1]
    assert [r[0] for r in sink.read_latest(spark, root).collect()] == ["new"]
    assert sink.list_versions(spark, root) == versions


def test_report_jobs_accumulate_versions_in_their_own_root(spark, sf_dir):
    from rollbook import jobs
    from rollbook.session import report_root

    parent = fresh_folder(spark, "t-reports")
    spark.conf.set("rollbook.reports.root", parent)
    try:
        first = [tuple(r) for r in jobs.billing_job(spark, sf_dir).collect()]
        second = [tuple(r) for r in jobs.billing_job(spark, sf_dir).collect()]
        root = report_root(spark, "billing_report")
        assert root.startswith(parent)
        assert len(sink.list_versions(spark, root)) == 2
        assert first == second
    finally:
        spark.conf.unset("rollbook.reports.root")


def test_a_taken_version_name_moves_on_to_the_next_suffix(spark, monkeypatch):
    root = fresh_folder(spark, "t-race")
    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    sink.write_version(df, root, clock=fixed_clock)
    # Another publisher took the name after this one listed the versions.
    monkeypatch.setattr(sink, "list_versions", lambda spark, root: [])
    assert sink.write_version(df, root, clock=fixed_clock) == "v_20250304_050607_1"
