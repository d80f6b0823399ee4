"""Files whose shape could lose data: long fields, differing headers, repeated names, headers alone."""

from __future__ import annotations

import datetime as dt
import os

from rollbook.plans.landing_jobs import infer_landing_csv_types
from rollbook.sinks import publish

FILES = "path string, modified_at timestamp, length long, content binary"


def landing_files(spark, contents: dict[str, bytes]):
    rows = [(path, dt.datetime(2025, 1, 1), len(content), bytearray(content)) for path, content in contents.items()]
    return spark.createDataFrame(rows, FILES)


def test_types_of_a_file_with_only_a_header(spark):
    files = landing_files(spark, {"landing/a.csv": b"id,name\n", "landing/b.csv": b'n\n"12\n"\n'})
    found = {(r.path, r.column): r.inferred_type for r in infer_landing_csv_types(files).collect()}
    assert found == {("landing/a.csv", "id"): "double", ("landing/a.csv", "name"): "double", ("landing/b.csv", "n"): "string"}


def test_unfinished_version_is_not_restored(spark, tmp_path):
    root = f"file://{tmp_path}/report"
    name = publish.publish(spark.range(3).toDF("n"), root)
    os.makedirs(tmp_path / "report/versions/v_29990101_000000/_temporary")
    assert publish.list_versions(spark, root) == [name]
    assert publish.rebuild_latest(spark, root) == name
