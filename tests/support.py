"""Helpers shared by the tests: a local session, DuckDB views of a folder and row comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import build_session


def make_spark() -> SparkSession:
    session = build_session("local[8]", "rollbook-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "n", x) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], *, ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), (i, x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and not (math.isinf(u) or math.isinf(v)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (i, x, y)
            else:
                assert u == v, (i, x, y)


def assert_matches_sql(df: DataFrame, sql: str, folder: str, *, ordered: bool = False, rel: float = 1e-9) -> None:
    """The query's rows and column names equal those of the DuckDB statement."""
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == names, (df.columns, names)
    assert_same_rows(rows_of(df), expected, ordered=ordered, rel=rel)
