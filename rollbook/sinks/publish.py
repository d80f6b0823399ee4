"""Publishing a report as immutable timestamped versions and a latest snapshot.

Layout under one output root per report::

    <root>/versions/v_YYYYmmdd_HHMMSS[_n]/   one Parquet table per publish, never rewritten
    <root>/latest/v_YYYYmmdd_HHMMSS[_n]      an empty file for each version that was made latest

A publish writes its version first (refusing to overwrite an existing one) and
only then makes it the latest by creating the empty file, in one step on any file system.
Latest is the newest version that has one, so readers always find a whole snapshot,
and a stop between the two steps loses nothing: :func:`rebuild_latest` makes the newest version
latest.  Version names use UTC time to the second from an injectable clock; a name that already
exists gets a numeric suffix.  Row order is kept in a hidden position column
and restored on reading.
"""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = "_position"
VERSIONS = "versions"
LATEST = "latest"
_VERSION_NAME = re.compile(r"^v_(\d{8}_\d{6})(?:_(\d+))?$")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _in_order(names: Iterable[str]) -> list[str]:
    """Version names, oldest first (time, then suffix); other names are left out."""
    found = [(m.group(1), int(m.group(2) or 0), name) for name in names if (m := _VERSION_NAME.match(name))]
    return [name for _, _, name in sorted(found)]


def _entries(spark: SparkSession, folder: str) -> list:
    """Status of every file and folder in ``folder``; none when it doesn't exist."""
    fs, p = _fs(spark, folder)
    return list(fs.listStatus(p)) if fs.exists(p) else []


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the completely written versions under ``root``, oldest first."""
    fs, _ = _fs(spark, root)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [s.getPath() for s in _entries(spark, f"{root}/{VERSIONS}") if s.isDirectory()]
    return _in_order(folder.getName() for folder in folders if fs.exists(jvm_path(folder, "_SUCCESS")))


def latest_version(spark: SparkSession, root: str) -> str:
    """Name of the version that is the latest snapshot."""
    published = _in_order(s.getPath().getName() for s in _entries(spark, f"{root}/{LATEST}"))
    if not published:
        raise FileNotFoundError(f"nothing is published under {root!r}")
    return published[-1]


def version_path(root: str, name: str) -> str:
    return f"{root}/{VERSIONS}/{name}"


def _with_position(df: DataFrame) -> DataFrame:
    """Number rows in their current order (ids rise with partition and row order)."""
    return df.withColumn(POSITION, F.monotonically_increasing_id())


def _ordered(df: DataFrame) -> DataFrame:
    if POSITION in df.columns:
        return df.orderBy(POSITION).drop(POSITION)
    return df


def _already_exists(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (condition() if condition else None) == "PATH_ALREADY_EXISTS" or "already exists" in str(err)


def write_version(
    df: DataFrame, root: str, *, clock: Callable[[], dt.datetime] = utc_now, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as a new immutable version and return its name.

    With ``partition_by`` the rows are stored apart by these columns and keep no order.

    The name is ``v_`` plus the clock's UTC time to the second; when it exists,
    ``_1``, ``_2``... is appended.  The write itself refuses to overwrite, so a
    publisher that loses a race for a name moves on to the next suffix instead
    of replacing the other's version.
    """
    spark = df.sparkSession
    stamp = clock().astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    taken = set(list_versions(spark, root))
    for n in itertools.count():
        name = f"v_{stamp}" if n == 0 else f"v_{stamp}_{n}"
        if name in taken:
            continue
        try:
            rows = df if partition_by else _with_position(df)
            rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(version_path(root, name))
            return name
        except AnalysisException as err:
            if not _already_exists(err):
                raise


def make_latest(spark: SparkSession, root: str, name: str) -> None:
    """Make version ``name`` the latest snapshot, unless a newer one already is."""
    fs, p = _fs(spark, f"{root}/{LATEST}/{name}")
    fs.create(p, True).close()


def publish(df: DataFrame, root: str, *, clock: Callable[[], dt.datetime] = utc_now, partition_by: Sequence[str] = ()) -> str:
    """Write a new version, then make it the latest; returns the version name."""
    name = write_version(df, root, clock=clock, partition_by=partition_by)
    make_latest(df.sparkSession, root, name)
    return name


def rebuild_latest(spark: SparkSession, root: str) -> str:
    """Make the newest version the latest again (after a publish stopped midway).

    Versions are left untouched and running it twice changes nothing.
    """
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no versions under {root!r}")
    make_latest(spark, root, versions[-1])
    return versions[-1]


def read_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of one version in the order they were published."""
    return _ordered(spark.read.parquet(version_path(root, name)))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest snapshot in the order they were published."""
    return read_version(spark, root, latest_version(spark, root))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same rows with the same multiplicities, order ignored."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: its order, stored rows and whether it equals latest (order ignored)."""
    latest = spark.read.parquet(version_path(root, latest_version(spark, root))).drop(POSITION)
    rows = []
    for order, name in enumerate(list_versions(spark, root), start=1):
        version = spark.read.parquet(version_path(root, name)).drop(POSITION)
        rows.append((order, version.count(), same_rows(version, latest)))
    return spark.createDataFrame(rows, "version_order bigint, row_count bigint, same_as_latest boolean")
