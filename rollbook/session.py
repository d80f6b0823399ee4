"""Spark session settings for the report jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time from real sizes; session
# time is UTC so timestamps and version names do not depend on hosts; Arrow
# batches handed to Python are capped in bytes because a row can be a whole file.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rollbook", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need scratch or output space on shared storage put it here, never
    in a machine-local temporary folder.  Only a local-mode session without the
    setting gets a fresh temporary folder of its own; elsewhere a missing
    setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def report_root(spark: SparkSession, report: str) -> str:
    """The stable output root of one report, where its versions and latest snapshot live.

    ``rollbook.reports.root`` in the session conf names the parent folder;
    without it, reports live under ``spark.checkpoint.dir`` as it is set, not under the
    folder that each application adds there, so the versions of all applications meet.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    parent = spark.conf.get("rollbook.reports.root", None) or f"{shared.rstrip('/')}/reports"
    return f"{parent.rstrip('/')}/{report}"
