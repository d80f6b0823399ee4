"""Every job runs over the dirty tables (nulls, repeats, repeated keys) without failing."""

import pytest

from rollbook import cli, jobs

WRITERS = {"billing_job", "rental_job", "publish_snapshot", "rebuild_latest_snapshot", "export_report_workbooks"}


@pytest.mark.parametrize("name", [n for n in cli.job_names() if n not in WRITERS])
def test_job_runs_on_dirty_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
