"""The command line lists the jobs and runs one into a Parquet folder."""

from rollbook import cli
from rollbook.session import fresh_folder


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"rental_report", "billing_report", "billing_job", "scan_rental_csv"} <= set(names)


def test_run_writes_the_result(spark, sf_dir):
    out = fresh_folder(spark, "t-cli")
    assert cli.main(["run", "billing_report", "--tables", sf_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["Province", "Bill_Amt_Cat", "Adult", "Child", "Elderly", "Grand_Total"]
    assert written.filter("Province = 'Grand Total'").count() == 1
