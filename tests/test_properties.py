"""Report invariants and plan shape on the sf0.01 tables."""

import pytest

from rollbook import jobs

REPORTS = {
    "rental_report": ["Seg 1-3", "Seg 4-6"],
    "billing_report": ["Adult", "Child", "Elderly"],
    "billing_report_by_hospital": ["Adult", "Child", "Elderly"],
    "bills_by_province_hospital": ["Adult", "Child", "Elderly"],
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_details_add_up_to_totals(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    k1, k2 = df.columns[:2]
    rows = [r.asDict() for r in df.collect()]
    labels = REPORTS[name]
    for r in rows:
        assert r["Grand_Total"] == sum(r[c] for c in labels)
    grand = rows[-1]
    assert (grand[k1], grand[k2]) == ("Grand Total", "Total")
    subtotals = [r for r in rows[:-1] if r[k2] == "Total"]
    for sub in subtotals:
        details = [r for r in rows[:-1] if r[k1] == sub[k1] and r is not sub]
        for c in labels + ["Grand_Total"]:
            assert sub[c] == sum(d[c] for d in details)
    for c in labels + ["Grand_Total"]:
        assert grand[c] == sum(s[c] for s in subtotals)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for n in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outputs.append([tuple(r) for r in jobs.rental_report(spark, sf_dir).collect()])
            outputs.append(sorted(tuple(r) for r in jobs.site_segment_units(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outputs[0] == outputs[2] and outputs[1] == outputs[3]


@pytest.mark.parametrize("name,fact", [("rental_report", "rental_units"), ("billing_report", "hospital_bills")])
def test_report_plan_scans_once_broadcasts_and_stays_on_the_jvm(spark, sf_dir, name, fact):
    df = getattr(jobs, name)(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"{fact}.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_step not in plan
