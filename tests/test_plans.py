"""Plan checks: phenotype queries stay in the JVM, avoid nested-loop joins, and read only needed columns."""

from __future__ import annotations

import re
import tempfile

import pytest

from cohortkit.plans.load_jobs import load_study
from cohortkit.plans.study import Study
from cohortkit.sources.store import Store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    raw = Study.from_folder(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="cohortkit-test-")
    load_study(raw, Store(spark, root))
    return raw, Study.from_store(spark, root)


QUERIES = {
    "adhoc": lambda s: s.query(["c12_0_0 as birth_year", "c25_0_0 as height", "c210_0_0"], filters=["c12_0_0 >= 1950"]),
    "case_control": lambda s: s.section(
        {"heart": {"case_control": {210: {"coding": "1201"}, 212: {"coding": ["1", "2"]}}}}, filters=["c14_0_0 >= 50"]
    ),
    "mixed": lambda s: s.section({
        "sex": "c11_0_0",
        "smoking": "coalesce(nullifneg(c41_2_0), nullifneg(c41_1_0), nullifneg(c41_0_0))",
        "cur": {"sql": {1: "c41_0_0 = '2'"}},
        "bp": "case when eid in (select eid from events where field_id = 212 and event = '4') then 1 else 0 end",
    }),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_nested_loops(stored, name):
    for study in stored:
        plan = plan_of(QUERIES[name](study))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF)", plan)


def test_published_scans_are_pruned_and_filtered(stored):
    _, published = stored
    plan = plan_of(QUERIES["adhoc"](published))
    core_scan = [line for line in plan.splitlines() if "basket_core" in line and "FileScan" in line]
    assert any("GreaterThanOrEqual(c12_0_0,1950)" in line for line in core_scan)
    assert re.search(r"ReadSchema: struct<eid:bigint,c12_0_0:int,c25_0_0:double>", plan)
    events_plan = plan_of(published.events([211]))
    assert "PartitionFilters: [isnotnull(field_id" in events_plan and "211" in events_plan


def test_qc_cohort_on_published_load(spark, data_dir, stored):
    from cohortkit.plans import phenotype_jobs
    from cohortkit.sources.tables import read_table

    folder = f"{data_dir}/sf0.001"
    _, published = stored
    published._withdrawals = read_table(spark, folder, "consent_withdrawals").select("eid")
    phenotype_jobs.related_exclusions(spark, folder).createOrReplaceTempView("related_exclusions")
    got = published.query(["c11_0_0 as sex"], filters=phenotype_jobs.QC_COHORT_FILTERS)
    expected = phenotype_jobs.qc_cohort(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() > 0
