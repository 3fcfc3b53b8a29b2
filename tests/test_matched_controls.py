"""Controls dealt to cases. All people are made up for the test."""

from __future__ import annotations

from cohortkit.operators import joins
from cohortkit.plans.phenotype_jobs import match_controls


def test_controls_are_dealt_in_turn_and_used_once(spark):
    rows = [(i, 1, "a", 1950) for i in (5, 3)] + [(i, 0, "a", 1950) for i in range(10, 15)]  # two cases, five controls
    rows += [(20, 1, "b", 1950), *[(i, 0, "b", 1950) for i in range(30, 36)]]  # more controls than one case takes
    rows += [(40, 1, "a", 1960), (41, 0, None, 1960), (42, 1, None, 1960), (43, 0, "c", 1970), (44, None, "b", 1950)]
    out = match_controls(spark.createDataFrame(rows, "eid long, is_case int, sex string, year int"), ["sex", "year"], most=4)
    found = {(r["case_eid"], r["control_eid"]) for r in out.collect()}
    assert found == {(3, 10), (5, 11), (3, 12), (5, 13), (3, 14), *[(20, i) for i in range(30, 34)], (40, None)}


def test_lookups_are_broadcast_by_their_size(spark):
    table = spark.createDataFrame([(1, "x" * 1000), (2, None)], "k long, t string")
    assert joins.measured_bytes(table) == 2 * 32 + 1000
    assert joins.measured_bytes(table.limit(0)) == 0
    plans = [joins.broadcast_if_small(table, size)._jdf.queryExecution().logical().toString() for size in (2000, 100)]
    assert ["broadcast" in p for p in plans] == [True, False]
