"""Property test: the one-pass section and ad-hoc plans against a brute-force model of the row-set rules,
on random small extracts covering different people (all values made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.plans.study import Study
from tests.conftest import dictionary_rows, raw_extract

PEOPLE = range(1, 9)
person = st.fixed_dictionaries({
    "in_core": st.booleans(),
    "in_health": st.booleans(),
    "a": st.sampled_from(["", "NA", "1", "2", "3", "7"]),
    "s": st.sampled_from(["", "1", "2"]),
    "h": st.sampled_from(["", "0.2", "0.9", "1.5"]),
    "m0": st.sampled_from(["", "x", "y"]),
    "m1": st.sampled_from(["", "x", "y"]),
})


def value(text, kind):
    if text in ("", "NA"):
        return None
    return kind(text)


def and3(*xs):
    if any(x is False for x in xs):
        return False
    return None if any(x is None for x in xs) else True


def or3(*xs):
    if any(x is True for x in xs):
        return True
    return None if any(x is None for x in xs) else False


def gt(x, y):
    return None if x is None else x > y


def study_of(spark, people):
    core_rows = [(e, p["a"], p["s"]) for e, p in people.items() if p["in_core"]]
    health_rows = [(e, p["h"], p["m0"], p["m1"]) for e, p in people.items() if p["in_health"]]
    core = raw_extract(spark, ["c5_0_0", "c6_0_0"], core_rows)
    health = raw_extract(spark, ["c7_0_0", "c9_0_0", "c9_0_1"], health_rows)
    dictionary = dictionary_rows(spark, [
        ("core", "eid", "Sequence", "id"), ("core", "5-0.0", "Integer", "a"), ("core", "6-0.0", "Categorical (single)", "s"),
        ("health", "eid", "Sequence", "id"), ("health", "7-0.0", "Continuous", "h"),
        ("health", "9-0.0", "Categorical (multiple)", "m"), ("health", "9-0.1", None, None),
    ])
    return Study(spark, [("core", core), ("health", health)], dictionary)


def sorted_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.fixed_dictionaries({e: person for e in PEOPLE}))
def test_rowsets_match_brute_force(spark, people):
    study = study_of(spark, people)
    core = {e: p for e, p in people.items() if p["in_core"]}
    health = {e: p for e, p in people.items() if p["in_health"]}
    everyone = set(core) | set(health)

    # Ad-hoc: union of owners, NULL for absent people, three-valued filter.
    expected = []
    for e in everyone:
        a = value(core[e]["a"], int) if e in core else None
        h = value(health[e]["h"], float) if e in health else None
        if or3(gt(a, 2), h is None) is True:
            expected.append((e, a, h))
    got = study.query(["c5_0_0 as a", "c7_0_0 as h"], filters=["c5_0_0 > 2 or c7_0_0 is null"])
    assert sorted_rows(got, ["eid", "a", "h"]) == sorted(expected, key=repr)

    # Section: case/control, a category and an expression over one filter owned by 'health'.
    spec = {"cc": {"case_control": {9: {"coding": "x"}}}, "cat": {"sql": {1: "c6_0_0 = '1'"}}, "e": "c5_0_0 + 1"}
    expected = []
    for e in everyone:
        a = value(core[e]["a"], int) if e in core else None
        s = value(core[e]["s"], str) if e in core else None
        h = value(health[e]["h"], float) if e in health else None
        flt = gt(h, 0.5) is True
        case = e in health and "x" in (health[e]["m0"], health[e]["m1"])
        cc = (1 if case else 0) if (e in health and flt) else None
        cat = 1 if (e in core and e in health and flt and s == "1") else None
        ex = (a + 1 if a is not None else None) if ((e in core or e in health) and flt) else None
        present = (e in health and flt) or cat is not None or ((e in core or e in health) and flt)
        if present:
            expected.append((e, cc, cat, ex))
    got = study.section(spec, filters=["c7_0_0 > 0.5"])
    assert sorted_rows(got, ["eid", "cc", "cat", "e"]) == sorted(expected, key=repr)
