"""Row-set rules: which people a query considers when extracts cover different people."""

from __future__ import annotations

import pytest


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_catalog_merges_repeated_column_to_first_loaded(two_extracts):
    cat = {r["column_name"]: r for r in two_extracts.catalog_rows()}
    assert cat["c25_0_0"]["table_name"] == "core"
    assert cat["c210_0_1"]["type"] == "Categorical (multiple)"
    assert cat["c210_0_1"]["coding"] == 905
    assert cat["c210_0_0"]["description"] == "Code"
    assert (cat["c210_1_0"]["field_id"], cat["c210_1_0"]["inst"], cat["c210_1_0"]["arr"]) == ("210", 1, 0)


def test_repeated_column_has_no_per_row_fallback(two_extracts):
    out = two_extracts.query(["c25_0_0 as height", "c232_0_0"])
    # People 5 and 6 are only in 'health', which also has a height column; it loses to 'core'.
    assert rows(out, "eid", "height") == [(1, 170.5), (2, None), (3, 180.0), (4, None), (5, None), (6, None)]


def test_adhoc_union_of_owners_and_null_for_absent(two_extracts):
    out = two_extracts.query(["c12_0_0 as birth"], filters=["c232_0_0 is null"])
    # 1, 2 are absent from 'health' (NULL date passes); 4 and 6 have empty dates; 3 and 5 have dates.
    assert rows(out, "eid", "birth") == [(1, 1950), (2, 1940), (4, 1960), (6, None)]


def test_single_owner_considers_only_its_people(two_extracts):
    out = two_extracts.query(["c14_0_0 as age"])
    assert rows(out, "eid") == [(1,), (2,), (3,), (4,)]


def test_expression_null_keeps_row(two_extracts):
    out = two_extracts.section({"x": "c14_0_0 + 1"})
    assert rows(out, "eid", "x") == [(1, 61), (2, 71), (3, 46), (4, None)]


def test_case_control_controls_include_people_without_events(two_extracts):
    out = two_extracts.section({"cc": {"case_control": {210: {"coding": 1201}}}})
    assert rows(out, "eid", "cc") == [(1, 0), (2, 0), (3, 1), (4, 0), (5, 1), (6, 0)]


def test_case_control_filter_owner_must_hold_person(two_extracts):
    # 'c232_0_0 is null' is true for people absent from 'health', but they are not considered.
    out = two_extracts.section({"cc": {"case_control": {210: {"coding": "1201"}}}}, filters=["c232_0_0 is null"])
    assert rows(out, "eid", "cc") == [(4, 0), (6, 0)]


def test_category_alone_drops_people_matching_nothing(two_extracts):
    out = two_extracts.section({"smk": {"sql": {2: "c41_0_0 = '2'"}}})
    assert rows(out, "eid", "smk") == [(1, 2), (3, 2)]


def test_category_beside_other_column_keeps_people_with_null(two_extracts):
    out = two_extracts.section({"age": "c14_0_0", "smk": {"sql": {2: "c41_0_0 = '2'"}}})
    assert rows(out, "eid", "age", "smk") == [(1, 60, 2), (2, 70, None), (3, 45, 2), (4, None, None)]


def test_overlapping_categories_give_one_row_each_or_fail(two_extracts):
    spec = {"cat": {"sql": {2: "c41_0_0 = '2'", 9: "c14_0_0 > 50"}}}
    out = two_extracts.section(spec, overlap="all")
    assert rows(out, "eid", "cat") == [(1, 2), (1, 9), (2, 9), (3, 2)]
    with pytest.raises(Exception):
        two_extracts.section(spec).collect()


def test_column_of_conditions_and_codes_gives_distinct_values(two_extracts):
    spec = {"risk": {"sql": {1: "c41_0_0 = '2'", 5: "c14_0_0 > 65"}, "case_control": {210: {"coding": "1201"}}}}
    out = two_extracts.section(spec, filters=["c14_0_0 >= 45"], overlap="all")
    # Person 3 is 1 by both branches; 1 and 2 are controls of the second branch.
    assert rows(out, "eid", "risk") == [(1, 0), (1, 1), (2, 0), (2, 5), (3, 1)]
    with pytest.raises(Exception, match="several categories"):
        two_extracts.section(spec, filters=["c14_0_0 >= 45"]).collect()


def test_event_subquery_and_not_in(two_extracts):
    out = two_extracts.query(["c14_0_0 as age"], filters=["eid not in (select eid from events where field_id = 210)"])
    assert rows(out, "eid") == [(1,), (2,)]
    out = two_extracts.query(["c14_0_0 as age"], filters=["c14_0_0 > 65 or eid in (select eid from events where event = '7')"])
    assert rows(out, "eid") == [(2,), (4,)]


def test_pattern_columns_follow_explicit_sorted(two_extracts):
    out = two_extracts.query(["c12_0_0"], ecolumns=["c210_"])
    assert out.columns == ["eid", "c12_0_0", "c210_0_0", "c210_0_1", "c210_1_0"]


def test_alias_forms_and_unknown_column(two_extracts):
    out = two_extracts.query(["c12_0_0 Birth", "c14_0_0 AS Age", "c25_0_0 as h"])
    assert out.columns == ["eid", "birth", "age", "h"]
    with pytest.raises(Exception):
        two_extracts.query(["c99_0_0"]).collect()


def test_sentinel_helpers(two_extracts):
    out = two_extracts.query(["nullifneg(c41_0_0) as s", "array_avg(array(c25_0_0, c14_0_0, null)) as m"])
    assert rows(out, "eid", "s") == [(1, 2), (2, 0), (3, 2), (4, None)]
    assert dict(rows(out, "eid", "m"))[1] == pytest.approx((170.5 + 60) / 2)


def test_children_codings_function(spark, two_extracts):
    # A made-up tree for coding 905: node 1 (code -1) groups node 2 (code 1201) and node 3 (code 9).
    two_extracts.coding_entries = spark.createDataFrame(
        [(905, "-1", "group", 1, 0, "N"), (905, "1201", "a", 2, 1, "Y"), (905, "9", "b", 3, 1, "Y"), (905, "7", "c", 4, 0, "Y")],
        "data_coding bigint, coding string, meaning string, node_id bigint, parent_id bigint, selectable string",
    )
    cond = "eid in (select eid from events where field_id = 210 and event in (select * from get_children_codings('210', array(1))))"
    out = two_extracts.section({"grp": {"sql": {1: cond}}})
    assert rows(out, "eid", "grp") == [(3, 1), (5, 1)]


def test_catalog_expression_helpers(spark):
    from cohortkit.plans.study import Study
    from tests.conftest import dictionary_rows, raw_extract

    raw = raw_extract(spark, ["c41_0_0", "c41_1_0", "c41_2_0", "c63_0_0", "c63_0_1", "c63_0_2"], [
        (1, "2", "-3", "", "2.5", "", "3.5"),
        (2, "1", "0", "-1", "", "", ""),
    ])
    dictionary = dictionary_rows(spark, [
        ("t", "eid", "Sequence", "id"), ("t", "41-0.0", "Integer", "Smoking"), ("t", "41-1.0", None, None),
        ("t", "41-2.0", None, None), ("t", "63-0.0", "Continuous", "FVC"), ("t", "63-0.1", None, None), ("t", "63-0.2", None, None),
    ])
    study = Study(spark, [("t", raw)], dictionary)
    assert study.latest_valid(41) == "coalesce(nullifneg(c41_2_0), nullifneg(c41_1_0), nullifneg(c41_0_0))"
    assert study.mean_of_repeats(63) == "array_avg(array(c63_0_0, c63_0_1, c63_0_2))"
    out = study.query([f"{study.latest_valid(41)} as smoking", f"{study.mean_of_repeats(63)} as fvc"])
    assert rows(out, "eid", "smoking", "fvc") == [(1, 2, 3.0), (2, 0, None)]


def test_published_load_answers_like_raw_inputs(spark, two_extracts):
    import tempfile

    from cohortkit.plans.load_jobs import load_study
    from cohortkit.plans.study import Study
    from cohortkit.sources.store import Store

    root = tempfile.mkdtemp(prefix="cohortkit-test-")
    load_study(two_extracts, Store(spark, root))
    stored = Study.from_store(spark, root, extracts=["core", "health"])
    cols = ["c12_0_0 as birth", "c210_0_0"]
    flt = ["c232_0_0 is not null or eid in (select eid from events where event = '7')"]
    expected = rows(two_extracts.query(cols, filters=flt), "eid", "birth", "c210_0_0")
    assert rows(stored.query(cols, filters=flt), "eid", "birth", "c210_0_0") == expected
    assert [e for e, _, _ in expected] == [3, 4, 5]
    spec = {"cc": {"case_control": {210: {"coding": "1201"}}}, "age": "c14_0_0"}
    assert rows(stored.section(spec), "eid", "cc", "age") == rows(two_extracts.section(spec), "eid", "cc", "age")
    # A second load publishes a new version; readers see the newest.
    load_study(two_extracts, Store(spark, root))
    assert len(Store(spark, root).versions("core")) == 2


def test_caret_warns_and_json_export_refused(spark, two_extracts):
    import tempfile

    from cohortkit.plans.export_jobs import write_phenotypes

    with pytest.warns(UserWarning, match="XOR"):
        two_extracts.query(["c14_0_0 ^ 2 as x"])
    out = two_extracts.query(["c14_0_0 as age"])
    with pytest.raises(ValueError):
        write_phenotypes(out, tempfile.mkdtemp(prefix="cohortkit-test-") + "/x", fmt="json")


def test_published_side_tables(spark):
    import tempfile

    from cohortkit.plans.load_jobs import load_study
    from cohortkit.plans.study import Study
    from cohortkit.sources.store import Store
    from tests.conftest import dictionary_rows, raw_extract

    # Participants and QC values made up for the test.
    core = raw_extract(spark, ["c5_0_0"], [(1, "3"), (2, "4")])
    qc = spark.createDataFrame([(1, 0.1, 1), (3, 0.3, 0)], "eid bigint, `Missing.Rate` double, In_Core bigint")
    dictionary = dictionary_rows(spark, [("core", "eid", "Sequence", "id"), ("core", "5-0.0", "Integer", "a")])
    raw = Study(spark, [("core", core)], dictionary, {"qc": qc})
    root = tempfile.mkdtemp(prefix="cohortkit-test-")
    catalog = load_study(raw, Store(spark, root))
    assert sorted(r["column_name"] for r in catalog.collect()) == ["c5_0_0"]
    stored = Study.from_store(spark, root, extracts=["core"])
    cols, flt = ["c5_0_0 as a", "cmissing_rate_0_0 as rate"], ["cin_core_0_0 = 1 or c5_0_0 > 3"]
    expected = [(1, 3, 0.1), (2, 4, None)]
    assert rows(raw.query(cols, filters=flt), "eid", "a", "rate") == expected
    assert rows(stored.query(cols, filters=flt), "eid", "a", "rate") == expected
