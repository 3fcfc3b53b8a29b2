"""Typed ingest of raw extracts: missing tokens, strict parsing, dictionary filling, events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.study import Study
from cohortkit.sources import extracts as ex
from tests.conftest import dictionary_rows, raw_extract


def test_null_tokens_and_text_kept_byte_for_byte(spark):
    cells = ["", "NA", "N/A", "NaN", "NULL", "null", "nan", "n/a", "#N/A", "<NA>", "None", " NA", "na", "x, \"y\"\n"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(ex.null_cell(F.col("c"))).collect()]
    assert got == [None] * 11 + [" NA", "na", "x, \"y\"\n"]
    assert [r[0] for r in df.select(ex.null_cell("c")).collect()] == got


def test_sql_literals_keep_quotes_and_backslashes(spark):
    text = "it's a \\ back\\slash and 'quotes'"
    assert spark.range(1).select(F.expr(ex._sql_text(text))).collect()[0][0] == text


def test_typed_cells(spark):
    raw = raw_extract(spark, ["a", "b", "c", "d"], [(1, "-3", "1.5e2", "2008-11-12", "2008-11-12T13:52:12"), (2, "", "NaN", "", "NA")])
    typed = ex.typed_extract(raw, "t", {"a": "Integer", "b": "Continuous", "c": "Date", "d": "Time"})
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "int", "double", "timestamp_ntz", "timestamp_ntz"]
    r = {row["eid"]: row for row in typed.collect()}
    assert (r[1]["a"], r[1]["b"]) == (-3, 150.0)
    assert r[1]["c"] == dt.datetime(2008, 11, 12)
    assert r[1]["d"] == dt.datetime(2008, 11, 12, 13, 52, 12)
    assert all(r[2][c] is None for c in "abcd")


@pytest.mark.parametrize("declared,cell", [("Integer", "1.5"), ("Integer", "12a"), ("Continuous", "abc"), ("Date", "12/11/2008"), ("Time", "2001-01-01 10:00:00"), ("Time", "2001-01-01T10:00:00.5")])
def test_bad_cell_fails(spark, declared, cell):
    raw = raw_extract(spark, ["a"], [(7, cell)])
    with pytest.raises(Exception, match="does not parse"):
        ex.typed_extract(raw, "t", {"a": declared}).collect()


def test_dictionary_fill_and_coding(spark):
    rows = dictionary_rows(
        spark,
        [
            ("d", "eid", "Sequence", "id"),
            ("d", "5-0.0", "Categorical (single)", " Sex <br>Uses data-coding <a href=\"c\">9</a> more"),
            ("d", "5-1.0", None, None),
            ("d", "6-0.0", "Text", "Plain<br>line"),
            ("e", "7-0.0", None, None),
        ],
    )
    out = {(r["dataset"], r["udi"]): r for r in ex.parse_dictionary(rows).collect()}
    assert (out[("d", "5-1.0")]["type"], out[("d", "5-1.0")]["coding"], out[("d", "5-1.0")]["description"]) == (
        "Categorical (single)", 9, "Sex")
    assert out[("d", "6-0.0")]["coding"] is None and out[("d", "6-0.0")]["description"] == "Plain<br>line"
    assert out[("e", "7-0.0")]["type"] is None


def test_events_distinct_per_instance(two_extracts):
    ev = sorted(tuple(r) for r in two_extracts.events().collect())
    assert ev == [(3, 210, 0, "1201"), (3, 210, 1, "9"), (4, 210, 0, "7"), (5, 210, 0, "1201")]


def test_non_multiple_fields_give_no_events(spark):
    raw = raw_extract(spark, ["c1_0_0"], [(1, "5")])
    dictionary = dictionary_rows(spark, [("x", "eid", "Sequence", "id"), ("x", "1-0.0", "Categorical (single)", "s")])
    assert Study(spark, [("x", raw)], dictionary).events().count() == 0


def test_participants_union(two_extracts):
    assert sorted(r["eid"] for r in two_extracts.participants().collect()) == [1, 2, 3, 4, 5, 6]


def test_cells_of_losing_columns_are_checked(spark):
    dictionary = dictionary_rows(spark, [("x", "1-0.0", "Integer", "s"), ("y", "1-0.0", "Integer", "s")])
    first = raw_extract(spark, ["c1_0_0"], [(1, "5")])
    for cell, good in (("7", True), ("", True), ("abc", False)):
        study = Study(spark, [("x", first), ("y", raw_extract(spark, ["c1_0_0"], [(2, cell)]))], dictionary)
        assert study.validated("y").columns == ["eid"] and study.validated("x").columns == ["eid", "c1_0_0"]
        if good:
            assert [r["eid"] for r in study.validated("y").collect()] == [2]
        else:
            with pytest.raises(Exception, match="does not parse"):
                study.validated("y").collect()
