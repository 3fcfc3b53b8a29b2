"""Text rendering and written files: exact bytes, header first, one file, aligned line counts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from cohortkit.plans import export_jobs
from cohortkit.sinks import text


def render_all(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_double_rendering(spark):
    values = [2075.1778489743997, 169.0, 191.7, 0.5, 1e7, -3.25, 0.0, 1.234e-05, None, 1 / 3, 99.99999999999999]
    assert render_all(spark, values, text.render_double) == [
        "2075.1778489744", "169.0", "191.7", "0.5", "10000000.0", "-3.25", "0.0", "0.00001234", None,
        "0.333333333333333", "100.0",
    ]
    assert render_all(spark, values, text.render_double_as_text) == [
        "2075.1778489743997", "169", "191.7", "0.5", "10000000", "-3.25", "0", "0.00001234", None,
        "0.3333333333333333", "99.99999999999999",
    ]


def test_timestamp_and_quoting(spark):
    df = spark.createDataFrame([(dt.datetime(2008, 1, 2),), (dt.datetime(2008, 1, 2, 13, 4, 5),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(text.render_timestamp("ts")).collect()] == ["2008-01-02", "2008-01-02 13:04:05"]
    s = spark.createDataFrame([("a,b",), ('say "hi"',), ("plain",), ("x\ny",), ("a b",)], "s string")
    assert [r[0] for r in s.select(text.quote_field("s", ",")).collect()] == ['"a,b"', '"say ""hi"""', "plain", '"x\ny"', "a b"]
    assert [r[0] for r in s.select(text.quote_field("s", " ")).collect()][-1] == '"a b"'
    assert [r[0] for r in s.select(text.quote_field("s", "\t")).collect()] == ["a,b", '"say ""hi"""', "plain", '"x\ny"', "a b"]


def read_parts(path):
    """The text of all parts in the order of their names, and how many there are."""
    texts = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            texts.append(fh.read())
    return "".join(texts), len(texts)


def read_single(path):
    whole, parts = read_parts(path)
    assert parts == 1
    return whole


def test_csv_plink_and_bgenie_files(spark):
    result = spark.createDataFrame(
        [(3, 1950, 170.5, "a, b", dt.datetime(2001, 2, 3)), (1, None, 81.0, None, dt.datetime(2001, 2, 3, 4, 5, 6))],
        "eid bigint, year int, height double, note string, visit timestamp_ntz",
    )
    out = tempfile.mkdtemp(prefix="cohortkit-test-")
    lines = export_jobs.write_csv(result, os.path.join(out, "csv"), missing="-999", one_file=True)
    assert read_single(os.path.join(out, "csv")) == (
        "eid,year,height,note,visit\n1,-999,81.0,-999,2001-02-03 04:05:06\n3,1950,170.5,\"a, b\",2001-02-03\n"
    )
    assert sorted(tuple(r) for r in lines.collect())[0] == (1, "1,-999,81.0,-999,2001-02-03 04:05:06")
    export_jobs.write_plink(result.select("eid", "year"), os.path.join(out, "plink"))
    assert read_parts(os.path.join(out, "plink"))[0] == "FID\tIID\tyear\n1\t1\tNA\n3\t3\t1950\n"

    samples = spark.createDataFrame(
        [(3, 3, 0, "1", 1, 4), (-5, -5, 0, "0", 1, 3), (9, 9, 0, "2", 2, 5)],
        "ID_1 bigint, ID_2 bigint, missing bigint, sex string, sample_block int, line_no bigint",
    )
    aligned = export_jobs.align(result.select("eid", "year", "height"), samples)
    export_jobs.write_bgenie(aligned, os.path.join(out, "bgenie"), 3)
    assert read_single(os.path.join(out, "bgenie")) == "year height\nNA NA\n1950 170.5\nNA NA\n"
    with pytest.raises(ValueError):
        export_jobs.write_bgenie(aligned, os.path.join(out, "bgenie2"), 4)


def test_json_records_and_refusal(spark):
    df = spark.createDataFrame([("c1_0_0", 'Text "x"')], "column_name string, type string")
    assert text.json_records(df, "column_name", ["column_name", "type"]).collect()[0]["json"] == (
        '{"column_name":"c1_0_0","type":"Text \\"x\\""}'
    )
    with pytest.raises(ValueError):
        text.refuse_json_for_phenotypes("JSON")


def test_ordered_parts_of_several_outputs(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small outputs have several parts too
    try:
        a = spark.range(300, 0, -1).selectExpr("id as k", "cast(id as string) as line")
        b = spark.createDataFrame([(5, "z"), (3, "x"), (4, "y")], "i bigint, line string")
        out = tempfile.mkdtemp(prefix="cohortkit-test-")
        folders = text.write_releases({"first": (a, "k", "H1"), "second": (b, "i", "H2")}, os.path.join(out, "f"))
        text.write_lines(a, "k", "H1", os.path.join(out, "alone"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = "\n".join(["H1", *map(str, range(1, 301))]) + "\n"
    for folder in (folders["first"], os.path.join(out, "alone")):
        whole, parts = read_parts(folder)
        assert whole == expected
        assert parts > 1
    assert read_parts(folders["second"])[0] == "H2\nx\ny\nz\n"


def test_empty_result_has_a_header(spark):
    out = tempfile.mkdtemp(prefix="cohortkit-test-")
    export_jobs.write_csv(spark.createDataFrame([], "eid long, x int"), os.path.join(out, "csv"))
    assert read_parts(os.path.join(out, "csv"))[0] == "eid,x\n"
