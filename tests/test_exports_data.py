"""Export lines and text rendering on the small and odd tables, against a brute-force Python renderer
applied to values typed independently by DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from cohortkit.plans import adhoc_jobs, export_jobs

MISSING = adhoc_jobs.MISSING


def render_double(x: float) -> str:
    text = format(Decimal(format(x, ".15g")), "f")
    if "." in text:
        text = text.rstrip("0")
        return text + "0" if text.endswith(".") else text
    return text + ".0"


def render(value, missing: str, sep: str) -> str:
    if value is None:
        return missing
    if isinstance(value, bool):
        text = str(value).lower()
    elif isinstance(value, int):
        text = str(value)
    elif isinstance(value, float):
        text = render_double(value)
    elif isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d") if value.time() == dt.time(0) else value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value
    if any(c in text for c in (sep, '"', "\r", "\n")):
        text = '"' + text.replace('"', '""') + '"'
    return text


def cell(col: str, sql_type: str | None = None) -> str:
    text = f"CASE WHEN {col} IN {MISSING} THEN NULL ELSE {col} END"
    return f"CAST({text} AS {sql_type})" if sql_type else text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("basket_core", "genotype_samples"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_csv_lines(spark, folder, duck):
    rows = duck.sql(
        f"SELECT eid, {cell('c12_0_0', 'INTEGER')}, {cell('c25_0_0', 'DOUBLE')}, {cell('c42_0_0', 'INTEGER')}, "
        f"{cell('c73_0_0')}, {cell('c17_0_0', 'TIMESTAMP')} FROM basket_core"
    ).fetchall()
    expected = {r[0]: ",".join(render(v, "NA", ",") for v in r) for r in rows}
    got = {r["eid"]: r["line"] for r in export_jobs.export_csv(spark, folder).collect()}
    assert got == expected


def test_missing_code_and_plink_lines(spark, folder, duck):
    rows = duck.sql(
        f"SELECT eid, {cell('c12_0_0', 'INTEGER')}, {cell('c25_1_0', 'DOUBLE')}, {cell('c42_0_0', 'INTEGER')} FROM basket_core"
    ).fetchall()
    expected = {r[0]: ",".join(render(v, "-999", ",") for v in r) for r in rows}
    assert {r["eid"]: r["line"] for r in export_jobs.export_missing_code(spark, folder).collect()} == expected
    rows = duck.sql(
        f"SELECT eid, {cell('c12_0_0', 'INTEGER')}, {cell('c25_0_0', 'DOUBLE')}, {cell('c42_0_0', 'INTEGER')} FROM basket_core"
    ).fetchall()
    expected = {r[0]: "\t".join(render(v, "NA", "\t") for v in (r[0], *r)) for r in rows}
    assert {r["eid"]: r["line"] for r in export_jobs.export_plink(spark, folder).collect()} == expected


def test_bgenie_lines(spark, folder, duck):
    rows = duck.sql(
        f"""WITH core AS (SELECT eid, {cell('c11_0_0')} AS sex, {cell('c25_0_0', 'DOUBLE')} AS height,
                                 {cell('c14_0_0', 'INTEGER')} AS age FROM basket_core),
                 s AS (SELECT row_number() OVER (ORDER BY line_no) AS idx, ID_1 AS eid FROM genotype_samples)
            SELECT s.idx, c.sex, c.height FROM s LEFT JOIN core c ON c.eid = s.eid AND c.age >= 50"""
    ).fetchall()
    expected = {r[0]: " ".join(render(v, "NA", " ") for v in r[1:]) for r in rows}
    assert {r["idx"]: r["line"] for r in export_jobs.export_bgenie(spark, folder).collect()} == expected


def test_render_text(spark, folder, duck):
    rows = duck.sql(
        f"SELECT eid, {cell('c17_0_0', 'TIMESTAMP')}, {cell('c71_0_0', 'TIMESTAMP')}, {cell('c25_0_0', 'DOUBLE')}, "
        f"{cell('c12_0_0', 'INTEGER')} FROM basket_core"
    ).fetchall()

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(v, float):
            text = format(Decimal(repr(v)), "f")
            return text.rstrip("0").rstrip(".") if "." in text else text
        return str(v)

    expected = {r[0]: tuple(as_text(v) for v in r[1:]) for r in rows}
    got = {r["eid"]: (r["visit0"], r["drawn"], r["height"], r["birth"]) for r in export_jobs.render_text(spark, folder).collect()}
    assert got == expected
