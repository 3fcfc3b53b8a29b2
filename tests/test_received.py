"""Files as received, genotype files read by index, and removal of withdrawn people. All inputs are made up for the tests."""

from __future__ import annotations

import struct
import tempfile
import zlib

import numpy as np
import pytest

from cohortkit.plans.consent_jobs import erase_people
from cohortkit.sources.store import Store

FILES = "file_id long, file_name string, listed_charset string, content binary, dictionary_page binary"


def page(*fields):
    """A dictionary page of (field, number of columns, type); type and description span a field's rows."""
    rows = []
    for field, n, kind in fields:
        for i in range(n):
            spanned = f'<td rowspan="{n}"><span>{kind}</span></td><td rowspan="{n}">Some field</td>' if i == 0 else ""
            rows.append(f'<tr><td>1</td><td><a href="f">{field}-0.{i}</a></td><td>5</td>{spanned}</tr>')
    head = "<tr><th>Column</th><th>UDI</th><th>Count</th><th>Type</th><th>Description</th></tr>"
    return f"<html><table><tr><td>Summary</td></tr></table><table>{head}{''.join(rows)}</table></html>".encode("latin-1")


@pytest.fixture()
def files(spark):
    new, old = page((5, 1, "Continuous"), (6, 2, "Categorical (multiple)"), (7, 1, "Text")), page((5, 1, "Continuous"), (8, 1, "Date"))
    rows = [
        (1, "set30_a.csv", "utf-16", 'eid,5-0.0,6-0.0,6-0.1,7-0.0\r\n1,2.5,1,1,"two\r\nlines, ""big"""\r\n2,NA,,2,  é \r\n'.encode("utf-16"), new),
        (2, "set30_b.csv", None, b"7-0.0,eid,5-0.0,6-0.0,6-0.1\n,3,7,,", new),
        (3, "set30_c.csv", None, b"eid,5-0.0,6-0.0,6-0.1,7-0.0\n4,1,,,caf\xe9\n", new),
        (4, "set9.csv", "latin1", b"eid,5-0.0,8-0.0\n1,99,2020-02-29\n5,98,\n", old),
        (5, "set9_b.csv", None, b"eid,5-0.0,8-0.0\n6,1,2021-02-29\n", old),
        (6, "other.csv", None, b"eid,5-0.0,8-0.0\n7,1,\n7,1,\n", old),
        (7, "other2x.csv", None, b"eid,5-0.0,8-0.0\n8,1\n", old),
        (8, "other.csv", "no-such-charset", b"eid\n9\n", old),
    ]
    return spark.createDataFrame(rows, FILES)


def test_withdrawn_people_are_erased_and_samples_keep_their_places(spark):
    person = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "eid long, v string")
    pairs = spark.createDataFrame([(1, 2), (1, 2), (2, 3)], "ID1 long, ID2 long")
    samples = spark.createDataFrame([(3, 3, "1", 1), (-1, -1, "0", 2), (1, 1, "2", 3)], "ID_1 long, ID_2 long, sex string, line_no long")
    tables = {"basket_core": person, "basket_health": person, "sample_qc": person, "kinship_pairs": pairs, "genotype_samples": samples}
    withdrawn = spark.createDataFrame([(1,), (1,), (77,)], "eid long")
    store = Store(spark, tempfile.mkdtemp(prefix="cohortkit-test-"))
    counts = {r[0]: tuple(r)[1:] for r in erase_people(tables, withdrawn, store).collect()}
    assert counts == {"basket_core": (3, 1, 2), "basket_health": (3, 1, 2), "sample_qc": (3, 1, 2), "kinship_pairs": (3, 2, 1), "genotype_samples": (3, 1, 3)}
    kept = {r["line_no"]: (r["ID_1"], r["ID_2"], r["sex"]) for r in store.read("genotype_samples").collect()}
    assert kept == {1: (3, 3, "1"), 2: (-1, -1, "0"), 3: (-2, -2, "0")}
    again = erase_people({name: store.read(name) for name in tables}, withdrawn, store)
    assert {r["n_erased"] for r in again.collect()} == {0}
