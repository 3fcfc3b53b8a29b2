"""Reading received files: CSV extracts with charsets, HTML dictionaries, sample files, side tables,
coding files and withdrawal lists. All file contents here are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

PAGE = """<html><body>
<table><tr><td>unrelated</td></tr></table>
<table border="1">
<tr><th>Column</th><th>UDI</th><th>Count</th><th>Type</th><th>Description</th></tr>
<tr><td>0</td><td>eid</td><td>7</td><td>Sequence</td><td>Encoded anonymised participant ID</td></tr>
<tr><td>1</td><td><a href="f?id=21">21-0.0</a></td><td>7</td><td rowspan="2">Categorical (single)</td>
<td rowspan="2">Sex<br>Uses data-coding <a href="c?id=9">9</a> comprises 2 members</td></tr>
<tr><td>2</td><td>21-1.0</td><td>5</td>
<tr><td>3</td><td>47-0.0</td><td>6</td><td>Continuous</td><td>Hand grip &amp; strength</td></tr>
</table>
<table><tr><td>footer</td></tr></table>
</body></html>"""


def folder():
    return tempfile.mkdtemp(prefix="cohortkit-test-")


def test_withdrawal_files_append_idempotently(spark):
    from cohortkit.sources import withdrawals as wd
    from cohortkit.sources.store import Store

    # Withdrawal list files made up for the test.
    root = folder()
    lists = os.path.join(root, "lists")
    os.makedirs(lists)
    with open(os.path.join(lists, "w1.csv"), "w") as fh:
        fh.write("7\n8\n7\n")
    store = Store(spark, os.path.join(root, "store"))
    assert wd.load_withdrawal_files(store, os.path.join(lists, "*.csv")) == 2
    with open(os.path.join(lists, "w2.csv"), "w") as fh:
        fh.write("8\n9\n")
    assert wd.load_withdrawal_files(store, os.path.join(lists, "*.csv")) == 1
    assert wd.load_withdrawal_files(store, os.path.join(lists, "*.csv")) == 0
    assert sorted(r["eid"] for r in wd.stored_withdrawals(store).collect()) == [7, 8, 9]
