"""Withdrawals: idempotent appends, late reports, and the stream surviving a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cohortkit.sources import withdrawals as wd
from cohortkit.sources.store import Store
from cohortkit.streaming import withdrawals as sw

SCHEMA = "eid bigint, list_name string, line_no bigint, issued_at timestamp_ntz, withdrawn_at timestamp_ntz"


def lists(spark):
    # Withdrawal lists made up for the test.
    t = dt.datetime
    rows = [
        (1, "w2014.csv", 1, t(2014, 1, 1), t(2013, 6, 1)),
        (1, "w2015.csv", 1, t(2015, 1, 1), t(2013, 6, 1)),
        (2, "w2015.csv", 2, t(2015, 1, 1), t(2014, 3, 1)),
        (2, "w2015.csv", 3, t(2015, 1, 1), t(2014, 3, 1)),
        (3, "w2016.csv", 1, t(2016, 1, 1), t(2013, 2, 1)),
        (4, "w2016.csv", 2, t(2016, 1, 1), None),
        (5, "w2016b.csv", 1, t(2016, 1, 1), t(2015, 6, 1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_append_is_idempotent(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="cohortkit-test-"))
    df = lists(spark)
    assert wd.append_withdrawals(store, df.where("list_name = 'w2014.csv'")) == 1
    assert wd.append_withdrawals(store, df) == 4
    assert wd.append_withdrawals(store, df) == 0
    assert sorted(r["eid"] for r in wd.stored_withdrawals(store).collect()) == [1, 2, 3, 4, 5]


def test_late_withdrawals_brute_force(spark):
    out = {r["eid"]: r for r in wd.late_withdrawals(lists(spark)).collect()}
    # eid 3 withdrew 2013-02: due 2014-01-01, first seen 2016-01-01, late by the 2014 and 2015 lists.
    assert set(out) == {3}
    assert (out[3]["due"], out[3]["first_seen"], out[3]["lists_late"]) == (dt.datetime(2014, 1, 1), dt.datetime(2016, 1, 1), 2)


def test_stream_resumes_after_stop(spark):
    root = tempfile.mkdtemp(prefix="cohortkit-test-")
    source, checkpoint, out = (os.path.join(root, p) for p in ("lists", "checkpoint", "out"))
    df = lists(spark)
    names = ["w2015.csv", "w2014.csv", "w2016.csv", "w2016b.csv"]
    for name in names[:2]:
        df.where(f"list_name = '{name}'").coalesce(1).write.mode("append").parquet(source)
    sw.run_first_seen_stream(spark, source, checkpoint, out)
    first = {r["eid"]: r["first_list"] for r in sw.first_seen(spark, out).collect()}
    assert first == {1: "w2014.csv", 2: "w2015.csv"}
    for name in names[2:]:
        df.where(f"list_name = '{name}'").coalesce(1).write.mode("append").parquet(source)
    sw.run_first_seen_stream(spark, source, checkpoint, out)
    sw.run_first_seen_stream(spark, source, checkpoint, out)
    got = sorted(tuple(r) for r in sw.first_seen(spark, out).collect())
    assert [(e, n) for e, n, _ in got] == [(1, "w2014.csv"), (2, "w2015.csv"), (3, "w2016.csv"), (4, "w2016.csv"), (5, "w2016b.csv")]


def test_stream_repeats_a_batch_that_was_written_but_not_committed(spark, tmp_path, monkeypatch):
    """The job fails right after a batch is written; a restart delivers every made-up id once."""
    source, checkpoint, out = (str(tmp_path / name) for name in ("lists", "state", "out"))
    issued = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(i, "list_1", i, issued, None) for i in range(5)], sw.LIST_SCHEMA).coalesce(1).write.parquet(source)
    write_batch = sw._write_batch

    def failing(folder):
        def write(batch, batch_id):
            write_batch(folder)(batch, batch_id)
            raise RuntimeError("stopped before the commit")

        return write

    monkeypatch.setattr(sw, "_write_batch", failing)
    with pytest.raises(Exception, match="stopped before the commit"):
        sw.run_first_seen_stream(spark, source, checkpoint, out)
    monkeypatch.undo()
    sw.run_first_seen_stream(spark, source, checkpoint, out)
    assert sorted(r["eid"] for r in sw.first_seen(spark, out).collect()) == list(range(5))
