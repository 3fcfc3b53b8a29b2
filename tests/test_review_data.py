"""Approximate quantiles on the small and odd tables: exact counts, and ranks within the promised error."""

from __future__ import annotations

import bisect
import os

import duckdb
import pytest

from cohortkit.plans import review_jobs
from cohortkit.plans.adhoc_jobs import MISSING


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    got = {r["column_name"]: r for r in review_jobs.approx_field_quantiles(spark, folder).collect()}
    assert got
    for column, row in got.items():
        table = "basket_core" if column in {c[0] for c in con.sql(f"DESCRIBE SELECT * FROM '{folder}/basket_core.parquet'").fetchall()} else "basket_health"
        values = sorted(
            v for (v,) in con.sql(
                f"SELECT CAST({column} AS DOUBLE) FROM '{folder}/{table}.parquet' WHERE {column} IS NOT NULL AND {column} NOT IN {MISSING}"
            ).fetchall()
        )
        n = len(values)
        assert row["n"] == n
        for p, q in ((0.05, row["q05"]), (0.5, row["q50"]), (0.95, row["q95"])):
            if n == 0:
                assert q is None
                continue
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (column, p, q)
