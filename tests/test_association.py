"""Association scans against a plain regression for each variant. All people, values and genotypes are made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from cohortkit.operators import association
from cohortkit.plans.genotype_jobs import variant_association_scan
from cohortkit.sources.genotypes import sample_slots


def plain(x, y, g):
    """n, coefficient and standard error of ``g`` by least squares, or None where it has no unique one."""
    kept = ~np.isnan(g)
    design = np.column_stack([np.ones(kept.sum()), x[kept], g[kept]])
    n, k = design.shape
    if n <= k or np.linalg.matrix_rank(design) < k:
        return n, None, None
    beta = np.linalg.lstsq(design, y[kept], rcond=None)[0]
    error = np.sqrt(((y[kept] - design @ beta) ** 2).sum() / (n - k) * np.linalg.inv(design.T @ design)[-1, -1])
    return n, beta[-1], error


def test_scan_equals_a_regression_for_each_variant(spark, monkeypatch):
    monkeypatch.setattr(association, "PEOPLE_AT_ONCE", 40)
    monkeypatch.setattr(association, "VALUES_AT_ONCE", 400)
    rng = np.random.default_rng(1)
    people, blocks, variants = 120, 3, 30
    size = people // blocks
    x = np.column_stack([1950 + rng.integers(0, 30, people), rng.normal(size=people) * 1e-3])
    dosage = rng.integers(0, 256, (variants, people, 2)) / 510
    dosage[rng.random((variants, people)) < 0.1] = np.nan
    dosage[3] = 0.5  # the same for everyone
    dosage[4, 4:] = np.nan  # four people, as many as columns
    dosage[5] = np.nan
    dosage[6] = 0.0
    dosage[6, 7, 0] = 1 / 255  # one person differs a little
    g = dosage[:, :, 0] + 2 * dosage[:, :, 1]
    y = 170 + x[:, 1] * 300 + np.nan_to_num(g[0]) * 3 + rng.normal(size=people)
    calls = []
    for v in range(variants):
        for b in range(blocks):
            part = dosage[v, b * size : (b + 1) * size]
            probs = [None if np.isnan(p) else float(p) for ab, bb in part for p in (1 - ab - bb, ab, bb)]
            calls.append((v + 1, b, size, probs))
    calls = spark.createDataFrame(calls, "file_ordinal long, sample_block int, n_samples int, probs array<double>")
    samples = spark.createDataFrame([(i + 1, i // size, i + 3) for i in range(people)], "ID_1 long, sample_block int, line_no long")
    rows = [(i + 1, float(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(people)]
    rows[10] = (11, None, *rows[10][2:])
    rows[50] = (51, *rows[50][1:3], None)
    frame = spark.createDataFrame([*rows, (9999, 1.0, 1.0, 1.0)], "eid long, height double, born double, pc double")
    got = {r["file_ordinal"]: r for r in association.association_scan(calls, sample_slots(samples), frame, "height", ["born", "pc"]).collect()}
    assert len(got) == variants
    there = np.array([i not in (10, 50) for i in range(people)])
    for v in range(variants):
        n, beta, error = plain(x[there] - [1965, 0], y[there], g[v, there])
        row = got[v + 1]
        assert row["n"] == n
        if beta is None:
            assert row["beta"] is row["se"] is row["p_value"] is None
        else:
            assert (row["beta"], row["se"]) == pytest.approx((beta, error), rel=1e-6)
    assert got[1]["p_value"] < 1e-10 and got[4]["beta"] is None and got[7]["beta"] is not None


def test_p_values_of_student_s_t():
    # Critical values of the two-sided test from printed tables: degrees of freedom, t, p.
    table = np.array([(1, 12.7062, 0.05), (5, 2.5706, 0.05), (10, 3.1693, 0.01), (30, 2.0423, 0.05), (120, 1.6577, 0.1), (1e6, 1.95996, 0.05), (7, 0.0, 1.0)])
    assert association.student_p_value(table[:, 1], table[:, 0]) == pytest.approx(table[:, 2], rel=1e-4)
    assert association.student_p_value(np.array([40.0]), np.array([1e5]))[0] < 1e-300


def test_height_scan_covers_every_variant(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scan = variant_association_scan(spark, folder)
    assert scan.columns == ["file_ordinal", "n", "beta", "se", "p_value"]
    assert scan.count() == spark.read.parquet(f"{folder}/variant_calls.parquet").select("file_ordinal").distinct().count()
    assert scan.where("beta is not null").count() > 0


def test_sums_of_many_people_take_little_memory():
    # People and dosages are made up for the test.
    rng = np.random.default_rng(3)
    people, dosages = rng.normal(size=(100_000, 14)), rng.integers(0, 3, (2, 100_000)).astype(float)
    dosages[0, ::7] = np.nan
    tracemalloc.start()
    sums = association._moments(dosages, people)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    known = ~np.isnan(dosages[0])
    assert peak < 5 * people.nbytes
    assert np.allclose(sums[0, :2], [(dosages[0, known] ** 2).sum(), dosages[0, known] @ people[known, 0]])
