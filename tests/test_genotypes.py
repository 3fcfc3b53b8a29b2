"""Genotype decoding, statistics, selections and ordinals, against brute force on small inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortkit.operators.joins import with_global_ordinal
from cohortkit.plans import genotype_jobs
from cohortkit.sources import genotypes as geno
from cohortkit.sources.store import Store
from cohortkit.sources.tables import ROWS_AT_ONCE, read_table

CALLS_SCHEMA = (
    "chromosome string, position bigint, rsid string, snpid string, allele1 string, allele2 string, "
    "file_ordinal bigint, sample_block int, n_samples int, probs array<float>"
)
SAMPLES_SCHEMA = "ID_1 bigint, ID_2 bigint, missing bigint, sex string, sample_block int, line_no bigint"


def make_inputs(spark, seed=7):
    # Samples and genotype probabilities are made up for the test.
    rng = random.Random(seed)
    # Block 1 has samples on lines 5, 3, 4 (file order is not id order); block 2 on lines 6, 7.
    samples = [(30, 30, 0, "1", 1, 5), (-2, -2, 0, "0", 1, 3), (10, 10, 0, "2", 1, 4), (40, 40, 0, "1", 2, 6), (20, 20, 0, "2", 2, 7)]
    per_block = {1: [-2, 10, 30], 2: [40, 20]}
    calls, expected = [], {}
    variants = [("1", 100, "rs1", "A", "G"), ("1", 100, "rs1", "A", "T"), ("1", 276, ".", "C", "CAAT"), ("2", 50, "rs9", "G", "G")]
    for ordinal, (chrom, pos, rsid, a1, a2) in enumerate(variants, start=1):
        for block, ids in per_block.items():
            probs = []
            for eid in ids:
                if rng.random() < 0.2:
                    probs += [None, None, None]
                    expected[(ordinal, eid)] = None
                else:
                    aa = rng.randint(0, 255)
                    ab = rng.randint(0, 255 - aa)
                    trip = [aa / 255, ab / 255, (255 - aa - ab) / 255]
                    probs += trip
                    expected[(ordinal, eid)] = trip
            calls.append((chrom, pos, rsid, f"{chrom}:{pos}", a1, a2, ordinal, block, len(ids), probs))
    return spark.createDataFrame(calls, CALLS_SCHEMA), spark.createDataFrame(samples, SAMPLES_SCHEMA), expected


def test_probabilities_match_brute_force(spark):
    calls, samples, expected = make_inputs(spark)
    got = {(r["file_ordinal"], r["eid"]): r for r in geno.genotype_probabilities(calls, samples).collect()}
    assert set(got) == set(expected)
    for key, trip in expected.items():
        row = got[key]
        if trip is None:
            assert (row["aa"], row["ab"], row["bb"]) == (None, None, None)
        else:
            assert [row["aa"], row["ab"], row["bb"]] == pytest.approx([round(float(f"{x:.9g}"), 4) for x in trip], abs=1e-4)


@pytest.mark.parametrize("digits", [0, 2, 4])
def test_rounding_gives_what_spark_gives(spark, digits):
    # Values are made up for the test: all places where the result changes, with the numbers next to them, and odd values.
    halfway = (np.arange(10**digits) + 0.5) / 10**digits
    single = halfway.astype(np.float32)
    near = [halfway, np.nextafter(halfway, 0), np.nextafter(halfway, 1), single, np.nextafter(single, np.float32(0)), np.nextafter(single, np.float32(1))]
    odd = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, -0.00001, -0.5, -2.34565, 1.0, 5e-324, 123456.78905, 1e9, 1e15 / 7, 1e300]
    values = [float(x) for part in near for x in part] + [k / 255 for k in range(256)] + odd
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    both = rows.select("x", geno.rounded(F.col("x"), digits).cast("string").alias("now"), F.round("x", digits).cast("string").alias("spark"))
    assert both.where("not (now <=> spark)").collect() == []


def test_probabilities_are_rounded_as_text_only_halfway(spark):
    calls, samples, _ = make_inputs(spark)
    plan = geno.genotype_probabilities(calls, samples)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("round(") == plan.count("ELSE round(") == 3


def test_allele_stats_and_call_rates(spark):
    calls, samples, expected = make_inputs(spark)
    stats = {r["file_ordinal"]: r for r in geno.variant_allele_stats(calls).collect()}
    for ordinal in range(1, 5):
        called = [t for (o, _), t in expected.items() if o == ordinal and t is not None]
        assert stats[ordinal]["n_samples"] == 5 and stats[ordinal]["n_called"] == len(called)
        if called:
            assert stats[ordinal]["alt_freq"] == pytest.approx(sum(t[1] + 2 * t[2] for t in called) / (2 * len(called)), abs=1e-6)
    rates = {r["eid"]: r for r in geno.sample_call_rate(calls, samples).collect()}
    for eid in (-2, 10, 30, 40, 20):
        n_called = sum(1 for (o, e), t in expected.items() if e == eid and t is not None)
        assert (rates[eid]["n_variants"], rates[eid]["n_called"]) == (4, n_called)


def test_index_and_length_check(spark):
    calls, _, _ = make_inputs(spark)
    index = {r["file_ordinal"]: r for r in geno.variant_index(calls).collect()}
    assert (index[2]["allele2"], index[2]["n_blocks"], index[2]["n_samples"]) == ("T", 2, 5)
    broken = calls.withColumn("probs", F.slice("probs", 1, 2))
    with pytest.raises(Exception, match="probability list length"):
        geno.variant_index(broken).collect()


def test_sample_order_is_gapless_file_order(spark):
    _, samples, _ = make_inputs(spark)
    assert [tuple(r) for r in geno.sample_order(samples).orderBy("idx").collect()] == [(1, -2), (2, 10), (3, 30), (4, 40), (5, 20)]


def test_global_ordinal_matches_sort(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10_000_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    out = with_global_ordinal(df, ["k"], F.floor(F.col("k") / 1_000_000), name="ord")
    assert sorted((r["ord"], r["k"]) for r in out.collect()) == list(enumerate(sorted(keys), start=1))


def rows_at_once(df):
    """How many rows each scan of ``df`` that reads lists or binary contents decodes at once."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    wide = [leaf for leaf in leaves if any(kind in leaf.schema().simpleString() for kind in ("array<", "binary"))]
    return [int(leaf.relation().sparkSession().conf().get("spark.sql.parquet.columnarReaderBatchSize")) for leaf in wide]


@pytest.fixture(scope="module")
def genotype_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("genotypes"))
    calls, samples, _ = make_inputs(spark)
    calls.coalesce(1).write.parquet(f"{folder}/variant_calls.parquet")
    samples.coalesce(1).write.parquet(f"{folder}/genotype_samples.parquet")
    return folder


def test_long_rows_are_read_a_few_at_once(spark, genotype_folder):
    before = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    calls = read_table(spark, genotype_folder, "variant_calls")
    assert rows_at_once(calls) == [ROWS_AT_ONCE]
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == before
    made, _, _ = make_inputs(spark)
    assert calls.schema == made.schema and sorted(calls.collect(), key=str) == sorted(made.collect(), key=str)


def test_probabilities_read_a_few_variants_at_once(spark, genotype_folder):
    assert rows_at_once(genotype_jobs.genotype_probabilities(spark, genotype_folder)) == [ROWS_AT_ONCE]


def test_index_reads_a_few_variants_at_once(spark, genotype_folder):
    assert rows_at_once(geno.load_genotype_index(genotype_jobs.calls_of(spark, genotype_folder))) == [ROWS_AT_ONCE]


def test_allele_stats_read_a_few_variants_at_once(spark, genotype_folder):
    assert rows_at_once(genotype_jobs.variant_allele_stats(spark, genotype_folder)) == [ROWS_AT_ONCE]


def test_call_rates_read_a_few_variants_at_once(spark, genotype_folder):
    assert rows_at_once(genotype_jobs.sample_call_rate(spark, genotype_folder)) == [ROWS_AT_ONCE]


def test_column_chunks_stay_inside_the_heap(spark, genotype_folder):
    index = geno.load_genotype_index(genotype_jobs.calls_of(spark, genotype_folder))
    options = index._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation().options()
    assert options.get("parquet.hadoop.vectored.io.enabled").get() == "false"


def builds_lists(df):
    """Whether a list function goes over the probabilities, which would hold an object for every sample of a variant."""
    return "lambdafunction" in df._jdf.queryExecution().optimizedPlan().toString()


def test_probabilities_are_taken_from_the_list_as_read(spark, genotype_folder):
    assert not builds_lists(genotype_jobs.genotype_probabilities(spark, genotype_folder))


def test_allele_stats_add_up_samples_as_read(spark, genotype_folder):
    assert not builds_lists(genotype_jobs.variant_allele_stats(spark, genotype_folder))
    # Calls are made up for the test: the first variant has an empty block beside a full one, the second has no samples at all.
    rows = [("1", 5, "r", "s", "A", "G", 1, 1, 0, []), ("1", 5, "r", "s", "A", "G", 1, 2, 2, [0.0, 1.0, 0.0, None, None, None]), ("1", 6, "r", "s", "A", "G", 2, 1, 0, [])]
    stats = geno.variant_allele_stats(spark.createDataFrame(rows, CALLS_SCHEMA)).orderBy("file_ordinal").collect()
    assert [tuple(r) for r in stats] == [(1, 2, 1, 0.5, 0.5), (2, 0, 0, None, None)]


def test_call_rates_count_samples_as_read(spark, genotype_folder):
    assert not builds_lists(genotype_jobs.sample_call_rate(spark, genotype_folder))


def test_stored_calls_are_read_a_few_at_once(spark, tmp_path):
    calls, _, _ = make_inputs(spark)
    stored = Store(spark, str(tmp_path)).write(calls, "received_calls")
    assert rows_at_once(stored) == [ROWS_AT_ONCE] and stored.count() == calls.count()
