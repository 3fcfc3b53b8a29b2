"""Genotype jobs: variant index, decoded probabilities, range selections, per-variant and per-sample
call statistics, and cohort dosages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import variants as var
from cohortkit.operators.association import association_scan
from cohortkit.plans.phenotype_jobs import QC_COHORT_FILTERS, QC_EXCLUSIONS_SQL, qc_cohort, qc_study
from cohortkit.session import checkpoint_dir
from cohortkit.sources import genotype_files as gf
from cohortkit.sources import genotypes as geno
from cohortkit.sources import indexed_genotypes as indexed
from cohortkit.sources.genotype_ranges import cut_ids
from cohortkit.sources.store import Store, fresh_folder, study_store
from cohortkit.sources.tables import read_table

OUTPUT_COLUMNS = ["file_ordinal", "chromosome", "position", "rsid", "allele1", "allele2", "ord"]


def calls_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "variant_calls")


def samples_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "genotype_samples")


def load_genotype_index(spark: SparkSession, folder: str) -> DataFrame:
    """One index row per variant, published by chromosome and sorted by position."""
    store = Store(spark, fresh_folder(spark, "variants"))
    return geno.load_genotype_index(calls_of(spark, folder), store)


def genotype_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """aa, ab, bb per variant and sample, rounded to 4 places, with the sample's participant id."""
    return geno.genotype_probabilities(calls_of(spark, folder), samples_of(spark, folder))


def select_range(spark: SparkSession, folder: str, chromosome: str, start: int | None, stop: int | None) -> DataFrame:
    """Variants of a chromosome within inclusive bounds (open where a bound is missing or 0), ranked."""
    chosen = var.distinct_variants(calls_of(spark, folder), var.in_range(chromosome, start, stop))
    return var.ranked(chosen).select(*OUTPUT_COLUMNS)


def variants_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Chromosome 1 variants between 10 and 60 megabases."""
    return select_range(spark, folder, "1", 10_000_000, 60_000_000)


def variants_open_range(spark: SparkSession, folder: str) -> DataFrame:
    """Chromosome 22 variants up to 20 megabases (no lower bound)."""
    return select_range(spark, folder, "22", None, 20_000_000)


def select_ranges(calls: DataFrame, lines: list[str]) -> DataFrame:
    """Variants inside any ``CC:start-stop`` range line, ranked in genome order."""
    spark = calls.sparkSession
    ranges = spark.createDataFrame(var.parse_range_lines(lines), "chromosome string, lo bigint, hi bigint")
    return var.ranked(var.variants_in_ranges(calls, ranges)).select(*OUTPUT_COLUMNS)


def select_ids(calls: DataFrame, ids: DataFrame) -> DataFrame:
    """Variants named in an id list (column ``rsid``), ranked in genome order."""
    return var.ranked(var.variants_by_ids(calls, ids)).select(*OUTPUT_COLUMNS)


def export_genotype_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Chromosome 1 variants between 10 and 60 megabases, with all samples, written as BGEN shards in
    genome order; returns the variants as read back from the written files."""
    calls = calls_of(spark, folder)
    chosen = calls.where(var.in_range("1", 10_000_000, 60_000_000))
    out = fresh_folder(spark, "genotype_subset")
    manifest = gf.write_bgen_shards(chosen, geno.sample_order(samples_of(spark, folder)), out)
    shards = [r["shard"] for r in manifest.orderBy("first_ordinal").collect()]
    if not shards:
        return spark.createDataFrame([], gf.CALLS_SCHEMA).select(*OUTPUT_COLUMNS[:-1], F.lit(0).alias("ord"), "n_samples")
    back = gf.read_bgen(spark, shards)
    return back.select(*OUTPUT_COLUMNS[:-1], F.col("file_ordinal").cast("int").alias("ord"), "n_samples")


def export_gen_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every variant with all samples as GEN text lines, written by many tasks in parts whose names follow the genome; returns
    (file_ordinal, line)."""
    checkpoint_dir(spark)
    lines = gf.gen_lines(calls_of(spark, folder)).checkpoint()
    out = fresh_folder(spark, "gen_text")
    place = [var.chromosome_number(F.col("chromosome")), "position", "file_ordinal"]
    lines.repartitionByRange(*place).sortWithinPartitions(*place).select("line").write.text(out)
    return lines.select("file_ordinal", "line")


def read_genotype_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every variant of the received genotype files, decoded and published."""
    calls = indexed.read_indexed(read_table(spark, folder, "genotype_files"), read_table(spark, folder, "genotype_file_index"))
    return study_store(spark, folder).write(calls, "received_calls")


# Regions to cut out of the received genotype files: request, chromosome, first and last position (None: open).
REGIONS = [(1, 1, 10_000_000, 150_000_000), (2, 7, None, 90_000_000), (3, 20, 20_000_000, None), (4, 22, None, None), (5, 19, None, None)]


def genotype_region_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A genotype file for each requested region and sample block, with its size and checksum; missing chromosomes are reported."""
    requests = spark.createDataFrame(REGIONS, "request int, chromosome int, first bigint, last bigint")
    files, index = read_table(spark, folder, "genotype_files"), read_table(spark, folder, "genotype_file_index")
    written = indexed.write_regions(files, index, requests, fresh_folder(spark, "regions"))
    return study_store(spark, folder).write(written, "region_files")


def genotype_id_files(ids: DataFrame, listing: DataFrame, index: DataFrame, root: str) -> DataFrame:
    """A genotype file for each of the chromosomes 1 to 22 and each sample block with the variants named in ``ids`` (column ``rsid``).

    The received files lie under ``<root>/<sample_block>/``; they are copied by byte ranges, never decoded. Missing chromosomes are reported.
    """
    spark = ids.sparkSession
    chromosomes = spark.range(1, 23).select(F.col("id").cast("int").alias("chromosome"))
    written = cut_ids(ids, chromosomes, listing, index, root, fresh_folder(spark, "id_files"))
    return Store(spark, fresh_folder(spark, "id_requests")).write(written.drop("request"), "id_files")


def variant_allele_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant: samples, called samples, alternate allele frequency and call rate."""
    return geno.variant_allele_stats(calls_of(spark, folder))


def sample_call_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per genotype sample: variants, called variants and call rate."""
    return geno.sample_call_rate(calls_of(spark, folder), samples_of(spark, folder))


def cohort_dosages(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate-allele dosages of chromosome 1 up to 30 megabases for the QC cohort."""
    calls = calls_of(spark, folder).where(var.in_range("1", None, 30_000_000))
    cohort = qc_cohort(spark, folder).select("eid")
    probs = geno.genotype_probabilities(calls, samples_of(spark, folder), digits=None, members=cohort)
    return probs.select("file_ordinal", "eid", geno.dosage(F.col("ab"), F.col("bb")).alias("dosage"))


# Covariates of association scans: sex, age at the first visit and ten ancestry components.
SCAN_COVARIATES = {"sex": "try_cast(c11_0_0 as double)", "age": "c14_0_0"} | {f"pc{i}": f"cpc{i}_0_0" for i in range(1, 11)}


def variant_association_scan(spark: SparkSession, folder: str) -> DataFrame:
    """How height goes with the dosage of every variant in the QC cohort, adjusted for sex, age and ancestry."""
    columns = {"height": "c25_0_0"} | SCAN_COVARIATES
    people = qc_study(spark, folder).query([f"{text} as {name}" for name, text in columns.items()], filters=QC_COHORT_FILTERS)
    slots = geno.sample_slots(samples_of(spark, folder))
    scan = association_scan(calls_of(spark, folder), slots, people, "height", list(SCAN_COVARIATES))
    return study_store(spark, folder).write(scan, "height_scan", sort_by=["file_ordinal"])


# DuckDB statements of the results above, over the raw tables, as independent checks.

SLOTS_SQL = """
slots AS (SELECT ID_1 AS eid, sample_block, row_number() OVER (PARTITION BY sample_block ORDER BY line_no) - 1 AS j
          FROM genotype_samples),
triples AS (
  SELECT file_ordinal, sample_block, j,
         CAST(probs[3 * j + 1] AS DOUBLE) AS aa, CAST(probs[3 * j + 2] AS DOUBLE) AS ab, CAST(probs[3 * j + 3] AS DOUBLE) AS bb
  FROM (SELECT file_ordinal, sample_block, probs, unnest(range(n_samples)) AS j FROM variant_calls))"""

LOAD_GENOTYPE_INDEX_SQL = """
SELECT file_ordinal, any_value(chromosome), any_value(position), any_value(rsid), any_value(snpid),
       any_value(allele1), any_value(allele2), count(*) AS n_blocks, sum(n_samples) AS n_samples
FROM variant_calls GROUP BY file_ordinal
"""

GENOTYPE_PROBABILITIES_SQL = f"""
WITH {SLOTS_SQL}
SELECT t.file_ordinal, s.eid, round(t.aa, 4), round(t.ab, 4), round(t.bb, 4)
FROM triples t JOIN slots s ON s.sample_block = t.sample_block AND s.j = t.j
"""

VARIANT_ALLELE_STATS_SQL = f"""
WITH {SLOTS_SQL},
called AS (
  SELECT file_ordinal, count(*) FILTER (WHERE aa IS NOT NULL AND ab IS NOT NULL AND bb IS NOT NULL) AS n_called,
         sum(ab + 2 * bb) FILTER (WHERE aa IS NOT NULL AND ab IS NOT NULL AND bb IS NOT NULL) AS dose
  FROM triples GROUP BY file_ordinal),
totals AS (SELECT file_ordinal, sum(n_samples) AS n_samples FROM variant_calls GROUP BY file_ordinal)
SELECT t.file_ordinal, t.n_samples, coalesce(c.n_called, 0) AS n_called,
       CASE WHEN c.n_called > 0 THEN c.dose / (2 * c.n_called) END AS alt_freq,
       CASE WHEN t.n_samples > 0 THEN coalesce(c.n_called, 0) / t.n_samples END AS call_rate
FROM totals t LEFT JOIN called c ON c.file_ordinal = t.file_ordinal
"""

SAMPLE_CALL_RATE_SQL = f"""
WITH {SLOTS_SQL},
per_slot AS (
  SELECT sample_block, j, count(*) AS n_variants,
         count(*) FILTER (WHERE aa IS NOT NULL AND ab IS NOT NULL AND bb IS NOT NULL) AS n_called
  FROM triples GROUP BY sample_block, j)
SELECT s.eid, coalesce(p.n_variants, 0), coalesce(p.n_called, 0),
       CASE WHEN p.n_variants > 0 THEN p.n_called / p.n_variants END
FROM slots s LEFT JOIN per_slot p ON p.sample_block = s.sample_block AND p.j = s.j
"""

VARIANTS_IN_RANGE_SQL = """
SELECT file_ordinal, chromosome, position, rsid, allele1, allele2,
       CAST(row_number() OVER (ORDER BY position, file_ordinal) AS INTEGER) AS ord
FROM (SELECT DISTINCT file_ordinal, chromosome, position, rsid, allele1, allele2 FROM variant_calls
      WHERE chromosome = '1' AND position BETWEEN 10000000 AND 60000000)
"""

VARIANTS_OPEN_RANGE_SQL = """
SELECT file_ordinal, chromosome, position, rsid, allele1, allele2,
       CAST(row_number() OVER (ORDER BY position, file_ordinal) AS INTEGER) AS ord
FROM (SELECT DISTINCT file_ordinal, chromosome, position, rsid, allele1, allele2 FROM variant_calls
      WHERE chromosome = '22' AND position <= 20000000)
"""

COHORT_DOSAGES_SQL = f"""
WITH {QC_EXCLUSIONS_SQL}, {SLOTS_SQL},
region AS (SELECT DISTINCT file_ordinal FROM variant_calls WHERE chromosome = '1' AND position <= 30000000)
SELECT t.file_ordinal, s.eid, t.ab + 2 * t.bb AS dosage
FROM triples t JOIN region r ON r.file_ordinal = t.file_ordinal
JOIN slots s ON s.sample_block = t.sample_block AND s.j = t.j
WHERE s.eid IN (SELECT eid FROM cohort)
"""
