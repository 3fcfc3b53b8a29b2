"""Export jobs: CSV, PLINK, sample-aligned BGENIE, JSON field list, database-text sections, the release.

Every file job writes its lines, header first, into a fresh folder under the store root and returns the same lines as
(key, line) rows. Large results are written in ordered parts by many tasks; jobs for programs that take one file write one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.keys import require_unique
from cohortkit.plans.load_jobs import FIELD_LIST_CTE, list_fields
from cohortkit.plans.phenotype_jobs import release_section
from cohortkit.plans.study import Study
from cohortkit.session import checkpoint_dir
from cohortkit.sinks import text
from cohortkit.sources import genotypes as geno
from cohortkit.sources.store import fresh_folder
from cohortkit.sources.tables import read_table

CSV_COLUMNS = ["c12_0_0 as birth_year", "c25_0_0 as height", "c42_0_0 as cigs", "c73_0_0 as occupation", "c17_0_0 as visit0"]


def computed_once(lines: DataFrame) -> DataFrame:
    """The lines, kept in the checkpoint folder, so that what is counted, written and returned is one and the same."""
    checkpoint_dir(lines.sparkSession)
    return lines.checkpoint()


def write_csv(result: DataFrame, path: str, missing: str = "NA", one_file: bool = False) -> DataFrame:
    """Comma-separated text with ``eid`` first and one header line; returns (eid, line)."""
    lines = computed_once(text.csv_lines(result, missing))
    text.write_lines(lines, "eid", text.header_line(result.columns, ","), path, one_file)
    return lines


def write_plink(result: DataFrame, path: str, one_file: bool = False) -> DataFrame:
    """Tab-separated PLINK phenotype text (FID, IID, values; missing always NA); returns (eid, line)."""
    lines = computed_once(text.plink_lines(result))
    text.write_lines(lines, "eid", text.plink_header(result), path, one_file)
    return lines


def align(result: DataFrame, samples: DataFrame) -> DataFrame:
    """Every genotype sample once, in file order (idx), with the result's values where its eid has them.

    People without genotypes are dropped; samples absent from the result (filtered out, not in the
    data, redacted negative ids) get NULLs. The result must have one row per eid.
    """
    order = geno.sample_order(samples)
    values = [c for c in result.columns if c != "eid"]
    return order.join(result, "eid", "left").select("idx", "eid", *values)


def write_bgenie(aligned: DataFrame, path: str, n_samples: int, missing: str = "NA") -> DataFrame:
    """One file of space-separated values without ids, one line per sample in idx order; checks the line count."""
    lines = computed_once(text.bgenie_lines(aligned, missing))
    n_lines = lines.count()
    if n_lines != n_samples:
        raise ValueError(f"aligned output has {n_lines} lines for {n_samples} genotype samples")
    text.write_lines(lines, "idx", text.bgenie_header(aligned), path, one_file=True)
    return lines


def write_phenotypes(
    result: DataFrame, path: str, fmt: str = "plink", missing: str = "NA", samples: DataFrame | None = None
) -> DataFrame:
    """Write a phenotype result in one of the supported formats; PLINK is the default.

    ``csv`` honours ``missing``; ``plink`` always writes ``NA``; ``bgenie`` needs the genotype sample
    table and aligns to it; ``json`` is refused (JSON is offered for the field list only).
    """
    text.refuse_json_for_phenotypes(fmt)
    kind = fmt.lower()
    if kind == "csv":
        return write_csv(result, path, missing)
    if kind == "plink":
        return write_plink(result, path)
    if kind == "bgenie":
        if samples is None:
            raise ValueError("bgenie output needs the genotype sample table")
        return write_bgenie(align(result, samples), path, samples.count(), missing)
    raise ValueError(f"unknown format {fmt!r}; use csv, plink or bgenie")


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Core-extract columns written as CSV with 'NA' for missing values."""
    result = Study.from_folder(spark, folder).query(CSV_COLUMNS)
    return write_csv(result, fresh_folder(spark, "export_csv"), one_file=True)


def export_missing_code(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export with '-999' for every missing value."""
    result = Study.from_folder(spark, folder).query(["c12_0_0 as birth_year", "c25_1_0 as height1", "c42_0_0 as cigs"])
    return write_csv(result, fresh_folder(spark, "export_missing"), missing="-999")


def export_plink(spark: SparkSession, folder: str) -> DataFrame:
    """Core-extract columns in the PLINK phenotype format."""
    result = Study.from_folder(spark, folder).query(["c12_0_0 as birth_year", "c25_0_0 as height", "c42_0_0 as cigs"])
    return write_plink(result, fresh_folder(spark, "export_plink"))


def aligned_sex_height(spark: SparkSession, folder: str) -> DataFrame:
    result = Study.from_folder(spark, folder).query(["c11_0_0 as sex", "c25_0_0 as height"], filters=["c14_0_0 >= 50"])
    return align(result, read_table(spark, folder, "genotype_samples"))


def align_to_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and height of people aged 50 or more, aligned to the genotype sample order."""
    return aligned_sex_height(spark, folder)


def export_bgenie(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned sex and height as a BGENIE phenotype file."""
    samples = read_table(spark, folder, "genotype_samples")
    return write_bgenie(aligned_sex_height(spark, folder), fresh_folder(spark, "export_bgenie"), samples.count())


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """The field list as JSON records (phenotype results refuse this format)."""
    records = text.json_records(list_fields(spark, folder), "column_name", ["column_name", "type"])
    records.select("json").write.mode("errorifexists").text(fresh_folder(spark, "export_json"))
    return records


def render_text(spark: SparkSession, folder: str) -> DataFrame:
    """A non-simple section whose values come back as database text."""
    section = Study.from_folder(spark, folder).section(
        {"visit0": "c17_0_0", "drawn": "c71_0_0", "height": "c25_0_0", "birth": "c12_0_0"}
    )
    return text.as_text_columns(section)


def study_release(spark: SparkSession, folder: str) -> DataFrame:
    """The release table written as CSV, PLINK and sample-aligned BGENIE files; returns the table.

    The table is materialised once as Parquet and the three outputs are written from that copy by one job, in ordered
    parts, so they agree even if an executor is lost in between.
    """
    out = fresh_folder(spark, "release")
    release_section(spark, folder).write.mode("errorifexists").parquet(os.path.join(out, "table"))
    table = spark.read.parquet(os.path.join(out, "table"))
    require_unique(table.select("eid"), ["eid"], "release table")
    samples = read_table(spark, folder, "genotype_samples")
    aligned = align(table, samples)
    n_samples = samples.count()
    if aligned.count() != n_samples:
        raise ValueError("aligned release does not have one line per genotype sample")
    text.write_releases(
        {
            "csv": (text.csv_lines(table), "eid", text.header_line(table.columns, ",")),
            "plink": (text.plink_lines(table), "eid", text.plink_header(table)),
            "bgenie": (text.bgenie_lines(aligned), "idx", text.bgenie_header(aligned)),
        },
        os.path.join(out, "files"),
    )
    return table.select("eid", "sex", "smoking_status", "fev1_fvc_ratio", "heart_case", F.col("ch1").cast("int").alias("ch1"))


ALIGN_TO_SAMPLES_SQL = """
WITH core AS (
  SELECT eid,
    CASE WHEN c11_0_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c11_0_0 END AS sex,
    CAST(CASE WHEN c25_0_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c25_0_0 END AS DOUBLE) AS height,
    CAST(CASE WHEN c14_0_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c14_0_0 END AS INTEGER) AS age
  FROM basket_core),
result AS (SELECT eid, sex, height FROM core WHERE age >= 50),
samples AS (SELECT row_number() OVER (ORDER BY line_no) AS idx, ID_1 AS eid FROM genotype_samples)
SELECT s.idx, s.eid, r.sex, r.height FROM samples s LEFT JOIN result r ON r.eid = s.eid
"""

EXPORT_JSON_SQL = f"""
WITH {FIELD_LIST_CTE}
SELECT column_name, to_json({{'column_name': column_name, 'type': type}}) AS json FROM field_list
"""
