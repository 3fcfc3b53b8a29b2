"""Code lists and code trees.

Flat codings have (data_coding, coding, meaning); trees add node_id, parent_id and a selectable flag, with
roots under parent 0. Values are kept as given: meanings keep their spaces, the text ``N/A`` stays text and
negative codes stay codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.keys import require_unique

CODINGS_SCHEMA = "data_coding bigint, coding string, meaning string, node_id bigint, parent_id bigint, selectable boolean"
CODING_KEY = ["data_coding", "coding", "meaning"]


def typed_codings(entries: DataFrame) -> DataFrame:
    """Typed codings: ``selectable`` Y/N becomes a boolean, NULL stays NULL."""
    sel = F.col("selectable")
    return entries.select(
        F.col("data_coding").cast("bigint").alias("data_coding"),
        F.col("coding").cast("string").alias("coding"),
        F.col("meaning").cast("string").alias("meaning"),
        F.col("node_id").cast("bigint").alias("node_id"),
        F.col("parent_id").cast("bigint").alias("parent_id"),
        F.when(sel == "Y", F.lit(True)).when(sel == "N", F.lit(False)).alias("selectable"),
    )


def read_coding_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``coding_<n>.tsv`` files: the id comes from the file name, a run of tabs is one separator.

    Two-column files are flat lists; five-column files are trees (node_id, parent_id, selectable).
    The header line of each file is dropped.
    """
    lines = spark.read.text(pattern).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"coding_(-?[0-9]+)\.tsv$", 1).cast("bigint").alias("data_coding"),
        F.split(F.regexp_replace("value", r"\r$", ""), "\t+").alias("parts"),
    )
    rows = lines.where(F.col("parts")[0] != "coding").select(
        "data_coding",
        F.col("parts")[0].alias("coding"),
        F.try_element_at("parts", F.lit(2)).alias("meaning"),
        F.try_element_at("parts", F.lit(3)).cast("bigint").alias("node_id"),
        F.try_element_at("parts", F.lit(4)).cast("bigint").alias("parent_id"),
        F.try_element_at("parts", F.lit(5)).alias("selectable"),
    )
    return typed_codings(rows)


def load_codings(entries: DataFrame, store=None) -> DataFrame:
    """Check the key (data_coding, coding, meaning) and publish the codings table (a new version)."""
    codings = typed_codings(entries)
    require_unique(codings, CODING_KEY, "codings")
    if store is not None:
        return store.write(codings, "codings")
    return codings
