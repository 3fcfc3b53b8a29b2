"""Side tables (per-person attributes such as genotype QC) and pair tables (kinship estimates).

A side table is keyed by ``eid``; its other columns become queryable fields named ``c<clean name>_0_0``.
A pair table has a composite key and no ``eid``, so it never owns phenotype columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.keys import key_violations


def clean_name(name: str) -> str:
    """Lower-case, each run of dots to ``_``, outer ``_`` trimmed."""
    return re.sub(r"\.+", "_", name.lower()).strip("_")


def field_name(name: str) -> str:
    """A side-table column as a queryable field: ``PC1`` -> ``cpc1_0_0``."""
    return f"c{clean_name(name)}_0_0"


def declared_type_of(data_type: T.DataType) -> str:
    """The catalog type of a side-table column: Integer, Continuous or Text."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "Integer"
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "Continuous"
    return "Text"


def side_table(raw: DataFrame, key: str = "eid") -> DataFrame:
    """Rename a side table's columns: the key keeps its cleaned name, others become ``c<name>_0_0``.

    Integer columns are widened to bigint, decimals to double, anything else to text, as the catalog
    knows only those three types.
    """
    cols = []
    for f in raw.schema.fields:
        kind = declared_type_of(f.dataType)
        target = {"Integer": "bigint", "Continuous": "double", "Text": "string"}[kind]
        name = clean_name(f.name) if clean_name(f.name) == clean_name(key) else field_name(f.name)
        cols.append(F.col(f"`{f.name}`").cast(target).alias(name))
    return raw.select(*cols)


def side_fields(table: DataFrame, table_name: str, key: str = "eid") -> DataFrame:
    """Catalog rows for a renamed side table: every column but the key, field_id equal to the name."""
    spark = table.sparkSession
    rows = [
        (f.name, table_name, f.name, declared_type_of(f.dataType))
        for f in table.schema.fields
        if f.name != clean_name(key)
    ]
    return spark.createDataFrame(rows, "column_name string, table_name string, field_id string, type string")


def register_side_fields(catalog: DataFrame, table: DataFrame, table_name: str, key: str = "eid") -> DataFrame:
    """Add a side table's fields to a catalog, replacing any earlier rows of the same table."""
    new = side_fields(table, table_name, key)
    kept = catalog.where(F.col("table_name") != table_name)
    return kept.unionByName(new, allowMissingColumns=True)


def pair_table(raw: DataFrame) -> DataFrame:
    """A pair table with lower-cased cleaned names and exact repeated rows dropped."""
    return raw.select([F.col(f"`{c}`").alias(clean_name(c)) for c in raw.columns]).distinct()


def load_side_table(raw: DataFrame, out_path: str | None = None, key: str = "eid") -> DataFrame:
    """Rename, check that the key is unique and never NULL, and optionally write the table."""
    table = side_table(raw, key)
    key_name = clean_name(key)
    bad = key_violations(table, [key_name]).limit(1).collect()
    if bad:
        raise ValueError(f"side table key {key_name} is NULL or repeated: {bad[0]['key_text']}")
    if out_path:
        table.write.mode("overwrite").parquet(out_path)
        table = table.sparkSession.read.parquet(out_path)
    return table


def load_pair_table(raw: DataFrame, keys: Sequence[str] = ("id1", "id2"), out_path: str | None = None):
    """Clean a pair table and report composite keys that still repeat after exact repeats are dropped.

    Returns ``(pairs, repeated_keys)``; both are lazy DataFrames. With ``out_path`` the pairs are written.
    """
    pairs = pair_table(raw)
    repeated = key_violations(pairs, list(keys))
    if out_path:
        pairs.write.mode("overwrite").parquet(out_path)
        pairs = pairs.sparkSession.read.parquet(out_path)
    return pairs, repeated
