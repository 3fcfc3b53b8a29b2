"""Locating and reading the Parquet tables of a study folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Rows that are decoded at once where a column holds lists or whole files: with 500,000 samples, a variant's row has 1.5 million values.
ROWS_AT_ONCE = 1


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files; where a column holds lists or binary contents, ``ROWS_AT_ONCE`` rows at a time, as Spark's 4,096 can
    exceed any memory.

    That number is a setting of the session that opens the files, so such files are opened by a session of their own, which reads
    files as the caller's does otherwise. The caller's settings stay as they are.

    Vectored reads are off for such files: each reading thread would keep a copy of its largest column chunk outside the heap.
    """
    plain = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not any(isinstance(f.dataType, (T.ArrayType, T.BinaryType)) for f in plain.schema.fields):
        return plain
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(("spark.sql.files.", "spark.sql.parquet.")):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(ROWS_AT_ONCE))
    rows = reader.read.option("parquet.hadoop.vectored.io.enabled", "false").schema(plain.schema).parquet(path)
    # A union with no rows makes the result one of the caller's session; the optimizer removes it.
    columns = [f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in rows.schema.fields]
    return spark.sql(f"select {', '.join(columns)} where false").union(rows)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return read_parquet(spark, table_path(folder, name))
