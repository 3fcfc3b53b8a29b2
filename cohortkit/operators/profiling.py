"""Data review: per-column presence counts, approximate quantiles, and the catalog grouped by field.

Each table is scanned once with one aggregation for all its columns; only one row per table reaches the
final aggregate, which is then unpivoted with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(wide: DataFrame, names: Sequence[str], value_cols: Sequence[Sequence[str]], out: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot one aggregated row: one output row per name, ``out`` columns from ``value_cols``."""
    parts = []
    for name, cols in zip(names, value_cols):
        parts.append(F.struct(F.lit(name).alias("column_name"), *[F.col(c).alias(o) for c, o in zip(cols, out)]))
    return wide.select(*keep, F.inline(F.array(*parts)))


def column_presence(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_present, n_rows) for the given columns of one table."""
    if not columns:
        return table.sparkSession.createDataFrame([], "column_name string, n_present bigint, n_rows bigint")
    aggs = [F.count(F.col(f"`{c}`")).alias(f"_p{i}") for i, c in enumerate(columns)]
    wide = table.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return _stack(wide, columns, [[f"_p{i}"] for i in range(len(columns))], ["n_present"], keep=["n_rows"]).select(
        "column_name", "n_present", "n_rows"
    )


def column_quantiles(table: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(column_name, n, q05, q50, q95); ranks are within n / accuracy of the exact percentile ranks."""
    if not columns:
        return table.sparkSession.createDataFrame([], "column_name string, n bigint, q05 double, q50 double, q95 double")
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"_n{i}"))
        aggs.append(F.percentile_approx(F.col(f"`{c}`").cast("double"), [0.05, 0.5, 0.95], accuracy).alias(f"_q{i}"))
    wide = table.agg(*aggs)
    stacked = _stack(wide, columns, [[f"_n{i}", f"_q{i}"] for i in range(len(columns))], ["n", "q"])
    return stacked.select("column_name", "n", F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q95"))


def group_field_columns(catalog: DataFrame) -> DataFrame:
    """One row per (field_id, inst): column names ordered by slot then name, and owning tables."""
    return catalog.where(F.col("field_id").isNotNull()).groupBy("field_id", "inst").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("arr", "column_name"))), lambda s: s["column_name"]).alias("columns"),
        F.array_sort(F.collect_set("table_name")).alias("tables"),
    )
