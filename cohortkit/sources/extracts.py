"""Typing raw wide extracts by their data dictionary, merging repeated columns and building the field catalog.

A raw extract has ``eid`` and one text column per (field, instance, slot) named ``cF_I_A``. Its dictionary
declares each column's type; the declared type, never the values, decides the Spark type. Dictionary rows
that were row-spanned in the source page carry no type or description and inherit the nearest earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Cell texts read as missing: the empty cell and pandas' default missing-value tokens, matched whole
# and case-sensitively.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null", "nan", "n/a", "#N/A", "<NA>", "None")

# Declared dictionary type -> Spark SQL type. Every other declared type is stored as text.
DECLARED_TO_SPARK = {
    "Integer": "int",
    "Continuous": "double",
    "Date": "timestamp_ntz",
    "Time": "timestamp_ntz",
}

# What a non-missing cell must look like to parse as its declared type, to its very end (a final line break is a fault).
_CELL_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?\z",
}

# A data-coding reference inside a dictionary description, with or without its link.
CODING_PATTERN = r"Uses data-coding\s*(?:<a[^>]*>)?\s*([0-9]+)"
CODING_CUT = "<br>Uses data-coding"
COLUMN_PATTERN = r"^c([0-9]+)_([0-9]+)_([0-9]+)$"
UDI_PATTERN = r"^([0-9]+)-([0-9]+)\.([0-9]+)$"


def spark_type_of(declared: str | None) -> str:
    return DECLARED_TO_SPARK.get(declared or "", "string")


def _sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(_sql_text(t) for t in NULL_TOKENS)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_cell_sql(name: str) -> str:
    """SQL for a cell with missing-value tokens mapped to NULL (other text unchanged)."""
    q = _quoted(name)
    return f"CASE WHEN {q} IN ({_TOKENS_SQL}) THEN CAST(NULL AS STRING) ELSE {q} END"


def null_cell(cell: Column | str) -> Column:
    """NULL for a missing-value token, the cell text unchanged otherwise.

    Given a column name, the expression is built as one SQL string (one call into the JVM, which
    matters for extracts with thousands of columns).
    """
    if isinstance(cell, str):
        return F.expr(null_cell_sql(cell))
    return F.when(cell.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def parse_dictionary(rows: DataFrame) -> DataFrame:
    """Clean dictionary rows: forward-fill type and description, extract the coding, cut the description.

    Input columns: dataset, row_no, udi, type, description. The fill runs within a dataset in ``row_no``
    order; the dictionary has one row per extract column, so it is small and its size is fixed.
    """
    filled = Window.partitionBy("dataset").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    type_ = F.last("type", ignorenulls=True).over(filled)
    description = F.last("description", ignorenulls=True).over(filled)
    coding = F.regexp_extract(description, CODING_PATTERN, 1)
    return rows.select(
        F.col("dataset"),
        F.col("row_no").cast("int").alias("row_no"),
        F.col("udi"),
        type_.alias("type"),
        F.regexp_replace(F.substring_index(description, CODING_CUT, 1), r"^\s+|\s+$", "").alias("description"),
        F.when(coding != "", coding.cast("bigint")).alias("coding"),
    )


def typed_cell_sql(name: str, spark_type: str, where: str) -> str:
    """SQL for a typed cell: missing tokens to NULL, then a checked cast; a cell that does not parse
    raises an error naming the column, the eid and the cell."""
    cell = null_cell_sql(name)
    if spark_type == "string":
        return cell
    message = _sql_text(f"cell of {where} does not parse as {spark_type} for eid ")
    return (
        f"CASE WHEN ({cell}) IS NULL THEN CAST(NULL AS {spark_type}) "
        f"WHEN {_quoted(name)} RLIKE {_sql_text(_CELL_PATTERNS[spark_type])} THEN CAST({_quoted(name)} AS {spark_type}) "
        f"ELSE CAST(raise_error(concat({message}, CAST(eid AS STRING), ': ', {_quoted(name)})) AS {spark_type}) END"
    )


def _fault_sql(name: str, spark_type: str, where: str) -> str:
    """SQL for what is wrong with a cell, or NULL."""
    q = _quoted(name)
    good = f"{q} RLIKE {_sql_text(_CELL_PATTERNS[spark_type])} AND try_cast({q} AS {spark_type}) IS NOT NULL"
    message = _sql_text(f"cell of {where} does not parse as {spark_type} for eid ")
    return f"CASE WHEN ({null_cell_sql(name)}) IS NOT NULL AND NOT ({good}) THEN concat({message}, CAST(eid AS STRING), ': ', {q}) END"


def typed_extract(raw: DataFrame, dataset: str, types: dict[str, str], keep: Sequence[str] | None = None, check: Sequence[str] = ()) -> DataFrame:
    """One ``select`` typing every kept column of a raw extract by its declared type.

    ``types`` maps column name to declared dictionary type; unlisted columns are text. ``keep`` restricts
    the output to the columns this extract owns after merging (default: all). Cells of the columns in ``check`` are
    checked too but left out: a person with a bad one fails like one with a bad cell that is kept.
    """
    names = [c for c in raw.columns if c != "eid"]
    if keep is not None:
        wanted = set(keep)
        names = [c for c in names if c in wanted]
    faults = [_fault_sql(c, spark_type_of(types.get(c)), f"{dataset}.{c}") for c in check if spark_type_of(types.get(c)) != "string"]
    eid = "CAST(eid AS BIGINT)"
    if faults:
        fault = f"coalesce({', '.join(faults)})"
        eid = f"CASE WHEN {fault} IS NULL THEN {eid} ELSE CAST(raise_error({fault}) AS BIGINT) END"
    exprs = [f"{eid} AS eid"]
    for name in names:
        sql = typed_cell_sql(name, spark_type_of(types.get(name)), f"{dataset}.{name}")
        exprs.append(f"{sql} AS {_quoted(name)}")
    return raw.selectExpr(*exprs)


def header_frame(spark: SparkSession, extracts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """The extracts' column lists (schema metadata only) as rows: table_name, load_rank, column_name."""
    rows = [
        (name, rank, column)
        for rank, (name, df) in enumerate(extracts)
        for column in df.columns
        if column != "eid"
    ]
    return spark.createDataFrame(rows, "table_name string, load_rank int, column_name string")


def build_catalog(headers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per loaded column; a column in several extracts belongs wholly to the first loaded.

    ``dictionary`` is the output of :func:`parse_dictionary`; its ``dataset`` names the extract.
    """
    parts = F.regexp_extract(F.col("column_name"), COLUMN_PATTERN, 0) != ""
    dict_cols = dictionary.select(
        F.col("dataset").alias("table_name"),
        F.regexp_replace("udi", UDI_PATTERN, "c$1_$2_$3").alias("column_name"),
        "type",
        "coding",
        "description",
    ).dropDuplicates(["table_name", "column_name"])
    first_loaded = Window.partitionBy("column_name").orderBy("load_rank")
    owned = (
        headers.join(dict_cols, ["table_name", "column_name"], "left")
        .withColumn("_pick", F.row_number().over(first_loaded))
        .where("_pick = 1")
    )
    return owned.select(
        "column_name",
        "table_name",
        F.when(parts, F.regexp_extract("column_name", COLUMN_PATTERN, 1)).alias("field_id"),
        F.when(parts, F.regexp_extract("column_name", COLUMN_PATTERN, 2).cast("bigint")).alias("inst"),
        F.when(parts, F.regexp_extract("column_name", COLUMN_PATTERN, 3).cast("bigint")).alias("arr"),
        "type",
        "coding",
        "description",
    )


def participants(typed: Iterable[DataFrame]) -> DataFrame:
    """Everyone present in any of the given extracts: a distinct union of ids."""
    frames = [df.select("eid") for df in typed]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.distinct()
