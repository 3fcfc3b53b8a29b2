"""Text sinks: CSV, PLINK phenotype and BGENIE files, plus the JSON field list.

Values are rendered from their Spark type with built-in functions only:

* NULL becomes the missing token (``NA`` unless the caller chooses another; PLINK always ``NA``);
* integers print plainly; doubles with at most 15 significant digits, trailing zeros dropped, a whole
  value keeping ``.0`` and never an exponent;
* a timestamp at midnight prints as ``YYYY-MM-DD``, any other as ``YYYY-MM-DD HH:MM:SS``;
* text is unchanged, except that a field holding the separator, a double quote, CR or LF is quoted with
  inner quotes doubled.

Files are written as one text file with the header first. Funnelling all lines into one task is what a
single-file format requires, so it is the last step only, after every join and aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plain_from_digits_sql(negative: str, digits: str, point: str, whole_suffix: str) -> str:
    """SQL for the decimal text of 0.<digits> x 10^point (digits without trailing zeros), no exponent."""
    n = f"length({digits})"
    small = f"concat('0.', repeat('0', -({point})), {digits})"
    whole = f"concat({digits}, repeat('0', ({point}) - {n}), {_lit(whole_suffix)})"
    mixed = f"concat(substring({digits}, 1, {point}), '.', substring({digits}, ({point}) + 1, {n}))"
    body = f"CASE WHEN ({point}) <= 0 THEN {small} WHEN ({point}) >= {n} THEN {whole} ELSE {mixed} END"
    return f"CASE WHEN {negative} THEN concat('-', {body}) ELSE {body} END"


_SCI = r"^([0-9])\.([0-9]+)e([+-][0-9]+)$"
_JAVA_SCI = r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$"


def render_double_sql(x: str) -> str:
    """At most 15 significant digits, trailing zeros dropped, whole values keep ``.0``, no exponent."""
    sci = f"format_string('%.14e', abs({x}))"

    def part(i: int) -> str:
        return f"regexp_extract({sci}, {_lit(_SCI)}, {i})"

    digits = f"regexp_replace(concat({part(1)}, {part(2)}), '0+$', '')"
    text = _plain_from_digits_sql(f"({x} < 0)", digits, f"(CAST({part(3)} AS INT) + 1)", ".0")
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {x} = 0 THEN '0.0' ELSE {text} END"


def render_double_as_text_sql(x: str) -> str:
    """The shortest decimal that reads back exactly, without ``.0`` on whole values and without exponent."""
    s = f"CAST({x} AS STRING)"

    def part(i: int) -> str:
        return f"regexp_extract({s}, {_lit(_JAVA_SCI)}, {i})"

    digits = f"regexp_replace(concat({part(2)}, {part(3)}), '0+$', '')"
    from_sci = _plain_from_digits_sql(f"({part(1)} = '-')", digits, f"(length({part(2)}) + CAST({part(4)} AS INT))", "")
    plain = f"regexp_replace({s}, {_lit(r'\.0$')}, '')"
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {s} RLIKE {_lit(_JAVA_SCI)} THEN {from_sci} ELSE {plain} END"


def render_timestamp_sql(ts: str) -> str:
    return (
        f"CASE WHEN date_format({ts}, 'HH:mm:ss') = '00:00:00' THEN date_format({ts}, 'yyyy-MM-dd') "
        f"ELSE date_format({ts}, 'yyyy-MM-dd HH:mm:ss') END"
    )


def render_sql(x: str, data_type: T.DataType) -> str:
    """SQL for the text of a typed value in export files (NULL stays NULL)."""
    if isinstance(data_type, INTEGER_TYPES):
        return f"CAST({x} AS STRING)"
    if isinstance(data_type, FLOAT_TYPES):
        return render_double_sql(f"CAST({x} AS DOUBLE)")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return render_timestamp_sql(x)
    if isinstance(data_type, T.DateType):
        return f"date_format({x}, 'yyyy-MM-dd')"
    return f"CAST({x} AS STRING)"


def render_as_text_sql(x: str, data_type: T.DataType) -> str:
    """SQL for text the way a database casts values: full timestamps, shortest doubles, plain integers."""
    if isinstance(data_type, FLOAT_TYPES):
        return render_double_as_text_sql(f"CAST({x} AS DOUBLE)")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return f"date_format({x}, 'yyyy-MM-dd HH:mm:ss')"
    if isinstance(data_type, T.DateType):
        return f"date_format({x}, 'yyyy-MM-dd')"
    return f"CAST({x} AS STRING)"


def quote_sql(s: str, sep: str) -> str:
    """SQL wrapping a field that holds the separator, a double quote, CR or LF in quotes (inner quotes
    doubled)."""
    special = "[" + ("\\" + sep if sep in ".^$*+?()[]{}|\\-" else sep) + '"\r\n]'
    return f"CASE WHEN {s} RLIKE {_lit(special)} THEN concat('\"', replace({s}, '\"', '\"\"'), '\"') ELSE {s} END"


def render_double(name: str) -> Column:
    """Column rendering a double column for export files (see :func:`render_double_sql`)."""
    return F.expr(render_double_sql(_q(name)))


def render_double_as_text(name: str) -> Column:
    return F.expr(render_double_as_text_sql(_q(name)))


def render_timestamp(name: str) -> Column:
    return F.expr(render_timestamp_sql(_q(name)))


def quote_field(name: str, sep: str) -> Column:
    return F.expr(quote_sql(_q(name), sep))


def as_text_columns(df: DataFrame, keep: Sequence[str] = ("eid",)) -> DataFrame:
    """Every column except ``keep`` rendered as database text."""
    exprs = [
        _q(f.name) if f.name in keep else f"{render_as_text_sql(_q(f.name), f.dataType)} AS {_q(f.name)}"
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def line_sql(df: DataFrame, columns: Sequence[str], sep: str, missing: str) -> str:
    """SQL for one record: the rendered, quoted fields joined by the separator."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [f"coalesce({quote_sql(render_sql(_q(c), types[c]), sep)}, {_lit(missing)})" for c in columns]
    return f"concat_ws({_lit(sep)}, {', '.join(fields)})"


def header_line(names: Sequence[str], sep: str) -> str:
    return sep.join(names)


def csv_lines(df: DataFrame, missing: str = "NA", sep: str = ",") -> DataFrame:
    """(eid, line) of a result with ``eid`` first; the header is the column names."""
    return df.selectExpr("eid", f"{line_sql(df, df.columns, sep, missing)} AS line")


def plink_lines(df: DataFrame) -> DataFrame:
    """(eid, line): FID and IID both the eid, then the values, tab-separated, missing always ``NA``."""
    with_ids = df.select(F.col("eid").alias("FID"), F.col("eid").alias("IID"), *[c for c in df.columns if c != "eid"], F.col("eid").alias("_eid"))
    cols = [c for c in with_ids.columns if c != "_eid"]
    return with_ids.selectExpr("_eid AS eid", f"{line_sql(with_ids, cols, chr(9), 'NA')} AS line")


def plink_header(df: DataFrame) -> str:
    return header_line(["FID", "IID", *[c for c in df.columns if c != "eid"]], "\t")


def bgenie_lines(aligned: DataFrame, missing: str = "NA") -> DataFrame:
    """(idx, line) of a sample-aligned result: values only, space-separated, no id column."""
    cols = [c for c in aligned.columns if c not in ("idx", "eid")]
    return aligned.selectExpr("idx", f"{line_sql(aligned, cols, ' ', missing)} AS line")


def bgenie_header(aligned: DataFrame) -> str:
    return header_line([c for c in aligned.columns if c not in ("idx", "eid")], " ")


def write_lines(lines: DataFrame, order: str, header: str, path: str, one_file: bool = False) -> None:
    """Write the header, then the lines in ``order``, as text files under ``path``.

    Many tasks write a part each; the parts, joined in the order of their names, are the whole file. ``one_file`` leaves the
    writing to one task, for programs that take a single file.
    """
    _write_ordered({None: (lines, order, header)}, path, one_file)


def write_releases(outputs: dict[str, tuple[DataFrame, str, str]], path: str) -> dict[str, str]:
    """Write several outputs in one job: ``outputs`` maps a name to (lines, order column, header).

    Returns the folder of each, ``<path>/kind=<name>``, with ordered parts as of :func:`write_lines`.
    """
    _write_ordered(outputs, path)
    return {name: os.path.join(path, f"kind={name}") for name in outputs}


def _write_ordered(outputs: dict[str | None, tuple[DataFrame, str, str]], path: str, one_file: bool = False) -> None:
    spark = next(iter(outputs.values()))[0].sparkSession
    frames = []
    for name, (lines, order, header) in outputs.items():
        frames.append(spark.createDataFrame([(name, 0, None, header)], "kind string, _h int, _o bigint, line string"))
        frames.append(lines.select(F.lit(name).alias("kind"), F.lit(1).alias("_h"), F.col(order).cast("bigint").alias("_o"), "line"))
    both = reduce(DataFrame.unionByName, frames)
    place = ["kind", "_h", "_o"]
    dealt = both.repartition(1) if one_file else both.repartitionByRange(*place)
    ordered = dealt.sortWithinPartitions(*place)
    if None in outputs:
        ordered.select("line").write.mode("errorifexists").text(path)
    else:
        ordered.select("kind", "line").write.partitionBy("kind").mode("errorifexists").text(path)


def json_records(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, json): compact JSON objects with the given keys in order."""
    record = F.struct(*[F.col(c) for c in columns])
    return df.select(key, F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def refuse_json_for_phenotypes(fmt: str) -> None:
    """Phenotype results are tables of people; JSON export is offered for the field list only."""
    if fmt.lower() == "json":
        raise ValueError("phenotype queries cannot be exported as JSON; use csv, plink or bgenie")
