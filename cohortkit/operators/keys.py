"""Key checks: find NULL or repeated keys in keyed inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]):
    """Key values joined by ``|``, ``NULL`` standing for a null part."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value that has a NULL part or occurs more than once: key_text, n_rows.

    A single partial/final aggregation on the key; only violating keys leave the aggregate.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | any_null).select(key_text(keys).alias("key_text"), "n_rows")


def report_key_violations(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Violations of several tables at once: table_name, key_name, key_text, n_rows."""
    out = None
    for table_name, df, keys in checks:
        part = key_violations(df, keys).select(
            F.lit(table_name).alias("table_name"), F.lit("|".join(keys)).alias("key_name"), "key_text", "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise if any key is NULL or repeated (one aggregation job)."""
    bad = key_violations(df, keys).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: key {'|'.join(keys)} is NULL or repeated ({bad[0]['key_text']})")
