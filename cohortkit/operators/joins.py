"""Join helpers: size-checked broadcasts and distributed ordinals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir

# Bytes of a lookup table we are willing to ship to every executor. Lookup tables here are code lists,
# code-to-ancestor maps and sample orders: they grow with the number of codes or samples, never with
# the number of events or genotype calls.
BROADCAST_MAX_BYTES = 128 << 20


def measured_bytes(df: DataFrame) -> int:
    """About the memory that the rows take in a join: eight bytes a column, a row's overhead, and the text itself."""
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    row = sum(texts, F.lit(16 + 8 * len(df.columns)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when its measured size is at most ``max_bytes``; otherwise the plain frame, so the
    join falls back to a shuffle join (with adaptive skew handling). Columns are numbers or text.

    With ``materialize`` the lookup is first checkpointed to the shared checkpoint folder, so a lookup
    derived by an expensive plan (such as a recursive closure) is computed once for the size check, the
    join and any other use.
    """
    if materialize:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def with_global_ordinal(df: DataFrame, order: Sequence[Column | str], bucket: Column, name: str = "ord") -> DataFrame:
    """Add a 1-based rank in a total order without gathering all rows into one task.

    ``bucket`` must be a coarse key that never decreases along the order (for example a position in
    megabases). Rows are counted per bucket (a small table, one row per bucket), prefix sums of those
    counts give each bucket's offset, and a window inside each bucket gives the local rank. Everything
    is deterministic, so a recomputed partition after an executor loss gets the same ranks.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        keyed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )
