"""Events: the long form of every ``Categorical (multiple)`` column.

An event is a distinct (eid, field_id, instance, event code). Slots are dropped, so a code repeated
within one instance is one event. Each extract is scanned once: per (field, instance) the slot cells
become one de-duplicated array, and ``inline``/``explode`` emit the rows without any shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTIPLE = "Categorical (multiple)"

EVENTS_SCHEMA = "eid bigint, field_id int, instance int, event string"


def _groups(catalog_rows: Sequence[Mapping], table_name: str) -> dict[tuple[int, int], list[str]]:
    groups: dict[tuple[int, int], list[str]] = defaultdict(list)
    for r in catalog_rows:
        if r["table_name"] == table_name and r["type"] == MULTIPLE and r["field_id"] is not None:
            groups[(int(r["field_id"]), int(r["inst"]))].append(r["column_name"])
    return groups


def events_of(typed: DataFrame, table_name: str, catalog_rows: Sequence[Mapping]) -> DataFrame | None:
    """Events of one typed extract, or None when it owns no multiple-choice column."""
    groups = _groups(catalog_rows, table_name)
    if not groups:
        return None
    per_group = [
        F.struct(
            F.lit(field).alias("field_id"),
            F.lit(inst).alias("instance"),
            F.array_distinct(F.array_compact(F.array(*[F.col(f"`{c}`") for c in sorted(cols)]))).alias("codes"),
        )
        for (field, inst), cols in sorted(groups.items())
    ]
    return (
        typed.select("eid", F.inline(F.array(*per_group)))
        .select("eid", "field_id", "instance", F.explode("codes").alias("event"))
    )


def extract_events(typed: Mapping[str, DataFrame], catalog_rows: Sequence[Mapping]) -> DataFrame:
    """Events of all extracts. A (field, instance) split across extracts is de-duplicated after the union."""
    parts = []
    owners: dict[tuple[int, int], set[str]] = defaultdict(set)
    for name, df in typed.items():
        for key in _groups(catalog_rows, name):
            owners[key].add(name)
        part = events_of(df, name, catalog_rows)
        if part is not None:
            parts.append(part)
    if not parts:
        spark = next(iter(typed.values())).sparkSession
        return spark.createDataFrame([], EVENTS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if any(len(v) > 1 for v in owners.values()):
        out = out.distinct()
    return out
