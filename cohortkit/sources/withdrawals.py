"""Consent withdrawals: an append-only set of withdrawn ids, and lists that reported a withdrawal late.

Each received list repeats most earlier ids; loading is idempotent, so a rerun, a subset of lists, or a
restart after a stop adds nothing that is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.store import Store

WITHDRAWN = "withdrawn"
WITHDRAWN_SCHEMA = "eid bigint"


def stored_withdrawals(store: Store) -> DataFrame:
    return store.read_appended(WITHDRAWN, WITHDRAWN_SCHEMA).select("eid")


def append_withdrawals(store: Store, lists: DataFrame) -> int:
    """Append ids of ``lists`` (any frame with ``eid``) not already stored; returns how many were new.

    New ids are found with an anti-join against the stored set and written in one append; a second run
    finds nothing new and writes nothing.
    """
    incoming = lists.select(F.col("eid").cast("bigint").alias("eid")).distinct()
    new = incoming.join(stored_withdrawals(store), "eid", "left_anti").cache()
    try:
        n = new.count()
        if n:
            store.append(new, WITHDRAWN)
    finally:
        new.unpersist()
    return n


def late_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """People whose withdrawal first appeared later than the list issued right after it.

    For each id with a recorded withdrawal time (earliest if several): ``due`` is the first list issued
    at or after it, ``first_seen`` the first list carrying the id; rows where ``first_seen > due``, with
    the number of lists issued in between (from ``due`` up to, not including, ``first_seen``).
    The received lists (one entry per file received) become one sorted array, attached to every person
    as a scalar subquery, so no join is needed.
    """
    lists = withdrawals.select("list_name", "issued_at").distinct()
    lists.agg(F.array_sort(F.collect_list(F.struct("issued_at", "list_name"))).alias("lists")).createOrReplaceTempView(
        "received_withdrawal_lists"
    )
    per_eid = withdrawals.groupBy("eid").agg(
        F.min("withdrawn_at").alias("withdrawn_at"), F.min("issued_at").alias("first_seen")
    ).where(F.col("withdrawn_at").isNotNull())
    joined = per_eid.withColumn("lists", F.expr("(select lists from received_withdrawal_lists)"))
    due = F.array_min(F.transform(F.filter("lists", lambda x: x["issued_at"] >= F.col("withdrawn_at")), lambda x: x["issued_at"]))
    with_due = joined.withColumn("due", due)
    late = F.size(F.filter("lists", lambda x: (x["issued_at"] >= F.col("due")) & (x["issued_at"] < F.col("first_seen"))))
    return with_due.where(F.col("first_seen") > F.col("due")).select(
        "eid", "withdrawn_at", "due", "first_seen", late.cast("bigint").alias("lists_late")
    )


def load_withdrawal_files(store: Store, pattern: str) -> int:
    """Append the ids of header-less withdrawal list files (one id per line) to the stored set."""
    from cohortkit.sources.files import read_withdrawal_files

    return append_withdrawals(store, read_withdrawal_files(store.spark, pattern))
