"""Relatedness pruning: from each close pair, exclude the member with the higher genotype missing rate.

Pairs are judged independently. A pair's members are matched to their QC rows with an equi-join on the
exploded member list (never a theta join on ``id1 = eid or id2 = eid``), and the choice is a window over
the pair key, so a person in many pairs does not form a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components

# Kinship at or above this value marks a pair as related (second degree or closer).
CLOSE_KINSHIP = 0.0883


def close_pairs(pairs: DataFrame, threshold: float = CLOSE_KINSHIP) -> DataFrame:
    """Pairs (id1, id2) with kinship at or above ``threshold``; columns are the cleaned pair-table names."""
    return pairs.where(F.col("kinship") >= threshold).select("id1", "id2")


def pair_members(pairs: DataFrame, qc: DataFrame, rate: str = "missing_rate") -> DataFrame:
    """Distinct (id1, id2, eid, missing_rate) for close pairs' members that have a QC row.

    ``qc`` has ``eid`` and a column named ``rate``. A self-pair matches its member once.
    """
    members = pairs.select("id1", "id2", F.explode(F.array_distinct(F.array("id1", "id2"))).alias("eid"))
    return (
        members.join(qc.select("eid", F.col(rate).alias("missing_rate")), "eid")
        .select("id1", "id2", "eid", "missing_rate")
        .distinct()
    )


def related_exclusions(members: DataFrame) -> DataFrame:
    """For each pair the member with the highest missing rate (NULL highest, ties to the smaller eid)."""
    w = Window.partitionBy("id1", "id2").orderBy(F.col("missing_rate").desc_nulls_first(), F.col("eid").asc())
    return members.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select("eid").distinct()


def families(pairs: DataFrame, threshold: float = CLOSE_KINSHIP) -> DataFrame:
    """``eid``, ``family_id`` (its smallest eid) and ``n_members`` of everyone with a close relative.

    A family is everyone connected through close relatives, over any number of steps. Self-pairs connect nobody, and a
    kinship that is not a number does not count.
    """
    close = close_pairs(pairs.where(~F.isnan("kinship")), threshold).where("id1 != id2")
    members = connected_components(close, "id1", "id2").select(F.col("node").alias("eid"), F.col("component").alias("family_id"))
    return members.join(members.groupBy("family_id").agg(F.count(F.lit(1)).alias("n_members")), "family_id").select("eid", "family_id", "n_members")
