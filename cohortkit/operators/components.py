"""Groups of items that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of a link; links have no direction.

    In each step a node takes the smallest label around it and then the label of that label, so labels travel along
    chains in leaps. Steps end when no label changes. Each one is checkpointed, which keeps the plan short and lets a step survive lost
    executors. Nulls link nothing.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node is not null and other is not null")
    both = both.union(both.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")).checkpoint()
    while True:
        around = both.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("around"))
        near = labels.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "around").alias("component"))
        leap = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = near.join(leap, "component").select("node", "before", F.col("further").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.where("component != before").isEmpty():
            return labels
