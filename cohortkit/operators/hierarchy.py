"""Code trees: ancestor/descendant closure, descendant codes and roll-ups.

Traversal is on (data_coding, node_id); codes are never used as node ids, because node ids and codes are
separate number spaces and grouping nodes share a code such as ``-1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.session import checkpoint_dir



def tree_nodes(codings: DataFrame) -> DataFrame:
    """Nodes of tree codings: data_coding, node_id, parent_id, coding."""
    return (
        codings.where(F.col("node_id").isNotNull())
        .select("data_coding", "node_id", "parent_id", "coding")
        .dropDuplicates(["data_coding", "node_id", "parent_id", "coding"])
    )


def node_closure(codings: DataFrame) -> DataFrame:
    """One row per (data_coding, ancestor_id, descendant_id) with the shortest number of parent links.

    Each node is its own descendant at depth 0; parent id 0 is not a node. Known pairs are joined to each other until none
    is new or shorter, so the depth covered doubles with each step, and trees may be of any depth and have cycles.
    """
    checkpoint_dir(codings.sparkSession)
    nodes = tree_nodes(codings).select("data_coding", "node_id", "parent_id").distinct()
    own = nodes.select("data_coding", F.col("node_id").alias("ancestor_id"), F.col("node_id").alias("descendant_id"), F.lit(0).alias("depth"))
    parents = nodes.select("data_coding", F.col("node_id").alias("parent_id")).distinct()
    links = nodes.where("parent_id != 0").join(parents, ["data_coding", "parent_id"])
    links = links.select("data_coding", F.col("parent_id").alias("ancestor_id"), F.col("node_id").alias("descendant_id"), F.lit(1).alias("depth"))
    pair = ["data_coding", "ancestor_id", "descendant_id"]
    closure, size = own.union(links).groupBy(*pair).agg(F.min("depth").alias("depth")).checkpoint(), None
    while True:
        now = closure.agg(F.count(F.lit(1)), F.sum("depth")).first()
        if now == size:
            return closure
        upper = closure.select("data_coding", "ancestor_id", F.col("descendant_id").alias("via"), F.col("depth").alias("above"))
        lower = closure.select("data_coding", F.col("ancestor_id").alias("via"), "descendant_id", "depth")
        joined = upper.join(lower, ["data_coding", "via"]).groupBy(*pair).agg(F.min(F.col("above") + F.col("depth")).alias("depth"))
        closure, size = joined.checkpoint(), now


def descendant_codes(closure: DataFrame, codings: DataFrame) -> DataFrame:
    """(data_coding, ancestor_id, coding): the codes of every node at or below each node."""
    nodes = tree_nodes(codings).select("data_coding", F.col("node_id").alias("descendant_id"), "coding")
    return closure.join(nodes, ["data_coding", "descendant_id"]).select("data_coding", "ancestor_id", "coding").distinct()


def root_descendant_codes(closure: DataFrame, codings: DataFrame) -> DataFrame:
    """For every tree root, the distinct codes of the root and all its descendants."""
    roots = tree_nodes(codings).where(F.col("parent_id") == 0).select("data_coding", F.col("node_id").alias("ancestor_id"))
    return (
        descendant_codes(closure, codings)
        .join(roots, ["data_coding", "ancestor_id"], "left_semi")
        .select("data_coding", F.col("ancestor_id").alias("root_node_id"), "coding")
    )


def codes_under_nodes(closure: DataFrame, codings: DataFrame, data_coding: int, node_ids: Sequence[int]) -> DataFrame:
    """Codes of the given node ids and all their descendants: the children-codings lookup."""
    anchors = closure.where((F.col("data_coding") == data_coding) & F.col("ancestor_id").isin([int(n) for n in node_ids]))
    nodes = tree_nodes(codings).select("data_coding", F.col("node_id").alias("descendant_id"), "coding")
    return anchors.join(nodes, ["data_coding", "descendant_id"]).select("coding").distinct()


def node_prevalence(events: DataFrame, closure: DataFrame, codings: DataFrame, data_coding: int, fields: Sequence[int]) -> DataFrame:
    """People with an event (in ``fields``) coded at or below each node of a tree; 0 for nodes with none.

    Events are reduced to distinct (eid, code) first; the code-to-ancestors map is a fixed-size lookup
    (it grows with the tree, not with the data), checkpointed once and broadcast after a size check, so
    the frequent codes do not skew the join. The distinct count aggregates on (node, eid) before counting per node,
    so the root, which covers everyone, is not one hot group.
    """
    tree = tree_nodes(codings).where(F.col("data_coding") == data_coding)
    code_to_ancestor = (
        closure.where(F.col("data_coding") == data_coding)
        .join(tree.select(F.col("node_id").alias("descendant_id"), F.col("coding").alias("event")), "descendant_id")
        .select("event", F.col("ancestor_id").alias("node_id"))
        .distinct()
    )
    people = events.where(F.col("field_id").isin([int(f) for f in fields])).select("eid", "event").distinct()
    counts = (
        people.join(broadcast_if_small(code_to_ancestor, materialize=True), "event")
        .select("node_id", "eid")
        .distinct()
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("n_people"))
    )
    return (
        tree.select("node_id", "coding")
        .join(counts, "node_id", "left")
        .select("node_id", "coding", F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people"))
    )
