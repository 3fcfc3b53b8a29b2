"""Mixing sources to target weights, exact to the word.

Documents get random keys from a hash, and each source is read in the order of its keys. Word counts are summed
per source and key range; running sums over those ranges find the one in which a source's budget ends, and only
the documents of that range are sorted to find the exact place. A source with a budget above its size is
repeated in whole epochs first. So no source is ever gathered in one task, however large it is, and the
documents themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import SPACE, settle

# A source's keys are split into this many ranges (a power of two).
RANGE_BITS = 12


def word_count(text: str | Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACE}]+")).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the given weights dealt to the sources in their order, null last, again and again."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source", dealt.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``: ``share`` of all words dealt by weight.

    No target exceeds ``max_epochs`` times its source; what is above goes to the others by weight. Sources without a
    positive weight get nothing. Both tables have one row per source.
    """
    known = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    most = F.col("source_size") * float(max_epochs)
    # In the order in which sources fill up, each row has the words per weight left when all before it are full.
    # The largest such level is the one at which the budget is spent.
    order = Window.orderBy(F.when(F.col("weight") > 0, most / F.col("weight")).asc_nulls_last(), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(F.when(F.col("weight") > 0, most)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(F.col("weight") > 0, (F.col("budget") - full) / left)
    return (
        known.withColumn("budget", budget)
        .withColumn("level", level)
        .withColumn("level", F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0)))
        .select("source", "source_size", F.least(most, F.col("level") * F.col("weight")).alias("target"))
    )


def mixed_words(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Each row as the struct ``doc``, with ``size`` (words), ``source_size``, ``target`` and ``taken`` (words to take).

    ``taken`` counts repeats: 2.5 times the size asks for the document twice and its first half again. The words
    taken from a source add up to its rounded target; at most one document of a source is taken in part. Which
    ones are taken depends on the seed, the ids and the texts alone. Null sources form a source, null texts have
    no words, and repeated rows are taken in equal parts. ``weights`` is a table of source and weight, or weights
    for the sorted sources in turn.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(F.col(source_col).alias("source"), key.alias("key"), word_count(text_col).alias("size"))
    ranged = F.shiftright("key", 64 - RANGE_BITS)
    ranges = settle(rows.groupBy("source", ranged.alias("range")).agg(F.sum("size").alias("words")))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = cycled_weights(sizes, weights)
    whole = F.round("target").cast("long")
    targets = settle(
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0))
        .withColumn("rest", whole - F.col("epochs") * F.col("source_size"))
    )
    # The range, and within it the key, where the words of the last, partial epoch end.
    before = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    ends = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    last_range = settle(
        ranges.withColumn("before", F.coalesce(F.sum("words").over(before.orderBy("range")), F.lit(0)))
        .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
        .where(ends)
        .select("r.source", "range", (F.col("rest") - F.col("before")).alias("rest"))
    )
    last_key = settle(
        rows.alias("d").join(last_range.alias("r"), F.expr("d.source <=> r.source") & (ranged == F.col("range")))
        .groupBy("r.source", "key", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before.orderBy("key")), F.lit(0)))
        .where(ends)
        .select("source", F.col("key").alias("last_key"), "words", (F.col("rest") - F.col("before")).alias("part"))
    )
    plan = settle(
        targets.alias("t").join(last_key.alias("k"), F.expr("t.source <=> k.source"), "left")
        .select("t.source", "source_size", "target", "epochs", "last_key", "words", "part")
    )
    read = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).alias("source"), key.alias("key"), word_count(text_col).alias("size")
    ).alias("d")
    partial = (
        F.when(F.col("key") < F.col("last_key"), F.col("size"))
        .when(F.col("key") == F.col("last_key"), F.expr("size * part div words"))
        .otherwise(0)
    )
    return read.join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "doc", "size", "source_size", "target", (F.col("epochs") * F.col("size") + partial).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame | Sequence[float], text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken, a partial one cut after its last word taken."""
    mixed = mixed_words(docs, weights, text_col=text_col, **options).where("taken > 0")
    text = F.col("doc").getField(text_col)
    words = F.regexp_extract_all(text, F.lit(rf"[{SPACE}]*+[^{SPACE}]++"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.expr("taken % size").cast("int")), "")
    copies = F.array_repeat(text, F.expr("taken div size").cast("int"))
    texts = F.when(F.expr("taken % size > 0"), F.concat(copies, F.array(cut))).otherwise(copies)
    columns = [F.col("copy") if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return mixed.select("doc", F.explode(texts).alias("copy")).select(*[c.alias(n) for c, n in zip(columns, docs.columns)])


def source_mix(docs: DataFrame) -> DataFrame:
    """One and a half times the corpus, its sources weighing 5, 2 and 1 in turn and none read more than twice."""
    return mixed_words(docs, (5, 2, 1), share=1.5).select("doc.doc_id", "size", "source_size", "target", "taken")
