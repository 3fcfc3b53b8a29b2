"""Exact duplicates by deterministic naming: equal documents, and only those, get the same integer.

A text without its white space is cut into blocks of a fixed size. The distinct blocks that occur more than
once are sorted, and their places in that order are their names. Then adjacent names are paired and the
repeated pairs are named in the same way, until one name stands for a whole document. Texts are compared
themselves and not by a digest, so a match is never a collision. A block that occurs once proves that its
document has no copy, which therefore leaves at the first step. Hashes tell most such blocks, so only texts that may have
a copy are shuffled; what later steps shuffle is integers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import SPACE, row_key, settle, sifted

BLOCK_CHARS = 4096


def _named(parts: DataFrame, columns: list[str]) -> DataFrame:
    """``parts`` whose values in ``columns`` occur more than once, those values replaced by ``name``."""
    repeated = parts.groupBy(*columns).count().where("count > 1").select(*columns)
    names = settle(repeated.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()))
    return parts.join(names, columns).drop(*columns)


def _blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """``row``, its number of blocks ``n``, and each ``block`` with its ``place``. An empty text has one empty block."""
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]+", "")
    blocks = F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = texts.select("row", bare.alias("bare")).select("row", F.when(F.col("bare") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"))
    return cut.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block"))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row`` (see ``row_key``), ``level`` and ``name`` of every document that may have a copy.

    Documents are equal exactly if they agree in ``level`` and ``name``. Null texts count as empty ones, and
    all empty texts are equal. A document of ``n`` blocks takes log2(n) steps after the first.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    hashed = settle(_blocks(texts, block_chars).select("row", "n", F.xxhash64("block").alias("mark")))
    repeated = hashed.groupBy("mark").count().where("count > 1").select("mark")
    suspects = hashed.join(repeated, "mark").groupBy("row", "n").count().where("count >= n").select(F.xxhash64("row").alias("mark"))
    left = sifted(texts.withColumn("mark", F.xxhash64("row")), settle(suspects)).where("maybe").select("row", "text")
    named = settle(_named(settle(_blocks(left, block_chars)), ["block"]))
    done, level = [], 0
    while True:
        done.append(named.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = named.where("n > 1")
        if rest.isEmpty():
            break
        even = F.col("place") % 2 == 0
        pairs = (
            rest.groupBy("row", "n", F.expr("place div 2").alias("place"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
            # The last block of an odd number stands alone; a pair that lacks another block has no copy.
            .withColumn("right", F.when(F.expr("2 * place + 1 = n"), F.lit(-1)).otherwise(F.col("right")))
            .where("left is not null and right is not null")
            .withColumn("n", F.expr("(n + 1) div 2"))
        )
        named, level = settle(_named(pairs, ["left", "right"])), level + 1
    names = done[0]
    for more in done[1:]:
        names = names.union(more)
    return names.distinct()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row``, ``keep`` (the ``row`` that stays), ``group_size`` and ``times`` (how often the row itself is there) of every text with a copy.

    Of equal texts the one with the most characters before white space was removed stays, then the one with the
    smallest id (a null id is smallest). Of rows that repeat an id and a text, one stays.
    """
    rows = docs.select(row_key(id_col, text_col).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    repeated = settle(rows.where("times > 1"))
    names = settle(document_names(docs, id_col, text_col, block_chars).join(repeated, "row", "left").withColumn("times", F.coalesce("times", F.lit(1))))
    best = F.min(F.struct((-F.col("row.size")).alias("size"), F.col("row.id").alias("id"), F.col("row").alias("row")))
    groups = names.groupBy("level", "name").agg(F.sum("times").alias("group_size"), best.row.alias("keep"))
    return names.join(settle(groups.where("group_size > 1")), ["level", "name"]).select("row", "keep", "group_size", "times")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row has already, white space aside."""
    groups = settle(duplicate_groups(docs, id_col, text_col))
    marked = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row")).withColumn("mark", F.xxhash64("row"))
    found = sifted(marked, groups.where("row != keep or times > 1").select(F.xxhash64("row").alias("mark")))
    rest = found.where("maybe").join(groups.where("row != keep").select("row"), "row", "left_anti").dropDuplicates(["row"])
    return found.where("not maybe").select("doc.*").union(rest.select("doc.*"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every document which one of its equals stays, how many there are, and the digest of what was compared."""
    groups = settle(duplicate_groups(docs))
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]+", "")
    rows = docs.select("doc_id", row_key().alias("row"), F.sha2(bare, 256).alias("text_sha256"))
    # Repeated rows can't be told apart, so each takes a number, and only the first can stay.
    copy = F.when(F.col("times") > 1, F.row_number().over(Window.partitionBy("row").orderBy("text_sha256"))).otherwise(1)
    return rows.join(groups, "row", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | ((F.col("row") == F.col("keep")) & (copy == 1))).alias("kept"),
        "text_sha256",
    )
