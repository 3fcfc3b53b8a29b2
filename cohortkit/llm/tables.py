"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir

# Texts that Python workers get at once, in bytes. Counted in rows alone, a batch of long documents could fill an executor.
BATCH_BYTES = 4 << 20
# The ASCII white space that separates words, as a character class of regular expressions.
SPACE = r"\x20\x09-\x0D"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of a corpus folder. The session's Arrow batches are limited to ``BATCH_BYTES`` from then on."""
    return in_small_batches(spark.read.parquet(f"{folder}/{table}.parquet"))


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, after limiting the Arrow batches of their session to ``BATCH_BYTES``."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows


def settle(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder and read back.

    Later steps neither repeat its work nor depend on executors that made it, and Spark knows its true
    size, so it broadcasts the table only if it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identity of a row: its id with the length and hash of its text, so that rows with a repeated or
    missing id stay apart. Rows that repeat both count as one document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.col(id_col).alias("id"), F.length(text).alias("size"), F.xxhash64(text).alias("mark"))


# A sieve has so many bitmaps of 32,768 bits: 16 MB at most, whatever it was made from.
SIEVE_BITMAPS = 4096


def sifted(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false only where the row's ``mark`` (a 64-bit hash) is not among ``marks``.

    The marks are folded into bitmaps of a fixed total size, so they can be broadcast however many there are. Rows that are
    surely not meant need no shuffle then; for the others an exact join has to follow.
    """
    bucket, bit = F.pmod("mark", F.lit(SIEVE_BITMAPS)), F.pmod(F.shiftright("mark", 12), F.lit(32_768))
    bitmaps = marks.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    place = rows.withColumns({"_bucket": bucket, "_bit": bit.cast("int")})
    byte = F.expr("cast(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10) as int)")
    maybe = F.coalesce(F.getbit(byte, F.col("_bit") % 8) == 1, F.lit(False))
    return place.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("maybe", maybe).drop("_bucket", "_bit", "_bits")
