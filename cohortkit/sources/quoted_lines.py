"""Records of a CSV file whose quoted cells hold line breaks, read by many tasks.

A task that begins in the middle of a file can't tell from its first line whether it stands inside a quoted cell. So every
block of the file first counts its quotation marks. The running sum over the blocks, one number each, says which of them
begin inside a cell: those after an odd number of marks. Then each block joins its lines to records. Only the record that
crosses into the next block is put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEAD, TAIL = 0, 1


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (bytes, without its line end) of every record of one file but the first, its header. Blank lines are left out.

    The file's character set must write line feeds and quotation marks like ASCII.
    """
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("start"), value.cast("binary").alias("line"))
    marks = F.octet_length("line") - F.octet_length(F.replace(F.col("line").cast("string"), F.lit('"'), F.lit("")))
    blocks = lines.groupBy("start").agg(F.sum(marks).alias("marks")).orderBy("start").collect()
    inside, odd = {}, False
    for block in blocks:
        inside[block["start"]] = odd
        odd ^= block["marks"] % 2 == 1

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records have no ``part``; a block's lines before its first and from its last record start are HEAD and TAIL."""
        start, is_open, part, waiting = None, False, None, []
        for batch in batches:
            out = []
            for block, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != start:
                    if waiting:
                        out.append((start, HEAD if part == HEAD else TAIL, b"\n".join(waiting)))
                    start, is_open, waiting = block, inside[block], []
                    part = HEAD if is_open else None
                    header = block == 0
                waiting.append(line)
                is_open ^= line.count(b'"') % 2 == 1
                if not is_open:
                    if not header:
                        out.append((start, part, b"\n".join(waiting).removesuffix(b"\r")))
                    part, waiting, header = None, [], False
            yield table(out)
        if waiting:
            yield table([(start, HEAD if part == HEAD else TAIL, b"\n".join(waiting))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], names=["start", "part", "record"])

    records = lines.mapInArrow(join, "start long, part int, record binary")
    # At most two parts for each block: a record's tail, then the heads of the blocks that it runs through.
    order = Window.orderBy("start", "part")
    parts = records.where("part is not null").withColumn("owner", F.last(F.when(F.col("part") == TAIL, F.col("start")), ignorenulls=True).over(order))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("start", "part", F.hex("record").alias("text")))), lambda p: p.text)
    crossing = parts.groupBy("owner").agg(F.unhex(F.regexp_replace(F.array_join(texts, "0A"), "^((?:..)*)0D$", "$1")).alias("record"))
    every = records.where("part is null").select("record").union(crossing.select("record"))
    return every.where(F.octet_length("record") > 0)
