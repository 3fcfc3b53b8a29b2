"""Binary genotype files on shared storage, of any size: decoded and cut by byte ranges.

Files are named by path. An index says where each variant lies, so tasks read only the bytes they need and hold one
variant, or one piece of a copy, at a time. ``index`` has ``file_id``, ``position``, ``rsid``, ``file_start_position`` and
``size_in_bytes``; an entry that is listed twice counts once.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.indexed_genotypes import DECODED, decode_variants, shared_file, whole_file

# Bytes of a genotype file that one task decodes, about; and bytes held at once while reading or copying.
RANGE_BYTES = 256 << 20
PIECE_BYTES = 8 << 20

FETCHED = pa.schema([("file_id", pa.int64()), ("file_start_position", pa.int64()), ("sample_block", pa.int32()), ("flags", pa.int64()), ("variant", pa.binary())])
PLACE = ["file_start_position", "size_in_bytes"]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed variant, with the flags in its file's header."""
    for path, entries in itertools.groupby(_rows(batches), lambda row: row["path"]):
        system, name = shared_file(path)
        with system.open_input_file(name) as file:
            # The flags are the last four bytes of the header, whose size stands at byte 4.
            flags = int.from_bytes(file.read_at(4, int.from_bytes(file.read_at(4, 4), "little")), "little")
            held, size = [], 0
            for entry in entries:
                variant = file.read_at(entry["size_in_bytes"], entry["file_start_position"])
                held.append({c: entry[c] for c in FETCHED.names[:3]} | {"flags": flags, "variant": variant})
                size += len(variant)
                if size >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(held, FETCHED)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, FETCHED)


def read_ranges(files: DataFrame, index: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every variant that the index lists, decoded; a call that is missing has three null probabilities.

    ``files`` has ``file_id``, ``path`` and ``sample_block``. The listed bytes are dealt to tasks in runs of about
    ``range_bytes``, so a large file is read by many tasks and small ones share a task. A listed file that isn't there is an error.
    """
    entries = index.select("file_id", *PLACE).distinct().join(files.select("file_id", "path", "sample_block"), "file_id")
    total = index.agg(F.sum("size_in_bytes")).first()[0] or 0
    ranges = entries.repartitionByRange(1 + total // range_bytes, "path", "file_start_position").sortWithinPartitions("path", "file_start_position")
    return ranges.mapInArrow(lambda batches: decode_variants(_fetch(batches)), DECODED)


def _spans(entries: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Start and end of the bytes to copy; variants that lie side by side become one span."""
    start = end = None
    for entry in entries:
        if entry["file_start_position"] != end:
            if end is not None:
                yield start, end
            start = entry["file_start_position"]
        end = entry["file_start_position"] + entry["size_in_bytes"]
    if end is not None:
        yield start, end


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (source, target, n), entries in itertools.groupby(_rows(batches), lambda row: (row["source"], row["target"], row["n_variants"])):
        result = {"target": target, "found": False}
        system, name = shared_file(source)
        if system.get_file_info(name).type == FileType.File:
            size = crc = 0
            with system.open_input_file(name) as file, whole_file(target) as out:
                first = 4 + int.from_bytes(file.read_at(4, 0), "little")
                chosen = _spans(entry for entry in entries if entry["size_in_bytes"] is not None)
                for start, end in itertools.chain([(0, first)], chosen):
                    for at in range(start, end, PIECE_BYTES):
                        piece = file.read_at(min(PIECE_BYTES, end - at), at)
                        if at == 0:
                            piece = piece[:8] + struct.pack("<I", n) + piece[12:]
                        out.write(piece)
                        size, crc = size + len(piece), zlib.crc32(piece, crc)
            result |= {"found": True, "n_variants": n, "n_bytes": size, "crc32": crc}
        yield pa.RecordBatch.from_pylist([result], CUT)


CUT = pa.schema([("target", pa.string()), ("found", pa.bool_()), ("n_variants", pa.int64()), ("n_bytes", pa.int64()), ("crc32", pa.int64())])


def cut_files(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Write chosen variants of genotype files, undecoded, as genotype files of their own; one row for each tells what was written.

    ``files`` has a ``source`` and a ``target`` path for each file to write, ``chosen`` the place of each variant to keep, by ``target``.
    The new file is the source's header with the new number of variants, then the variants in file order. ``found`` is false,
    and the figures are null, if there is no source. Each target is copied by one task in small pieces.
    """
    kept = chosen.select("target", *PLACE).distinct()
    counted = files.join(kept.groupBy("target").agg(F.count(F.lit(1)).alias("n_variants")), "target", "left").fillna(0, ["n_variants"])
    # A fixed number of tasks: by the size of these few rows, adaptive execution would put all copies into one task.
    work = counted.select("source", "target", "n_variants").join(kept, "target", "left").repartition(max(1, files.count()), "target")
    return work.sortWithinPartitions("target", "file_start_position").mapInArrow(
        _cut, "target string, found boolean, n_variants long, n_bytes long, crc32 long"
    )


def chromosome_file(chromosome: Column) -> Column:
    """The name under which the genotype file of a chromosome is received."""
    return F.format_string("chr%dimpv1.bgen", chromosome)


def _cut_requests(requests: DataFrame, listing: DataFrame, keep: DataFrame, root: str, out: str) -> DataFrame:
    """Files for requests (``request``, ``chromosome``) in every sample block; ``keep`` has the places to keep by ``request`` and ``file_id``."""
    blocks = listing.agg(F.collect_set("sample_block").alias("blocks")).withColumn("_all", F.lit(1))
    block, name = F.col("sample_block").cast("string"), chromosome_file(F.col("chromosome"))
    wanted = requests.withColumn("_all", F.lit(1)).join(blocks, "_all").select("request", "chromosome", F.explode("blocks").alias("sample_block"))
    files = wanted.select(
        "*", name.alias("file_name"), F.concat_ws("/", F.lit(root), block, name).alias("source"),
        F.concat_ws("/", F.lit(out), F.concat(F.lit("request="), "request"), block, name).alias("target"),
    )
    known = files.join(listing.select("file_id", "file_name", "sample_block"), ["file_name", "sample_block"])
    written = cut_files(files, known.select("request", "file_id", "target").join(keep, ["request", "file_id"]))
    return files.join(written, "target").select("request", "sample_block", "chromosome", "file_name", "found", "n_variants", "n_bytes", "crc32")


def cut_regions(requests: DataFrame, listing: DataFrame, index: DataFrame, root: str, out: str) -> DataFrame:
    """A genotype file for each requested region and sample block.

    ``requests`` has ``request``, ``chromosome`` and the ``first`` and ``last`` position (both included; null: open). ``listing`` has
    ``file_id``, ``file_name`` and ``sample_block`` of the indexed files, which lie under ``<root>/<sample_block>/<file_name>``.
    """
    name = chromosome_file(F.col("chromosome"))
    regions = requests.withColumn("file_name", name).join(listing.select("file_id", "file_name"), "file_name").select("request", "file_id", "first", "last")
    inside = F.expr("(first is null or position >= first) and (last is null or position <= last)")
    return _cut_requests(requests, listing, index.join(regions, "file_id").where(inside).select("request", "file_id", *PLACE), root, out)


def cut_ids(ids: DataFrame, chromosomes: DataFrame, listing: DataFrame, index: DataFrame, root: str, out: str) -> DataFrame:
    """A genotype file for each chromosome and sample block with the variants whose ``rsid`` is in ``ids``; see :func:`cut_regions`.

    Ids are compared as exact text; unknown, null and repeated ones change nothing.
    """
    requests = chromosomes.select(F.col("chromosome").alias("request"), "chromosome")
    named = requests.withColumn("file_name", chromosome_file(F.col("chromosome"))).join(listing.select("file_id", "file_name"), "file_name")
    keep = index.join(ids.select("rsid"), "rsid", "left_semi").join(named.select("request", "file_id"), "file_id")
    return _cut_requests(requests, listing, keep.select("request", "file_id", *PLACE), root, out)
