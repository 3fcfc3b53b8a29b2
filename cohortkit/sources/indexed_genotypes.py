"""Binary genotype files held in a table, read and cut through an index of where each variant lies.

``files`` has ``file_id``, ``file_name``, ``sample_block`` and ``content`` (a whole BGEN file, format 1.1 or 1.2). ``index`` has
``file_id``, ``position``, ``file_start_position`` and ``size_in_bytes`` of each variant. A file's index entries meet its bytes
once, so the bytes are never repeated for every variant.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DESCRIPTORS = ["chromosome", "position", "rsid", "snpid", "allele1", "allele2", "n_samples"]
DECODED = "file_id long, file_start_position long, sample_block int, chromosome string, position long, rsid string, snpid string, allele1 string, allele2 string, n_samples int, probs array<float>"
# Probabilities in a batch of decoded variants; a batch holds one variant at least.
BATCH_VALUES = 4_000_000
# Stored bytes of variants that a task decodes; decoded, they can take a hundred times as much.
TASK_BYTES = 1 << 19


def _entries() -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col("file_start_position").alias("start"), F.col("size_in_bytes").alias("size"))))


def decode_variant(block: bytes, layout: int, compressed: bool) -> tuple[dict, np.ndarray, np.ndarray]:
    """A variant's descriptors, the probabilities aa, ab, bb of each sample (rows), and which samples have no call."""
    at = 0

    def number(width: int) -> int:
        nonlocal at
        at += width
        return int.from_bytes(block[at - width : at], "little")

    def text(width: int) -> str:
        nonlocal at
        size = number(width)
        at += size
        return block[at - size : at].decode()

    n = number(4) if layout == 1 else 0
    snpid, rsid, chromosome, position = text(2), text(2), text(2), number(4)
    if layout == 2 and number(2) != 2:
        raise ValueError(f"variant {snpid}: only variants of two alleles can be read")
    allele1, allele2 = text(4), text(4)
    if layout == 2 or compressed:
        number(4)  # the size of what follows
    if layout == 2 and compressed:
        number(4)  # the size before compression
    data = zlib.decompress(block[at:]) if compressed else block[at:]
    if layout == 1:
        full = 32768
        stored = np.frombuffer(data, "<u2", 3 * n).reshape(-1, 3).astype(np.int64)
        missing, stored = ~stored.any(1), stored[:, :2]
    else:
        n, alleles, least, most = struct.unpack_from("<IHBB", data)
        phased, bits = data[8 + n], data[9 + n]
        if (alleles, least, most, phased) != (2, 2, 2, 0) or bits not in (8, 16):
            raise ValueError(f"variant {snpid}: only unphased diploid calls of 8 or 16 bits can be read")
        full = (1 << bits) - 1
        missing = np.frombuffer(data, np.uint8, n, 8) >= 128
        stored = np.frombuffer(data, f"<u{bits // 8}", 2 * n, 10 + n).reshape(-1, 2).astype(np.int64)
    probs = np.column_stack([stored, full - stored.sum(1)]) / full
    chromosome = chromosome.lstrip("0") or chromosome
    return dict(zip(DESCRIPTORS, (chromosome, position, rsid, snpid, allele1, allele2, n))), probs, missing


def decode_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of DECODED from ``file_id``, ``file_start_position``, ``sample_block``, the ``flags`` of the file and the bytes of a ``variant``."""

    def batch_of(rows: list[dict], probs: list[np.ndarray], missing: list[np.ndarray]) -> pa.RecordBatch:
        flat = pa.array(np.concatenate(probs).ravel().astype(np.float32), mask=np.repeat(np.concatenate(missing), 3))
        bounds = np.cumsum([0, *(p.size for p in probs)])
        names = ["file_id", "file_start_position", "sample_block", *DESCRIPTORS]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), *[pa.string()] * 4, pa.int32()]
        columns = [pa.array([r[name] for r in rows], kind) for name, kind in zip(names, kinds)]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)], names=[*names, "probs"])

    for batch in batches:
        rows, probs, missing = [], [], []
        for row in batch.to_pylist():
            flags = row.pop("flags")
            found, values, none = decode_variant(row.pop("variant"), flags >> 2 & 15, flags & 3 == 1)
            rows.append(row | found)
            probs.append(values)
            missing.append(none)
            if sum(p.size for p in probs) >= BATCH_VALUES:
                yield batch_of(rows, probs, missing)
                rows, probs, missing = [], [], []
        if rows:
            yield batch_of(rows, probs, missing)


def _little_endian(content: str, start: Column | int) -> Column:
    """The unsigned 32-bit number at a byte (from 1) of a binary column."""
    digits = [F.hex(F.substring(content, start + i if isinstance(start, int) else start + F.lit(i), 1)) for i in (3, 2, 1, 0)]
    return F.conv(F.concat(*digits), 16, 10).cast("bigint")


def read_indexed(files: DataFrame, index: DataFrame) -> DataFrame:
    """Every variant that the index lists, decoded; a call that is missing has three null probabilities."""
    entries = index.groupBy("file_id").agg(_entries().alias("entries"))
    # The flags are the last four bytes of the header, whose size stands at byte 5.
    whole = files.join(entries, "file_id").withColumn("flags", _little_endian("content", _little_endian("content", 5).cast("int") + 1))
    variants = whole.select("file_id", "sample_block", "flags", "content", F.explode("entries").alias("e")).select(
        "file_id", F.col("e.start").alias("file_start_position"), "sample_block", "flags",
        F.substring("content", F.col("e.start").cast("int") + 1, F.col("e.size").cast("int")).alias("variant"),
    )
    tasks = 1 + (index.agg(F.sum("size_in_bytes")).first()[0] or 0) // TASK_BYTES
    return variants.repartition(tasks, "file_id", "file_start_position").mapInArrow(decode_variants, DECODED)


def shared_file(path: str) -> tuple[FileSystem, str]:
    """The file system that holds a path, and the path's name there."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


@contextmanager
def whole_file(path: str) -> Iterator[NativeFile]:
    """A stream to a file on any file system that all executors share. The file gets its name only once it is whole, so a task that
    fails or runs twice leaves no part of it."""
    system, name = shared_file(path)
    folder = name.rpartition("/")[0]
    system.create_dir(folder)
    unfinished = f"{folder}/_{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        try:
            yield out
        except BaseException:
            out.close()
            system.delete_file(unfinished)
            raise
    system.move(unfinished, name)


def write_shared(path: str, parts: list[bytes]) -> None:
    with whole_file(path) as out:
        for part in parts:
            out.write(part)


def write_regions(files: DataFrame, index: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write the variants of each requested region, and of each sample block, as a genotype file of its own.

    ``requests`` has ``request``, ``chromosome`` (a number), ``first`` and ``last`` (positions, both included; null: open). One row for
    each request and block tells what was written; ``found`` is false if no file of that chromosome was received.
    """
    blocks = files.select("sample_block").distinct().withColumn("_all", F.lit(1)).groupBy("_all").agg(F.collect_list("sample_block").alias("blocks"))
    named = requests.withColumn("file_name", F.format_string("chr%dimpv1.bgen", "chromosome")).withColumn("_all", F.lit(1))
    wanted = named.join(blocks, "_all").select("request", "first", "last", "file_name", F.explode("blocks").alias("sample_block"))
    known = wanted.join(files.select("file_id", "file_name", "sample_block"), ["file_name", "sample_block"], "left")
    inside = (F.col("first").isNull() | (F.col("position") >= F.col("first"))) & (F.col("last").isNull() | (F.col("position") <= F.col("last")))
    chosen = known.join(index, "file_id").where(inside).groupBy("request", "file_id").agg(_entries().alias("entries"))
    jobs = known.where("file_id is not null").select("request", "file_id", "sample_block", "file_name").join(chosen, ["request", "file_id"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                content, entries = row["content"], row["entries"] or []
                begin = 4 + int.from_bytes(content[:4], "little")
                parts = [content[:8], struct.pack("<I", len(entries)), content[12:begin], *(content[e["start"] : e["start"] + e["size"]] for e in entries)]
                write_shared(f"{folder}/request={row['request']}/block={row['sample_block']}/{row['file_name']}", parts)
                crc = 0
                for part in parts:
                    crc = zlib.crc32(part, crc)
                out.append({"request": row["request"], "file_id": row["file_id"], "n_variants": len(entries), "n_bytes": sum(map(len, parts)), "crc32": crc})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("request", pa.int32())] + [(c, pa.int64()) for c in ("file_id", "n_variants", "n_bytes", "crc32")]))

    written = jobs.join(files.select("file_id", "content"), "file_id").mapInArrow(write, "request int, file_id long, n_variants long, n_bytes long, crc32 long")
    return known.join(written, ["request", "file_id"], "left").select(
        "request", "sample_block", "file_name", F.col("file_id").isNotNull().alias("found"), "n_variants", "n_bytes", "crc32"
    )
