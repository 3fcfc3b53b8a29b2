"""Passages that documents share, found with a sparse suffix array.

A suffix array of a corpus has an entry for each word. Here only the suffixes at minimisers stay: places whose run of
words has the smallest hash of all runs nearby. Equal passages have their minimisers at the same places, so every passage of
the least length has at least one such suffix in each copy. The suffixes are sorted across the cluster; those that share most
words stand next to each other. Each is compared with its nearest neighbours, and the match is extended to the right and to the
left. Where more suffixes begin with the same run than that covers, every passage of the least length around the run is also
hashed, so that equal ones meet however far apart they stand. Longer passages come out as overlapping matches, which are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle
from cohortkit.llm.words import U64, combine, hashed_words, mix

PASSAGE_WORDS = 50
# Words of the runs that are compared to choose minimisers, and with which a suffix begins.
RUN_WORDS = 8
# Suffixes to compare with on either side.
NEIGHBOURS = 4
# Suffixes whose passages are hashed at once.
HASHED_ROWS = 4096
_SUFFIX = "key long, after binary, before binary, id long, place int, nearest int, passages int"


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def minimisers(hashes: np.ndarray, doc: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the runs that are the smallest in some passage of ``words`` words within one text, and those runs' hashes.

    Then how many words before the run the nearest such passage begins, and how many passages there are, each a word further away.
    """
    if len(hashes) < words:
        return np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = combine(hashes[:-1], hashes[1:])
    fours = combine(pairs[:-2], pairs[2:])
    runs = combine(fours[:-4], fours[4:])
    width = words - RUN_WORDS + 1
    least = _sliding(runs, width, np.minimum)
    least[doc[: len(least)] != doc[words - 1 : words - 1 + len(least)]] = 0
    padding = np.zeros(width - 1, U64)
    places = np.flatnonzero(_sliding(np.concatenate([padding, least, padding]), width, np.maximum) == runs)
    # Where one run repeats word after word, a few of its places are enough.
    fresh = np.ones(len(places), bool)
    fresh[1:] = (np.diff(places) > 1) | (runs[places[1:]] != runs[places[:-1]])
    since = places - places[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    places = places[since % (words - RUN_WORDS) == 0]
    begins = places[:, None] - np.arange(width)
    inside = np.clip(begins, 0, len(least) - 1)
    smallest = (begins == inside) & (least[inside] == runs[places][:, None])
    return places, runs[places], smallest.argmax(1), smallest.sum(1)


def _suffixes(words: int):
    context = words - RUN_WORDS

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A suffix for each minimiser: its run, hashes of the words after and before it, and where it is."""
        right = np.arange(RUN_WORDS, RUN_WORDS + context)
        for batch in batches:
            for part in hashed_words(batch.column(1)):
                doc = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
                places, runs, nearest, passages = minimisers(part.hashes, doc, words)
                if not len(places):
                    continue
                short = np.maximum(part.hashes >> U64(48), U64(1)).astype(np.uint16)
                sides = []
                for offsets in (right, -1 - np.arange(context)):
                    at = places[:, None] + offsets
                    inside = np.clip(at, 0, len(short) - 1)
                    same = (at == inside) & (doc[inside] == doc[places][:, None])
                    sides.append(pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * context), len(places), [None, pa.py_buffer(np.where(same, short[inside], 0).astype("<u2").tobytes())]).cast(pa.binary()))
                own = doc[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), *sides, batch.column(0).take(pa.array(own + part.first_text)), pa.array(places - part.bounds[own], pa.int32()), pa.array(nearest, pa.int32()), pa.array(passages, pa.int32())],
                    names=["key", "after", "before", "id", "place", "nearest", "passages"],
                )

    return suffixes


def _shared_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two contexts share before they first differ."""
    differ = np.hstack([(a != b) | (a == 0), np.ones((len(a), 1), bool)])
    return differ.argmax(1)


def _passage_hashes(key: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each suffix, hashes of the passages that begin 0, 1, 2 ... words before its run."""
    context = after.shape[1]
    factors = np.cumprod(np.full(2 * context, 0x9E3779B97F4A7C15, U64))
    sums = np.cumsum(mix(np.hstack([before[:, ::-1], after]).astype(U64)) * factors, axis=1)
    sums = np.hstack([np.zeros((len(sums), 1), U64), sums])
    begin = context - np.arange(context + 1)
    # Sums of equal words are equal once they are brought to the same power.
    around = (sums[:, begin + context] - sums[:, begin]) * factors[begin[::-1] + context - 1]
    return combine(around, key.view(U64)[:, None] + np.arange(context + 1, dtype=U64))


def _matches(words: int):
    context = words - RUN_WORDS

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages between sorted suffixes and their neighbours, and hashed passages of suffixes that have more to compare with."""
        batches = list(batches)
        table = pa.Table.from_batches(batches).combine_chunks() if batches else None
        if table is None or not len(table):
            return
        key, ids, place, nearest, passages = (table[c].to_numpy() for c in ("key", "id", "place", "nearest", "passages"))
        after, before = (np.frombuffer(b"".join(table[c].to_pylist()), "<u2").reshape(-1, context) for c in ("after", "before"))
        start, end, other = place.copy(), place.copy(), ids.copy()
        pairs = [(np.arange(len(ids) - step), np.arange(step, len(ids))) for step in range(1, min(NEIGHBOURS + 1, len(ids)))]
        # Where a document repeats itself, the nearest rows of others lie beyond its own.
        turn = np.flatnonzero(np.diff(ids)) + 1
        run = np.searchsorted(turn, np.arange(len(ids)), "right")
        after_first, before_last = np.flatnonzero(run > 0), np.flatnonzero(run < len(turn))
        pairs += [(turn[run[after_first] - 1] - 1, after_first), (before_last, turn[run[before_last]])]
        for upper, lower in pairs:
            other_text = (key[upper] == key[lower]) & (ids[upper] != ids[lower])
            upper, lower = upper[other_text], lower[other_text]
            right, left = _shared_words(after[upper], after[lower]), _shared_words(before[upper], before[lower])
            enough = left + RUN_WORDS + right >= words
            upper, lower, left, right = upper[enough], lower[enough], left[enough], right[enough]
            for rows, near in ((upper, lower), (lower, upper)):
                np.minimum.at(start, rows, place[rows] - left)
                np.maximum.at(end, rows, place[rows] + RUN_WORDS + right)
                other[rows] = ids[near]
        found = np.flatnonzero(end > start)
        names = ["id", "start", "end", "other", "passage"]
        yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[found], start[found], end[found], other[found])), pa.nulls(len(found), pa.int64())], names=names)
        # The first and last run can go on in other partitions.
        crowded = (key == key[0]) | (key == key[-1])
        beyond = np.flatnonzero(key[NEIGHBOURS + 1 :] == key[: -NEIGHBOURS - 1])
        crowded[beyond] = crowded[beyond + NEIGHBOURS + 1] = True
        crowded = np.flatnonzero(crowded)
        for rows in np.split(crowded, range(HASHED_ROWS, len(crowded), HASHED_ROWS)):
            row = np.repeat(np.arange(len(rows)), passages[rows])
            back = np.arange(len(row)) - np.repeat(np.cumsum(passages[rows]) - passages[rows], passages[rows]) + nearest[rows][row]
            hashed = _passage_hashes(key[rows], after[rows], before[rows])[row, back].view(np.int64)
            begin = (place[rows][row] - back).astype(np.int32)
            # What a neighbour has shown to be shared is there for others to meet, without a place of its own.
            known = (begin >= start[rows][row]) & (begin + words <= end[rows][row])
            places = [pa.array(at, mask=known) for at in (begin, begin + np.int32(words))]
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows][row]), *places, pa.nulls(len(row), pa.int64()), pa.array(hashed)], names=names)

    return matches


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``start``, ``end`` (words, end exclusive) and ``other`` (a document that has it too) of every shared passage.

    Passages have at least ``words`` words, which may differ in white space only. Overlapping ones of a document are joined.
    Texts that are null or shorter have none, nor do passages that only one document repeats. Ids are whole numbers; rows
    with the same id are one document, and rows without an id are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["key", "after", "before", "id", "place"]
    suffixes = texts.mapInArrow(_suffixes(words), _SUFFIX).repartitionByRange(*order).sortWithinPartitions(*order)
    found = settle(suffixes.mapInArrow(_matches(words), "id long, start int, end int, other long, passage long"))
    hashed = found.where("passage is not null").drop("other")
    shared = settle(hashed.groupBy("passage").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high"))
    met = hashed.where("start is not null").join(shared, "passage").select("id", "start", "end", F.expr("if(id = low, high, low)").alias("other"))
    spans = found.where("passage is null").drop("passage").union(met)
    in_text = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("passage", F.sum("new").over(in_text))
    return joined.groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other")).drop("passage")


def shared_passages(docs: DataFrame) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeated_passages(docs).select(
        F.col("id").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"), F.expr("end - start").alias("n_words"), F.col("other").alias("other_doc_id")
    )
