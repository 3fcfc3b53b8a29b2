"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Each document gets a ProbMinHash signature. Its shingles send arrivals to random places of the signature at the rate of their
weights, and the first arrival holds a place. Arrivals later than the last place's holder can't matter, so drawing stops
there. Where all shingles weigh the same, two signatures agree in a place with a probability that is the Jaccard similarity of
their sets. Documents with repeated shingles get a second signature, weighted by how often each occurs. Documents that agree in
a whole band of places of either signature are candidates, and candidates are verified on their full sets.

Groups of thousands of copies don't lead to all their pairs. Documents with the same shingles are one class. In each band's
bucket, all are first compared with the one that shares most buckets; only those that stay apart are then compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle
from cohortkit.llm.words import U64, combine, hashed_words, mix
from cohortkit.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the least similarity shares a band with probability 1 - (1 - 0.8 ** 9) ** 50 = 0.999.
BANDS, BAND_PLACES = 50, 9
SLICE_BYTES = 1 << 20


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, hash and count, sorted by text. A shorter text is one shingle."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sizes = np.diff(bounds)
    whole = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(hashes) >= SHINGLE_WORDS:
        pairs = combine(hashes[:-1], hashes[1:])
        found = combine(combine(pairs[:-2], pairs[2:])[: len(hashes) - 4], hashes[4:])
        inside = doc[: len(found)] == doc[SHINGLE_WORDS - 1 :]
        found, own = found[inside], doc[: len(found)][inside]
    else:
        found, own = np.zeros(0, U64), np.zeros(0, np.int64)
    short = [np.bitwise_xor.reduce(mix(hashes[bounds[i] : bounds[i + 1]] + np.arange(sizes[i], dtype=U64))) for i in whole]
    found, own = np.append(found, np.array(short, U64)), np.append(own, whole)
    order = np.lexsort((found, own))
    found, own = found[order], own[order]
    first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (own[1:] != own[:-1]))) if len(found) else np.zeros(0, np.int64)
    return own[first], found[first], np.diff(np.append(first, len(found)))


def signatures(own: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int, places: int) -> np.ndarray:
    """The ProbMinHash signature of each text: the shingles that arrive first at each place."""
    first = np.full(docs * places, np.inf)
    holder = np.zeros(docs * places, U64)
    # Small sets need more arrivals of each shingle, so these are drawn several at a time.
    several = np.clip(2 * places // np.maximum(np.bincount(own, minlength=docs), 1), 1, 64)
    at, step, live = np.zeros(len(own)), 0, np.arange(len(own))
    while len(live):
        draws = several[own[live]]
        element = np.repeat(live, draws)
        begin = np.cumsum(draws) - draws
        number = np.arange(len(element)) - np.repeat(begin, draws) + step * np.repeat(draws, draws)
        random = mix(shingle[element] + (number.astype(U64) + U64(1)) * U64(0x9E3779B97F4A7C15))
        wait = -np.log(((random >> U64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight[element]
        sums = np.cumsum(wait)
        time = sums - np.repeat(sums[begin] - wait[begin], draws) + at[element]
        place = own[element] * places + (mix(random) % U64(places)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        holder[place[won]] = shingle[element[won]]
        at[live] = time[begin + draws - 1]
        last = first.reshape(docs, places).max(1)
        live, step = live[at[live] < last[own[live]]], step + 1
    return holder.reshape(docs, places)


def _sketch(held: np.ndarray) -> np.ndarray:
    """Four bits of each place of the signatures, sixteen places to an integer."""
    docs, places = held.shape
    bits = np.zeros((docs, -(-places // 16) * 16), U64)
    bits[:, :places] = mix(held) & U64(15)
    return np.bitwise_or.reduce(bits.reshape(docs, -1, 16) << (np.arange(16, dtype=U64) * U64(4)), axis=2).view(np.int64)


def _may_be_similar(similarity: float) -> str:
    """Whether sketches ``sketch_a`` and ``sketch_b`` agree about as often as those of documents this similar do.

    Of places that differ, one in sixteen agrees by chance. Four standard deviations below the mean leave out one
    similar pair in 30,000.
    """
    places = BANDS * BAND_PLACES
    agree = similarity + (1 - similarity) / 16
    most = places * (1 - agree) + 4 * (places * agree * (1 - agree)) ** 0.5
    differ = "aggregate(zip_with(sketch_a, sketch_b, (a, b) -> a ^ b), 0, (n, x) -> n + bit_count((x | shiftright(x, 1) | shiftright(x, 2) | shiftright(x, 3)) & 1229782938247303441L))"
    return f"{differ} <= {most}"


def _bands(held: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures."""
    held = held.reshape(len(held), BANDS, BAND_PLACES)
    bands = np.broadcast_to(np.arange(BANDS, dtype=U64), held.shape[:2])
    for i in range(BAND_PLACES):
        bands = combine(bands, held[:, :, i])
    return bands


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with words: a hash of its set of shingles, its bands and its sketch."""
    for batch in batches:
        for part in hashed_words(batch.column(1), SLICE_BYTES):
            docs = len(part.bounds) - 1
            own, shingle, weight = shingles(part.hashes, part.bounds)
            places = signatures(own, shingle, np.ones(len(own)), docs, BANDS * BAND_PLACES)
            bands = np.tile(_bands(places), 2)
            repeats = np.bincount(own[weight > 1], minlength=docs) > 0
            rows = repeats[own]
            weighted = signatures((np.cumsum(repeats) - 1)[own[rows]], shingle[rows], weight[rows], repeats.sum(), BANDS * BAND_PLACES)
            bands[repeats, BANDS:] = _bands(weighted)
            # Both signatures of a text can have the same band, which counts once.
            fresh = np.hstack([np.ones((docs, BANDS), bool), bands[:, BANDS:] != bands[:, :BANDS]])
            content = np.zeros(docs, U64)
            np.add.at(content, own, mix(shingle))
            filled = np.flatnonzero(np.diff(part.bounds))
            sketch = _sketch(places)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept[filled].sum(1))), pa.int32()), pa.array(values[filled][kept[filled]]))
                for values, kept in ((bands.view(np.int64), fresh), (sketch, np.ones(sketch.shape, bool)))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(filled + part.first_text)), pa.array(content[filled].view(np.int64)), *lists], names=["id", "content", "bands", "sketch"]
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles, sorted."""
    for batch in batches:
        for part in hashed_words(batch.column(1), SLICE_BYTES):
            own, shingle, _ = shingles(part.hashes, part.bounds)
            bounds = np.searchsorted(own, np.arange(len(part.bounds)))
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_text, len(sets)), sets], names=["id", "set"])


def _verify(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("set_a"), batch.column("set_b")
            good = []
            for i in range(len(batch)):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                both = len(x) + len(y) - len(np.union1d(x, y)) if min(len(x), len(y)) >= least * max(len(x), len(y)) else 0
                good.append(both >= least * (len(x) + len(y) - both) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return verify


def in_shared_buckets(entries: DataFrame) -> DataFrame:
    """``entries`` whose ``bucket`` holds others too, with the ``count`` of its entries. They are shuffled once, to be counted and kept."""
    return entries.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("count > 1")


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``group`` (the smallest id in it) of every document that has a near copy.

    Groups are chains of links between documents whose sets of shingles have at least this Jaccard similarity; texts of fewer than
    five words are one shingle. Null and empty texts are in no group. Ids are whole numbers; rows with the same id are one document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settle(texts.mapInArrow(_sign, "id long, content long, bands array<long>, sketch array<long>"))
    # One document stands for all with the same shingles.
    first = settle(signed.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    rows = signed.join(first.where("n > 1"), "content", "left").withColumn("first", F.coalesce("first", "id"))
    copies = rows.where("n > 1").select(F.col("id").alias("a"), F.col("first").alias("b"))
    entries = rows.where("id = first").select("id", F.explode("bands").alias("bucket"))
    entries = settle(in_shared_buckets(entries))
    # The document in most and largest buckets is likeliest to be what the others were copied from.
    centre = settle(entries.groupBy("id").agg(F.sum("count").alias("weight")))
    leaders = entries.join(centre, "id").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("l")).select("bucket", (-F.col("l.id")).alias("leader"))
    members = settle(entries.select("id", "bucket").join(leaders, "bucket"))
    sets = settle(texts.join(centre.select("id"), "id", "left_semi").mapInArrow(_sets, "id long, set array<long>"))

    def verified(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        with_a = ordered.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
        both = with_a.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b").select("a", "b", "set_a", "set_b")
        return both.mapInArrow(_verify(similarity), "a long, b long")

    links = settle(verified(members.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))))
    linked = settle(connected_components(links))
    placed = settle(members.join(linked.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))
    led = placed.where("id = leader").select("bucket", F.col("component").alias("led"))
    open_buckets = placed.join(led, "bucket").where("component != led").select("bucket").distinct()
    waiting = settle(placed.where("id != leader").join(open_buckets, "bucket", "left_semi"))
    # Two documents share at most the shingles that occur elsewhere at all. Where those are too few for the similarity, the pair is
    # left out. So it goes for copies with many changes of their own, of which a bucket can hold thousands.
    parts = sets.join(waiting.select("id").distinct(), "id", "left_semi").select("id", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    known = parts.groupBy("shingle").count().where("count > 1").select("shingle")
    able = parts.join(known, "shingle").groupBy("id", "size").agg(F.count(F.lit(1)).alias("known")).where(F.col("known") >= similarity * F.col("size") - 1e-9)
    waiting = settle(waiting.join(able, "id").join(led, "bucket").join(signed.select("id", "sketch"), "id"))
    # Who is not in the leader's group yet meets all others of the bucket that are not in its own group.
    sides = [waiting.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "known", "led", "sketch")]) for side in "ab"]
    meet = "component_a != led_a and component_a != component_b and (component_b = led_b or id_a < id_b)"
    enough = F.least("known_a", "known_b") * (1 + similarity) >= similarity * (F.col("size_a") + F.col("size_b")) - 1e-9
    rest = sides[0].join(sides[1], "bucket").where(F.expr(meet) & enough & F.expr(_may_be_similar(similarity))).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    more = settle(verified(rest))
    return connected_components(links.union(more).union(copies)).select(F.col("node").alias("id"), F.col("component").alias("group"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of every document; one without any is its own group."""
    groups = near_copy_groups(docs)
    rows = docs.select("doc_id").join(groups, F.col("doc_id") == F.col("id"), "left")
    return rows.select("doc_id", F.coalesce("group", "doc_id").alias("group_id"), F.col("group").isNotNull().alias("has_copies"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id."""
    dropped = settle(near_copy_groups(docs, id_col=id_col, text_col=text_col).where("id != group").select(F.col("id").alias("_id")))
    return docs.join(dropped, F.col(id_col) == dropped["_id"], "left_anti")
