"""Removing runs of words that occurred before, by level-wise doubling.

A window can only be repeated if both its halves are. So hashes of short windows are compared across the corpus first, and
only where a window and the one right after it are both repeated is the window of twice the length compared, until the full
length is reached or none are left.

Documents are dealt to groups by a hash of their id. A group sends each distinct hash once, packed in arrays by hash
bucket, and gets one bit for each back, so neither a common passage nor a large group of copies piles up in one task.
The texts are shuffled to their groups once; Spark reuses that shuffle at each level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import U64, Words, combine, hashed_words

WINDOW_WORDS = 20
# The first level is the window's length halved this many times.
DOUBLINGS = 1
# Documents to a group: groups grow with the root of the corpus, within what a task can hold, so that the number of
# packed arrays (groups times buckets) grows in proportion to the corpus.
GROUP_DOCS = (4096, 65536)


class GroupedTexts:
    """The documents of one group in the order of their ids, with the hashes of all their words."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        self.id_column = table["id"].combine_chunks()
        texts = table["text"].combine_chunks()
        self.parts = list(hashed_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts))
        self.hashes = np.concatenate([p.hashes for p in self.parts]) if self.parts else np.zeros(0, U64)
        self.sizes = np.concatenate([np.diff(p.bounds) for p in self.parts]) if self.parts else np.zeros(0, np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def repeated(self, lengths: list[int], replies: dict[int, dict[int, np.ndarray]], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Follow the levels as far as there are replies, then return the next one's windows: all starts, the hash of each,
        which of them come first in this group, and the windows that the last reply marked."""
        hashes, length = self.hashes, 1
        marked = np.arange(len(hashes))
        for step, target in enumerate(lengths):
            if step == 0:
                hashes = _lengthen(hashes, target)
                starts = np.arange(len(hashes))
            else:
                both = np.zeros(len(self.hashes) + 1, bool)
                both[marked] = True
                starts = marked[both[np.minimum(marked + length, len(self.hashes))]]
                starts = starts[starts + target <= len(self.hashes)]
                longer = np.zeros(len(self.hashes), U64)
                longer[starts] = combine(hashes[starts], hashes[starts + length])
                hashes = longer
            length = target
            starts = starts[self.doc[starts] == self.doc[starts + length - 1]] if len(starts) else starts
            _, first, place, counts = np.unique(hashes[starts], return_index=True, return_inverse=True, return_counts=True)
            firsts = np.sort(first)
            if step not in replies:
                return starts, hashes[starts], firsts, marked
            bits = np.zeros(len(starts), bool)
            own = (hashes[starts[firsts]] % U64(buckets)).astype(np.int64)
            for bucket, reply in replies[step].items():
                bits[firsts[own == bucket]] = reply[: (own == bucket).sum()]
            if step < len(lengths) - 1:
                marked = starts[(bits[first] | (counts > 1))[place]]
            else:  # the first window of a kind stays, wherever it is
                later = np.ones(len(starts), bool)
                later[firsts] = bits[firsts]
                marked = starts[later]
        return starts, hashes[starts], firsts, marked


def _lengthen(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows of ``length`` that start at each place."""
    if length == 1 or len(hashes) < length:
        return hashes if length == 1 else hashes[:0]
    half = _lengthen(hashes, length // 2)
    longer = combine(half[: len(half) - length // 2], half[length // 2 :])
    return longer if length % 2 == 0 else combine(longer[: len(hashes) - length + 1], hashes[length - 1 :])


def _replies(table: pa.Table | None) -> dict[int, dict[int, np.ndarray]]:
    found: dict[int, dict[int, np.ndarray]] = {}
    for row in table.to_pylist() if table is not None else []:
        found.setdefault(row["level"], {})[row["bucket"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
    return found


def _sender(lengths: list[int], buckets: int, last: bool):
    """What a group sends at its next level: for each bucket, the distinct hashes and, at the last level, their ids."""

    def send(texts: pa.Table, replies: pa.Table | None) -> pa.Table:
        group = GroupedTexts(texts)
        starts, hashes, firsts, _ = group.repeated(lengths, _replies(replies), buckets)
        hashes, ids = hashes[firsts], group.ids[group.doc[starts[firsts]]]
        own = (hashes % U64(buckets)).astype(np.int64)
        rows = []
        for bucket in np.unique(own).tolist():
            mine = own == bucket
            # Within a bucket, half of the hash tells short windows apart well enough: longer ones are compared again.
            sent = hashes[mine].tobytes() if last else (hashes[mine] >> U64(32)).astype(np.uint32).tobytes()
            rows.append((bucket, int(texts["grp"][0].as_py()), sent, ids[mine].tobytes() if last else b""))
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "grp", "hashes", "ids"])

    return send


def _first_sender(send):
    def send_first(texts: pa.Table) -> pa.Table:
        return send(texts, None)

    return send_first


def _comparer(level: int, last: bool):
    """One bit for each hash sent to a bucket: whether another group has it, at the last level under a smaller id."""

    def compare(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("grp")
        hashes = [np.frombuffer(h, "<u8" if last else "<u4") for h in sent["hashes"].to_pylist()]
        sizes = [len(h) for h in hashes]
        every = np.concatenate(hashes)
        if last:
            ids = np.concatenate([np.frombuffer(i, np.int64) for i in sent["ids"].to_pylist()])
            order = np.lexsort((ids, every))
            bits = np.zeros(len(every), bool)
            bits[order[1:]] = every[order[1:]] == every[order[:-1]]
        else:
            _, place, counts = np.unique(every, return_inverse=True, return_counts=True)
            bits = counts[place] > 1
        packed = [np.packbits(b).tobytes() for b in np.split(bits, np.cumsum(sizes)[:-1])]
        return pa.table([sent["grp"], pa.array([level] * len(sizes), pa.int32()), sent["bucket"], pa.array(packed, pa.binary())], names=["grp", "level", "bucket", "bits"])

    return compare


def _remover(lengths: list[int], buckets: int):
    """Each document's numbers of words and of removed words, and the words that are kept."""

    def remove(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())], names=["id", "n_words", "n_removed", "kept"])
        group = GroupedTexts(texts)
        _, _, _, marked = group.repeated(lengths, _replies(replies), buckets)
        change = np.zeros(len(group.hashes) + 1, np.int64)
        np.add.at(change, marked, 1)
        np.add.at(change, marked + lengths[-1], -1)
        gone = np.cumsum(change)[:-1] > 0
        kept, removed, at = [], [], 0
        for part in group.parts:
            stay = ~gone[at : at + len(part.hashes)]
            at += len(part.hashes)
            kept += _joined_words(part, stay)
            removed.append(np.diff(np.concatenate([[0], np.cumsum(~stay)])[part.bounds]))
        return pa.table([group.id_column, pa.array(group.sizes), pa.array(np.concatenate(removed)), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return remove


def _joined_words(part: Words, stay: np.ndarray) -> list[str]:
    """Each text's words that stay, with one space between them."""
    edge = np.zeros(len(part.raw) + 1, np.int8)
    edge[part.starts[stay]] += 1
    edge[part.ends[stay] + 1] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    raw = np.frombuffer(part.raw, np.uint8).copy()
    raw[part.ends] = 32
    text = raw[inside].tobytes()
    ends = np.concatenate([[0], np.cumsum((part.ends - part.starts + 1) * stay)])[part.bounds]
    return [text[a : max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])]


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, doublings: int = DOUBLINGS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by spaces) of every document.

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a document with a smaller id, or before
    in the same one. Ids are whole numbers; a null id is smallest, and rows with the same id count in the order of their groups and
    texts. Null texts have no words. ``window`` must be divisible by two as often as ``doublings`` says.
    """
    lengths = [window >> i for i in range(doublings, -1, -1)]
    count = docs.count()
    groups = max(1, -(-count // min(max(GROUP_DOCS[0], 8 * math.isqrt(count)), GROUP_DOCS[1])))
    texts = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(groups)).alias("grp"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    grouped = texts.groupBy("grp")
    replies = None
    for level in range(len(lengths)):
        last = level == len(lengths) - 1
        send, schema = _sender(lengths, groups, last), "bucket long, grp long, hashes binary, ids binary"
        if replies is None:
            sent = grouped.applyInArrow(_first_sender(send), schema)
        else:
            sent = grouped.cogroup(replies.groupBy("grp")).applyInArrow(send, schema)
        reply = sent.groupBy("bucket").applyInArrow(_comparer(level, last), "grp long, level int, bucket long, bits binary")
        replies = reply if replies is None else replies.union(reply)
    return grouped.cogroup(replies.groupBy("grp")).applyInArrow(_remover(lengths, groups), "id long, n_words long, n_removed long, kept string")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """How many words of each document remain without repeated windows, and a digest of them."""
    return without_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
