"""Aligning the tokens that two tokenizers make of the same texts, with corpus-wide counts of aligned pairs.

Both tokenizers cut a text's bytes. Where a token of each ends at the same byte, the two are linked; the tokens between
two such places form a group. How often each pair is linked in the whole corpus tells a chance meeting from a
translation of one vocabulary into the other.

Of two tokens that end together, the shorter one's bytes end the longer one. All pairs that can ever be linked
therefore follow from the vocabularies, about two for each byte of their tokens, however large the corpus. A minimal
perfect hash numbers them, so a task counts in a plain vector. The vectors are summed in a tree, a few at a time.
A second pass aligns the documents again and looks their pairs up; the stored keys prove every lookup.

Neither tokenizer joins what comes before a space to the space, so the runs between spaces are aligned once and remembered.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from cohortkit.llm.secret_scan import load_ranks
from cohortkit.llm.tables import settle
from cohortkit.llm.words import U64, combine

# Where a text is cut into runs that do not depend on each other: at a space after something visible.
GAP = re.compile(r" (?<=\S )")
# Characters that are aligned at once, and how many runs a worker remembers.
SLICE_CHARS = 1 << 19
REMEMBERED = 250_000
# Counts that travel as one row, and how many vectors one task adds up.
BLOCK_COUNTS = 1 << 15
FAN_IN = 32


class PairIndex:
    """A minimal perfect hash: every one of ``n`` distinct 64-bit keys has a slot of its own from 0 to ``n - 1``.

    Keys that fall alone into a place of the first level take it; the others go on to the next level. The keys are kept
    by slot, so a key that is not among them is noticed.
    """

    def __init__(self, keys: np.ndarray):
        left, self.levels, first = np.unique(keys.astype(U64)), [], 0
        self.keys = left.copy()
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, first + np.cumsum(alone) - 1, -1).astype(np.int32))
            first += int(alone.sum())
            left = left[~alone[place]]
        self.keys[self._slots(self.keys)] = self.keys.copy()

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (combine(keys, np.array([level], U64)) % U64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            slots[todo] = level[self._place(keys[todo], number, len(level))]
            todo = todo[slots[todo] < 0]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; ``KeyError`` if one has none."""
        keys = keys.astype(U64)
        slots = self._slots(keys)
        if len(keys) and (slots.min() < 0 or (self.keys[slots] != keys).any()):
            raise KeyError("a pair of tokens that cannot end together")
        return slots


class Vocabularies:
    """Two tokenizers and the bytes of their tokens: A byte-level by ranks, B of pieces that starts every text with a space."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.a, self.b = load_ranks(ranks_path), SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.max_token_value + 1)]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("pieces may hold spaces only at their start")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def possible_pairs(self) -> np.ndarray:
        """Keys (A's id in the upper half, B's in the lower) of all pairs of which one token ends the other."""
        by_bytes = [defaultdict(list), defaultdict(list)]
        for found, tokens in zip(by_bytes, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(tokens):
                found[token].append(i)
        keys = [a << 32 | b for a, token in enumerate(self.a_bytes) for i in range(len(token)) for b in by_bytes[1].get(token[i:], ())]
        keys += [a << 32 | b for b, token in enumerate(self.b_bytes) for i in range(1, len(token)) for a in by_bytes[0].get(token[i:], ())]
        return np.unique(np.array(keys, np.int64))


@lru_cache(maxsize=1)
def vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, pieces_path)


class Runs:
    """Runs of text between spaces, each aligned once.

    By run: ``sizes`` (A's tokens, B's tokens, links, and 1 if B's pieces don't spell it), ``spelled`` (its groups as
    text) and where its links begin in ``slots``.
    """

    def __init__(self, vocabularies: Vocabularies, index: PairIndex):
        self.vocabularies, self.index = vocabularies, index
        self.known: dict[str, int] = {}
        self.sizes, self.slots, self.spelled = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), []

    def rows(self, runs: list[str]) -> np.ndarray:
        """The number of each run; new ones are aligned first."""
        new = list(set(runs).difference(self.known))
        # What ends in white space can only end a text, so nothing may follow it.
        last = [run for run in new if not run or run[-1].isspace()]
        rest = [run for run in new if run and not run[-1].isspace()]
        parts = [rest[i : i + 20_000] for i in range(0, len(rest), 20_000)] + [[run] for run in last]
        found = [piece for part in parts for piece in self._align(part)]
        if found:
            order = [run for part in parts for run in part]
            self.known.update(zip(order, range(len(self.known), len(self.known) + len(order))))
            self.sizes = np.concatenate([self.sizes, *(sizes for sizes, _, _ in found)])
            self.slots = np.concatenate([self.slots, *(slots for _, slots, _ in found)])
            for _, _, spelled in found:
                self.spelled += spelled
        return np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))

    def _align(self, runs: list[str]) -> list[tuple[np.ndarray, np.ndarray, list[str]]]:
        """Sizes, slots and spelled groups of runs, in one or more parts."""
        v = self.vocabularies
        # A full stop goes first, so that the runs stand behind a space here too.
        text = " ".join([" .", *runs])
        raw = text.encode()
        a, b = np.array(v.a.encode_ordinary(text)), np.array(v.b.encode(text[1:]))
        if b"".join(map(v.b_bytes.__getitem__, b.tolist())) != raw:
            if len(runs) == 1:
                return [(np.array([[0, 0, 0, 1]]), np.zeros(0, np.int64), [""])]
            half = len(runs) // 2
            return self._align(runs[:half]) + self._align(runs[half:])
        a_ends, b_ends = np.cumsum(v.a_sizes[a]), np.cumsum(v.b_sizes[b])
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        run_ends = 2 + np.cumsum([0, *(len(run.encode()) + 1 for run in runs)])
        last = np.searchsorted(ends, run_ends)
        sizes = np.column_stack([np.diff(a_last[last]), np.diff(b_last[last]), np.diff(last), np.zeros(len(runs), np.int64)])
        a_last, b_last = a_last[last[0] :], b_last[last[0] :]
        slots = self.index.slots(a[a_last[1:]] << 32 | b[b_last[1:]])
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cut, b_cut = (a_last + 1).tolist(), (b_last + 1).tolist()
        groups = [
            ",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]) for i, j, k, m in zip(a_cut, a_cut[1:], b_cut, b_cut[1:])
        ]
        cuts = (last - last[0]).tolist()
        return [(sizes, slots, [";".join(groups[i:j]) for i, j in zip(cuts, cuts[1:])])]


def _slices(texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """The runs of all texts with the text's number, about ``SLICE_CHARS`` characters at a time. Null and empty texts have none."""
    waiting, size = [], 0
    for number, text in enumerate(texts):
        start = 0
        while text and start is not None:
            cut = GAP.search(text, start + SLICE_CHARS) if len(text) - start > SLICE_CHARS else None
            part = text[start : cut.start() if cut else None] if start or cut else text
            waiting.append((number, GAP.split(part)))
            size += len(part)
            start = cut.end() if cut else None
            if size >= SLICE_CHARS:
                yield waiting
                waiting, size = [], 0
    if waiting:
        yield waiting


def _aligned(texts: list[str | None], runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: the number of each run, and of the text it stands in."""
    for part in _slices(texts):
        rows = runs.rows([run for _, found in part for run in found])
        yield rows, np.repeat([number for number, _ in part], [len(found) for _, found in part])


def summed_vectors(parts: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``block`` and ``counts`` (64-bit integers), added over all of ``part`` (from 0) in a tree: no task adds more than ``fan_in`` vectors."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts, "<i8") for counts in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    last = parts.agg(F.max("part")).first()[0] or 0
    while True:
        parts = parts.withColumn("part", F.expr(f"part div {fan_in}")).groupBy("part", "block").applyInArrow(add, "part long, block int, counts binary")
        last //= fan_in
        if last == 0:
            return parts.select("block", "counts")


def count_pairs(docs: DataFrame, index: PairIndex, ranks_path: str, pieces_path: str, text_col: str = "text") -> np.ndarray:
    """How often each pair is linked in all texts, by slot of ``index``. Only this one vector reaches the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = shared.value, np.zeros(-(-len(shared.value.keys) // BLOCK_COUNTS) * BLOCK_COUNTS, np.int64)
        runs, seen = Runs(vocabularies(ranks_path, pieces_path), index), np.zeros(0, np.int64)

        def add(texts: list[str | None], times: int) -> set[int]:
            """Counts the runs of texts so many times and returns the numbers of texts that B's pieces don't spell."""
            nonlocal seen
            bad: set[int] = set()
            for rows, numbers in _aligned(texts, runs):
                new = times * np.bincount(rows, minlength=len(runs.known))
                new[: len(seen)] += seen
                seen = new
                bad.update(numbers[runs.sizes[rows, 3] > 0].tolist())
            return bad

        def flush() -> None:
            links = np.repeat(seen, runs.sizes[: len(seen), 2])
            total[: len(index.keys)] += np.bincount(runs.slots[: len(links)], links, len(index.keys)).astype(np.int64)

        for batch in batches:
            if len(runs.known) > REMEMBERED:
                flush()
                runs, seen = Runs(runs.vocabularies, index), np.zeros(0, np.int64)
            texts = batch.column(0).to_pylist()
            add([texts[i] for i in add(texts, 1)], -1)
        flush()
        blocks = total.reshape(-1, BLOCK_COUNTS)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    parts = docs.select(text_col).mapInArrow(count, "block int, counts binary").withColumn("part", F.spark_partition_id().cast("long"))
    total = np.zeros(-(-len(index.keys) // BLOCK_COUNTS) * BLOCK_COUNTS, np.int64)
    for row in summed_vectors(settle(parts)).collect():
        total[row["block"] * BLOCK_COUNTS :][:BLOCK_COUNTS] = np.frombuffer(row["counts"], "<i8")
    return total[: len(index.keys)]


def commonest_of_b(index: PairIndex, counts: np.ndarray) -> np.ndarray:
    """By slot: whether no other pair with the same B token is linked more often."""
    b = (index.keys & U64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, counts)
    return counts == most[b]


def pair_table(spark, index: PairIndex, counts: np.ndarray) -> DataFrame:
    """The pairs that are linked at all: ``a_id``, ``b_id`` and ``count``."""
    used = np.flatnonzero(counts)
    keys = index.keys[used].astype(np.int64)
    return spark.createDataFrame(pd.DataFrame({"a_id": keys >> 32, "b_id": keys & 0xFFFFFFFF, "count": counts[used]}), "a_id long, b_id long, count long")


def align_documents(
    docs: DataFrame, index: PairIndex, counts: np.ndarray, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How each text's tokens are grouped and how common its links are.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that are the commonest of their B
    token), ``count_sum`` (of the links' counts) and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``. A text is tokenised with a
    space before it. Null and empty texts, and those that B's pieces don't spell (they hold U+2581), have no tokens:
    zeros and ``''``. Every row gives one row, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast((index, counts, commonest_of_b(index, counts)))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, best = shared.value
        runs, values = Runs(vocabularies(ranks_path, pieces_path), index), np.zeros((0, 5), np.int64)
        for batch in batches:
            if len(runs.known) > REMEMBERED:
                runs, values = Runs(runs.vocabularies, index), values[:0]
            texts = batch.column(1).to_pylist()
            sums, groups, bad = np.zeros((len(texts), 5), np.int64), [[] for _ in texts], np.zeros(len(texts), bool)
            for rows, numbers in _aligned(texts, runs):
                if len(values) < len(runs.known):
                    new = runs.sizes[len(values) :]
                    links = runs.slots[len(runs.slots) - new[:, 2].sum() :]
                    ends = np.cumsum(new[:, 2])
                    by_link = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.column_stack([best[links], counts[links]]), 0)])
                    values = np.concatenate([values, np.column_stack([new[:, :3], by_link[ends] - by_link[ends - new[:, 2]]])])
                starts = np.flatnonzero(np.diff(numbers, prepend=-1))
                sums[numbers[starts]] += np.add.reduceat(values[rows], starts)
                bad[numbers[runs.sizes[rows, 3] > 0]] = True
                spelled = list(map(runs.spelled.__getitem__, rows.tolist()))
                for number, start, end in zip(numbers[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rows)]):
                    groups[number].append(";".join(spelled[start:end]))
            sums[bad] = 0
            joined = pa.array(["" if dropped else ";".join(parts) for dropped, parts in zip(bad, groups)], pa.string())
            columns = [pa.array(sums[:, i]) for i in (0, 1, 2, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, joined], names=[id_col, *names, "groups"])

    schema = T.StructType([docs.schema[id_col], *(T.StructField(name, T.LongType()) for name in names), T.StructField("groups", T.StringType())])
    return docs.select(id_col, text_col).mapInArrow(align, schema)


def token_alignment(docs: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """Every document's alignment with a digest of its groups; the vocabularies are in a folder, TOKENIZER_DIR unless given."""
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    index = PairIndex(vocabularies(*paths).possible_pairs())
    aligned = align_documents(docs, index, count_pairs(docs, index, *paths), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
