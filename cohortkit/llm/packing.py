"""Packing tokenised documents into sequences of a fixed length by best-fit decreasing.

Documents become token ids, and only those longer than a sequence are cut. The pieces are dealt at random to
shards of thousands, and each shard is packed by one task that reads its pieces from the longest to the shortest
and puts each into the open sequence with the least room that still fits it. A segment tree over the remaining
capacities finds that sequence in logarithmic time. The task keeps the open sequences only, never the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# Documents to a shard. Larger shards leave less room unused, smaller ones spread over more tasks.
SHARD_DOCS = 20_000
# Bytes of text whose words are listed at once, and how many words are remembered.
PART_BYTES = 1 << 20
REMEMBERED = 300_000


class WordTokenizer(dict):
    """Token ids of words under a vocabulary that treats white space as a mere separator, as ``id_bytes`` little-endian bytes each.

    Such a tokenizer gives a word the same ids wherever it stands, so each distinct word is tokenised once. Words of
    ASCII and Latin-1 letters are split into runs of letters, digits and marks here, as the tokenizer does, and a faster merger
    with the same ranks makes their tokens; all others go through the tokenizer itself.
    """

    PLAIN = re.compile("[\n!-~À-ÖØ-öø-ÿ]*")
    RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, path: str, id_bytes: int = 4):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 256**id_bytes:
            raise ValueError(f"the vocabulary needs more than {id_bytes} bytes for an id")
        self.id_bytes = id_bytes
        self.merger, ids, ends = _ranked(path)
        self.ids, self.ends = np.array(ids, f"<u{id_bytes}"), np.array(ends)

    def learn(self, words: list[bytes]) -> None:
        text = b"\n".join(words).decode()
        if "<|" in text or not self.PLAIN.fullmatch(text):
            for word in words:
                text = word.decode()
                if "<|" in text or not self.PLAIN.fullmatch(text):
                    self[word] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.ids.dtype).tobytes()
            words = [word for word in words if word not in self]
            text = b"\n".join(words).decode()
        if words:
            runs = [word if word.isalpha() else END.join(self.RUNS.findall(word)) for word in text.lower().split("\n")]
            ranks = np.array(self.merger.encode_ordinary(END.join(runs) + END))
            run_ends = np.flatnonzero(self.ends[ranks]) + 1
            cuts = (run_ends[np.cumsum([run.count(END) + 1 for run in runs]) - 1] * self.id_bytes).tolist()
            ids = self.ids[ranks].tobytes()
            self.update(zip(words, [ids[i:j] for i, j in zip([0, *cuts], cuts)]))

    def texts(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text; null texts have none."""
        found: list[list[bytes]] = [[] for _ in texts]
        for block in _blocks(texts):
            if len(self) > REMEMBERED:  # the older half goes; what is common soon comes back
                for word in list(islice(self, len(self) // 2)):
                    del self[word]
            words = [part.split() for _, part in block]
            ids = [list(map(self.get, own)) for own in words]
            new = [[i for i, known in enumerate(own) if known is None] for own in ids]
            self.learn(list({own[i] for own, places in zip(words, new) for i in places}))
            for (text, _), own, known, places in zip(block, words, ids, new):
                for i in places:
                    known[i] = self[own[i]]
                found[text].append(b"".join(known))
        return [b"".join(parts) for parts in found]


def _blocks(texts: list[bytes | None]) -> Iterator[list[tuple[int, bytes]]]:
    """All texts, long ones in parts, each with the text's number; about ``PART_BYTES`` at a time."""
    block, size = [], 0
    for number, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = text.find(b" ", start + PART_BYTES)
            end = len(text) if cut < 0 else cut
            block.append((number, text[start:end]))
            size, start = size + end - start, end + 1
            if size >= PART_BYTES:
                yield block
                block, size = [], 0
    yield block


# Stands for the end of a run in the merger's tokens; plain words don't hold it.
END = "\0"


def _ranked(path: str) -> tuple[tiktoken.Encoding, list[int], list[bool]]:
    """The vocabulary as ranks of byte strings, whose tokens at the end of a run end with ``END``; each rank's id, and whether it ends a run.

    The last byte of a run joins ``END`` before anything else; all other merges keep their order.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ending, characters = model["end_of_word_suffix"], {c: b for b, c in _byte_characters().items()}

    def raw(token: str) -> bytes:
        ends = token.endswith(ending)
        return bytes(characters[c] for c in (token[: -len(ending)] if ends else token)) + END.encode() * ends

    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    single = [c + ending for c in characters] + list(characters)
    ranks: dict[bytes, int] = {}
    ids = []
    for token in [*single, *map("".join, merges)]:
        if raw(token) not in ranks:
            ranks[raw(token)] = len(ids)
            ids.append(model["vocab"][token])
    return tiktoken.Encoding("runs", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={}), ids, [token.endswith(END.encode()) for token in ranks]


@lru_cache(maxsize=1)
def word_tokenizer(path: str, id_bytes: int) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each finds the words of those before it."""
    return WordTokenizer(path, id_bytes)


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 as itself, the others as U+0100 and on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_bytes: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``piece`` (from 0), ``start``, ``length`` and ``ids`` (binary, little-endian integers of ``id_bytes`` each) of every document.

    Each document ends with ``end_id``, so null and empty texts have one token. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a last one that may be shorter.
    """
    step = capacity * id_bytes

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path, id_bytes), end_id.to_bytes(id_bytes, "little")
        for batch in batches:
            rows, out = [], []
            for doc, ids in enumerate(tokenizer.texts(batch.column(1).cast(pa.binary()).to_pylist())):
                own = ids + end
                for piece, start in enumerate(range(0, len(own), step)):
                    out.append(own[start : start + step])
                    rows.append((doc, piece, start // id_bytes, len(out[-1]) // id_bytes))
            doc, piece, start, length = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(out, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    schema = T.StructType([docs.schema[id_col], *T._parse_datatype_string("piece int, start long, length long, ids binary").fields])
    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree whose leaves are the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.stacks[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, taken out, and that room."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:  # a right child: what follows lies to the right of its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # wrapped to the next level: nothing lies further right
                return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.stacks[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1


def pack(pieces: DataFrame, docs: int, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` of about so many documents with ``sequence_id`` and ``offset``: where each lies in the packed sequences.

    Sequences are filled without gaps from offset 0; their numbers are unique but not consecutive. Shards, and the
    order within them, depend on the pieces' columns alone, so a repeated task gives the same result.
    """

    @F.arrow_udf("sequence long, offset long")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Places for a shard's pieces from their lengths, which arrive in order over all batches."""
        sequences, count = OpenSequences(capacity), 0
        for lengths in batches:
            places = []
            for length in lengths.to_pylist():
                found = sequences.take_tightest(length)
                if found is None:
                    found, count = (count, capacity), count + 1
                sequence, room = found
                places.append((sequence, capacity - room))
                if room > length:
                    sequences.add(sequence, room - length)
            yield pa.StructArray.from_arrays(list(map(pa.array, np.array(places, np.int64).reshape(-1, 2).T)), ["sequence", "offset"])

    shards = max(1, -(-docs // SHARD_DOCS))
    others = [c for c in pieces.columns if c not in (id_col, "piece", "length")]
    dealt = pieces.repartition(shards, id_col, "piece").sortWithinPartitions(F.desc("length"), id_col, "piece", *others)
    placed = dealt.select("*", F.spark_partition_id().cast("long").alias("shard"), place.asNondeterministic()("length").alias("place"))
    sequence = F.shiftleft("shard", 33) + F.col("place.sequence")
    return placed.select(*pieces.columns, sequence.alias("sequence_id"), "place.offset")


def packed_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", **options) -> DataFrame:
    """``token_pieces`` of all documents, packed."""
    return pack(token_pieces(docs, tokenizer_path, capacity, id_col=id_col, **options), docs.count(), capacity, id_col)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048, with a checksum of the ids; the vocabulary is in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path, 2048)
    # The checksum goes along instead of the ids.
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), docs.count())
