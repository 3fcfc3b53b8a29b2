"""Hashing the words of many texts at once with numpy, for operators that compare runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Texts are hashed in slices of about this many bytes, so that what a slice needs stays in the processor's cache.
SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_TAIL = np.array([0, *((1 << 8 * n) - 1 for n in range(1, 8))], U64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit (the finaliser of splitmix64)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in order."""
    return mix(a * U64(0x9E3779B97F4A7C15) + b)


class Words(NamedTuple):
    """Words of consecutive texts: hashes, where each word starts and ends in ``raw``, and each text's first word."""

    first_text: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    raw: bytes


def hashed_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of all texts, a slice of texts at a time; null texts have none."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 1)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + slice_bytes, "right")))
        part = texts.slice(first, last - first)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), "\n")[0]
        raw = b"\n" + joined.as_buffer().to_pybytes() + b"\n" * 9
        starts, stops = _word_edges(raw)
        # Byte 0 is a line feed of our own, so text i begins at byte 1 + the bytes before it.
        begins = 1 + np.concatenate([[0], ends[first:last] - done])
        yield Words(first, _hash(raw, starts, stops - starts), starts, stops, np.searchsorted(starts, begins), raw)
        first = last


def _word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    space = _SPACE[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return edges[0::2], edges[1::2]


def _hash(raw: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of each word, eight at a time."""
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    out = sizes.astype(U64)
    todo, at, left = slice(None), starts, sizes
    while len(at):
        read = eights[at]
        out[todo] = combine(out[todo], np.where(left < 8, read & _TAIL[np.minimum(left, 7)], read))
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return out
