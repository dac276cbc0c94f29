"""Arrow text columns as numpy arrays in blocks of bounded size, and sorted hash tables over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
#: The bytes that separate words.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in their order, in slices of about `size` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text starts, with the end as last entry. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    """A 64-bit number for each byte, the same for A-Z and a-z."""
    codes = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    def rising(x: int) -> np.ndarray:
        powers = np.full(n, x, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, dtype=np.uint64)

    return rising(int(_BASE)), rising(pow(int(_BASE), -1, 2**64))


class Runs:
    """Hashes of the words, lines or other runs of a block's texts, A-Z lower-cased."""

    def __init__(self, data: np.ndarray, starts: np.ndarray) -> None:
        self.data, self.starts = data, starts
        self.powers, self.inverse = _powers(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_byte_codes()[data], self.powers[: len(data)], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def split(self, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each run of bytes other than the separators, and the index of each text's first run,
        with the end as last entry. A run never reaches into the next text."""
        solid = np.ones(256, bool)
        solid[list(separators)] = False
        inside = solid[self.data]
        change = np.empty(len(inside) + 1, bool)
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
        if len(inside):
            change[0], change[-1] = inside[0], inside[-1]
        edges = self.starts[(self.starts > 0) & (self.starts < len(self.data))]
        joined = np.unique(edges[inside[edges - 1] & inside[edges]])
        change[joined] = False
        places = np.flatnonzero(change) if len(inside) else np.zeros(0, np.int64)
        if joined.size:  # a run that ends where the next text's first one begins
            places = np.sort(np.concatenate([places, joined, joined]))
        first, end = places[::2], places[1::2]
        hashes = (self.sums[end] - self.sums[first]) * self.inverse[first]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _MIX
        return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(first, self.starts)


def counts_by_text(kinds: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """How often each kind from 0 to n - 1 occurs in each text."""
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int64) * n, np.diff(starts))
    return np.bincount(owner + kinds, minlength=(len(starts) - 1) * n).reshape(-1, n)


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values from each start to the next; 0 where a text has none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def distinct_by_text(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many different hashes each text has."""
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = np.unique((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(starts) - 1)


class HashArray:
    """Sorted 64-bit hashes with an index over their leading bits: the place of each looked-up hash, or -1."""

    def __init__(self, keys: np.ndarray) -> None:
        """keys: sorted, each once."""
        bits = min(24, max(1, len(keys).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.size = len(keys)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        at = self.first[wanted >> self.shift]
        behind = np.flatnonzero(self.keys[at] < wanted)
        while behind.size:
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        return np.where((self.keys[at] == wanted) & (at < self.size), at, -1)


def scrambled(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that spreads them evenly."""
    mixed = keys.astype(np.uint64) * _BASE
    return mixed ^ (mixed >> np.uint64(32))
