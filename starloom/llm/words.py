"""Whole texts as arrays: words, word hashes and shingles of an Arrow text column.

A word is a run of bytes other than space and the ASCII control blanks
(tab, line feed, vertical tab, form feed, carriage return). Nothing here
creates a Python object per word, so a batch of texts costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

CHUNK_BYTES = 2 << 20

_PRIME = 0x9E3779B97F4A7C55
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = n + (n >> 2)
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk in order; text ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_chunks(column: pa.Array | pa.ChunkedArray, max_rows: int = 1 << 16, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of whole texts of about ``size`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(len(column), first + max_rows, max(last, first + 1))
        base = offsets[first]
        yield Texts(first, data[base : offsets[last]], offsets[first : last + 1] - base)
        first = last


def find_words(texts: Texts) -> Words:
    """Word boundaries of a chunk; texts never share a word."""
    inside = ~BLANKS[texts.data]
    n = len(inside)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    seams = texts.offsets[1:-1]
    seams = seams[(seams > 0) & (seams < n)]
    opens[seams] = inside[seams]
    closes[seams - 1] = inside[seams - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash per word that depends on its bytes alone."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[words.ends] - total[words.starts]) * down[words.starts])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word window and their bounds by text.

    A text with fewer words (but at least one) gives its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate(([0], np.cumsum(out_counts)))
    position = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], out_counts)
    limit = np.repeat(bounds[1:], out_counts)
    rolled = np.zeros(len(position), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    for k in range(size):
        part = padded[position + k]
        part[position + k >= limit] = 0
        rolled = rolled * np.uint64(0xC2B2AE3D27D4EB4F) + part
    return mix(rolled), out_bounds


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """Copies of ``data[starts[i]:ends[i]]`` as one Arrow array."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(kind, len(starts), buffers)
