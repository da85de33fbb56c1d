"""Words of whole texts as byte ranges, for code that runs on Arrow batches.

Texts stay in the UTF-8 buffer Arrow hands over. Words are found by the class
of each byte and named by a 64-bit hash, so that a batch is handled by a few
array operations instead of one Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts handled at once; a single longer text is handled alone.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Bytes of words that end at a space, tab or line break.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII digits, ASCII letters and any other character
#: beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """Words of a block of texts: ``data[start[i]:end[i]]`` is the i-th one,
    and those of text k are ``first[k]`` up to ``first[k + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``rows`` whose texts have
    about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = _offsets(batch.column(column))[1:]
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else _offsets(batch.column(column))[0]
            stop = min(at + rows, max(at + 1, int(np.searchsorted(ends, base + size, "right"))))
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], dtype=kind)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null texts
    are empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Words of each text: the longest runs of ``word_bytes``."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut - 1]]
    starts[cut] = True
    ends[cut] = True
    start = np.flatnonzero(starts)
    return Words(ASCII_LOWER[data] if lower else data, start, np.flatnonzero(ends), np.searchsorted(start, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads close ones over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes have equal hashes
    in every process."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of one text, and the index
    of each window's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= _BASE
        out += hashes[k : k + n]
    counts = np.diff(first)
    at = np.arange(n)
    left = np.repeat(first[1:], counts)[:n] - at
    keep = left >= width
    return mixed(out[keep]), at[keep]
