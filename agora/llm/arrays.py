"""Whole Arrow text columns as flat byte arrays, with vectorised hashes of their substrings.

The operators that look at every word or byte of a corpus work on these arrays
inside Spark's tasks.  Texts are taken in blocks of whole documents, so the
memory of a task follows the block and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)

# One random-looking value for each byte value, the same in every process.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and the ``n + 1`` offsets
    of its texts.  A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # an empty column has no chunk to combine
        column = pa.array([], pa.string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so a task holds few intermediate results, and
    gives memory back that it no longer needs."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
        pa.default_memory_pool().release_unused()


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold at most ``limit`` bytes, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, BLOCK_BYTES + 1), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


class SubstringHashes:
    """Hashes of any substring of an array of values, in constant time each.

    Equal substrings have equal hashes wherever they start.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.powers = powers(n + 1)
        self.scale = np.uint64(pow(int(_BASE), -n, 1 << 64))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[n:0:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[starts] * self.scale)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Letters, digits and all beyond ASCII are word characters; A to Z count as lower case.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[48:58], WORD_BYTES[97:123], WORD_BYTES[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
WORD_BYTES[65:91] = np.arange(97, 123)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs of word characters within each text.

    Returns each word's hash, the ``n + 1`` offsets of the texts into the words, and
    the bytes at which each word starts and ends.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = WORD_BYTES[data]
    inside = seen != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = offsets[1:] - 1
    last = last[last >= 0]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = SubstringHashes(BYTE_VALUES[seen]).of(starts, ends)
    return hashes, np.searchsorted(starts, offsets), starts, ends
