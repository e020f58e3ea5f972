"""Hashes of substrings, words and word windows for whole batches of texts.

A prefix sum over the characters of a batch gives the hash of any of its
substrings in constant time, so all positions are hashed in a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tuple(tables)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class TextBatch:
    """UTF-8 texts laid end to end: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        size = 1 << max(20, int(len(data)).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self._up[:len(data)], out=self._sums[1:])

    def substring_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every word (a run of characters other than
        ASCII white space), and the word bounds of each text."""
        space = np.ones(len(self.data) + 2, bool)
        space[1:-1] = _IS_SPACE[self.data]
        first = space[:-1] & ~space[1:]
        first[:-1][self.bounds[:-1][self.bounds[:-1] < len(self.data)]] |= ~space[1:-1][
            self.bounds[:-1][self.bounds[:-1] < len(self.data)]]
        starts = np.flatnonzero(first[:-1])
        last = ~space[:-1] & space[1:]
        inner = self.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        last[inner] |= ~space[inner]
        ends = np.flatnonzero(last)
        return self.substring_hashes(starts, ends), starts, ends, np.searchsorted(starts, self.bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive word hashes, by the first one's place."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    count = len(words) - width + 1
    total = words[:count].copy()
    for k in range(1, width):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return scramble(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def text_batches(batches: Iterator[pa.RecordBatch], text: int,
                 most_bytes: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Cut record batches into runs of rows with about ``most_bytes`` of text in
    column ``text``, or a single longer text. Null texts count as empty."""
    for batch in batches:
        column = batch.column(text)
        if column.null_count:
            column = column.fill_null("")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        bounds = np.frombuffer(column.buffers()[1] or bytes(8), kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1)
            yield batch.slice(row, end - row), TextBatch(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
            row = end
