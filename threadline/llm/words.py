"""Vectorised word handling over Arrow string columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Those are single bytes in UTF-8,
so words are found and hashed on the raw bytes of a whole Arrow batch, without
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays.
SEGMENT = 1 << 20
#: Text bytes handed out together by :func:`slices`.
SLICE = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _PRIME + np.uint64(salt))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.where(_SPACE, np.uint64(0), seeds(256, 17))
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=8)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x2545F4914F6CDD1D, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its ``len + 1`` offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """Words of a list of texts: ``hashes`` and byte spans ``starts``/``ends``; text ``i`` has ``first[i]:first[i + 1]``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.offsets = text_buffer(column)
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        at, stop = int(self.offsets[0]), int(self.offsets[-1])
        while at < stop:
            end = self._cut(at, stop)
            parts.append(self._segment(at, end, lower))
            at = end
        self.hashes, self.starts, self.ends = (np.concatenate(x) for x in zip(*parts))
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _cut(self, at: int, stop: int) -> int:
        """End of the segment that starts at ``at``: never inside a word."""
        end = at + SEGMENT
        while end < stop:
            edge = int(self.offsets[np.searchsorted(self.offsets, end)])
            window = _SPACE[self.data[end : min(edge, end + SEGMENT)]]
            if window.any():
                return end + int(window.argmax())
            if end + len(window) >= edge:
                return edge
            end += len(window)
        return stop

    def _segment(self, at: int, end: int, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = self.data[at:end]
        inside = ~_SPACE[data]
        edges = self.offsets[np.searchsorted(self.offsets, at) : np.searchsorted(self.offsets, end, side="left")] - at
        begins, ceases = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ceases[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        ceases[edges] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ceases) + 1
        if not len(starts):
            return np.empty(0, np.uint64), starts, ends
        length = ends - starts
        place = np.arange(len(data), dtype=np.int32)
        place -= np.repeat(np.append(0, starts).astype(np.int32), np.diff(np.concatenate([[0], starts, [len(data)]])))
        longest = int(length.max())
        if longest < len(data):
            np.minimum(place, longest, out=place)
        terms = _byte_values(lower)[data]  # 0 for the characters between words
        terms *= _powers(1 << max(8, longest.bit_length()))[place]
        return mix(np.add.reduceat(terms, starts) + length.astype(np.uint64) * _PRIME), starts + at, ends + at

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def runs(self, n: int) -> np.ndarray:
        """Hash of the ``n`` consecutive words that start at each word; runs may cross into the next text."""
        return run_hashes(self.hashes, n)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of each run of ``n`` values, one per start position."""
    total = max(0, len(hashes) - n + 1)
    out = np.zeros(total, dtype=np.uint64)
    for factor, k in zip(seeds(n, 5) | np.uint64(1), range(n)):
        out += hashes[k : k + total] * factor
    return mix(out)
