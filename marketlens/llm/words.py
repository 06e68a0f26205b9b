"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the control characters
09-0D. Words, shingles and windows are represented by 64-bit hashes computed
with numpy for a whole slice of documents at once, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# documents are hashed in slices of about this much text, which bounds a
# task's memory; a single longer document is a slice of its own
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 1)

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for b in (base, inverse):
        steps = np.full(size, b, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def powers(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < size``."""
    rounded = 1 << max(12, int(size - 1).bit_length())
    up, down = _powers(int(base), rounded)
    return up[:size], down[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``start .. start + length`` of ``data``."""
    up, down = powers(_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))


@dataclass
class WordSlice:
    """The words of consecutive documents.

    ``bounds[d]:bounds[d + 1]`` are the words of document ``d``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.bounds))


def _buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte data and row offsets of a string column; NULL rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0 or offset_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def text_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, data, offsets)`` of consecutive rows, about ``slice_bytes`` each."""
    data, offsets = _buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(rows, max(end, row + 1))
        low, high = offsets[row], offsets[end]
        yield row, data[low:high], offsets[row:end + 1] - low
        row = end


def word_slices(
    column: pa.Array | pa.ChunkedArray, lower: bool = False, slice_bytes: int = SLICE_BYTES
) -> Iterator[WordSlice]:
    """Find and hash the words of every document; ``lower`` folds A-Z to a-z."""
    values = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
    for first_row, data, offsets in text_slices(column, slice_bytes):
        size = len(data)
        inside = np.zeros(size + 2, dtype=bool)
        np.logical_not(_SEPARATOR[data], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        finishes = begins.copy()
        np.logical_and(inside[:-1], ~inside[1:], out=finishes)
        # a document's edge also ends a word
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        touching = edges[inside[edges] & inside[edges + 1]]
        begins[touching] = True
        finishes[touching] = True
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(finishes)
        up, down = powers(_BASE, size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield WordSlice(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(words: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words that lie within one document.

    Returns ``(position, hash)``, the position being that of the first word in
    ``words.hashes``.
    """
    total = len(words.hashes)
    if total < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(_WINDOW_BASE, total + 1)
    sums = np.zeros(total + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:total], out=sums[1:])
    doc_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    positions = np.arange(total - length + 1)
    positions = positions[positions + length <= doc_end[: total - length + 1]]
    return positions, mix((sums[positions + length] - sums[positions]) * down[positions])
