"""Word and n-gram hashes of whole Arrow text columns, computed on raw UTF-8 bytes with numpy.

Polynomial prefix sums (wrapping 64-bit arithmetic) give the hash of any word, and of any run of
words, without a Python loop over words. Texts are taken in slices of about a megabyte, cut between
rows, so memory follows the slice or the longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so powers can be inverted


def byte_class(spans: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table that is true for bytes inside the given inclusive spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
KEEP_CASE = np.arange(256, dtype=np.uint64)
FOLD_CASE = KEEP_CASE + np.uint64(32) * byte_class([(0x41, 0x5A)]).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs share no pattern."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse. One table per base is kept, the longest that was needed."""
    if base not in _tables or len(_tables[base][0]) < size:
        up = np.full(1 << max(10, size.bit_length()), base, np.uint64)
        down = np.full(len(up), pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _tables[base] = np.cumprod(up, out=up), np.cumprod(down, out=down)
    return _tables[base]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash per span ``values[start:end]``; equal spans hash alike wherever they stand."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive rows: hash, byte span in ``data``; row r owns words ``bounds[r]:bounds[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    first_row: int
    data: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted from the slice's first row."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``n`` words that stays inside one row."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds)) - n
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return at, run_hashes(self.hashes, at, at + n, WORD_BASE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets, without copying; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends.astype(np.int64)


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text stands alone."""
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, stop
        row = stop


def text_slices(column: pa.Array) -> Iterator[pa.Array]:
    """The column cut between rows into parts of about a slice, for steps that keep much per text."""
    for row, stop in row_slices(text_bytes(column)[1]):
        yield column.slice(row, stop - row)


def words(column: pa.Array, word_bytes: np.ndarray, fold: np.ndarray = KEEP_CASE) -> Iterator[Words]:
    """Maximal runs of ``word_bytes`` in every row; ``fold`` maps bytes before hashing."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    for row, stop in row_slices(offsets):
        part, edges = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = word_bytes[part]
        cut = np.zeros(len(part) + 1, bool)  # words end where their row does
        cut[edges] = True
        starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        hashes = run_hashes(fold[part], starts, ends, BYTE_BASE)
        yield Words(hashes, starts, ends, np.searchsorted(starts, edges), row, part)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
