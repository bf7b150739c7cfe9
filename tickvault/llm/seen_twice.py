"""Count-min sketches of 64-bit keys, reduced to what filters need: which cells were hit at least twice.

Every task names the cells its keys fall into, two bytes each, filed by buckets of neighbouring cells; Spark brings a
bucket's cells together, and those that reached the wanted count become one bit each. The bits fit a size fixed in
advance, so they may be broadcast at any corpus size. A fuller sketch passes more keys, never fewer: no key that occurs
twice is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 2
BUCKET_BITS = 1 << 16  # so a cell's place in its bucket takes two bytes
HELD_CELLS = 2_000_000  # cells that a task gathers before it files them
MAX_LOG_CELLS = 29  # two rows of 2^29 bits: 128 MB at most
FILED = "bucket long, cells binary"


def log_cells(n_keys: int, per_key: int = 16) -> int:
    """Cells per row for about ``n_keys`` keys, as a power of two, within the fixed bound."""
    return min(MAX_LOG_CELLS, max(16, int(n_keys * per_key).bit_length()))


def cells(keys: np.ndarray, log_size: int, rows: int = ROWS) -> np.ndarray:
    """The cell of each key in each sketch row, shape (rows, n); row r covers its own range of numbers."""
    mask, shift = np.uint64((1 << log_size) - 1), np.uint64(log_size)
    return np.stack([((keys >> np.uint64(r * 32)) & mask) + (np.uint64(r) << shift) for r in range(rows)]).astype(np.int64)


def filed(parts: Iterable[np.ndarray], most: int = 2) -> Iterator[pa.RecordBatch]:
    """Cells as rows (bucket, cells). Hits of one cell beyond ``most``, the highest count asked for, are left out."""
    held, size = [], 0
    for part in parts:
        held.append(part.ravel())
        size += part.size
        if size >= HELD_CELLS:
            yield _file(np.concatenate(held), most)
            held, size = [], 0
    if size:
        yield _file(np.concatenate(held), most)


def _file(found: np.ndarray, most: int) -> pa.RecordBatch:
    found = np.sort(found)
    new = np.ones(len(found), bool)
    new[most:] = found[most:] != found[:-most]
    found = found[new]
    bucket = found // BUCKET_BITS
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    edges = np.append(first, len(found)).astype(np.int32) * 2
    places = pa.py_buffer((found % BUCKET_BITS).astype(np.uint16).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first]), pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges.tobytes()), places])], ["bucket", "cells"])


def repeated_bits(found: DataFrame, log_size: int, levels: tuple[int, ...] = (2,), rows: int = ROWS) -> np.ndarray:
    """Per level, the bits of the cells that were hit so often, from the rows of ``filed``."""
    width = rows << log_size

    def full(bucket: pd.DataFrame) -> pd.DataFrame:
        count = np.bincount(np.frombuffer(b"".join(bucket["cells"]), np.uint16), minlength=BUCKET_BITS)
        bits = [np.packbits(count >= least, bitorder="little")[:width // 8].tobytes() for least in levels]
        return pd.DataFrame({"at": [(k * width + int(bucket["bucket"].iloc[0]) * BUCKET_BITS) // 8 for k in range(len(levels))], "bits": bits})

    out = np.zeros(len(levels) * width // 8, np.uint8)
    for at, bits in found.groupBy("bucket").applyInPandas(full, "at long, bits binary").collect():  # a fixed number of 8 KB values
        out[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def maybe_repeated(keys: np.ndarray, bits: np.ndarray, log_size: int, level: int = 0, rows: int = ROWS) -> np.ndarray:
    """True for every key whose estimate, the smallest of its cells, reached the level's count."""
    out = np.ones(len(keys), bool)
    for at in cells(keys, log_size, rows) + level * (rows << log_size):
        out &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return out
