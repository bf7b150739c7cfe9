"""Find benchmark passages inside documents with a prefix-filtered containment join."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.hashing import ALPHANUMERIC, FOLD_CASE, WORD_BASE, Words, run_hashes, words
from tickvault.llm.rows import keyed_text, stored

WINDOW = 10
PART_BYTES = 4_000_000  # benchmark text that a task holds at once
FILTER_BITS = 20


def _look_up(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``wanted`` whose value is among the sorted keys, and the key's index for each."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[sorted_keys & mask] = True
    at = np.flatnonzero(maybe[wanted & mask])
    key = np.searchsorted(sorted_keys, wanted[at])
    key[key == len(sorted_keys)] = 0
    same = sorted_keys[key] == wanted[at] if len(sorted_keys) else np.zeros(0, bool)
    return at[same], key[same]


@dataclass
class Passages:
    """Distinct benchmark windows, each filed under its rarest shingle.

    ``keys`` are the shingles in use, sorted; windows ``first[k]:first[k + 1]`` belong to key k, which
    stands ``offset`` words into the window. ``items`` lists the items that have each window.
    """

    keys: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    items: list[list[str]]
    widths: tuple[int, ...]

    def occurrences(self, part: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start word and window number of every place where a window occurs in one document."""
        starts, numbers = [], []
        row_first, row_last = (np.repeat(b, np.diff(part.bounds)) for b in (part.bounds[:-1], part.bounds[1:]))
        for width in self.widths:
            at, shingles = part.ngrams(width)
            hit, key = _look_up(self.keys, shingles)
            n = self.first[key + 1] - self.first[key]
            window = np.arange(n.sum()) + np.repeat(self.first[key] - np.cumsum(n) + n, n)
            word = np.repeat(at[hit], n)
            start = word - self.offset[window]
            fits = (start >= row_first[word]) & (start + self.length[window] <= row_last[word])
            start, window = start[fits], window[fits]
            same = run_hashes(part.hashes, start, start + self.length[window], WORD_BASE) == self.hashes[window]
            starts.append(start[same])
            numbers.append(window[same])
        return np.concatenate(starts), np.concatenate(numbers)


def _shingles(column: pa.Array, window: int) -> tuple[dict[int, tuple[int, np.ndarray]], dict[int, set[int]]]:
    """Distinct windows by hash, with their length and shingles, and the rows that have each."""
    found, owners = {}, {}
    for part in words(column, ALPHANUMERIC, FOLD_CASE):
        for row, (first, last) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
            n = min(window, last - first)
            if not n:
                continue
            at, width = np.arange(first, last - n + 1), min(2, n)
            pair = np.arange(first, last - width + 1)
            pairs = run_hashes(part.hashes, pair, pair + width, WORD_BASE)
            for i, h in enumerate(run_hashes(part.hashes, at, at + n, WORD_BASE).tolist()):
                found.setdefault(h, (n, pairs[i:i + n - width + 1]))
                owners.setdefault(h, set()).add(part.first_row + row)
    return found, owners


def _count(batches: Iterable[pa.RecordBatch], keys, widths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(0), ALPHANUMERIC, FOLD_CASE):
            for width in widths:
                key, n = np.unique(_look_up(keys.value, part.ngrams(width)[1])[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def index_passages(rows: DataFrame, items: pa.Table, window: int) -> Passages:
    """File each window of the items under the shingle that occurs least often in all documents."""
    found, owners = _shingles(items.column("text").combine_chunks(), window)
    shingles = np.unique(np.concatenate([s for _, s in found.values()] or [np.zeros(0, np.uint64)]))
    widths = tuple(sorted({min(2, n) for n, _ in found.values()})) or (2,)
    keys = rows.sparkSession.sparkContext.broadcast(shingles)
    counted = rows.select("text").mapInArrow(lambda b: _count(b, keys, widths), "key long, n long").groupBy("key").agg(F.sum("n"))
    seen = np.zeros(len(shingles), np.int64)
    for key, n in counted.collect():  # at most one row per benchmark shingle
        seen[key] = n
    names = items.column("item_id").to_pylist()
    entries = []
    for h, (n, own) in found.items():
        at = np.searchsorted(shingles, own)
        rarest = int(np.argmin(seen[at]))
        entries.append((int(at[rarest]), rarest, n, h, sorted({names[r] for r in owners[h]} - {None})))
    entries.sort(key=lambda e: e[0])
    key, offset, length, hashes, listed = zip(*entries) if entries else ((), (), (), (), ())
    used, first = np.unique(np.array(key, np.int64), return_index=True)
    return Passages(shingles[used], np.append(first, len(key)), np.array(offset, np.int64), np.array(length, np.int64),
                    np.array(hashes, np.uint64), list(listed), widths)


def _scan(batches: Iterable[pa.RecordBatch], passages, last: bool) -> Iterator[pa.RecordBatch]:
    """Add one index's hits to what earlier ones found: covered words as flat (start, end) pairs, and items."""
    for batch in batches:
        n_words, n_hit, covered, items = [], [], [], []
        for part in words(batch.column("text"), ALPHANUMERIC, FOLD_CASE):
            start, window = passages.value.occurrences(part)
            edge = np.zeros(len(part.hashes) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + passages.value.length[window], -1)
            here = [set(batch.column("items")[part.first_row + r].as_py()) for r in range(len(part.bounds) - 1)]
            for r, first in enumerate(part.bounds[:-1]):
                spans = batch.column("covered")[part.first_row + r].values.to_numpy()
                np.add.at(edge, spans[::2] + first, 1)
                np.add.at(edge, spans[1::2] + first, -1)
            for row, w in np.unique(np.stack([part.rows[start], window]), axis=1).T.tolist():
                here[row].update(passages.value.items[w])
            hit = np.cumsum(edge) > 0
            total = np.append(0, np.cumsum(hit))
            n_words.append(np.diff(part.bounds))
            n_hit.append(np.diff(total[part.bounds]))
            items += [sorted(x) for x in here]
            for first, end in zip(part.bounds[:-1], part.bounds[1:]):
                own = np.diff(np.concatenate([[0], hit[first:end].astype(np.int8), [0]])) if not last else np.zeros(0)
                covered.append(np.flatnonzero(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.nulls(len(batch), pa.string()) if last else batch.column("text"),
             pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)),
             pa.array(covered, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["doc_id", "text", "n_words", "n_hit", "covered", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document is benchmark text: (doc_id, n_words, n_hit, items).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case. A
    document word is hit if it lies inside an occurrence of ``window`` consecutive words of an item; an
    item with fewer words is one window. ``items`` lists, sorted, the ids of items with an occurrence.

    Containment is a set join at threshold one, so a single prefix shingle per window suffices: the one
    rarest in the documents. Where it occurs, its offset fixes the only possible start; bounds of the
    document and the window's hash settle the rest. The benchmark is held in parts of bounded size,
    one after another if it is large; documents are never shuffled.

    Null and empty texts have no words and hit nothing. Items without an id still count as hits.
    """
    rows = keyed_text(docs, key, text)
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item_id"), F.col(f"`{item_text}`").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(max(size, 1) / PART_BYTES)
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        "text string, n_words long, n_hit long, covered array<long>, items array<string>").fields])
    state = rows.withColumns({"covered": F.array().cast("array<long>"), "items": F.array().cast("array<string>")})
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        passages = spark.sparkContext.broadcast(index_passages(rows, own, window))
        last = part == parts - 1
        state = state.select("doc_id", "text", "covered", "items").mapInArrow(lambda b, p=passages, z=last: _scan(b, p, z), schema)
        state = state if last else stored(state, "contamination")
    return state.select("doc_id", "n_words", "n_hit", "items")
