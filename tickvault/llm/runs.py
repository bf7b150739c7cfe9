"""Stretches of text that repeat themselves back to back, found with a suffix array per slice of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.hashing import BYTE_BASE, NOT_SPACE, Words, mix, words
from tickvault.llm.rows import keyed_text

SHORTEST, REPEATS = 6, 4
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and the rank of each, by sorting on twice as many items every time."""
    n, step = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    while True:
        behind = np.zeros(n, np.int64)
        behind[:n - step] = rank[step:] + 1
        pairs = rank * (n + 1) + behind
        order = np.argsort(pairs, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, np.diff(pairs[order]) != 0))
        if not n or rank[order[-1]] == n - 1:
            return order, rank
        step *= 2


def common_prefixes(ids: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Length of what each suffix shares with the one before it in order; a last zero ends the list."""
    shared, depth, n = [0] * (len(order) + 1), 0, len(order)
    for i, place in enumerate(rank):
        if place:
            j = order[place - 1]
            while i + depth < n and j + depth < n and ids[i + depth] == ids[j + depth]:
                depth += 1
            shared[place] = depth
            depth -= depth > 0
        else:
            depth = 0
    return shared


def shared_intervals(shared: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of suffixes that share a prefix longer than their surroundings do: depth, first and last place.

    Also the range that owns each place, -1 for none: a range splits into its children where it owns one.
    """
    depths, firsts, lasts, owner, open_ranges = [], [], [], [-1] * len(shared), []
    for place in range(1, len(shared)):
        depth, first = shared[place], place - 1
        while open_ranges and depths[open_ranges[-1]] > depth:
            closed = open_ranges.pop()
            lasts[closed], first = place - 1, firsts[closed]
        if depth:
            if not open_ranges or depths[open_ranges[-1]] < depth:
                open_ranges.append(len(depths))
                depths.append(depth)
                firsts.append(first)
                lasts.append(0)
            owner[place] = open_ranges[-1]
    return np.array(depths, np.int64), np.array(firsts, np.int64), np.array(lasts, np.int64), np.array(owner, np.int64)


def small_children(firsts: np.ndarray, lasts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, place) of every suffix that lies in any child of a range but its largest."""
    cuts = np.flatnonzero(owner >= 0)
    ranges = np.append(np.arange(len(firsts)), owner[cuts])
    starts = np.append(firsts, cuts)
    by_range = np.lexsort((starts, ranges))
    ranges, starts = ranges[by_range], starts[by_range]
    last_child = np.append(ranges[1:] != ranges[:-1], True)
    sizes = np.where(last_child, lasts[ranges] + 1, np.append(starts[1:], 0)) - starts
    by_size = np.lexsort((sizes, ranges))
    small = np.ones(len(sizes), bool)
    small[by_size[np.append(np.diff(ranges[by_size]) != 0, True)]] = False
    ranges, starts, sizes = ranges[small], starts[small], sizes[small]
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(ranges, sizes), np.repeat(starts, sizes) + steps


def branching_squares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of stretches that occur twice in a row and that the next item doesn't carry on.

    Two suffixes a period apart share exactly that many items, so they lie in different children of a range
    of that depth; looking from all children but the largest finds one of the two, and the rank of its
    neighbour a period before or behind tells whether the range holds that one as well.
    """
    order, rank = suffix_array(ids)
    depths, firsts, lasts, owner = shared_intervals(common_prefixes(ids.tolist(), order.tolist(), rank.tolist()))
    if not len(depths):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranges, places = small_children(firsts, lasts, owner)
    period, here, n = depths[ranges], order[places], len(ids)
    found = []
    for first, other in ((here, here + period), (here - period, here - period)):
        inside = (other >= 0) & (other < n)
        near = rank[np.where(inside, other, 0)]
        inside &= (near >= firsts[ranges]) & (near <= lasts[ranges])
        end = first[inside] + 2 * period[inside]
        stops = (end >= n) | (ids[np.minimum(end, n - 1)] != ids[end - period[inside]])
        found.append(np.stack([first[inside][stops], period[inside][stops]]))
    return np.unique(np.hstack(found), axis=1)


def periodic_runs(ids: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, in order: items a smallest period apart are equal.

    A run ends with a branching square; turned back item by item, the square covers the rest of the run.
    Squares of a multiple of a known run's period say nothing new and are passed over.
    """
    starts, periods = branching_squares(ids)
    items, runs, at_end = ids.tolist(), [], {}
    for k in np.lexsort((starts, periods)).tolist():
        start, period = int(starts[k]), int(periods[k])
        end = start + 2 * period
        known = at_end.setdefault(end, [])
        if any(period % smaller == 0 and first <= start for first, smaller in known):
            continue
        while start and items[start - 1] == items[start - 1 + period]:
            start -= 1
        known.append((start, period))
        if end - start >= max(shortest, repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _per_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal within a row only."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(BYTE_BASE))


def repeated_within(part: Words, shortest: int, repeats: int) -> np.ndarray:
    """Rows that can hold a run at all: a run repeats all but its first period, so some words come twice."""
    n = min(max(shortest, repeats * q) - q for q in range(1, shortest + 1))
    at, grams = part.ngrams(n)
    rows = part.rows[at]
    keys = _per_row(grams, rows)
    by_key = np.argsort(keys)
    return np.unique(rows[by_key[1:]][keys[by_key[1:]] == keys[by_key[:-1]]])


def _joined(part: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row with one space between them."""
    row, starts, sizes = part.rows[keep], part.starts[keep], (part.ends - part.starts)[keep] + 1
    last = np.append(row[1:] != row[:-1], True) if len(row) else np.zeros(0, bool)
    sizes = sizes - last  # no space behind a row's last word
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    data = np.append(part.data, np.uint8(32))[source]
    data[(ends - 1)[~last]] = 32
    edges = np.append(0, ends)[np.searchsorted(row, np.arange(len(part.bounds)))]
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))


def _collapse(batches: Iterable[pa.RecordBatch], shortest: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(1), NOT_SPACE):
            rows = repeated_within(part, shortest, repeats)
            at = np.concatenate([np.zeros(0, np.int64), *(np.arange(part.bounds[r], part.bounds[r + 1]) for r in rows)])
            ids = np.unique(_per_row(part.hashes[at], part.rows[at]), return_inverse=True)[1]
            keep, runs = np.ones(len(part.hashes), bool), [[] for _ in pairwise(part.bounds)]
            for start, length, period in periodic_runs(ids, shortest, repeats):
                first, row = at[start], part.rows[at[start]]
                keep[first + period:first + length] = False
                runs[row].append({"start": first - part.bounds[row], "length": length, "period": period})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first_row, len(runs)), pa.array(np.diff(part.bounds)),
                 pa.array(runs, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))), _joined(part, keep)],
                ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with every stretch of words that repeats itself back to back cut to its first occurrence.

    A run is a stretch of at least ``shortest`` words and ``repeats`` smallest periods in which words one
    period apart are equal and which can't be made longer; its words after the first period go. Words are
    runs of anything but ASCII white space and are compared by 64-bit hash.

    Returns (doc_id, n_words, runs, text): the runs by start and period, places counted in words from 0, and
    the words left, joined by single spaces. Null, empty and blank texts have no words, no runs and an empty
    text. Every row is judged by itself, so repeated rows and null keys come back like any other.
    """
    rows = keyed_text(docs, key, text)
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(FOUND)])
    return rows.mapInArrow(lambda b: _collapse(b, shortest, repeats), schema)


def longest_repetition(runs: F.Column) -> F.Column:
    """The run with the most periods, then the smallest start and period; null without runs."""
    def better(a: F.Column, b: F.Column) -> F.Column:
        left, right = a.length * b.period, b.length * a.period
        return F.when(left != right, left > right).otherwise(F.struct(a.start, a.period) <= F.struct(b.start, b.period))
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(better(best, run), best).otherwise(run))
