"""Remove passages that repeat across documents, found with a count-min prefilter."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm import seen_twice
from tickvault.llm.hashing import NOT_SPACE, WORD_BASE, Words, run_hashes, sliding_min, words
from tickvault.llm.rows import keyed_text

WINDOW = 50
GRAM = 8


def window_keys(part: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and sketch key of each window: the smallest hash of the short n-grams inside it.

    Equal windows have equal keys, so a key is counted at least as often as any of its windows.
    Neighbouring windows mostly share their key, which leaves about one in twenty to count.
    """
    gram, n = min(GRAM, window), len(part.hashes)
    starts, _ = part.ngrams(window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    at = np.arange(n - gram + 1)
    return starts, sliding_min(run_hashes(part.hashes, at, at + gram, WORD_BASE), window - gram + 1)[starts]


def _sketch(batches: Iterable[pa.RecordBatch], window: int, log_size: int) -> Iterator[pa.RecordBatch]:
    """The sketch cells of all keys; a run of windows with one key in one document counts once."""
    def found() -> Iterator[np.ndarray]:
        for batch in batches:
            for part in words(batch.column(0), NOT_SPACE):
                starts, keys = window_keys(part, window)
                row = part.rows[starts]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                yield seen_twice.cells(keys[new], log_size)

    return seen_twice.filed(found())


def _suspects(batches: Iterable[pa.RecordBatch], window: int, log_size: int, bits) -> Iterator[pa.RecordBatch]:
    """Hash, document and start word of every window whose key may occur twice."""
    for batch in batches:
        for part in words(batch.column(1), NOT_SPACE):
            starts, keys = window_keys(part, window)
            starts = starts[seen_twice.maybe_repeated(keys, bits.value, log_size)]
            row = part.rows[starts]
            hashes = run_hashes(part.hashes, starts, starts + window, WORD_BASE).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), batch.column(0).take(pa.array(row + part.first_row)),
                 pa.array((starts - part.bounds[row]).astype(np.int32))], ["hash", "doc_id", "at"])


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that the listed windows cover and join the rest with single spaces."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            found = (text.as_py() or "").encode().split()
            n_words.append(len(found))
            if spans.is_valid:
                edge = np.zeros(len(found) + window + 1, np.int64)
                at = spans.values.to_numpy(zero_copy_only=False)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                keep = np.cumsum(edge)[:len(found)] == 0
                found = [w for w, k in zip(found, keep.tolist()) if k]
            n_removed.append(n_words[-1] - len(found))
            kept.append(b" ".join(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of passages that an earlier document also has.

    A word goes if a window of ``window`` consecutive words covers it whose word sequence also starts
    in a document with a smaller key. Words are runs of anything but ASCII white space. Returns
    (doc_id, n_words, n_removed, text), the kept words joined by single spaces.

    The first pass counts window keys in a count-min sketch per partition and merges them; the second
    groups exactly those windows whose estimate is two or more, by 64-bit hash. The merged sketch has a
    fixed largest size: a much larger corpus sends more windows to the grouping, with the same result.

    Null and empty texts have no words. Texts shorter than a window keep every word. A row with a null
    key stays whole. Rows that share a key count as one document and lose the same word positions.
    """
    rows = keyed_text(docs, key, text)
    spark = docs.sparkSession
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    log_size = seen_twice.log_cells(size // 120)
    counted = rows.select("text").mapInArrow(lambda b: _sketch(b, window, log_size), seen_twice.FILED)
    bits = spark.sparkContext.broadcast(seen_twice.repeated_bits(counted, log_size))
    schema = T.StructType([T.StructField("hash", T.LongType()), rows.schema["doc_id"], T.StructField("at", T.IntegerType())])
    suspects = rows.mapInArrow(lambda b: _suspects(b, window, log_size, bits), schema)
    first = suspects.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = suspects.join(first.where("first < last"), "hash").where("doc_id > first")
    spans = later.groupBy("doc_id").agg(F.collect_list("at").alias("spans"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return rows.join(spans, "doc_id", "left").mapInArrow(lambda b: _cut(b, window), schema)
