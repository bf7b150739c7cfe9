"""Tokenised documents as flat unsigned integer files with 64-bit offsets, written and read by tasks.

A token folder holds, per shard, ``<shard>.tokens`` (ids of all its documents, little-endian, 16 or 32
bits as the vocabulary needs), ``<shard>.offsets`` (64-bit starts within the shard, one more than
documents) and ``<shard>.keys`` (64-bit document keys). A shard's base, the ids in all shards before
it, is the prefix sum of shard sizes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.hashing import Words, byte_class, row_slices, words
from tickvault.llm.rows import keyed_text

MANIFEST = "part long, shard string, base long, dtype string"
NULL_KEY = -(1 << 63)
CACHED_WORDS = 2_000_000
CACHED_IDS = 4  # per cached word, on average
ENCODED_AT_ONCE = 5000  # words whose full encodings are held
WORD_BYTES = ~byte_class([(0x20, 0x20), (0x0A, 0x0A)])


class WordTokenizer:
    """A tokenizer that encodes every distinct word once.

    For vocabularies whose splitting rules never join text across a space or line feed, a text's ids
    are its words' ids in order; natural text repeats most words, so few reach the tokenizer itself.
    Words are known by their 64-bit hash and lie in a table of fixed size, where a new word takes the place of an older one.
    So memory stays as it is, however many words come and however long they are.
    """

    _of_worker: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """One instance per Python worker, kept between tasks. Spark gives a worker one core, so it starts no threads."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        key = hash(definition)
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(definition)
        return cls._of_worker[key]

    def forget(self) -> None:
        slots = 1 << (CACHED_WORDS - 1).bit_length()
        self.known = np.zeros(slots, np.uint64)  # the word in each slot, which its hash names
        self.known[0] = 1  # no hash that belongs there
        self.first, self.size = np.zeros(slots, np.uint32), np.zeros(slots, np.int32)  # where the ids of each known word lie
        self.ids, self.used = np.zeros(CACHED_IDS * slots, np.uint32), 0

    def _learn(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and keep their ids; where those begin, and how many they are."""
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        size = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(size)
        if ends[-1] > len(self.ids):
            self.ids.resize(ends[-1] + len(self.ids) // 2, refcheck=False)
        self.ids[self.used:ends[-1]] = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32, size.sum())
        self.used = int(ends[-1])
        return ends - size, size

    def _look_up(self, part: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every word begin, and how many they are."""
        if self.used > CACHED_IDS * len(self.known):
            self.forget()
        distinct, which = np.unique(part.hashes, return_inverse=True)
        slot = (distinct & np.uint64(len(self.known) - 1)).astype(np.int64)
        first, size = self.first[slot].astype(np.int64), self.size[slot]
        new = np.flatnonzero(self.known[slot] != distinct)
        if len(new):
            one = np.zeros(len(distinct), np.int64)
            one[which] = np.arange(len(which))
            data = part.data.tobytes()
            for own in np.split(new, range(ENCODED_AT_ONCE, len(new), ENCODED_AT_ONCE)):
                spans = zip(part.starts[one[own]].tolist(), part.ends[one[own]].tolist())
                first[own], size[own] = self._learn([data[a:b].decode() for a, b in spans])
            kept = new[np.unique(slot[new], return_index=True)[1]]  # of new words that share a slot one stays known
            self.known[slot[kept]], self.first[slot[kept]], self.size[slot[kept]] = distinct[kept], first[kept], size[kept]
        return first[which], size[which]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids per text that ``encode`` gives, the closing one included."""
        found = [_per_text(self._look_up(part)[1], part) for part in words(texts, WORD_BYTES)]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def encode_slices(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per slice of texts: all their ids, ``end_id`` after each text, and the number of ids per text."""
        for part in words(texts, WORD_BYTES):
            begin, n = self._look_up(part)
            place = np.arange(n.sum())
            ids = np.full(len(place) + len(part.bounds) - 1, end_id, np.uint32)
            ids[place + np.repeat(part.rows, n)] = self.ids[place + np.repeat(begin - np.cumsum(n) + n, n)]
            yield ids, _per_text(n, part)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and the number of ids per text."""
        ids, sizes = zip((np.zeros(0, np.uint32), np.zeros(0, np.int64)), *self.encode_slices(pa.array(texts, pa.string()), end_id))
        return np.concatenate(ids), np.concatenate(sizes)


def _per_text(n: np.ndarray, part: Words) -> np.ndarray:
    """Ids per text with the closing one, from ids per word."""
    return np.diff(np.append(0, np.cumsum(n, dtype=np.int64))[part.bounds]) + 1


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _write(batches: Iterable[pa.RecordBatch], folder: str, definition, end_id: int, dtype: str) -> Iterator[pa.RecordBatch]:
    """Write this partition's rows, in their order, as one shard under a name of its own.

    A retried task writes a new shard; the manifest names only those of tasks that succeeded.
    """
    tokenizer = WordTokenizer.shared(definition.value)
    store, root = _store(folder)
    shard, tokens, keys, sizes = uuid.uuid4().hex, None, [], []
    for batch in batches:
        for ids, n in tokenizer.encode_slices(batch.column("text"), end_id):
            if tokens is None:
                store.create_dir(root, recursive=True)
                tokens = store.open_output_stream(f"{root}/{shard}.tokens", compression=None)
            tokens.write(ids.astype(dtype).tobytes())
            sizes.append(n)
        keys.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
    if tokens is None:
        return
    tokens.close()
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
    for name, values in ("offsets", offsets), ("keys", np.concatenate(keys)):
        with store.open_output_stream(f"{root}/{shard}.{name}", compression=None) as file:
            file.write(values.astype("<i8").tobytes())
    yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "shard": shard, "n_tokens": int(offsets[-1])}])


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids to ``folder``, which every executor must reach.

    Documents lie in ascending key order, each closed by ``end_id``. ``tokenizer_json`` is a
    tokenizer's definition (not its path). Null and empty texts hold ``end_id`` alone; null keys come first; rows
    that share a key follow each other in text order. An empty table writes a manifest without shards.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    definition = spark.sparkContext.broadcast(tokenizer_json)
    rows = keyed_text(docs, key, text).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)))
    shards = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(lambda b: _write(b, folder, definition, end_id, dtype), "part long, shard string, n_tokens long")
              .collect())  # one row per shard; sorted here, as a sort in Spark would sample its input by encoding all texts twice
    shards.sort(key=lambda s: s.part)
    bases = accumulate((s.n_tokens for s in shards), initial=0)
    manifest = [(s.part, s.shard, base, dtype) for s, base in zip(shards, bases)]
    spark.createDataFrame(manifest, MANIFEST).write.parquet(f"{folder}/manifest")


def _values(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file's values: memory-mapped where the file system is a mounted one."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_stream(path) as file:
        return np.frombuffer(file.read(), dtype)


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    for shard in chain.from_iterable(b.to_pylist() for b in batches):
        name = f"{root}/{shard['shard']}"
        tokens = _values(store, f"{name}.tokens", shard["dtype"])
        offsets, keys = (_values(store, f"{name}.{x}", "<i8") for x in ("offsets", "keys"))
        for row, stop in row_slices(offsets):
            ids = tokens[offsets[row]:offsets[stop]].astype("<u4")
            edges = ((offsets[row:stop + 1] - offsets[row]) * 4).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(edges), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row:stop], mask=keys[row:stop] == NULL_KEY), pa.array(offsets[row:stop] + shard["base"]),
                 packed.cast(pa.binary())], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: (doc_id, start, ids).

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned 32-bit values.
    """
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return (shards.repartition(max(1, shards.count()), "shard")
            .mapInArrow(lambda b: _read(b, folder), "doc_id long, start long, ids binary"))
