"""Exact copies of texts, found by a stream that remembers every text it has ever seen by its digest."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.rows import stored

#: State on the executors' disks, saved to the checkpoint folder after every batch, with a bound on its memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # reserves megabytes for each partition's small log
}
MAP_BITS, MOST_MAPS = 32_768, 4096  # bits of one bitmap; all of them take 16 MB at most


def same_text(text: Column) -> Column:
    """What two texts must share to count as equal: all but the case of A to Z. Null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """A starting stream copies the session's settings; afterwards they are as before."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _pattern(path: str) -> str:
    """The path as a pattern that fits nothing else: only so does a stream take a single file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def _place() -> Column:
    """Where a row's content lies: its file and its number there."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")


def take_in(spark: SparkSession, source: str, state: str, key: str = "doc_id", text: str = "text",
            digest: Callable[[Column], Column] = sha256) -> None:
    """Take in the Parquet files under ``source`` that are new since the last call with this ``state`` folder.

    One stream writes the digest, key and place of each new row. A second one keeps, for every digest and
    for ever, the greatest key, the place of that row's content and the number of rows, and writes what
    has changed. Both go on from their checkpoints after a stop.
    """
    texts = spark.readStream.schema(spark.read.parquet(source).schema).parquet(_pattern(source))
    rows = texts.select(digest(same_text(F.col(f"`{text}`"))).alias("digest"), F.col(f"`{key}`").alias("doc_id"), _place())
    (rows.writeStream.format("parquet").option("path", f"{state}/rows").option("checkpointLocation", f"{state}/rows-progress")
     .trigger(availableNow=True).start().awaitTermination())
    seen = spark.readStream.schema(rows.schema).parquet(f"{state}/rows")
    classes = seen.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("size"))
    with _settings(spark, DISK_STATE):
        stream = (classes.writeStream.outputMode("update").option("checkpointLocation", f"{state}/classes-progress")
                  .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(f"{state}/classes"))
                  .trigger(availableNow=True).start())
    stream.awaitTermination()


def _one_bit(bitmap: Column, position: Column) -> Column:
    """The bit at a position of a binary bitmap, as 0 or 1."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)).cast("int") % 2


def _different(texts: DataFrame, hits: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests shared by texts that are not equal, by comparing the full content of all rows in ``hits``.

    A bitmap of the places of the hits, 16 MB at most, spares nearly all other texts the shuffle. Each task
    sends the least and the greatest text per digest, so a large group of copies travels as two texts a task.
    """
    maps = min(MOST_MAPS, math.ceil(hits.count() * 16 / MAP_BITS) or 1)
    spot = F.pmod(F.xxhash64("place"), F.lit(maps * MAP_BITS))
    which, bit = F.floor(spot / MAP_BITS).alias("map"), (spot % MAP_BITS).alias("bit")
    bitmaps = hits.select(which, bit).groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"))
    read = texts.select("text", which, bit).join(F.broadcast(bitmaps), "map").where(_one_bit(F.col("bits"), F.col("bit")) == 1)
    read = read.select(same_text(F.col("text")).alias("text"))
    ends = read.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    return ends.where("least <> greatest").select("digest")


def exact_copies(spark: SparkSession, source: str, state: str, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row under ``source``, the row with the same text that stays: the one with the greatest key.

    Texts are equal if they differ in nothing but the case of A to Z; null counts as empty. New files are
    taken in first, see ``take_in``. Where a digest has come more than once, the rows are looked up at the
    places kept for them and compared in full; texts that share a digest without being equal are told apart.

    Returns (doc_id, digest, keep_id, group_size, kept), one row per input row. Of rows with the same text and
    the same greatest key, the one in the last file and place stays. Null keys are less than any other. An
    empty table gives an empty result.
    """
    take_in(spark, source, state, key, text, digest)
    rows = spark.read.parquet(f"{state}/rows")
    changes = spark.read.schema(_class_schema(rows)).parquet(f"{state}/classes")
    classes = changes.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("size").alias("size"))  # both only grow
    found = stored(rows.join(stored(classes, "text-classes"), "digest"), "copies")  # stored, so that the join can split a large group
    texts = spark.read.parquet(source).select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), _place())
    mixed = stored(_different(texts, found.where("size > 1").select("place"), digest), "shared-digests")
    if not mixed.isEmpty():
        again = texts.withColumn("text", same_text(F.col("text"))).withColumn("digest", digest(F.col("text")))
        again = again.join(mixed, "digest")
        apart = again.groupBy("text").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("size"))
        found = found.join(mixed, "digest", "left_anti").unionByName(again.join(apart, "text").select(found.columns))
    return found.select("doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                        (F.col("place") == F.col("keep.place")).alias("kept"))


def _class_schema(rows: DataFrame) -> str:
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return f"digest string, keep struct<doc_id: {kinds['doc_id']}, place: {kinds['place']}>, size long"
