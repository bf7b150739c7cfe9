"""Streaming ingest of landed documents into silver, each distinct document exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators import ingest
from tickvault.session import cut_lineage, use_utc
from tickvault.sources import silver as silver_store
from tickvault.sources.lake import path_exists, touched_partitions

RAW_SCHEMA = "object_name string, payload string, received_at timestamp"


def run_ingest(spark: SparkSession, source: str, silver_path: str, quarantine_path: str,
               seen_path: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Ingest raw document files arriving under ``source`` into silver at ``silver_path``.

    Per batch: documents already ingested (by text hash, kept at ``seen_path``) are skipped,
    repeats inside the batch keep their first copy, invalid documents go to quarantine, and
    ranks are computed within each snapshot. Silver rows of a snapshot are replaced, never
    duplicated, so a replayed batch changes nothing.
    """
    use_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), silver_path,
                     quarantine_path, seen_path)

    q = (stream.writeStream.queryName("ingest_snapshots").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def ingest_batch(batch: DataFrame, now: dt.datetime | Column, silver_path: str, quarantine_path: str,
                 seen_path: str) -> None:
    """Ingest one batch of documents not seen before; ``processed_at`` is ``now``, a time or a column of the batch."""
    spark = batch.sparkSession
    # a repeat may be filed under any date, so seen hashes are kept by their first digit
    hashed = cut_lineage(batch.withColumn("_hash", F.sha2("payload", 256)).withColumn(
        "_part", F.substring("_hash", 1, 1)))
    if path_exists(spark, seen_path):
        here = [digit for digit, in touched_partitions(hashed, ["_part"])]
        seen = spark.read.schema("_hash string, _part string").parquet(seen_path).where(
            F.substring("_part", 1, 1).isin(here))  # older folders are named by two digits
        hashed = cut_lineage(hashed.join(seen.select("_hash"), "_hash", "left_anti"))
    rows, bad = ingest.ingest_snapshots(hashed.drop("_hash", "_part"), now)
    silver_store.write_silver(rows, silver_path)
    silver_store.write_quarantine(bad.withColumn("quarantined_at", F.current_timestamp()), quarantine_path)
    (hashed.select("_hash", "_part").distinct().hint("rebalance", F.col("_part"))
     .write.mode("append").partitionBy("_part").parquet(seen_path))
