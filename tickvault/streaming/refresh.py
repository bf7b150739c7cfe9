"""The whole hourly cycle as one resumable job.

Arriving documents are landed as a stream, and each is booked on the whole hour at which the schedule takes it.
The hours that are due then run: once an hour that is one run, after a pause many, which together cost little
more than one. What each run saw decides its results, so catching up leaves the same fact as running on time.

The ledger (``runs``) has a row per finished stretch of runs with all that the next one starts from. A job that was
stopped before that row starts the stretch again, and every write before it replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import config
from tickvault.operators import dimensions, replay, staging
from tickvault.plans import warehouse
from tickvault.session import cut_lineage, use_utc
from tickvault.sources import lake
from tickvault.sources.raw import PARTS, dated, land_dated, read_raw_zone
from tickvault.sources.silver import scan_silver, write_quarantine
from tickvault.streaming.ingest import RAW_SCHEMA, ingest_batch

BOOKED = "object_name string, year string, month string, day string, run long"
HOUR_S = replay.HOUR_S


def land_arrivals(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Land all documents that have arrived under ``source`` and book each on its run.

    That is the first whole hour after its arrival, or the next one to come if that has run already.
    """
    last = last_run(spark, root)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def handle(batch: DataFrame, _: int) -> None:
        checked = dated(batch)
        land_dated(checked, f"{root}/raw")
        write_quarantine(checked.where("not valid").select("object_name", "received_at").withColumn(
            "quarantined_at", F.current_timestamp()), f"{root}/quarantine")
        y, m, d = (F.date_format("event_time", p) for p in ("yyyy", "MM", "dd"))
        run = F.greatest(replay.run_after("received_at"), F.lit(last["run"] + HOUR_S if last else 0))
        (checked.where("event_time is not null").select("object_name", y.alias("year"), m.alias("month"), d.alias("day"), run.alias("run"))
         .write.mode("append").partitionBy("run").parquet(f"{root}/booked"))

    (reader.parquet(source).writeStream.queryName("land_arrivals").foreachBatch(handle)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def last_run(spark: SparkSession, root: str) -> dict | None:
    """The ledger's newest row: the last finished run, the fact's newest tick and the history it left."""
    ledger = lake.read_version(spark, f"{root}/runs")
    return None if ledger is None else ledger.first().asDict()


def run_due(spark: SparkSession, root: str, history_seed: DataFrame, until: int) -> None:
    """All runs up to the epoch second ``until`` that have documents to take; without any, nothing changes."""
    if not lake.path_exists(spark, f"{root}/booked"):
        return
    last = last_run(spark, root) or {"run": 0, "newest": None, "history": None}
    due = spark.read.schema(BOOKED).parquet(f"{root}/booked").where((F.col("run") > last["run"]) & (F.col("run") <= until))
    due = cut_lineage(due.groupBy("object_name", *PARTS).agg(F.min("run").alias("run")))  # a repeated batch books again
    first, final = due.agg(F.min("run"), F.max("run")).first()
    if first is None:
        return
    days = lake.touched_partitions(due, PARTS)
    docs = read_raw_zone(spark, f"{root}/raw").where(lake.partition_filter(PARTS, days)).drop(*PARTS).join(
        due.select("object_name", "run"), "object_name")
    ingest_batch(docs, F.timestamp_seconds("run"), f"{root}/silver", f"{root}/quarantine", f"{root}/seen")

    silver, taken_at = scan_silver(spark, f"{root}/silver"), F.unix_seconds("processed_at")
    news = silver.where(taken_at >= first)
    before = lake.read_version(spark, f"{root}/latest_metadata")
    metadata = news.select("asset_id", "event_time", "processed_at", *dimensions.TRACKED)
    if before is not None:
        metadata = metadata.unionByName(before.where(F.unix_seconds("processed_at") < first).select(metadata.columns))
    history = spark.read.parquet(last["history"]) if last["history"] else history_seed
    history_path = lake.write_version(dimensions.asset_history_replay(
        history, metadata, F.greatest(taken_at, F.lit(first))), f"{root}/asset_history")
    history = spark.read.parquet(history_path)

    source = silver
    if last["newest"] is not None:
        start = (last["newest"] - config.LOOKBACK_US - config.WARMUP_US) / 1e6
        source = scan_silver(spark, f"{root}/silver", since=dt.datetime.fromtimestamp(math.floor(start)))
    written = replay.replay_runs(source, taken_at, first, final, last["newest"])
    written = cut_lineage(written.withColumn("_at", F.timestamp_seconds(F.lit(first) + F.col("_run") * HOUR_S)))
    warehouse.merge_fact(replay.as_facts(dimensions.version_at(written, history, "_at", "price_sk")), f"{root}/intraday_fact")
    newest = written.agg(F.max(F.unix_micros("event_time"))).first()[0]
    newest = max((x for x in (newest, last["newest"]) if x is not None), default=None)

    now = dt.datetime.fromtimestamp(final)  # as Spark takes and returns times
    _, calendar, latest = warehouse.rebuild_small_marts(staging.staged_prices(silver), history, root, now)
    warehouse.report_quality(silver, latest, calendar, history, root, now)
    lake.write_version(dimensions.latest_metadata_rows(metadata), f"{root}/latest_metadata")
    done = [(final, newest, history_path)]
    lake.write_version(spark.createDataFrame(done, "run long, newest long, history string").coalesce(1), f"{root}/runs")


def run_refresh(spark: SparkSession, source: str, lake_root: str, checkpoint: str, history_seed: DataFrame,
                until: dt.datetime | None = None, max_files: int | None = None) -> None:
    """Land what has arrived under ``source``, then do every hourly run that is due by ``until`` (default: now).

    Each run extends silver by the documents that had arrived before it (each distinct text once ever), steps the
    asset history and merges the last 72 hours of the intraday fact. The small marts and their tests follow the last run.
    The asset history starts from ``history_seed``. Call it once an hour, or after any pause.
    """
    use_utc(spark)
    root = lake_root.rstrip("/")
    land_arrivals(spark, source, root, checkpoint, max_files)
    run_due(spark, root, history_seed, int((until or dt.datetime.now()).timestamp()) // HOUR_S * HOUR_S)
