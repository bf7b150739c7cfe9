"""Streaming jobs over silver tick files: staged ticks, latest prices, signals and rule counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault import config
from tickvault.functions import classify_signal
from tickvault.operators import staging
from tickvault.operators.indicators import tick_indicators
from tickvault.operators.quality import SOURCE_NOT_NULL
from tickvault.session import cut_lineage, use_utc
from tickvault.sources.lake import (
    overwrite_partitions, read_partitioned, read_version, touched_partitions, write_version)

SILVER_SCHEMA = (
    "snapshot_id string, asset_id string, symbol string, name string, rank int, supply double, "
    "max_supply double, price_usd double, market_cap_usd double, volume_usd_24h double, "
    "change_percent_24h double, vwap_24h double, explorer string, event_time timestamp, "
    "processed_at timestamp, year int, month int, day int"
)

STATE_PARTS = ["event_date"]


def silver_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Silver rows as a stream of arriving Parquet files under ``source``."""
    use_utc(spark)
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    q = (stream.writeStream.queryName(name).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# --- staged ticks ----------------------------------------------------------------------------

def merge_staged(batch: DataFrame, state_path: str) -> DataFrame:
    """Fold a batch of silver rows into the staged state at ``state_path``.

    The state keeps, per tick key, the winning row with its sort struct, partitioned by event
    date (a key never changes date). The rows of the dates that the batch touches are ranked anew together
    with the batch's, in one grouping by key; other dates stay as they are. Returns the winners of the
    batch's keys.
    """
    spark = batch.sparkSession
    picked = cut_lineage(staging.pick_staged(staging.keyed_ticks(batch)).withColumn("event_date", F.to_date("event_time")))
    days = touched_partitions(picked, STATE_PARTS)
    if not days:  # no stageable rows in this batch
        return picked
    stored = read_partitioned(spark, state_path, parts=STATE_PARTS, only=days)
    if stored is None:
        write_version(picked, state_path, STATE_PARTS)
        return picked
    both = picked.withColumn("_new", F.lit(True)).unionByName(stored.select(*picked.columns, F.lit(False).alias("_new")))
    rows = cut_lineage(staging.pick_staged(both, _new=F.max("_new")).withColumn("event_date", F.to_date("event_time")))
    overwrite_partitions(rows.drop("_new"), state_path, STATE_PARTS)
    return rows.where("_new").drop("_new")


def read_staged_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The staged table held by the state: ``price_sk, asset_id, price_usd, volume_usd_24h, event_time``."""
    return staging.finish_staged(read_partitioned(spark, state_path))


def run_staged_prices(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                      max_files: int | None = None) -> StreamingQuery:
    """Keep the staged tick table current as silver files arrive; late rows of any age are placed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_staged(batch, state_path)
    return _run(silver_stream(spark, source, max_files), handle, checkpoint, "staged_prices")


# --- latest price per asset ------------------------------------------------------------------

LATEST_SCHEMA = "asset_id string, price_sk string, price_usd double, volume_usd_24h double, event_time timestamp"


def _newest_per_asset(df: DataFrame) -> DataFrame:
    best = df.groupBy("asset_id").agg(F.max(F.struct(
        "event_time", "price_sk", "price_usd", "volume_usd_24h")).alias("_b"))
    return best.select("asset_id", "_b.price_sk", "_b.price_usd", "_b.volume_usd_24h", "_b.event_time")


def update_latest(touched: DataFrame, state_path: str, latest_path: str) -> DataFrame:
    """Update each affected asset's newest staged row from the touched key winners.

    An asset's stored latest row stays a candidate unless the batch decided its key anew. If the key
    now belongs to another id (ids differing only in case share keys), that asset's staged rows are
    read again; an asset without any left disappears.
    Returns the new rows of the affected assets.
    """
    spark = touched.sparkSession
    winners = touched.select("asset_id", "price_sk", "price_usd", "volume_usd_24h", "event_time")
    stored = read_version(spark, latest_path) or spark.createDataFrame([], LATEST_SCHEMA)
    lowers = winners.select(F.lower("asset_id").alias("_l")).distinct()
    affected_old = stored.join(lowers, F.lower(stored.asset_id) == F.col("_l"), "left_semi")
    # only the keys of stored latest rows matter here: one per asset, however large the batch
    owner = touched.join(affected_old.select("price_sk"), "price_sk", "left_semi").select("price_sk", F.col("asset_id").alias("_owner"))
    owned = affected_old.join(owner, "price_sk", "left")
    still = owned.where(F.col("_owner").isNull()).drop("_owner")
    lost = owned.where(F.col("_owner") != F.col("asset_id")).select("asset_id")
    candidates = winners.unionByName(still)
    if not lost.isEmpty():  # rare: an asset's latest key now belongs to another spelling; read its rows again
        rescan = read_partitioned(spark, state_path).join(
            lost, "asset_id", "left_semi").select(
            "asset_id", "price_sk", "price_usd", "volume_usd_24h", "event_time")
        candidates = candidates.unionByName(rescan)
    fresh = _newest_per_asset(candidates)
    fresh = cut_lineage(fresh)
    changed = affected_old.select("asset_id").unionByName(fresh.select("asset_id"))
    keep = stored.join(changed, "asset_id", "left_anti")
    write_version(keep.unionByName(fresh), latest_path)
    return fresh


def read_latest_prices(spark: SparkSession, latest_path: str) -> DataFrame:
    """``asset_id, price_sk, price_usd, event_time`` with the staged fixed-point price."""
    return read_version(spark, latest_path).select(
        "asset_id", "price_sk", staging.fixed_decimal("price_usd", config.PRICE_TYPE).alias("price_usd"),
        "event_time")


def run_latest_prices(spark: SparkSession, source: str, state_path: str, latest_path: str,
                      checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep every asset's latest staged price current; state is kept without a time limit."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_latest(merge_staged(batch, state_path), state_path, latest_path)
    return _run(silver_stream(spark, source, max_files), handle, checkpoint, "latest_prices")


# --- current signals -------------------------------------------------------------------------

SIGNAL_COLUMNS = ["asset_id", "event_time", "price", "ma", "z", "rsi", "signal"]


def signals_for(state: DataFrame, newest: DataFrame) -> DataFrame:
    """Signals of the assets in ``newest`` (``asset_id, event_time``) from the staged state."""
    reach = F.expr(f"INTERVAL {config.HISTORY_NEEDED_US} MICROSECONDS")
    nw = newest.select("asset_id", F.col("event_time").alias("_newest"))
    lo = nw.agg(F.min("_newest")).first()[0]
    if lo is None:
        return state.sparkSession.createDataFrame(
            [], "asset_id string, event_time timestamp, price double, ma double, z double, rsi double, signal string")
    recent = state.where(F.col("event_date") >= F.lit(lo.date() - dt.timedelta(days=2)))
    recent = staging.finish_staged(recent).join(nw, "asset_id").where(
        F.col("event_time") >= F.col("_newest") - reach)
    ind = tick_indicators(recent).where(F.col("event_time") == F.col("_newest"))
    out = ind.select("asset_id", "event_time", F.col("price_usd").cast("double").alias("price"),
                     F.col("ma_24h_usd").alias("ma"), F.col("z_score_24h").alias("z"),
                     F.col("rsi_24h").alias("rsi"))
    return out.withColumn("signal", classify_signal(F.col("rsi"), F.col("z"), F.col("price"), F.col("ma")))


def run_current_signals(spark: SparkSession, source: str, state_path: str, latest_path: str,
                        signals_path: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep each asset's current signal as silver rows stream in; only affected assets recompute.

    After the staged state and latest prices are updated, the assets whose latest row or recent
    window changed get their signal recomputed from the last 30.5 h of their staged rows and
    upserted into the signal table.
    """
    reach = dt.timedelta(microseconds=config.HISTORY_NEEDED_US)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_staged(batch, state_path)
        update_latest(touched, state_path, latest_path)
        latest = read_version(spark, latest_path)
        hit = touched.select("asset_id", F.col("event_time").alias("_t")).join(
            latest.select("asset_id", "event_time"), "asset_id").where(
            F.col("_t") >= F.col("event_time") - F.lit(reach)).select("asset_id").distinct()
        lowers = touched.select(F.lower("asset_id").alias("_l")).distinct()
        variants = latest.join(lowers, F.lower(latest.asset_id) == F.col("_l"), "left_semi")
        affected = latest.join(hit.unionByName(variants.select("asset_id")).distinct(), "asset_id", "left_semi")
        fresh = cut_lineage(signals_for(read_partitioned(spark, state_path), affected.select("asset_id", "event_time")))
        stored = read_version(spark, signals_path)
        if stored is not None:  # without the assets that have just changed, or that have no tick left
            stored = stored.join(latest, "asset_id", "left_semi").join(fresh.select("asset_id"), "asset_id", "left_anti")
        table = fresh if stored is None else stored.unionByName(fresh)
        write_version(table, signals_path)

    return _run(silver_stream(spark, source, max_files), handle, checkpoint, "current_signals")


# --- running source rule counts ----------------------------------------------------------------

def run_source_null_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           max_files: int | None = None) -> StreamingQuery:
    """Running null counts of the source rules and the newest processing time.

    A streaming global aggregate keeps the running totals in the checkpointed state store, so a
    restart neither loses nor double-counts a batch; each batch overwrites the small result.
    """
    counts = silver_stream(spark, source, max_files).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in SOURCE_NOT_NULL],
        F.max("processed_at").alias("max_processed_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stacked = batch.select("max_processed_at", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures"))
            for c in SOURCE_NOT_NULL])).alias("r"))
        out = stacked.select("r.column_name", "r.failures",
                             F.when(F.col("r.failures") > 0, "fail").otherwise("pass").alias("status"),
                             "max_processed_at")
        write_version(out, out_path)

    q = (counts.writeStream.queryName("source_null_counts").outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
