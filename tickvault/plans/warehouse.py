"""The scheduled jobs: landing, silver ingest, backfill and the hourly warehouse build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import config
from tickvault.operators import dimensions, facts, ingest, quality, repair, staging
from tickvault.session import cut_lineage
from tickvault.sources import lake, raw as raw_zone, silver as silver_store, tables


class SourceTestFailure(RuntimeError):
    """Raised by a strict build when a source not-null rule fails; nothing has been written."""


def land_payloads(raw: DataFrame, zone: str) -> tuple[DataFrame, DataFrame]:
    """Land documents into the raw zone; returns ``(landed rows, rejected object names)``."""
    rejected = raw_zone.land_raw(raw, zone)
    return raw_zone.landed_rows(raw.sparkSession, zone), rejected


def ingest_payloads(raw: DataFrame, now: dt.datetime, silver_path: str, quarantine_path: str) -> DataFrame:
    """Parse, type and rank documents into silver at ``silver_path``; quarantine the unreadable."""
    rows, bad = ingest.ingest_snapshots(raw, now)
    silver_store.write_silver(rows, silver_path)
    silver_store.write_quarantine(bad.withColumn("quarantined_at", F.lit(now).cast("timestamp")),
                                  quarantine_path)
    return silver_store.read_silver_table(raw.sparkSession, silver_path)


def rebuild_facts(raw: DataFrame, history: DataFrame, now: dt.datetime, lake_root: str) -> DataFrame:
    """Backfill: silver from every landed document, then the whole intraday fact from it.

    Silver is rewritten partition by partition; the fact is fully replaced.
    """
    root = lake_root.rstrip("/")
    silver = ingest_payloads(raw, now, f"{root}/silver", f"{root}/quarantine")
    fact = facts.intraday_fact_full(staging.staged_prices(silver), history)
    lake.merge_partitions(fact, f"{root}/intraday_fact", ["date_key"], key=["fact_sk"], replace_all=True)
    return read_fact(raw.sparkSession, f"{root}/intraday_fact")


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in facts.FACT_SCHEMA))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored intraday fact in schema order; ``date_key`` read as text, never inferred as int."""
    schema = ", ".join(f"{n} {t}" for n, t in facts.FACT_SCHEMA)
    df = lake.read_partitioned(spark, path, schema)
    return empty_fact(spark) if df is None else df.select(*facts.FACT_COLUMNS)


def store_fact(spark: SparkSession, source_path: str, path: str) -> None:
    """Copy a stored fact into ``path`` partitioned by ``date_key``, aligned to the current schema.

    Aligning rewrites every partition, which a schema change requires on plain Parquet.
    """
    lake.merge_partitions(facts.sync_fact_schema(spark.read.parquet(source_path)), path, ["date_key"],
                          key=["fact_sk"], replace_all=True)


def stored_high_water_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    """Newest ``event_time`` of the stored fact, read from its newest ``date_key`` partition only
    (the key is the event's date, so the newest tick lives there)."""
    fact = read_fact(spark, path)
    newest = fact.agg(F.max("date_key")).first()[0]
    return None if newest is None else facts.high_water_mark(fact.where(F.col("date_key") == newest))


def merge_fact(fresh: DataFrame, path: str) -> None:
    """Merge recomputed facts by ``fact_sk``, rewriting only the ``date_key`` partitions they touch."""
    lake.merge_partitions(fresh.select(*facts.FACT_COLUMNS), path, ["date_key"], key=["fact_sk"])


def rebuild_small_marts(staged: DataFrame, history: DataFrame, root: str, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The asset dimension, the calendar and the latest prices, each written anew under ``root``."""
    return (lake.rebuilt(dimensions.asset_dimension(history), f"{root}/asset_dimension"),
            lake.rebuilt(dimensions.date_dimension(staged), f"{root}/date_dimension"),
            lake.rebuilt(facts.latest_price_fact(staged, history, now), f"{root}/latest_price_fact"))


def report_quality(silver: DataFrame, latest: DataFrame, calendar: DataFrame, history: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """The data tests of the run at ``now``, kept in the report table; a rerun replaces its rows."""
    report = lake.with_run_time(quality.quality_report(silver, latest, calendar, history, now), now)
    report = cut_lineage(report.withColumn("run_date", F.date_format("run_time", "yyyy-MM-dd")))
    lake.merge_partitions(report, f"{root}/quality_report", ["run_date"], key=["run_time"])
    return report


def require_sound_source(silver: DataFrame) -> None:
    """Raise if any source not-null rule fails."""
    failed = quality.source_null_checks(silver).where(F.col("failures") > 0).collect()
    if failed:
        raise SourceTestFailure(", ".join(f"{r.column_name}: {r.failures}" for r in failed))


def repair_fact(silver: DataFrame, history: DataFrame, fact_path: str, root: str) -> DataFrame:
    """Merge the ticks that the fact at ``fact_path`` has missed, and all facts that they change; returns the fact."""
    staged = lake.rebuilt(staging.staged_prices(silver), f"{root}/staged_prices")
    merge_fact(repair.repaired_facts(staged, read_fact(silver.sparkSession, fact_path), history), fact_path)
    return read_fact(silver.sparkSession, fact_path)


def warehouse_build(
    silver: DataFrame,
    history: DataFrame,
    fact_path: str,
    out_root: str,
    now: dt.datetime,
    strict: bool = True,
    silver_root: str | None = None,
    silver_reader=None,
) -> DataFrame:
    """One scheduled build; returns ``dataset, row_count`` of every dataset it wrote.

    Source tests run first (a strict build stops before any write); then staging, a history
    step written as a new table version, the asset and date dimensions, the latest-price fact,
    the incremental merge of the intraday fact at ``fact_path``, and the data tests.
    ``silver_root`` (a folder holding ``asset_ticks.parquet``) or ``silver_reader`` (a function
    of the earliest needed time returning silver) lets the incremental step read only the
    partitions it needs.
    """
    spark = silver.sparkSession
    root = out_root.rstrip("/")
    if strict:
        require_sound_source(silver)

    def rebuild(df: DataFrame, name: str) -> DataFrame:
        return lake.rebuilt(df, f"{root}/{name}")

    staged = rebuild(staging.staged_prices(silver), "staged_prices")
    latest_meta = dimensions.latest_asset_metadata(silver)
    new_history = rebuild(dimensions.asset_history_step(history, latest_meta, now), "asset_history")
    dimension, calendar, latest = rebuild_small_marts(staged, new_history, root, now)

    hwm = stored_high_water_mark(spark, fact_path)
    source = silver
    if hwm is not None:
        since = hwm - dt.timedelta(microseconds=config.LOOKBACK_US + config.WARMUP_US)
        if silver_reader is not None:
            source = silver_reader(since)
        elif silver_root is not None:
            source = tables.read_silver(spark, silver_root, since=since)
    fresh = facts.recent_facts(source, new_history, hwm)
    merge_fact(fresh, fact_path)

    report = report_quality(silver, latest, calendar, new_history, root, now)

    counts = [
        ("staged_prices", staged),
        ("asset_history_step", new_history),
        ("asset_dimension", dimension),
        ("date_dimension", calendar),
        ("latest_price_fact", latest),
        ("intraday_fact_incremental", read_fact(spark, fact_path)),
        ("quality_report", report),
    ]
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
