"""One function per published dataset: ``(spark, root) -> DataFrame``.

``root`` is a folder holding the lake's tables as ``<name>.parquet`` (``asset_ticks``,
``asset_history``, ``intraday_facts``, ``raw_payloads``). Jobs that take a run time use the first
whole UTC hour after the newest processing (or arrival) time in their input, so a rerun over the
same tables reproduces the same result. Jobs that write tables write into a fresh folder under
the session's checkpoint root, or into ``out`` where that is given, and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import config
from tickvault.operators import (
    approx, asof, classifier, coverage, dimensions, facts, ingest, lineage, market, quality, repair, signals, staging, summaries,
    trades, versions,
)
from tickvault.plans import reprocess, warehouse
from tickvault.session import new_workspace
from tickvault.sources import lake, tables
from tickvault.sources.silver import store_silver, write_quarantine
from tickvault.sources.tables import FACTS, HISTORY, RAW


def next_hour_after(df: DataFrame, col: str) -> dt.datetime | None:
    """First whole UTC hour strictly after the greatest ``col``: a single-row aggregate."""
    hour = 3600
    v = df.agg(F.timestamp_seconds((F.floor(F.unix_seconds(F.max(col)) / hour) + 1) * hour)).first()[0]
    return v


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_silver(spark, root)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_prices(_silver(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, HISTORY)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, FACTS)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, RAW)


def silver_run_time(spark: SparkSession, root: str) -> dt.datetime:
    return next_hour_after(_silver(spark, root), "processed_at")


# --- staging and its reports -------------------------------------------------------------

def staged_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean silver ticks into one keyed row per asset and second, price and volume fixed to eight decimals.

    The source not-null checks are reported in ``source_checks`` before the table is written."""
    out = out or new_workspace(spark, "staged")
    silver = _silver(spark, root)
    lake.write_version(quality.source_null_checks(silver), f"{out}/source_checks")
    return lake.rebuilt(staging.staged_prices(silver), f"{out}/staged_prices")


def duplicate_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Tick keys carried by several silver rows, with how many rows, ids and prices collapse into each."""
    return staging.duplicate_tick_report(_silver(spark, root))


def case_colliding_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    """Asset ids that differ only in letter case: they share tick keys yet form separate series."""
    return staging.case_colliding_asset_ids(_silver(spark, root))


def source_null_checks(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows breaking each source not-null rule, checked before a build."""
    return quality.source_null_checks(_silver(spark, root))


def source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Age of the newest processed silver row at the run time: pass, warn after 24 h, error after 48 h."""
    return quality.source_freshness(_silver(spark, root), now or silver_run_time(spark, root))


def silver_partition_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose event date is not their storage date: seconds read as milliseconds."""
    return quality.silver_partition_mismatch(_silver(spark, root))


def snapshot_performance_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each silver row's rank by 24 h change within its snapshot, as the silver job stamps it."""
    return quality.snapshot_performance_rank(_silver(spark, root))


# --- indicators ----------------------------------------------------------------------------


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, the ticks whose indicators or labels rest on missing history."""
    return coverage.indicator_coverage(_staged(spark, root))


def market_index_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The whole market by the hour: an index weighted by capitalisation, the total and the largest asset's share."""
    return market.market_index_hourly(_silver(spark, root))


# --- dimensions ----------------------------------------------------------------------------

def latest_asset_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Newest symbol, name and explorer of every asset in silver, the input to a history step."""
    return dimensions.latest_asset_metadata(_silver(spark, root))


def asset_metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each asset in silver classified new, changed or unchanged against its open version."""
    latest = dimensions.latest_asset_metadata(_silver(spark, root))
    return dimensions.asset_metadata_changes(latest, _history(spark, root)).select(
        "asset_id", "status", "open_version_id")


def asset_history_step(spark: SparkSession, root: str, now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """One type-2 history step at the run time: close changed versions, open new ones. The history is written anew."""
    latest = dimensions.latest_asset_metadata(_silver(spark, root))
    stepped = dimensions.asset_history_step(_history(spark, root), latest, now or silver_run_time(spark, root))
    return lake.rebuilt(stepped, f"{out or new_workspace(spark, 'history')}/asset_history")


def asset_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The asset history hourly steps would have produced over the whole silver table."""
    return dimensions.asset_history_replay(_history(spark, root), _silver(spark, root))


def asset_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every staged tick with the asset version that was valid at its event time, for point-in-time joins."""
    return asof.asset_history_as_of(_staged(spark, root), asset_history_replay(spark, root))


def asset_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every asset version with its validity bounds and a current-version flag."""
    return dimensions.asset_dimension(_history(spark, root))


def open_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Assets with more than one open version, which would duplicate facts on joining."""
    return dimensions.open_version_conflicts(_history(spark, root))


def repair_asset_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history with one valid version at most at any time, written anew. In a copy of the stored fact, rows of
    versions that are gone move to the version in their place."""
    out, history = out or new_workspace(spark, "history"), _history(spark, root)
    repaired = lake.rebuilt(versions.repaired_history(history), f"{out}/asset_history")
    path = f"{out}/intraday_fact"
    warehouse.store_fact(spark, tables.table_path(root, FACTS), path)
    warehouse.merge_fact(versions.rekeyed_facts(warehouse.read_fact(spark, path), history, repaired), path)
    return repaired


def date_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gap-free calendar from the first tick's date to a year past the last, written anew."""
    days = dimensions.date_dimension(staging.valid_ticks(_silver(spark, root)))
    return lake.rebuilt(days, f"{out or new_workspace(spark, 'calendar')}/date_dimension")


# --- facts ---------------------------------------------------------------------------------

def latest_price_fact(spark: SparkSession, root: str, now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Latest staged price of every asset on each of its open versions, however stale. The table is written anew, then tested."""
    out, now, history = out or new_workspace(spark, "latest"), now or silver_run_time(spark, root), _history(spark, root)
    latest = lake.rebuilt(facts.latest_price_fact(_staged(spark, root), history, now), f"{out}/latest_price_fact")
    calendar = dimensions.date_dimension(staging.valid_ticks(_silver(spark, root)))
    lake.write_version(quality.latest_price_tests(latest, calendar, history), f"{out}/latest_price_tests")
    return latest


def intraday_fact_full(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full build of the intraday fact, written by date: every tick with indicators, labels and time features."""
    fact = facts.intraday_fact_full(_staged(spark, root), _history(spark, root))
    return lake.rebuilt(fact, f"{out or new_workspace(spark, 'fact')}/intraday_fact", ["date_key"])


def fact_schema_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored intraday fact aligned to the current fact schema, every partition written anew."""
    path = f"{out or new_workspace(spark, 'fact')}/intraday_fact"
    warehouse.store_fact(spark, tables.table_path(root, FACTS), path)
    return warehouse.read_fact(spark, path)


def intraday_fact_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One hourly incremental run merged into a copy of the stored fact, reading only the silver it needs."""
    path = f"{out or new_workspace(spark, 'fact')}/intraday_fact"
    warehouse.store_fact(spark, tables.table_path(root, FACTS), path)
    hwm, since = warehouse.stored_high_water_mark(spark, path), None
    if hwm is not None:
        since = hwm - dt.timedelta(microseconds=config.LOOKBACK_US + config.WARMUP_US)
    silver = tables.read_silver(spark, root, since=since)
    warehouse.merge_fact(facts.recent_facts(silver, _history(spark, root), hwm), path)
    return warehouse.read_fact(spark, path)


def repair_late_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A copy of the stored fact with the ticks that the hourly runs missed, and all facts that those change."""
    out = out or new_workspace(spark, "repair")
    warehouse.store_fact(spark, tables.table_path(root, FACTS), f"{out}/intraday_fact")
    return warehouse.repair_fact(_silver(spark, root), _history(spark, root), f"{out}/intraday_fact", out)


def fact_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored intraday facts that differ from a fresh full build over the same ticks."""
    return facts.fact_drift_report(_facts(spark, root), facts.intraday_fact_full(_staged(spark, root), _history(spark, root)))


def late_ticks_missed(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticks at or before the fact's look-back boundary that the fact will never hold."""
    return facts.late_ticks_missed(_staged(spark, root), _facts(spark, root))


# --- signals -------------------------------------------------------------------------------

def current_signals_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's trading signal right now, straight from the silver ticks."""
    return signals.current_signals_from_ticks(_staged(spark, root))


def signal_history(spark: SparkSession, root: str) -> DataFrame:
    """The trading signal of every stored fact row."""
    return signals.signal_history(_facts(spark, root))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each trading signal scored by what prices did in the next 6 and 24 hours."""
    return summaries.signal_backtest(_facts(spark, root))


def signal_trades(spark: SparkSession, root: str) -> DataFrame:
    """The stored signals as trades, from a confirmed buy to take-profit or sell, with what each earned."""
    return trades.signal_trades(_facts(spark, root), _history(spark, root))


def daily_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close price per asset, with closing volume."""
    return summaries.daily_price_bars(_staged(spark, root))


def signal_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, the stored facts at which the trading signal changes."""
    return signals.signal_transitions(_facts(spark, root), _history(spark, root))


def market_status_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard status per asset across all its versions: latest indicator means and signal."""
    return signals.market_status(_facts(spark, root), _history(spark, root), ["asset_id"])


def market_status_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard status per ticker symbol, across the assets and versions sharing it."""
    return signals.market_status(_facts(spark, root), _history(spark, root), ["symbol"])


def market_status_overall(spark: SparkSession, root: str) -> DataFrame:
    """Whole-market status: means over the facts at the newest fact time, and their signal."""
    return signals.market_status(_facts(spark, root), _history(spark, root), [])


# --- quality -------------------------------------------------------------------------------

def quality_report(spark: SparkSession, root: str, now: dt.datetime | None = None, out: str | None = None, strict: bool = False) -> DataFrame:
    """The build's data tests: not-null, relationship and freshness rules, one row each, kept in a table by run.

    With ``strict`` a failed source rule stops the job before it stages anything."""
    out, now = out or new_workspace(spark, "quality"), now or silver_run_time(spark, root)
    silver, history = _silver(spark, root), _history(spark, root)
    if strict:
        warehouse.require_sound_source(silver)
    latest = lake.rebuilt(facts.latest_price_fact(staging.staged_prices(silver), history, now), f"{out}/latest_price_fact")
    calendar = lake.rebuilt(dimensions.date_dimension(staging.valid_ticks(silver)), f"{out}/date_dimension")
    return warehouse.report_quality(silver, latest, calendar, history, out, now).drop("run_time", "run_date")


# --- approximate monitoring ----------------------------------------------------------------

def approx_distinct_assets_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, rows and an approximate count of distinct assets quoted."""
    return approx.approx_distinct_assets_daily(_silver(spark, root))


def approx_daily_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, approximate 5th, 50th and 95th percentile prices."""
    return approx.approx_daily_price_quantiles(_staged(spark, root))


# --- raw zone and ingest -------------------------------------------------------------------

def raw_run_time(spark: SparkSession, root: str) -> dt.datetime:
    return next_hour_after(_raw(spark, root), "received_at")


def validate_raw_payloads(spark: SparkSession, root: str, out: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Every landed document checked: parse, epoch, asset count, repeats, folder date. Unreadable ones go to quarantine."""
    out = out or new_workspace(spark, "validation")
    raw = _raw(spark, root)
    checked = lake.rebuilt(ingest.validate_raw_payloads(raw, fail_fast), f"{out}/checked")
    bad = checked.where("not valid").join(raw.select("object_name", "received_at"), "object_name").select("object_name", "received_at")
    write_quarantine(bad.withColumn("quarantined_at", F.current_timestamp()), f"{out}/quarantine")
    return checked


def land_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents stored unchanged in a raw zone partitioned by their own date."""
    zone = new_workspace(spark, "raw") + "/raw"
    landed, _ = warehouse.land_payloads(_raw(spark, root), zone)
    return landed


def ingest_snapshots_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents turned into the typed, ranked silver table, once per distinct document."""
    ws = new_workspace(spark, "silver")
    return warehouse.ingest_payloads(_raw(spark, root), raw_run_time(spark, root), f"{ws}/silver",
                                     f"{ws}/quarantine")


def payload_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every asset entry of every landed document, with the fact it became or the reason it was dropped."""
    return lineage.payload_lineage(_raw(spark, root), _history(spark, root), raw_run_time(spark, root))


def rebuild_facts_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: silver from every landed document, then the whole intraday fact from it."""
    ws = new_workspace(spark, "rebuild")
    return warehouse.rebuild_facts(_raw(spark, root), _history(spark, root), raw_run_time(spark, root), ws)


def reprocess_days(spark: SparkSession, root: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
                   now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The stored fact after loading some days again from the raw zone, by default the newest day it has.

    Works on copies of the stored tables and on a raw zone with all landed documents."""
    out = out or new_workspace(spark, "reprocess")
    warehouse.land_payloads(_raw(spark, root), f"{out}/raw")
    store_silver(_silver(spark, root), f"{out}/silver")
    warehouse.store_fact(spark, tables.table_path(root, FACTS), f"{out}/intraday_fact")
    newest = warehouse.stored_high_water_mark(spark, f"{out}/intraday_fact")
    if newest is None and (first_day is None or last_day is None):
        return warehouse.read_fact(spark, f"{out}/intraday_fact")
    return reprocess.reprocess_days(
        _history(spark, root), f"{out}/raw", f"{out}/silver", f"{out}/intraday_fact", f"{out}/quarantine",
        first_day or newest.date(), last_day or newest.date(), now or silver_run_time(spark, root))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """The hourly build at the first hour after the newest silver row, not stopping on source
    failures, against a copy of the stored fact (the stored one is never modified)."""
    ws = new_workspace(spark, "warehouse")
    fact_path = f"{ws}/intraday_fact"
    warehouse.store_fact(spark, tables.table_path(root, FACTS), fact_path)
    return warehouse.warehouse_build(
        _silver(spark, root), _history(spark, root), fact_path, ws, silver_run_time(spark, root),
        strict=False, silver_root=root)


def direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Six-hour direction model trained on older facts, scoring the newest fifth."""
    return classifier.train_and_score(_facts(spark, root), model_dir=new_workspace(spark, "direction-model"))
