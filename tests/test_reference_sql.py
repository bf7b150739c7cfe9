"""Every job with reference SQL returns what the SQL returns, on regular and on odd tables."""

import pytest

from tests.oracle import assert_same, run_sql
from tickvault.operators import coverage, dimensions, facts, market, quality, signals, summaries, trades, versions
from tickvault.plans import queries as Q

CASES = [
    ("latest_asset_metadata", dimensions.LATEST_ASSET_METADATA_SQL, ["asset_id"]),
    ("asset_metadata_changes", dimensions.ASSET_METADATA_CHANGES_SQL, ["asset_id"]),
    ("asset_history_step", dimensions.ASSET_HISTORY_STEP_SQL, ["asset_id", "valid_from"]),
    ("asset_dimension", dimensions.ASSET_DIMENSION_SQL, ["asset_sk"]),
    ("open_version_conflicts", dimensions.OPEN_VERSION_CONFLICTS_SQL, ["asset_id"]),
    ("date_dimension", dimensions.DATE_DIMENSION_SQL, ["date_key"]),
    ("intraday_fact_full", facts.INTRADAY_FACT_FULL_SQL, ["fact_sk"]),
    ("fact_schema_sync", facts.FACT_SCHEMA_SYNC_SQL, ["fact_sk"]),
    ("intraday_fact_incremental", facts.INTRADAY_FACT_INCREMENTAL_SQL, ["fact_sk"]),
    ("late_ticks_missed", facts.LATE_TICKS_MISSED_SQL, ["price_sk"]),
    ("latest_price_fact", facts.LATEST_PRICE_FACT_SQL, ["asset_sk", "asset_id"]),
    ("signal_history", signals.SIGNAL_HISTORY_SQL, ["fact_sk"]),
    ("signal_backtest", summaries.SIGNAL_BACKTEST_SQL, ["signal"]),
    ("daily_price_bars", summaries.DAILY_PRICE_BARS_SQL, ["asset_id", "day"]),
    ("signal_trades", trades.SIGNAL_TRADES_SQL, ["entry_fact_sk"]),
    ("indicator_coverage", coverage.INDICATOR_COVERAGE_SQL, ["asset_id", "day"]),
    ("market_index_hourly", market.MARKET_INDEX_HOURLY_SQL, ["hour"]),
    ("repair_asset_history", versions.REPAIRED_HISTORY_SQL, ["asset_id", "valid_from"]),
    ("signal_transitions", signals.SIGNAL_TRANSITIONS_SQL, ["asset_id", "fact_sk"]),
    ("market_status_by_asset", signals.MARKET_STATUS_BY_ASSET_SQL, ["asset_id"]),
    ("market_status_by_symbol", signals.MARKET_STATUS_BY_SYMBOL_SQL, ["symbol"]),
    ("market_status_overall", signals.MARKET_STATUS_OVERALL_SQL, None),
    ("current_signals_from_ticks", signals.CURRENT_SIGNALS_FROM_TICKS_SQL, ["asset_id"]),
    ("source_null_checks", quality.SOURCE_NULL_CHECKS_SQL, ["column_name"]),
    ("source_freshness", quality.SOURCE_FRESHNESS_SQL, None),
    ("silver_partition_mismatch", quality.SILVER_PARTITION_MISMATCH_SQL, ["snapshot_id", "year", "month", "day"]),
    ("snapshot_performance_rank", quality.SNAPSHOT_PERFORMANCE_RANK_SQL, None),
    ("quality_report", quality.QUALITY_REPORT_SQL, ["check_name", "table_name", "column_name"]),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, table_set, name, sql, key):
    root = f"{data_dir}/{table_set}"
    assert_same(getattr(Q, name)(spark, root), run_sql(root, sql), key=key, rtol=1e-7, atol=1e-7)
