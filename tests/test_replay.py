"""Replays computed in one plan equal the schedule run hour by hour (by DuckDB, from the SQL)."""

import datetime as dt

import duckdb
import pytest

from tests.oracle import assert_same
from tickvault.operators import dimensions
from tickvault.plans import queries as Q


def _hours(con):
    lo, hi = con.execute(
        "SELECT (floor(epoch(min(processed_at)) / 3600) + 1) * 3600, (floor(epoch(max(processed_at)) / 3600) + 1) * 3600 "
        "FROM all_ticks").fetchall()[0]
    return [int(x) for x in range(int(lo), int(hi) + 1, 3600)]


def _con(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    con.execute(f"CREATE TABLE all_ticks AS SELECT * FROM read_parquet('{root}/asset_ticks.parquet')")
    con.execute(f"CREATE TABLE asset_history AS SELECT * FROM read_parquet('{root}/asset_history.parquet')")
    return con


def test_history_replay_equals_hourly_steps(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = _con(root)
    con.execute("CREATE TABLE hist AS SELECT * FROM asset_history")
    step = dimensions.ASSET_HISTORY_STEP_SQL.replace("FROM asset_history", "FROM hist")
    for r in _hours(con):
        con.execute(f"CREATE OR REPLACE VIEW asset_ticks AS SELECT * FROM all_ticks WHERE epoch(processed_at) < {r}")
        # the step's run time is the first hour after the newest visible row; pin it to r instead
        sql = step.replace(
            "to_timestamp((floor(epoch(max(processed_at)) / 3600) + 1) * 3600) AS now FROM asset_ticks",
            f"to_timestamp({r}) AS now")
        out = con.execute(sql).df()
        con.register("_out", out)
        con.execute("CREATE OR REPLACE TABLE hist AS SELECT * FROM _out")
        con.unregister("_out")
    expected = con.execute("SELECT * FROM hist").df()
    got = Q.asset_history_replay(spark, root)
    assert_same(got, expected, key=["asset_id", "valid_from", "version_id"])
