"""The hourly cycle, caught up in two goes with a restart between them, equals the same runs done one by one (by DuckDB, from the SQL)."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tickvault.operators import dimensions, facts, ingest
from tickvault.plans.warehouse import read_fact
from tickvault.sources import lake
from tickvault.streaming.refresh import run_refresh

RUN_TIME = "to_timestamp((floor(epoch(max(processed_at)) / 3600) + 1) * 3600) AS now FROM asset_ticks"


def one_by_one(silver: str, history: str, first: int, last: int):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    con.execute(f"CREATE TABLE all_ticks AS SELECT * FROM read_parquet('{silver}/*.parquet')")
    con.execute(f"CREATE TABLE asset_history AS SELECT * FROM read_parquet('{history}')")
    fact = facts.INTRADAY_FACT_FULL_SQL
    for run in range(first, last + 1, 3600):
        con.execute(f"CREATE OR REPLACE VIEW asset_ticks AS SELECT * FROM all_ticks WHERE epoch(processed_at) <= {run}")
        con.execute("CREATE OR REPLACE TABLE stepped AS " + dimensions.ASSET_HISTORY_STEP_SQL.replace(RUN_TIME, f"to_timestamp({run}) AS now"))
        con.execute("CREATE OR REPLACE TABLE asset_history AS SELECT * FROM stepped")
        con.execute(f"CREATE OR REPLACE TABLE merged AS {fact}")
        con.execute("CREATE OR REPLACE TABLE intraday_facts AS SELECT * FROM merged")
        if con.execute("SELECT count(*) FROM intraday_facts").fetchone()[0]:  # from then on runs add to what there is
            fact = facts.INTRADAY_FACT_INCREMENTAL_SQL.replace("CAST(NULL AS DOUBLE) AS volume_pct_change", "volume_pct_change")
    return con.execute("SELECT * FROM intraday_facts").df()


def test_runs_with_a_restart_equal_runs_one_by_one(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw, seed = spark.read.parquet(f"{root}/raw_payloads.parquet"), spark.read.parquet(f"{root}/asset_history.parquet")
    low, high = raw.agg(F.min(F.unix_seconds("received_at")), F.max(F.unix_seconds("received_at"))).first()
    middle, last = (low + high) // 2, high // 3600 * 3600 + 3600
    early = F.unix_seconds("received_at") < middle

    def refresh(until):
        run_refresh(spark, f"{scratch}/inbox", f"{scratch}/lake", f"{scratch}/progress", seed, dt.datetime.fromtimestamp(until))

    raw.where(early).write.mode("append").parquet(f"{scratch}/inbox")
    refresh(middle)  # documents of the hour that isn't over wait for the next run
    raw.where(~early).write.mode("append").parquet(f"{scratch}/inbox")
    refresh(last)
    runs = lake.latest_version_path(spark, f"{scratch}/lake/runs")
    refresh(last + 7200)  # nothing new has come
    assert lake.latest_version_path(spark, f"{scratch}/lake/runs") == runs

    ingest.ingest_snapshots(raw, F.timestamp_seconds((F.floor(F.unix_seconds("received_at") / 3600) + 1) * 3600))[0].write.parquet(f"{scratch}/silver")
    expected = one_by_one(f"{scratch}/silver", f"{root}/asset_history.parquet", low // 3600 * 3600 + 3600, last)
    assert_same(read_fact(spark, f"{scratch}/lake/intraday_fact"), expected, key=["fact_sk"], rtol=1e-7, atol=1e-7)
    report = lake.read_partitioned(spark, f"{scratch}/lake/quality_report")
    assert report.groupBy("run_time").count().collect()[0]["count"] == 10 and report.count() == 20
    bad = lake.read_partitioned(spark, f"{scratch}/lake/quarantine")
    assert (0 if bad is None else bad.count()) == ingest.validate_raw_payloads(raw).where("not valid").count()
