import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickvault.operators import facts, staging
from tickvault.plans import warehouse
from tickvault.plans import queries as Q
from tickvault.sources.lake import path_exists

T0 = dt.datetime(2026, 3, 1)
H = dt.timedelta(hours=1)
SILVER = ("snapshot_id string, asset_id string, symbol string, price_usd double, volume_usd_24h double, "
          "event_time timestamp, processed_at timestamp, year int, month int, day int")


def _grid(spark, n):
    rows = []
    for h in range(n):
        t = T0 + h * H
        for a, base in (("a", 100.0), ("b", 5.0)):
            price = base * (1 + 0.03 * ((h * 7919) % 13 - 6) / 6)
            rows.append((f"s{h}", a, a.upper(), price, 1000.0 + h, t, t + dt.timedelta(minutes=1), t.year, t.month, t.day))
    return spark.createDataFrame(rows, SILVER)


def _history(spark):
    return spark.createDataFrame(
        [("va", "a", "A", None, None, T0, T0, None), ("vb", "b", "B", None, None, T0, T0, None)],
        "version_id string, asset_id string, symbol string, name string, explorer string, updated_at timestamp, "
        "valid_from timestamp, valid_to timestamp")


def _same(a, b):
    cols = facts.FACT_COLUMNS
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _materialise(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_incremental_runs_equal_a_full_build(spark):
    silver = _grid(spark, 100)
    hist = _history(spark)
    full = facts.intraday_fact_full(staging.staged_prices(silver), hist)
    target = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in facts.FACT_SCHEMA))
    damaged = target
    for end in range(10, 101, 10):
        seen = silver.where(F.col("event_time") < F.lit(T0 + end * H))
        target = _materialise(spark, facts.intraday_fact_incremental(target, seen, hist))
        damaged = _materialise(spark, facts.intraday_fact_incremental(damaged, seen, hist, warmup_us=0))
    assert _same(target, full)
    assert not _same(damaged, full)
    again = facts.intraday_fact_incremental(target, silver, hist)
    assert _same(again, target)


def test_late_tick_at_boundary_never_enters(spark):
    silver = _grid(spark, 100)
    hist = _history(spark)
    target = _materialise(spark, facts.intraday_fact_full(staging.staged_prices(silver), hist))
    hwm = facts.high_water_mark(target)
    b = hwm - dt.timedelta(hours=72)
    late = spark.createDataFrame(
        [("late", "a", "A", 1.0, 1.0, b, b + 1000 * H, 2026, 3, 1),
         ("late", "a", "A", 1.0, 1.0, b + dt.timedelta(microseconds=1), b + 1000 * H, 2026, 3, 1)], SILVER)
    merged = facts.intraday_fact_incremental(target, silver.unionByName(late), hist)
    times = {r.event_time for r in merged.where(F.col("price_usd") == 1).collect()}
    assert times == {b + dt.timedelta(microseconds=1)}


def test_strict_build_stops_before_writing(spark, sf001, scratch):
    silver = spark.read.parquet(f"{sf001}/asset_ticks.parquet")
    hist = spark.read.parquet(f"{sf001}/asset_history.parquet")
    with pytest.raises(warehouse.SourceTestFailure):
        warehouse.warehouse_build(silver, hist, f"{scratch}/fact", f"{scratch}/out", dt.datetime(2026, 3, 1))
    assert not path_exists(spark, f"{scratch}/out")


def test_build_counts_and_rerun(spark, sf001, scratch):
    silver = spark.read.parquet(f"{sf001}/asset_ticks.parquet")
    hist = spark.read.parquet(f"{sf001}/asset_history.parquet")
    fact_path = f"{scratch}/fact"
    warehouse.store_fact(spark, f"{sf001}/intraday_facts.parquet", fact_path)
    now = Q.silver_run_time(spark, sf001)
    out = {r.dataset: r.row_count for r in warehouse.warehouse_build(
        silver, hist, fact_path, f"{scratch}/out", now, strict=False, silver_root=sf001).collect()}
    assert out["staged_prices"] == Q.staged_prices(spark, sf001).count()
    assert out["asset_history_step"] == Q.asset_history_step(spark, sf001).count()
    new_hist = _materialise(spark, Q.asset_history_step(spark, sf001))
    expected = facts.intraday_fact_incremental(
        spark.read.parquet(f"{sf001}/intraday_facts.parquet"), silver, new_hist)
    assert out["intraday_fact_incremental"] == expected.count()
    assert out["date_dimension"] == Q.date_dimension(spark, sf001).count()
    assert out["latest_price_fact"] == facts.latest_price_fact(Q.staged_prices(spark, sf001), new_hist, now).count()
    assert out["asset_dimension"] == new_hist.count()
    assert out["quality_report"] == 10
    before = _materialise(spark, warehouse.read_fact(spark, fact_path))
    assert _same(before, expected)
    warehouse.warehouse_build(silver, hist, fact_path, f"{scratch}/out", now, strict=False, silver_root=sf001)
    assert _same(warehouse.read_fact(spark, fact_path), before)
