"""Trades, market index, coverage and repaired histories on small series made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from tickvault.operators import coverage, market, trades, versions
from tickvault.operators.dimensions import HISTORY_COLUMNS
from tickvault.plans import queries as Q
from tickvault.plans import warehouse

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)
US = 3_600_000_000
SILVER = "asset_id string, event_time timestamp, processed_at timestamp, price_usd double, market_cap_usd double"
HISTORY = ("version_id string, asset_id string, symbol string, name string, explorer string, updated_at timestamp, "
           "valid_from timestamp, valid_to timestamp")


def version(i, asset, start, end):
    return i, asset, i.upper(), None, None, T0, T0 + start * HOUR, None if end is None else T0 + end * HOUR


@pytest.mark.parametrize("chunk_hours", [1, 5, 10_000])
def test_trades_span_chunks_and_versions(spark, chunk_hours):
    """Signals in order: sell, buy, buy, hold, take-profit, sell, buy without a price, buy, then nothing."""
    readings = {"buy": (34.0, 0.0, 1.0), "sell": (66.0, 0.0, 99.0), "profit": (75.0, 3.0, 1.0), "hold": (50.0, 0.0, 1.0)}
    series = [("sell", 10), ("buy", 20), ("buy", 5), ("hold", 9), ("profit", 30), ("sell", 8), ("buy", None), ("buy", 40)]
    rows = [(f"{i}", "v1" if i < 4 else "v2", T0 + 3 * i * HOUR, price, *readings[kind]) for i, (kind, price) in enumerate(series)]
    rows.append(("stray", "gone", T0, 1, *readings["buy"]))
    facts = spark.createDataFrame(rows, "fact_sk string, asset_sk string, event_time timestamp, p int, rsi_24h double, z_score_24h double, ma_24h_usd double")
    facts = facts.withColumn("price_usd", F.col("p").cast("decimal(18,8)"))
    history = spark.createDataFrame([version("v1", "a", 0, 5), version("v2", "a", 5, None)], HISTORY)
    got = [(r.entry_fact_sk, r.exit_signal, r.exit_time, r.return_pct) for r in trades.signal_trades(facts, history, chunk_hours * US).orderBy("entry_time").collect()]
    assert got == [("1", "TAKE_PROFIT", T0 + 12 * HOUR, 50.0), ("7", None, None, None)]
    assert trades.signal_trades(facts.limit(0), history).isEmpty()


def test_index_survives_outages_and_newcomers(spark, tmp_path):
    """Two assets, an outage longer than a quote counts, a newcomer, another spelling, and rows that can't be used."""
    ticks = [("a", 0, 10.0, 100.0), ("b", 0.5, 1.0, 300.0), ("a", 2, 20.0, 200.0), ("A", 2.25, 30.0, 300.0), ("new", 3, 5.0, 1e6),
             ("b", 60, 2.0, 600.0), ("b", 61, 3.0, 900.0), ("a", 61, 7.0, 70.0), ("a", 62, 4e-9, 50.0), ("a", 62, float("nan"), 50.0),
             ("b", 62, 4.0, float("inf")), ("b", 62, None, 1.0), ("", 70, 1.0, 1.0), (None, 70, 1.0, 1.0), ("a", -400_000, 1.0, 1.0)]
    rows = [(k, T0 + h * HOUR, T0, p, c) for k, h, p, c in ticks]
    silver = spark.createDataFrame(rows + rows[:4], SILVER)
    got = market.market_index_hourly(silver)
    by_hour = {(r.hour - T0) / HOUR: r for r in got.collect()}
    assert by_hour[0].index_value == pytest.approx(1000)  # asset a was at 1 in the row before, decades ago
    assert by_hour[1].assets == 2 and max(by_hour) == 61
    steps = [(1, 1), (2, 500 / 400), (3, 600 / 500), (60, 1), (61, 3 / 2)]
    level = 1000
    for hour, growth in steps:
        level *= growth
        assert by_hour[hour].index_value == pytest.approx(level)
    silver.toPandas().to_parquet(tmp_path / "asset_ticks.parquet", coerce_timestamps="us")
    assert_same(got, run_sql(str(tmp_path), market.MARKET_INDEX_HOURLY_SQL), key=["hour"])
    assert market.market_index_hourly(silver.limit(0)).isEmpty()


@pytest.mark.parametrize("chunk_hours", [48, 10_000])
def test_coverage_counts_gaps_at_their_bounds(spark, chunk_hours):
    hours = [0, 6.5, 12, 36, 36.5, 90, 114.5]
    staged = spark.createDataFrame([("a", T0 + h * HOUR) for h in hours] + [("A", T0 + 6 * HOUR)], "asset_id string, event_time timestamp")

    def without(series, low, high, closed=True):
        return sum(not any(t + low <= o and (o <= t + high if closed else o < t + high) for o in series) for t in series)
    rows = coverage.indicator_coverage(staged, chunk_us=chunk_hours * US).groupBy("asset_id").sum().collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {k: (
        len(s), without(s, -6.5, -5.5), without(s, -24, 0, closed=False), without(s, 5.5, 6.5), without(s, 23.5, 24.5)) for k, s in (("a", hours), ("A", [6]))}


def test_repaired_history_has_one_version_at_a_time(spark):
    """One asset with a version interrupted twice, one hidden, one empty and two open ones; one sound asset; one with an empty version only."""
    history = spark.createDataFrame([
        version("long", "a", 0, 50), version("early", "a", 10, 20), version("late", "a", 30, 40), version("hidden", "a", 10, 15),
        version("void", "a", 45, 45), version("open1", "a", 60, None), version("open2", "a", 70, None),
        version("s1", "b", 0, 10), version("s2", "b", 10, None), version("nothing", "c", 5, 5)], HISTORY)
    # at hour 10 both "early" and "hidden" open; the greater id applies, until it ends
    repaired = versions.repaired_history(history)
    spans = [(r.symbol, (r.valid_from - T0) / HOUR, r.valid_to and (r.valid_to - T0) / HOUR) for r in repaired.orderBy("asset_id", "valid_from").collect()]
    assert spans == [("LONG", 0, 10), ("HIDDEN", 10, 15), ("EARLY", 15, 20), ("LONG", 20, 30), ("LATE", 30, 40), ("LONG", 40, 50),
                     ("OPEN1", 60, 70), ("OPEN2", 70, None), ("S1", 0, 10), ("S2", 10, None)]
    rows = repaired.collect()
    assert len({r.version_id for r in rows}) == len(rows) and repaired.columns == HISTORY_COLUMNS
    assert sorted(versions.repaired_history(repaired).collect()) == sorted(rows)

    facts = spark.createDataFrame([(i, i) for i in ("long", "void", "nothing", "s1")], "fact_sk string, asset_sk string")
    moved = {r.fact_sk: r.asset_sk for r in versions.rekeyed_facts(facts, history, repaired).collect()}
    assert moved == {"void": next(r.version_id for r in rows if r.valid_from == T0 + 40 * HOUR)}


def test_repair_keeps_every_stored_fact(spark, odd, scratch):
    before = spark.read.parquet(f"{odd}/intraday_facts.parquet")
    repaired = Q.repair_asset_history(spark, odd, out=scratch)
    after = warehouse.read_fact(spark, f"{scratch}/intraday_fact")
    assert after.count() == before.count()
    known = Q._history(spark, odd).select(F.col("version_id").alias("asset_sk"))
    orphans = after.join(known, "asset_sk", "left_semi").join(repaired.withColumnRenamed("version_id", "asset_sk"), "asset_sk", "left_anti")
    assert orphans.isEmpty()
