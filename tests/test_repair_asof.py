"""Repair of missed ticks and point-in-time versions, against SQL over the same tables."""

import datetime as dt
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from tickvault.operators import asof, repair
from tickvault.plans import queries as Q
from tickvault.plans import warehouse
from tickvault.sources import tables

T0 = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def lossy(request, data_dir, tmp_path):
    """The sample tables with holes in the fact, as if some old ticks had come too late for every run."""
    for name in ("asset_ticks", "asset_history", "intraday_facts"):
        rows = pq.read_table(f"{data_dir}/{request.param}/{name}.parquet")
        if name == "intraday_facts":
            rows = rows.filter(pa.array([zlib.crc32(key.encode()) % 97 != 0 for key in rows["fact_sk"].to_pylist()]))
        pq.write_table(rows, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_repair_matches_sql_and_leaves_nothing_to_repair(spark, lossy, scratch):
    before = Q._facts(spark, lossy).count()
    fact = Q.repair_late_facts(spark, lossy, out=scratch)
    assert fact.count() > before
    assert_same(fact, run_sql(lossy, repair.REPAIRED_FACTS_SQL), key=["fact_sk"], rtol=1e-7, atol=1e-7)
    staged, history = Q._staged(spark, lossy), Q._history(spark, lossy)
    assert repair.repaired_facts(staged, warehouse.read_fact(spark, f"{scratch}/intraday_fact"), history).isEmpty()


def test_ranges_within_reach_are_separate(spark):
    points = spark.createDataFrame([(k, T0 + h * HOUR) for k, h in [("a", 0), ("a", 2), ("a", 2), ("a", 5), ("a", 9), ("b", 1)]], "asset_id string, event_time timestamp")
    us = 3_600_000_000
    got = repair.merged_ranges(points, us, 2 * us).select("asset_id", (F.col("lo") - F.unix_micros(F.lit(T0))) / us, (F.col("hi") - F.unix_micros(F.lit(T0))) / us)
    assert sorted(tuple(r) for r in got.collect()) == [("a", -1.0, 7.0), ("a", 8.0, 11.0), ("b", 0.0, 3.0)]
    ranges = repair.merged_ranges(points, us, 2 * us)
    ticks = spark.createDataFrame([("a", T0 + h * HOUR) for h in range(-3, 14)] + [("A", T0)], "asset_id string, event_time timestamp")
    hours = sorted((r.event_time - T0) / HOUR for r in repair.within_ranges(ticks, ranges).collect())
    assert hours == [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert repair.merged_ranges(points.limit(0), us, us).isEmpty()


@pytest.mark.parametrize("chunk_hours", [1, 7, 10_000])
def test_versions_are_carried_across_chunks(spark, chunk_hours):
    """Made-up history of one asset: overlapping versions, a gap, an open end; another asset without any."""
    def version(i, start, end):
        return f"v{i}", "a", f"s{i}", None, None, T0, T0 + start * HOUR, None if end is None else T0 + end * HOUR
    versions = [version(1, 5, 40), version(2, 10, 20), version(3, 10, 15), version(4, 60, None), version(5, 70, 70)]
    history = spark.createDataFrame(versions, "version_id string, asset_id string, symbol string, name string, explorer string, "
                                              "updated_at timestamp, valid_from timestamp, valid_to timestamp")
    ticks = [(f"{k}{h}", k, None, T0 + h * HOUR) for k in "ab" for h in range(90)]
    staged = spark.createDataFrame(ticks, "price_sk string, asset_id string, price_usd decimal(18,8), event_time timestamp")
    got = {r.price_sk: r.asset_sk for r in asof.asset_history_as_of(staged, history, chunk_us=chunk_hours * 3_600_000_000).collect()}

    def expected(h):
        valid = [(v[6], v[0]) for v in versions if v[6] <= T0 + h * HOUR and (v[7] is None or v[7] > T0 + h * HOUR)]
        return max(valid)[1] if valid else None
    assert got == {f"a{h}": expected(h) for h in range(90)} | {f"b{h}": None for h in range(90)}


def test_as_of_matches_sql(spark, odd, tmp_path):
    Q.asset_history_replay(spark, odd).toPandas().to_parquet(tmp_path / "asset_history.parquet", coerce_timestamps="us")
    tables.read_silver(spark, odd).toPandas().to_parquet(tmp_path / "asset_ticks.parquet", coerce_timestamps="us")
    assert_same(Q.asset_history_as_of(spark, odd), run_sql(str(tmp_path), asof.ASSET_HISTORY_AS_OF_SQL), key=["price_sk"])
