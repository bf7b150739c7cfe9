"""The streaming latest-price state when a tick key changes owner between micro-batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickvault.operators import staging
from tickvault.streaming import ticks

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
T1 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _silver(spark, rows, processed_at):
    # made-up ticks for the test: (asset_id, price, event_time)
    full = [(f"snap-{i}", a, a.upper(), a, 1, None, None, p, None, 1.0, None, None, None, t,
             processed_at, t.year, t.month, t.day) for i, (a, p, t) in enumerate(rows)]
    return spark.createDataFrame(full, ticks.SILVER_SCHEMA)


def _newest_per_asset(staged):
    best = staged.groupBy("asset_id").agg(F.max(F.struct("event_time", "price_usd")).alias("b"))
    return {(r.asset_id, r.b.event_time, float(r.b.price_usd)) for r in best.collect()}


def test_state_is_merged_without_key_lists(spark, scratch, monkeypatch):
    """Joining a batch's keys to the state would send all of them through the driver, as long as Spark broadcasts them."""
    first = _silver(spark, [("btc", 100.0, T0), ("eth", 5.0, T0)], dt.datetime(2026, 1, 1, 13))
    second = _silver(spark, [("btc", 101.0, T0), ("btc", 102.0, T1)], dt.datetime(2026, 1, 1, 14))

    def no_join(*_, **__):
        raise AssertionError("joined")

    monkeypatch.setattr(type(first), "join", no_join)
    ticks.merge_staged(first, f"{scratch}/state")
    touched = {(r.asset_id, r.event_time, r.price_usd) for r in ticks.merge_staged(second, f"{scratch}/state").collect()}
    assert touched == {("btc", T0, 101.0), ("btc", T1, 102.0)}
    assert {(r.asset_id, r.event_time, float(r.price_usd)) for r in ticks.read_staged_state(spark, f"{scratch}/state").collect()} == touched | {("eth", T0, 5.0)}


def test_asset_whose_latest_key_moves_to_another_spelling_falls_back(spark, scratch):
    first = _silver(spark, [("btc", 100.0, T0), ("btc", 101.0, T1), ("eth", 5.0, T0)],
                    dt.datetime(2026, 1, 1, 13))
    # same second as btc's newest tick, later within it: the shared key now belongs to "BTC"
    second = _silver(spark, [("BTC", 102.0, T1 + dt.timedelta(milliseconds=500))],
                     dt.datetime(2026, 1, 1, 14))
    state, latest = os.path.join(scratch, "state"), os.path.join(scratch, "latest")
    for batch in (first, second):
        ticks.update_latest(ticks.merge_staged(batch, state), state, latest)

    got = {(r.asset_id, r.event_time, float(r.price_usd))
           for r in ticks.read_latest_prices(spark, latest).collect()}
    assert got == {("btc", T0, 100.0), ("BTC", T1 + dt.timedelta(milliseconds=500), 102.0),
                   ("eth", T0, 5.0)}
    assert got == _newest_per_asset(staging.staged_prices(first.unionByName(second)))
