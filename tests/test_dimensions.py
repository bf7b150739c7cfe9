import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickvault.operators import dimensions
from tickvault.plans import queries as Q

HIST_SCHEMA = ("version_id string, asset_id string, symbol string, name string, explorer string, "
               "updated_at timestamp, valid_from timestamp, valid_to timestamp")
TICK_SCHEMA = ("asset_id string, symbol string, name string, explorer string, price_usd double, "
               "event_time timestamp, processed_at timestamp")


def _ticks(spark, run, metadata):
    t = dt.datetime(2026, 1, 1) + dt.timedelta(hours=run)
    return spark.createDataFrame([(a, a.upper(), n, e, 1.0, t, t) for a, (n, e) in metadata.items()], TICK_SCHEMA)


def test_scd2_sequence(spark):
    history = spark.createDataFrame([], HIST_SCHEMA)
    runs = [
        ({"a": ("A", None), "b": ("B", "x")}, 2, 2),
        ({"a": ("A", None), "b": ("B", "x")}, 2, 2),
        ({"a": ("A", "y")}, 3, 2),
        ({"a": ("A", None), "c": ("C", "z")}, 5, 3),
    ]
    for i, (meta, versions, current) in enumerate(runs):
        now = dt.datetime(2026, 1, 2) + dt.timedelta(hours=i)
        latest = dimensions.latest_asset_metadata(_ticks(spark, i, meta))
        step = dimensions.asset_history_step(history, latest, now)
        history = spark.createDataFrame(step.collect(), HIST_SCHEMA)
        assert history.count() == versions
        assert history.where(F.col("valid_to").isNull()).count() == current
    a = history.where("asset_id = 'a'").orderBy("valid_from").collect()
    assert [r.explorer for r in a] == [None, "y", None]
    assert a[0].valid_to == a[1].valid_from and a[1].valid_to == a[2].valid_from
    assert len({r.version_id for r in history.collect()}) == 5
    dim = dimensions.asset_dimension(history)
    assert dim.where("is_current = 1").count() == 3


def test_step_twice_changes_nothing(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/asset_ticks.parquet")
    latest = dimensions.latest_asset_metadata(silver)
    history = spark.read.parquet(f"{sf001}/asset_history.parquet")
    once = dimensions.asset_history_step(history, latest, dt.datetime(2026, 6, 1))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = dimensions.asset_history_step(once, latest, dt.datetime(2026, 7, 1))
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_unchanged_assets_keep_updated_at(spark):
    t0 = dt.datetime(2026, 1, 1)
    history = spark.createDataFrame([("v1", "a", "A", "A", None, t0, t0, None)], HIST_SCHEMA)
    latest = dimensions.latest_asset_metadata(_ticks(spark, 5, {"a": ("A", None)}))
    out = dimensions.asset_history_step(history, latest, dt.datetime(2026, 2, 1)).collect()
    assert len(out) == 1 and out[0].updated_at == t0


def _calendar(spark, days):
    rows = [("k", "a", None, None, d) for d in days]
    staged = spark.createDataFrame(rows, "price_sk string, asset_id string, price_usd decimal(18,8), "
                                         "volume_usd_24h decimal(24,8), event_time timestamp")
    return dimensions.date_dimension(staged)


def test_calendar_bounds_and_attributes(spark):
    cal = _calendar(spark, [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 30, 23)])
    assert cal.count() == 395
    assert cal.agg(F.max("full_date")).first()[0] == dt.date(2025, 1, 29)
    assert _calendar(spark, []).count() == 0
    cal = {r.full_date: r for r in _calendar(spark, [dt.datetime(2024, 12, 30)]).collect()}
    r = cal[dt.date(2024, 12, 30)]
    assert (r.year, r.week_of_year) == (2024, "01")
    r = cal[dt.date(2025, 1, 4)]
    assert r.is_weekend == 1
    wide = {x.full_date: x for x in _calendar(spark, [dt.datetime(2026, 3, 17), dt.datetime(2026, 3, 18)]).collect()}
    r = wide[dt.date(2026, 3, 17)]
    assert (r.date_key, r.month_name, r.quarter, r.week_of_year, r.is_weekend) == ("20260317", "March    ", "1", "12", 0)
    r = wide[dt.date(2027, 1, 1)]
    assert (r.year, r.week_of_year) == (2027, "53")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_history_replay_keeps_one_open_version_per_new_asset(spark, data_dir, table_set):
    out = Q.asset_history_replay(spark, f"{data_dir}/{table_set}")
    given = spark.read.parquet(f"{data_dir}/{table_set}/asset_history.parquet")
    conflicted = dimensions.open_version_conflicts(given).select("asset_id")
    opened = out.where(F.col("valid_to").isNull()).join(conflicted, "asset_id", "left_anti")
    assert opened.groupBy("asset_id").count().where("count > 1").count() == 0
    assert out.select("version_id").distinct().count() == out.count()
