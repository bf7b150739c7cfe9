"""Late, corrected, repeated and oddly written input. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tickvault.operators import ingest, staging
from tickvault.sources import lake, tables
from tickvault.sources.silver import read_silver_table
from tickvault.streaming import ticks
from tickvault.streaming.ingest import ingest_batch

T0 = dt.datetime(2026, 1, 1, 12)
HOUR = dt.timedelta(hours=1)


def _silver(spark, rows, processed_at=T0 + HOUR):
    full = [(f"snap-{i}", a, a.upper(), a, 1, None, None, p, None, 1.0, None, None, None, t, processed_at, 2020, 1, 1)
            for i, (a, p, t) in enumerate(rows)]
    return spark.createDataFrame(full, ticks.SILVER_SCHEMA)


def test_stream_follows_corrections_and_lost_keys(spark, scratch):
    batches = [_silver(spark, [("btc", 100.0, T0), ("eth", 5.0, T0)]),
               _silver(spark, [("eth", 4.0, T0)], T0 + 2 * HOUR),  # a lower price, processed later
               _silver(spark, [("BTC", 101.0, T0 + dt.timedelta(milliseconds=500))], T0 + 3 * HOUR)]  # btc's only key moves
    state, latest = f"{scratch}/state", f"{scratch}/latest"
    for batch in batches:
        ticks.update_latest(ticks.merge_staged(batch, state), state, latest)
    got = {(r.asset_id, float(r.price_usd)) for r in ticks.read_latest_prices(spark, latest).collect()}
    staged = staging.staged_prices(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    assert got == {(r.asset_id, float(r.price_usd)) for r in staged.collect()} == {("eth", 4.0), ("BTC", 101.0)}


def test_a_document_filed_again_under_another_day_adds_nothing(spark, scratch):
    text = '{"data": [{"id": "zyx", "priceUsd": "1.5", "rank": "1d", "volumeUsd24Hr": "2f"}], "timestamp": 1767268800000}'
    for day in (1, 2):
        name = f"raw/year=2026/month=01/day=0{day}/assets_2026010{day}_120000_a.json"
        batch = spark.createDataFrame([(name, text, T0 + day * HOUR)], "object_name string, payload string, received_at timestamp")
        ingest_batch(batch, T0 + day * HOUR, f"{scratch}/silver", f"{scratch}/bad", f"{scratch}/seen")
    rows = read_silver_table(spark, f"{scratch}/silver").collect()
    assert [(r.asset_id, r.price_usd, r.volume_usd_24h) for r in rows] == [("zyx", 1.5, None)]


def test_only_numbers_become_numbers(spark):
    texts = ["1", "-2.5", ".5", "3.", "1e3", "NaN", "1d", "2f", "0x1p3", "", "abc", None, " 7 "]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(ingest._number(F.col("t")).alias("n")).collect()]
    assert got[:5] == [1.0, -2.5, 0.5, 3.0, 1000.0] and got[5] != got[5]
    assert got[6:] == [None] * 6 + [7.0]


def test_ids_fold_letter_by_letter(spark):
    ids = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("btc",)], "asset_id string")
    assert [r.variants for r in staging.case_colliding_asset_ids(ids).collect()] == [["ΟΔΟΣ", "οδοσ"]]


def test_a_tick_under_an_older_folder_is_recent_all_the_same(spark, scratch):
    _silver(spark, [("btc", 1.0, T0), ("btc", 2.0, T0 - 48 * HOUR)]).write.parquet(f"{scratch}/asset_ticks.parquet")
    assert [r.price_usd for r in tables.read_silver(spark, scratch, since=T0 - HOUR).collect()] == [1.0]


def test_many_partitions_are_selected_at_once(spark, scratch):
    rows = spark.range(3000).select(F.col("id").alias("v"), (F.col("id") % 1500).alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b"))
    wanted = lake.touched_partitions(rows.where("a < 1200"), ["a", "b"])
    assert rows.where(lake.partition_filter(["a", "b"], wanted)).count() == 2400


def test_versions_follow_the_order_of_writing(spark, scratch):
    for n in (2, 1):
        lake.write_version(spark.range(n), f"{scratch}/t")
    assert lake.read_version(spark, f"{scratch}/t").count() == 1
