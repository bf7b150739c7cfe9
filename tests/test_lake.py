"""Tables on storage: updates by key touch their partitions only, and stored rows follow the batch's columns."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tickvault.operators.facts import FACT_COLUMNS, sync_fact_schema
from tickvault.plans import warehouse
from tickvault.sources import lake, silver, tables


def rows(spark, *values, schema="k int, v string, d string"):
    return spark.createDataFrame(list(values), schema)


def files(path):
    return {os.path.join(at, f) for at, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_only_touched_partitions_are_written(spark, scratch):
    lake.merge_partitions(rows(spark, (1, "a", "x"), (2, "a", "x"), (3, "a", "y"), (4, "a", None)), f"{scratch}/t", ["d"], ["k"])
    before = files(f"{scratch}/t")
    for _ in range(2):  # the second time changes nothing
        lake.merge_partitions(rows(spark, (2, "b", "x"), (5, "b", "z")), f"{scratch}/t", ["d"], ["k"])
        got = {(r.k, r.v, r.d) for r in lake.read_partitioned(spark, f"{scratch}/t").collect()}
        assert got == {(1, "a", "x"), (2, "b", "x"), (3, "a", "y"), (4, "a", None), (5, "b", "z")}
    assert {os.path.dirname(f)[-3:] for f in before - files(f"{scratch}/t")} == {"d=x"}
    assert lake.read_partitioned(spark, f"{scratch}/t", parts=["d"], only=[("y",), (None,)]).count() == 2


def test_a_fact_of_the_older_schema_takes_new_batches(spark, data_dir, scratch):
    old = spark.read.parquet(f"{data_dir}/sf0.001/intraday_facts.parquet")
    assert "volume_pct_change" not in old.columns and "price_diff" in old.columns
    lake.merge_partitions(old, f"{scratch}/fact", ["date_key"], ["fact_sk"])
    one = sync_fact_schema(old.limit(1)).fillna({"volume_pct_change": 7.0})
    for _ in range(2):
        warehouse.merge_fact(one, f"{scratch}/fact")
    fact = warehouse.read_fact(spark, f"{scratch}/fact")
    assert fact.columns == FACT_COLUMNS and fact.count() == old.count()
    assert fact.where("volume_pct_change = 7").count() == 1


def test_small_files_are_packed_once(spark, odd, scratch):
    ticks = tables.read_silver(spark, odd)
    ticks.repartition(9, "snapshot_id").write.partitionBy(*silver.PARTS).parquet(f"{scratch}/t/run=1")
    before = files(f"{scratch}/t")
    assert lake.compact_partitions(spark, f"{scratch}/t", silver.PARTS, rows_per_file=400) > 0
    packed = files(f"{scratch}/t")
    assert len(packed) < len(before) / 2
    got = lake.read_version(spark, f"{scratch}/t").select(ticks.columns)
    assert got.exceptAll(ticks).isEmpty() and ticks.exceptAll(got).isEmpty()
    assert lake.compact_partitions(spark, f"{scratch}/t", silver.PARTS, rows_per_file=400) == 0 and files(f"{scratch}/t") == packed
    assert lake.compact_partitions(spark, f"{scratch}/none", silver.PARTS) == 0


def test_time_ranges_open_only_folders_that_can_hold_them(spark, odd, scratch):
    ticks = tables.read_silver(spark, odd)
    silver.store_silver(ticks, f"{scratch}/silver")
    newest = ticks.agg(F.max("event_time")).first()[0]
    got = silver.latest_silver(spark, f"{scratch}/silver").select(ticks.columns)
    want = ticks.where((F.col("event_time") > newest - dt.timedelta(hours=72)) & (F.col("event_time") <= newest))
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    day = ticks.agg(F.min("event_time")).first()[0] + dt.timedelta(hours=24)
    assert silver.scan_silver(spark, f"{scratch}/silver", until=day).count() == ticks.where(F.col("event_time") <= day).count() > 0
    assert silver.latest_silver(spark, f"{scratch}/none").isEmpty()
    first = min(files(f"{scratch}/silver"), key=lambda f: int(re.search(r"day=(\d+)", f)[1]))
    with open(first, "wb") as broken:  # nobody opens it any more
        broken.write(b"not a Parquet file")
    assert silver.latest_silver(spark, f"{scratch}/silver").count() == want.count()


def test_empty_tables(spark, scratch):
    lake.merge_partitions(rows(spark), f"{scratch}/t", ["d"], ["k"])
    assert lake.read_partitioned(spark, f"{scratch}/t") is None and lake.read_partitioned(spark, f"{scratch}/none") is None
    lake.merge_partitions(rows(spark, (1, "a", "x")), f"{scratch}/t", ["d"], ["k"])
    assert lake.read_partitioned(spark, f"{scratch}/t").count() == 1
