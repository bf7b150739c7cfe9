"""Days loaded again: the fact equals one built by SQL from the exchanged silver wherever a changed tick reaches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from tickvault.operators import facts, ingest, staging
from tickvault.plans import queries as Q
from tickvault.plans import reprocess
from tickvault.sources.silver import read_silver_table

REACH = "SELECT DISTINCT s.price_sk FROM after s JOIN changed c ON c.asset_id = s.asset_id AND s.event_time BETWEEN c.event_time - INTERVAL 1470 MINUTE AND c.event_time + INTERVAL 1830 MINUTE"


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, spark, data_dir, tmp_path_factory):
    """The sample tables after a made-up bad day: polls missing, prices off, ticks at times that no document has; the fact follows them."""
    source, root = f"{data_dir}/{request.param}", str(tmp_path_factory.mktemp("damaged"))
    newest = Q._facts(spark, source).agg(F.max("event_time")).first()[0]
    ticks, share = Q._silver(spark, source), F.pmod(F.xxhash64("snapshot_id", "asset_id"), F.lit(10))
    bad = F.make_date("year", "month", "day") == F.lit(newest.date())
    damaged = ticks.where(~bad | (share > 0)).withColumns({
        "price_usd": F.when(bad & (share == 1), F.col("price_usd") * 1.5).otherwise(F.col("price_usd")),
        "event_time": F.when(bad & (share == 2), F.col("event_time") - F.expr("INTERVAL 7 SECONDS")).otherwise(F.col("event_time"))})
    damaged.write.parquet(f"{root}/asset_ticks.parquet")
    for name in ("asset_history", "raw_payloads"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    fact = facts.intraday_fact_full(Q._staged(spark, root), Q._history(spark, root))
    fact.where(F.col("event_time") <= F.lit(newest)).drop("volume_pct_change").write.parquet(f"{root}/intraday_facts.parquet")
    return root


def test_reprocessed_day(spark, root, scratch, tmp_path):
    now = Q.silver_run_time(spark, root)
    got = Q.reprocess_days(spark, root, out=scratch)
    day = spark.read.parquet(f"{root}/intraday_facts.parquet").agg(F.max("event_time")).first()[0].date()

    raw, old = Q._raw(spark, root), Q._silver(spark, root)
    names = ingest.parse_payloads(raw).where(F.to_date("event_time") == F.lit(day)).select("object_name")
    fresh = ingest.ingest_snapshots(raw.join(names, "object_name", "left_semi"), now)[0]
    rest = old.where(F.make_date("year", "month", "day") != F.lit(day))
    columns = [c for c in old.columns if c in fresh.columns]
    silver = rest.select(columns).unionByName(fresh.select(columns))
    for name, df in {"asset_ticks": silver, "asset_history": Q._history(spark, root), "intraday_facts": Q._facts(spark, root)}.items():
        df.toPandas().to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    before, after = staging.staged_prices(old), staging.staged_prices(silver)
    stored = Q._facts(spark, root).select(F.col("fact_sk").alias("price_sk"))
    assert not before.join(after, "price_sk", "left_anti").join(stored, "price_sk").isEmpty() and not after.join(before, "price_sk", "left_anti").isEmpty()
    for name, df in {"before": before, "after": after, "changed": before.exceptAll(after).union(after.exceptAll(before))}.items():
        df.toPandas().to_parquet(tmp_path / f"{name}_.parquet", coerce_timestamps="us")
    sql = f"""
WITH before AS (FROM '{tmp_path}/before_.parquet'), after AS (FROM '{tmp_path}/after_.parquet'), changed AS (FROM '{tmp_path}/changed_.parquet'),
fresh AS (SELECT * FROM ({facts.INTRADAY_FACT_FULL_SQL}) WHERE fact_sk IN ({REACH}))
SELECT * FROM fresh UNION ALL
SELECT * FROM ({facts.FACT_SCHEMA_SYNC_SQL}) WHERE fact_sk NOT IN (SELECT fact_sk FROM fresh)
  AND fact_sk NOT IN (SELECT price_sk FROM before WHERE price_sk NOT IN (SELECT price_sk FROM after))"""
    assert_same(got, run_sql(str(tmp_path), sql), key=["fact_sk"], rtol=1e-7, atol=1e-7)

    rows, ticks = got.toPandas(), read_silver_table(spark, f"{scratch}/silver").count()
    paths = [f"{scratch}/{name}" for name in ("raw", "silver", "intraday_fact", "quarantine")]
    again = reprocess.reprocess_days(Q._history(spark, root), *paths, day, day, now)
    assert_same(again, rows, key=["fact_sk"])
    assert read_silver_table(spark, paths[1]).count() == ticks
    nothing = reprocess.reprocess_days(Q._history(spark, root), *paths, dt.date(1999, 1, 1), dt.date(1999, 1, 2), now)
    assert nothing.count() == len(rows)
