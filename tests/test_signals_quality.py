import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickvault.functions import classify_signal
from tickvault.operators import approx, facts, quality, signals, staging
from tickvault.plans import queries as Q


@pytest.mark.parametrize("rsi,z,price,ma,expected", [
    (None, None, None, None, "NO_DATA"),
    (70, 2, 11, 10, "TAKE_PROFIT"),
    (30, -2, 9, 10, "STATISTICAL_FLOOR"),
    (35, 1, 11, 10, "CONFIRMED_BUY"),
    (20, 1, 11, 10, "CONFIRMED_BUY"),
    (65, -1, 9, 10, "SELL"),
    (80, -1, 9, 10, "SELL"),
    (70, 1, 11, 10, "OVERBOUGHT"),
    (30, -1, 9, 10, "OVERSOLD"),
    (35, 0, 10, 10, "NEUTRAL"),
    (30, None, None, 10, "OVERSOLD"),
    (35, None, 1, None, "CONFIRMED_BUY"),
])
def test_signal_rules(spark, rsi, z, price, ma, expected):
    vals = tuple(None if v is None else float(v) for v in (rsi, z, price, ma))
    df = spark.createDataFrame([vals], "rsi double, z double, price double, ma double")
    got = df.select(classify_signal(F.col("rsi"), F.col("z"), F.col("price"), F.col("ma"))).first()[0]
    assert got == expected


def test_freshness_edges(spark):
    now = dt.datetime(2026, 1, 3)
    for age, status in [(dt.timedelta(hours=24), "pass"), (dt.timedelta(hours=24, seconds=1), "warn"),
                        (dt.timedelta(hours=48), "warn"), (dt.timedelta(hours=48, seconds=1), "error")]:
        df = spark.createDataFrame([(now - age,)], "processed_at timestamp")
        assert quality.source_freshness(df, now).first().status == status
    empty = spark.createDataFrame([], "processed_at timestamp")
    r = quality.source_freshness(empty, now).first()
    assert r.status == "error" and r.max_processed_at is None


def test_null_checks_on_empty_table(spark):
    empty = spark.createDataFrame([], "asset_id string, symbol string, price_usd double")
    out = {r.column_name: (r.failures, r.status) for r in quality.source_null_checks(empty).collect()}
    assert out == {"asset_id": (0, "pass"), "symbol": (0, "pass"), "price_usd": (0, "pass")}


def test_quality_report_finds_each_injected_fault(spark):
    now = dt.datetime(2026, 1, 5)
    t = dt.datetime(2026, 1, 4)
    silver = spark.createDataFrame(
        [(None, "A", 1.0, t), ("b", None, 1.0, t), ("c", "C", None, t), ("d", "D", 1.0, t)],
        "asset_id string, symbol string, price_usd double, processed_at timestamp")
    latest = spark.createDataFrame(
        [("v1", None, "20260104", Decimal(1), t, now), ("v2", "b", None, Decimal(1), t, now),
         ("v3", "c", "20260104", None, t, now), ("v4", "d", "20260104", Decimal(1), t, None),
         ("v5", "zzz", "19990101", Decimal(1), t, now)],
        "asset_sk string, asset_id string, date_key string, price_usd decimal(18,8), event_time timestamp, "
        "processed_at timestamp")
    history = spark.createDataFrame([("b",), ("c",), ("d",)], "asset_id string")
    calendar = spark.createDataFrame([("20260104",)], "date_key string")
    rep = {(r.check_name, r.table_name, r.column_name): (r.failures, r.status)
           for r in quality.quality_report(silver, latest, calendar, history, now).collect()}
    assert len(rep) == 10
    for col in ["asset_id", "symbol", "price_usd"]:
        assert rep[("not_null", "source", col)] == (1, "fail")
    for col in ["asset_id", "date_key", "price_usd", "processed_at"]:
        assert rep[("not_null", "latest_price_fact", col)] == (1, "fail")
    assert rep[("relationships", "latest_price_fact", "asset_id")] == (1, "fail")
    assert rep[("relationships", "latest_price_fact", "date_key")] == (1, "fail")
    assert rep[("freshness", "source", "processed_at")] == (0, "pass")


def test_schema_sync_adds_and_drops(spark):
    df = spark.createDataFrame([("k", 1.5, 2)], "fact_sk string, price_diff double, hour_of_day long")
    df = df.withColumn("event_time", F.lit(None).cast("timestamp"))
    out = facts.sync_fact_schema(df)
    assert out.columns == facts.FACT_COLUMNS
    r = out.first()
    assert r.volume_pct_change is None and r.hour_of_day == 2 and "price_diff" not in out.columns
    assert dict(out.dtypes)["hour_of_day"] == "int"


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approximate_aggregates_within_bounds(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    silver = spark.read.parquet(f"{root}/asset_ticks.parquet")
    got = approx.approx_distinct_assets_daily(silver)
    exact = staging.valid_ticks(silver).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("asset_id").alias("d"))
    j = got.join(exact, "day", "full")
    assert j.where("n IS NULL OR row_count IS NULL OR n <> row_count").count() == 0
    assert j.where("abs(distinct_assets - d) > 0.05 * d").count() == 0

    q = Q.approx_daily_price_quantiles(spark, root)
    staged = Q.staged_prices(spark, root).where("price_usd IS NOT NULL").select(
        "asset_id", F.to_date("event_time").alias("day"), F.col("price_usd").cast("double").alias("p"))
    pdf = staged.toPandas()
    groups = {k: sorted(v) for k, v in pdf.groupby(["asset_id", "day"])["p"]}
    rows = q.collect()
    assert len(rows) == len(groups)
    import math
    for r in rows:
        vals = groups[(r.asset_id, r.day)]
        n = len(vals)
        assert r.n == n
        for qq, got_v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            target = math.ceil(qq * n)
            slack = math.floor(0.01 * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == got_v]
            assert any(abs(pos - target) <= slack for pos in ok), (r, qq)


def test_market_status_ties_average_across_rows(spark):
    t = dt.datetime(2026, 1, 1)
    fct = spark.createDataFrame(
        [("f1", "v1", t, Decimal(10), 10.0, 1.0, 20.0), ("f2", "v2", t, Decimal(20), 30.0, -3.0, 40.0),
         ("f3", "v1", t - dt.timedelta(hours=1), Decimal(99), 99.0, 9.0, 99.0)],
        "fact_sk string, asset_sk string, event_time timestamp, price_usd decimal(18,8), ma_24h_usd double, "
        "z_score_24h double, rsi_24h double")
    hist = spark.createDataFrame([("v1", "a", "S"), ("v2", "a", "S"), ("v3", "b", None)],
                                 "version_id string, asset_id string, symbol string")
    by_asset = {r.asset_id: r for r in signals.market_status(fct, hist, ["asset_id"]).collect()}
    assert by_asset["a"].price == 15.0 and by_asset["a"].rsi == 30.0 and by_asset["a"].z == -1.0
    assert by_asset["a"].signal == "OVERSOLD"
    assert by_asset["b"].event_time is None and by_asset["b"].signal == "NO_DATA"
    by_symbol = {r.symbol: r for r in signals.market_status(fct, hist, ["symbol"]).collect()}
    assert set(by_symbol) == {"S", None} and by_symbol[None].signal == "NO_DATA"
    overall = signals.market_status(fct, hist, []).collect()
    assert len(overall) == 1 and overall[0].price == 15.0
    none = signals.market_status(fct.where("false"), hist, []).collect()
    assert len(none) == 1 and none[0].signal == "NO_DATA"


@pytest.mark.parametrize("chunk_hours", [1, 5, 24 * 365])
def test_signal_transitions_do_not_depend_on_chunks(spark, sf001, chunk_hours):
    fct = spark.read.parquet(f"{sf001}/intraday_facts.parquet")
    hist = spark.read.parquet(f"{sf001}/asset_history.parquet")
    base = signals.signal_transitions(fct, hist)
    other = signals.signal_transitions(fct, hist, chunk_us=chunk_hours * 3_600_000_000)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_rebuild_from_raw_equals_a_full_build_over_its_silver(spark, sf001, scratch):
    from tickvault.plans import warehouse
    raw = spark.read.parquet(f"{sf001}/raw_payloads.parquet")
    hist = spark.read.parquet(f"{sf001}/asset_history.parquet")
    now = dt.datetime(2026, 3, 1)
    rebuilt = warehouse.rebuild_facts(raw, hist, now, f"{scratch}/lake")
    from tickvault.sources.silver import read_silver_table
    silver = read_silver_table(spark, f"{scratch}/lake/silver")
    expected = facts.intraday_fact_full(staging.staged_prices(silver), hist)
    cols = facts.FACT_COLUMNS
    assert rebuilt.columns == cols
    assert rebuilt.exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(rebuilt).count() == 0
    assert {r.processed_at for r in silver.select("processed_at").distinct().collect()} == {now}
