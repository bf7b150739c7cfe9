import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from tickvault.operators import staging
from tickvault.plans import queries as Q


def test_staged_prices_match_reference_sql(spark, sf001):
    assert_same(Q.staged_prices(spark, sf001), run_sql(sf001, staging.STAGED_PRICES_SQL), key=["price_sk"])


def test_staged_prices_on_odd_rows(spark, odd):
    assert_same(Q.staged_prices(spark, odd), run_sql(odd, staging.STAGED_PRICES_SQL), key=["price_sk"])


def test_duplicate_tick_report_matches_reference_sql(spark, odd):
    assert_same(Q.duplicate_tick_report(spark, odd), run_sql(odd, staging.DUPLICATE_TICK_REPORT_SQL),
                key=["price_sk"])


def test_case_colliding_ids_match_reference_sql(spark, odd):
    assert_same(Q.case_colliding_asset_ids(spark, odd), run_sql(odd, staging.CASE_COLLIDING_ASSET_IDS_SQL),
                key=["lower_id"])


def _silver(spark, rows):
    schema = ("asset_id string, price_usd double, volume_usd_24h double, event_time timestamp, "
              "processed_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_key_and_tie_rules(spark):
    t = dt.datetime(2026, 3, 17, 0, 12, 7, 123000)
    t_later = dt.datetime(2026, 3, 17, 0, 12, 7, 900000)
    p = dt.datetime(2026, 3, 17, 1)
    rows = [
        ("Bitcoin", 1.0, 1.0, t, p),
        ("bitcoin", 2.0, 1.0, t_later, p),
        (None, 3.0, 1.0, t, p),
        ("", 3.0, 1.0, t, p),
        ("eth", 4.0, 1.0, None, p),
        ("eth", None, 1.0, t, p),
    ]
    out = {r.asset_id: r for r in staging.staged_prices(_silver(spark, rows)).collect()}
    assert set(out) == {"bitcoin", "eth"}
    assert out["bitcoin"].event_time == t_later
    key = spark.range(1).select(
        F.upper(F.md5(F.concat(F.lower(F.lit("Bitcoin")), F.lit("20260317001207"))))).first()[0]
    assert key == "C15EB64F4F2CAA8B1FD6BB325D9C5D09"
    assert out["bitcoin"].price_sk == key
    assert out["eth"].price_usd is None


def test_rounding_and_nan(spark):
    t = dt.datetime(2026, 3, 17)
    rows = [(f"a{i}", v, 1.0, t, t) for i, v in enumerate([4e-9, 5e-9, float("nan"), 1.123456785])]
    got = {r.asset_id: r.price_usd for r in staging.staged_prices(_silver(spark, rows)).collect()}
    assert float(got["a0"]) == 0.0
    assert float(got["a1"]) == 1e-8
    assert got["a2"] is None
    assert str(got["a3"]) == "1.12345679"


def test_input_order_and_repeats_do_not_matter(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/asset_ticks.parquet")
    once = staging.staged_prices(silver)
    twice = staging.staged_prices(silver.unionByName(silver).orderBy(F.rand(7)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
