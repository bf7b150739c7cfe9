"""Summaries for charts and for judging signals: daily price bars and what prices did after each signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import classify_signal
from tickvault.operators.signals import SIGNAL_HISTORY_SQL
from tickvault.operators.staging import STAGED_PRICES_CTE


def daily_price_bars(staged: DataFrame) -> DataFrame:
    """Open, high, low and close price per asset and UTC day, with the closing tick's volume.

    Ticks without a price don't count, and days without any have no bar. The volume already covers 24 hours,
    so it is taken from the closing tick, null or not. All of it combines before the shuffle.
    """
    opening, closing = F.min(F.struct("event_time", "price_usd")), F.max(F.struct("event_time", "price_usd", "volume_usd_24h"))
    bars = staged.where("price_usd is not null").groupBy("asset_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), opening.alias("_open"), F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"), closing.alias("_close"))
    return bars.select("asset_id", "day", "ticks", F.col("_open.price_usd").alias("open_usd"), "high_usd", "low_usd",
                       F.col("_close.price_usd").alias("close_usd"), F.col("_close.volume_usd_24h").alias("volume_usd_24h"))


def signal_backtest(facts: DataFrame) -> DataFrame:
    """Per signal, the mean percent return over the next 6 and 24 hours and how often the price rose.

    Later prices only score a signal; they play no part in choosing it.
    """
    price = F.col("price_usd").cast("double")

    def gain(target: str) -> Column:
        delta = (F.col(target).cast(config.PRICE_TYPE) - F.col("price_usd").cast(config.PRICE_TYPE)).cast("double")
        return F.when(F.col("price_usd") > 0, 100 * delta / price)

    signal = classify_signal(F.col("rsi_24h"), F.col("z_score_24h"), price, F.col("ma_24h_usd"))
    rows = facts.select(signal.alias("signal"), gain("target_price_next_6h").alias("_6h"), gain("target_price_next_24h").alias("_24h"),
                        "target_direction_next_6h")
    return rows.groupBy("signal").agg(
        F.count(F.lit(1)).alias("facts"), F.count("_6h").alias("scored_6h"), F.avg("_6h").alias("mean_return_6h"),
        F.count("_24h").alias("scored_24h"), F.avg("_24h").alias("mean_return_24h"),
        F.avg((F.col("target_direction_next_6h") == 1).cast("double")).alias("up_share_6h"))


# Reference SQL (DuckDB dialect) over views ``asset_ticks`` and ``intraday_facts``.

DAILY_PRICE_BARS_SQL = f"""WITH {STAGED_PRICES_CTE}
SELECT asset_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS ticks, arg_min(price_usd, event_time) AS open_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd, arg_max(price_usd, event_time) AS close_usd,
       arg_max(struct_pack(v := volume_usd_24h), event_time).v AS volume_usd_24h
FROM staged WHERE price_usd IS NOT NULL GROUP BY 1, 2"""

SIGNAL_BACKTEST_SQL = f"""
WITH scored AS (
  SELECT h.signal, f.target_direction_next_6h AS up,
         CASE WHEN f.price_usd > 0 THEN 100.0 * CAST(f.target_price_next_6h - f.price_usd AS DOUBLE) / CAST(f.price_usd AS DOUBLE) END AS r6,
         CASE WHEN f.price_usd > 0 THEN 100.0 * CAST(f.target_price_next_24h - f.price_usd AS DOUBLE) / CAST(f.price_usd AS DOUBLE) END AS r24
  FROM intraday_facts f JOIN ({SIGNAL_HISTORY_SQL}) h ON h.fact_sk = f.fact_sk)
SELECT signal, count(*) AS facts, count(r6) AS scored_6h, avg(r6) AS mean_return_6h, count(r24) AS scored_24h, avg(r24) AS mean_return_24h,
       avg(CASE WHEN up IS NOT NULL THEN CAST(up = 1 AS INTEGER) END) AS up_share_6h
FROM scored GROUP BY signal"""
