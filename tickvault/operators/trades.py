"""Stored signals replayed as trades: bought on a confirmed buy, sold on take-profit or sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import classify_signal, event_micros, floor_div
from tickvault.operators.signals import SIGNAL_HISTORY_SQL

ENTRY = "CONFIRMED_BUY"
EXITS = ["TAKE_PROFIT", "SELL"]


def signal_trades(facts: DataFrame, history: DataFrame, chunk_us: int = config.SERIES_CHUNK_US) -> DataFrame:
    """One row per trade, with its entry, its exit and ``return_pct``; exit and return are null while it is open.

    Among buys and exits alone, a buy opens a trade unless the signal before it was a buy too, and the next exit
    closes it. Both neighbours are looked up inside weekly chunks of an asset's series; where a chunk has none,
    they come from a summary row of the nearest chunk that has. So no asset's facts meet in a single task. An
    asset's versions form one series. Facts of unknown versions or without a positive price don't count.
    """
    signal = classify_signal(F.col("rsi_24h"), F.col("z_score_24h"), F.col("price_usd").cast("double"), F.col("ma_24h_usd"))
    rows = facts.where("price_usd > 0").select("asset_sk", "fact_sk", "event_time", F.col("price_usd").cast(config.PRICE_TYPE).alias("price_usd"),
                                               signal.alias("signal")).where(F.col("signal").isin(ENTRY, *EXITS))
    rows = rows.join(history.select(F.col("version_id").alias("asset_sk"), "asset_id"), "asset_sk").withColumns(
        {"_chunk": floor_div(event_micros("event_time"), chunk_us), "_buy": F.col("signal") == ENTRY})
    leaving = F.when(~F.col("_buy"), F.struct("event_time", "fact_sk", "price_usd", "signal"))

    series = Window.partitionBy("asset_id", "_chunk")
    backwards = series.orderBy(F.desc("event_time"), F.desc("fact_sk")).rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumns({"_after_buy": F.lag("_buy").over(series.orderBy("event_time", "fact_sk")),
                             "_exit": F.last(leaving, ignorenulls=True).over(backwards)})

    chunks = rows.groupBy("asset_id", "_chunk").agg(F.max_by("_buy", F.struct("event_time", "fact_sk")).alias("_buy"), F.min(leaving).alias("_exit"))
    later = Window.partitionBy("asset_id").orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    far = chunks.select("asset_id", "_chunk", F.lag("_buy").over(Window.partitionBy("asset_id").orderBy("_chunk")).alias("_far_buy"),
                        F.last("_exit", ignorenulls=True).over(later).alias("_far_exit"))
    trades = near.where("_buy").join(far, ["asset_id", "_chunk"]).where(~F.coalesce("_after_buy", "_far_buy", F.lit(False)))
    trades = trades.withColumn("_exit", F.coalesce("_exit", "_far_exit"))
    gain = (F.col("_exit.price_usd") - F.col("price_usd")).cast("double")
    return trades.select(
        "asset_id", F.col("fact_sk").alias("entry_fact_sk"), F.col("event_time").alias("entry_time"), F.col("price_usd").alias("entry_price_usd"),
        F.col("_exit.event_time").alias("exit_time"), F.col("_exit.price_usd").alias("exit_price_usd"), F.col("_exit.signal").alias("exit_signal"),
        (100 * gain / F.col("price_usd").cast("double")).alias("return_pct"))


# Reference SQL (DuckDB dialect) over ``intraday_facts`` and ``asset_history``: trades are numbered by the exits before them.

SIGNAL_TRADES_SQL = f"""
WITH moves AS (
  SELECT v.asset_id, f.fact_sk, f.event_time, CAST(f.price_usd AS DECIMAL(18,8)) AS price_usd, s.signal, s.signal = '{ENTRY}' AS buy
  FROM intraday_facts f JOIN ({SIGNAL_HISTORY_SQL}) s USING (fact_sk) JOIN asset_history v ON v.version_id = f.asset_sk
  WHERE f.price_usd > 0 AND s.signal IN ('{ENTRY}', '{EXITS[0]}', '{EXITS[1]}')),
numbered AS (
  SELECT *, coalesce(sum(CASE WHEN buy THEN 0 ELSE 1 END) OVER (
           PARTITION BY asset_id ORDER BY event_time, fact_sk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS exits
  FROM moves),
entries AS (SELECT *, row_number() OVER (PARTITION BY asset_id, exits ORDER BY event_time, fact_sk) AS nth FROM numbered WHERE buy)
SELECT e.asset_id, e.fact_sk AS entry_fact_sk, e.event_time AS entry_time, e.price_usd AS entry_price_usd, x.event_time AS exit_time,
       x.price_usd AS exit_price_usd, x.signal AS exit_signal,
       100.0 * CAST(x.price_usd - e.price_usd AS DOUBLE) / CAST(e.price_usd AS DOUBLE) AS return_pct
FROM entries e LEFT JOIN numbered x ON NOT x.buy AND x.asset_id = e.asset_id AND x.exits = e.exits
WHERE e.nth = 1"""
