"""The market as a whole: an hourly index weighted by market capitalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import event_micros, floor_div
from tickvault.functions.keys import lower_id
from tickvault.operators.staging import valid_ticks

QUOTE_HOURS = 24
"""An asset's last quote counts for this long."""


def hourly_quotes(silver: DataFrame) -> DataFrame:
    """``asset_id, hour, seen, price, cap``: each asset's newest price and market capitalisation at every full hour.

    ``hour`` counts from the epoch; ``seen`` is the first hour at which the quote could be known. Ticks shrink to one
    row per asset and hour before they are sorted, so even the busiest asset has no more rows than there are hours.
    """
    finite = float("inf")  # NaN sorts above it
    usable = valid_ticks(silver).where((F.round("price_usd", 8) > 0) & (F.col("price_usd") < finite)
                                       & (F.col("market_cap_usd") > 0) & (F.col("market_cap_usd") < finite))
    newest = usable.groupBy(lower_id("asset_id").alias("asset_id"), (-floor_div(-event_micros("event_time"), config.HOUR_US)).alias("seen")).agg(
        F.max(F.struct("event_time", "processed_at", "price_usd", "market_cap_usd")).alias("_q"))
    following = F.lead("seen").over(Window.partitionBy("asset_id").orderBy("seen"))
    until = F.least(following, F.col("seen") + QUOTE_HOURS) - 1
    return newest.withColumn("_until", until).select(
        "asset_id", F.explode(F.sequence("seen", "_until")).alias("hour"), "seen",
        F.col("_q.price_usd").alias("price"), F.col("_q.market_cap_usd").alias("cap"))


def market_index_hourly(silver: DataFrame) -> DataFrame:
    """``hour, assets, total_cap_usd, top_share, index_value``: one row per hour with any quote, up to the newest tick.

    The index starts at 100 and moves with the prices of the assets quoted both now and in the row before, weighted by
    their capitalisation then; newcomers and leavers don't move it. After an outage it goes on from the last row. Only
    the hours' sums, a row each, are brought into one sequence.
    """
    quotes = hourly_quotes(silver)
    before = F.lag(F.struct("hour", "price", "cap")).over(Window.partitionBy("asset_id").orderBy("hour"))
    sums = quotes.withColumn("_b", before).groupBy("hour", F.col("_b.hour").alias("since")).agg(
        F.count(F.lit(1)).alias("assets"), F.sum("cap").alias("total"), F.max("cap").alias("top"), F.max("seen").alias("seen"),
        F.sum(F.col("_b.cap") * (F.col("price") / F.col("_b.price"))).alias("moved"), F.sum("_b.cap").alias("base"))
    # assets quoted in the row before have the newest ``since``; older ones were away in between
    hours = sums.groupBy("hour").agg(F.sum("assets").alias("assets"), F.sum("total").alias("total"), F.max("top").alias("top"),
                                     F.max("seen").alias("seen"), F.max(F.struct("since", "moved", "base")).alias("link"))
    sequence = Window.orderBy("hour")
    linked = F.col("link.since") == F.lag("hour").over(sequence)
    hours = hours.withColumns({"_growth": F.when(linked, F.log(F.col("link.moved") / F.col("link.base"))).otherwise(0.0),
                               "_newest": F.max("seen").over(Window.partitionBy())}).where("hour <= _newest")
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "assets", F.col("total").alias("total_cap_usd"),
                        (F.col("top") / F.col("total")).alias("top_share"),
                        (100 * F.exp(F.sum("_growth").over(sequence))).alias("index_value"))


# Reference SQL (DuckDB dialect) over ``asset_ticks``: every hour looks up its quotes among all ticks.

MARKET_INDEX_HOURLY_SQL = f"""
WITH usable AS (
  SELECT lower(asset_id) AS a, event_time AS t, processed_at, price_usd AS q, market_cap_usd AS c FROM asset_ticks
  WHERE asset_id <> '' AND event_time IS NOT NULL AND isfinite(price_usd) AND round(price_usd, 8) > 0 AND isfinite(market_cap_usd) AND market_cap_usd > 0),
hours AS (
  SELECT DISTINCT date_trunc('hour', t - to_microseconds(1)) + to_hours(i) AS hour FROM usable, range(1, {QUOTE_HOURS} + 1) r(i)
  WHERE date_trunc('hour', t - to_microseconds(1)) + to_hours(i) <= (SELECT date_trunc('hour', max(t) - to_microseconds(1)) + to_hours(1) FROM usable)),
quotes AS (
  SELECT hour, a, max(struct_pack(t, processed_at, q, c)) AS x FROM hours JOIN usable ON t > hour - to_hours({QUOTE_HOURS}) AND t <= hour GROUP BY ALL),
steps AS (SELECT hour, lag(hour) OVER (ORDER BY hour) AS before FROM hours),
growth AS (
  SELECT s.hour, sum(p.x.c * n.x.q / p.x.q) / sum(p.x.c) AS ratio
  FROM steps s JOIN quotes p ON p.hour = s.before JOIN quotes n ON n.hour = s.hour AND n.a = p.a GROUP BY s.hour),
index AS (SELECT s.hour, 100 * product(coalesce(ratio, 1)) OVER (ORDER BY s.hour) AS index_value FROM steps s LEFT JOIN growth USING (hour))
SELECT q.hour, count(*) AS assets, sum(q.x.c) AS total_cap_usd, max(q.x.c) / sum(q.x.c) AS top_share, any_value(i.index_value) AS index_value
FROM quotes q JOIN index i USING (hour) GROUP BY q.hour"""
