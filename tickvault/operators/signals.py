"""Trading signals: per tick, per asset right now, and the dashboard status of any grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import classify_signal, floor_div
from tickvault.operators.facts import latest_ticks
from tickvault.operators.indicators import tick_indicators

METRICS = {"rsi": "rsi_24h", "z": "z_score_24h", "price": "price_usd", "ma": "ma_24h_usd"}


def _signal_of(df: DataFrame) -> F.Column:
    return classify_signal(F.col("rsi"), F.col("z"), F.col("price"), F.col("ma"))


def current_signals_from_ticks(staged: DataFrame, **window_kw) -> DataFrame:
    """Each asset's signal at its newest staged tick, straight from the staged ticks.

    Only the history the newest tick's indicators can reach (30.5 h) is windowed: the newest time
    per asset is one small aggregate, and older ticks are filtered out before the window sort.
    Forward labels play no part.
    """
    newest = latest_ticks(staged).select("asset_id", F.col("event_time").alias("_newest"))
    reach = F.expr(f"INTERVAL {config.HISTORY_NEEDED_US} MICROSECONDS")
    recent = staged.join(newest, "asset_id").where(
        F.col("event_time") >= F.col("_newest") - reach)
    ind = tick_indicators(recent, **window_kw).where(F.col("event_time") == F.col("_newest"))
    out = ind.select("asset_id", "event_time", F.col("price_usd").cast("double").alias("price"),
                     F.col("ma_24h_usd").alias("ma"), F.col("z_score_24h").alias("z"),
                     F.col("rsi_24h").alias("rsi"))
    return out.withColumn("signal", _signal_of(out))


def signal_history(facts: DataFrame) -> DataFrame:
    """The signal of every stored fact row; labels are ignored."""
    out = facts.select("fact_sk", "asset_sk", "event_time",
                       F.col("rsi_24h").alias("rsi"), F.col("z_score_24h").alias("z"),
                       F.col("price_usd").cast("double").alias("price"), F.col("ma_24h_usd").alias("ma"))
    return out.select("fact_sk", "asset_sk", "event_time", _signal_of(out).alias("signal"))


def signal_transitions(facts: DataFrame, history: DataFrame,
                       chunk_us: int = config.SERIES_CHUNK_US) -> DataFrame:
    """Per asset, the facts at which the signal changes: ``asset_id, event_time, fact_sk,
    previous_signal, signal``. An asset's first fact counts, with a null previous signal.

    The previous fact is found inside weekly chunks of each asset's series; for the first fact
    of a chunk it is the last fact of the asset's nearest earlier chunk, taken from one small
    summary row per asset and chunk. So no window ever holds a whole busy asset.
    """
    rows = signal_history(facts).join(
        history.select(F.col("version_id").alias("asset_sk"), "asset_id"), "asset_sk")
    rows = rows.withColumn("_c", floor_div(F.unix_micros("event_time"), chunk_us))
    order = [F.col("event_time"), F.col("fact_sk")]
    in_chunk = Window.partitionBy("asset_id", "_c").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag("signal").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1)
    last = rows.groupBy("asset_id", "_c").agg(F.max(F.struct("event_time", "fact_sk", "signal")).alias("_l"))
    per_asset = Window.partitionBy("asset_id").orderBy("_c")
    carry = last.select("asset_id", "_c", F.lag(F.col("_l.signal")).over(per_asset).alias("_carry"))
    joined = rows.join(carry, ["asset_id", "_c"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.select("asset_id", "event_time", "fact_sk", prev.alias("previous_signal"), "signal")
    return out.where(~F.col("previous_signal").eqNullSafe(F.col("signal")))


def _facts_with_dimension(facts: DataFrame, history: DataFrame, by: list[str]) -> DataFrame:
    versions = history.select(F.col("version_id").alias("asset_sk"), *by)
    return facts.join(versions, "asset_sk", "inner")


def market_status(facts: DataFrame, history: DataFrame, by: list[str]) -> DataFrame:
    """Dashboard status per group of ``by`` (dimension columns; empty for the whole market).

    Facts join any version of their ``asset_sk``. A group's latest rows are all its facts at its
    greatest ``event_time``, ties included; rsi, z, price and ma are their means. Two aggregates
    find them without sorting facts: sums per group and time (combined map-side), then the entry
    with the greatest time per group. Every group of the dimension appears; one without facts
    has nulls and ``NO_DATA``.
    """
    joined = _facts_with_dimension(facts, history, by).select(
        *by, "event_time", *[F.col(src).cast("double").alias(k) for k, src in METRICS.items()])
    sums = [F.sum(k).alias(f"_s_{k}") for k in METRICS] + [F.count(k).alias(f"_n_{k}") for k in METRICS]
    per_time = joined.groupBy(*by, "event_time").agg(*sums)
    fields = ["event_time"] + [f"_s_{k}" for k in METRICS] + [f"_n_{k}" for k in METRICS]
    latest = per_time.groupBy(*by).agg(F.max(F.struct(*fields)).alias("_l"))
    means = [F.when(F.col(f"_l._n_{k}") > 0, F.col(f"_l._s_{k}") / F.col(f"_l._n_{k}")).alias(k)
             for k in METRICS]
    # With no grouping columns this is a global aggregate: one row, all null when there are no facts.
    status = latest.select(*by, F.col("_l.event_time").alias("event_time"), *means)
    if by:
        groups = history.select(*by).distinct()
        cond = [groups[c].eqNullSafe(status[c]) for c in by]
        status = groups.join(status, cond, "left").select(
            *[groups[c] for c in by], *[status[c] for c in ["event_time", *METRICS]])
    return status.select(*by, "event_time", "rsi", "z", "price", "ma", _signal_of(status).alias("signal"))


# Reference SQL (DuckDB dialect) over views ``asset_ticks``, ``asset_history`` and ``intraday_facts``.

SIGNAL_CASE_SQL = """CASE WHEN rsi IS NULL THEN 'NO_DATA'
     WHEN rsi >= 70 AND coalesce(z, 0) >= 2 THEN 'TAKE_PROFIT'
     WHEN rsi <= 30 AND coalesce(z, 0) <= -2 THEN 'STATISTICAL_FLOOR'
     WHEN rsi <= 35 AND coalesce(price, 0) > coalesce(ma, 0) THEN 'CONFIRMED_BUY'
     WHEN rsi >= 65 AND coalesce(price, 0) < coalesce(ma, 0) THEN 'SELL'
     WHEN rsi >= 70 THEN 'OVERBOUGHT'
     WHEN rsi <= 30 THEN 'OVERSOLD'
     ELSE 'NEUTRAL' END"""

SIGNAL_HISTORY_SQL = f"""
SELECT fact_sk, asset_sk, event_time, {SIGNAL_CASE_SQL} AS signal FROM (
  SELECT fact_sk, asset_sk, event_time, rsi_24h AS rsi, z_score_24h AS z,
         CAST(price_usd AS DOUBLE) AS price, ma_24h_usd AS ma FROM intraday_facts)"""


def _status_sql(group: str) -> str:
    joined = f"""
joined AS (SELECT h.{group} AS g, f.event_time, f.rsi_24h, f.z_score_24h,
                  CAST(f.price_usd AS DOUBLE) AS price_usd, f.ma_24h_usd
           FROM intraday_facts f JOIN asset_history h ON f.asset_sk = h.version_id),
newest AS (SELECT g, max(event_time) AS m FROM joined GROUP BY g),
latest AS (SELECT j.g, n.m AS event_time, avg(j.rsi_24h) AS rsi, avg(j.z_score_24h) AS z,
                  avg(j.price_usd) AS price, avg(j.ma_24h_usd) AS ma
           FROM joined j JOIN newest n ON j.g IS NOT DISTINCT FROM n.g AND j.event_time = n.m
           GROUP BY j.g, n.m),
groups AS (SELECT DISTINCT {group} AS g FROM asset_history)"""
    return f"""WITH {joined}
SELECT gr.g AS {group}, l.event_time, l.rsi, l.z, l.price, l.ma, {SIGNAL_CASE_SQL.replace('rsi', 'l.rsi').replace('coalesce(z', 'coalesce(l.z').replace('coalesce(price', 'coalesce(l.price').replace('coalesce(ma', 'coalesce(l.ma')} AS signal
FROM groups gr LEFT JOIN latest l ON gr.g IS NOT DISTINCT FROM l.g"""


MARKET_STATUS_BY_ASSET_SQL = _status_sql("asset_id")
MARKET_STATUS_BY_SYMBOL_SQL = _status_sql("symbol")

MARKET_STATUS_OVERALL_SQL = f"""
WITH joined AS (SELECT f.* FROM intraday_facts f JOIN asset_history h ON f.asset_sk = h.version_id),
m AS (SELECT max(event_time) AS m FROM joined),
s AS (SELECT m.m AS event_time,
             (SELECT avg(rsi_24h) FROM joined WHERE event_time = m.m) AS rsi,
             (SELECT avg(z_score_24h) FROM joined WHERE event_time = m.m) AS z,
             (SELECT avg(CAST(price_usd AS DOUBLE)) FROM joined WHERE event_time = m.m) AS price,
             (SELECT avg(ma_24h_usd) FROM joined WHERE event_time = m.m) AS ma
      FROM m)
SELECT event_time, rsi, z, price, ma, {SIGNAL_CASE_SQL} AS signal FROM s"""


def _current_signals_sql() -> str:
    from tickvault.operators.indicators import tick_features_cte
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE}, {tick_features_cte()},
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY event_time DESC) AS rn
                          FROM features_z) WHERE rn = 1),
picked AS (SELECT asset_id, event_time, CAST(price_usd AS DOUBLE) AS price, ma_24h_usd AS ma,
                  z_score_24h AS z, rsi_24h AS rsi FROM newest)
SELECT *, {SIGNAL_CASE_SQL} AS signal FROM picked"""


CURRENT_SIGNALS_FROM_TICKS_SQL = _current_signals_sql()


SIGNAL_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT h.asset_id, f.event_time, f.fact_sk, {SIGNAL_CASE_SQL} AS signal FROM (
    SELECT fact_sk, asset_sk, event_time, rsi_24h AS rsi, z_score_24h AS z,
           CAST(price_usd AS DOUBLE) AS price, ma_24h_usd AS ma FROM intraday_facts) f
  JOIN asset_history h ON f.asset_sk = h.version_id
),
p AS (SELECT *, lag(signal) OVER (PARTITION BY asset_id ORDER BY event_time, fact_sk) AS previous_signal FROM s)
SELECT asset_id, event_time, fact_sk, previous_signal, signal FROM p
WHERE previous_signal IS DISTINCT FROM signal"""
