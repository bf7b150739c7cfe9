"""Approximate monitoring aggregates: sketches that merge map-side and stay small per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.staging import valid_ticks


def approx_distinct_assets_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct asset ids."""
    return valid_ticks(silver).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("asset_id", rsd).cast("double").alias("distinct_assets"))


def approx_daily_price_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset and UTC day: exact count and approximate 5th, 50th and 95th percentile price.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error at most
    n / ``accuracy``), merged across partitions, so a busy asset-day never sorts in one place.
    """
    priced = staged.where(F.col("price_usd").isNotNull()).select(
        "asset_id", F.to_date("event_time").alias("day"), F.col("price_usd").cast("double").alias("p"))
    q = F.percentile_approx("p", [0.05, 0.5, 0.95], accuracy)
    agg = priced.groupBy("asset_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("asset_id", "day", "n", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
