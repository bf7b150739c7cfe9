"""The dashboard's trading signal, derived from the current indicator levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL_CODES = (
    "NO_DATA",
    "TAKE_PROFIT",
    "STATISTICAL_FLOOR",
    "CONFIRMED_BUY",
    "SELL",
    "OVERBOUGHT",
    "OVERSOLD",
    "NEUTRAL",
)
"""Every code ``classify_signal`` can return, in rule order."""


def classify_signal(rsi: Column, z: Column, price: Column, ma: Column) -> Column:
    """First rule that holds, in this order:

    no RSI → NO_DATA; RSI ≥ 70 and z ≥ 2 → TAKE_PROFIT; RSI ≤ 30 and z ≤ −2 → STATISTICAL_FLOOR;
    RSI ≤ 35 and price above its moving average → CONFIRMED_BUY; RSI ≥ 65 and price below it → SELL;
    RSI ≥ 70 → OVERBOUGHT; RSI ≤ 30 → OVERSOLD; otherwise NEUTRAL. A missing z, price or average
    compares as 0. The buy rule compares levels; it does not look for a crossover.
    """
    z0, p0, m0 = (F.coalesce(c, F.lit(0.0)) for c in (z, price, ma))
    return (
        F.when(rsi.isNull(), "NO_DATA")
        .when((rsi >= 70) & (z0 >= 2), "TAKE_PROFIT")
        .when((rsi <= 30) & (z0 <= -2), "STATISTICAL_FLOOR")
        .when((rsi <= 35) & (p0 > m0), "CONFIRMED_BUY")
        .when((rsi >= 65) & (p0 < m0), "SELL")
        .when(rsi >= 70, "OVERBOUGHT")
        .when(rsi <= 30, "OVERSOLD")
        .otherwise("NEUTRAL")
    )
