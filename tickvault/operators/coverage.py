"""How many ticks have indicators or labels that rest on missing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.operators.series import CHUNK, MICROS, home_rows, split_series
from tickvault.operators.staging import STAGED_PRICES_CTE

LAG_6H_US = (-config.LAG_OFFSET_US - config.LAG_TOLERANCE_US, -config.LAG_OFFSET_US + config.LAG_TOLERANCE_US)
REACH = {
    "no_lag_6h": LAG_6H_US,
    "no_history_24h": (-config.MA_SPAN_US, -1),
    "no_next_6h": config.LABEL_6H_US,
    "no_next_24h": config.LABEL_24H_US,
}
"""Column → the span around a tick, in microseconds and with both ends, that must hold another tick of the asset."""


def indicator_coverage(staged: DataFrame, chunk_us: int = config.SERIES_CHUNK_US) -> DataFrame:
    """Per asset and UTC day, its ticks and how many of them have no tick in each span of ``REACH``.

    A span holds a tick if the newest one up to its end isn't before its start. That maximum only ever grows along
    a series, so a denser feed costs no more per row. A tick without a price counts like any other.
    """
    rows = split_series(staged.select("asset_id", "event_time"), chunk_us=chunk_us, before_us=config.MA_SPAN_US, after_us=config.FUTURE_NEEDED_US)
    series = Window.partitionBy("asset_id", CHUNK).orderBy(MICROS)

    def missing(start: int, end: int) -> Column:
        newest = F.max(MICROS).over(series.rangeBetween(Window.unboundedPreceding, end))
        return newest.isNull() | (newest < F.col(MICROS) + start)

    flagged = home_rows(rows.withColumns({name: missing(*span) for name, span in REACH.items()}))
    return flagged.groupBy("asset_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), *[F.count_if(name).alias(name) for name in REACH])


# Reference SQL (DuckDB dialect) over ``asset_ticks``.

def _missing_sql(name: str, start: int, end: int) -> str:
    return (f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM staged o WHERE o.asset_id = s.asset_id AND o.event_time BETWEEN "
            f"s.event_time + to_microseconds({start}) AND s.event_time + to_microseconds({end}))) AS {name}")


INDICATOR_COVERAGE_SQL = f"""WITH {STAGED_PRICES_CTE}
SELECT asset_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS ticks, {", ".join(_missing_sql(n, *s) for n, s in REACH.items())}
FROM staged s GROUP BY 1, 2"""
