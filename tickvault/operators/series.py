"""Split per-asset time series into time chunks with halo rows, so a hot asset spreads out.

Windows partitioned by asset alone put a busy asset (a tenth of all ticks, or more) into one
task. Instead each row is assigned to its home chunk of ``chunk_us`` event time and copied into
the neighbouring chunks whose frames can reach it: ``before_us`` of history and ``after_us`` of
future around every home row. Windows then partition by asset and chunk; only home rows are kept
afterwards, and each sees exactly the rows its time-range frames need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import event_micros, floor_div

CHUNK = "_chunk"
HOME = "_home"
MICROS = "_t"


def split_series(
    df: DataFrame,
    time_col: str = "event_time",
    chunk_us: int | None = config.SERIES_CHUNK_US,
    before_us: int = config.HISTORY_NEEDED_US,
    after_us: int = config.FUTURE_NEEDED_US,
) -> DataFrame:
    """Add ``_t`` (event microseconds), ``_chunk`` and ``_home``; rows repeat once per chunk.

    Chunk ``c`` holds home rows in [c·W, (c+1)·W) and needs rows in [c·W − before, (c+1)·W + after],
    so a row at ``s`` goes to chunks ceil((s − after)/W) − 1 … floor((s + before)/W).
    ``chunk_us=None`` keeps each series whole, for callers whose keys already bound its length.
    """
    t = event_micros(time_col)
    if chunk_us is None:
        return df.withColumn(MICROS, t).withColumn(CHUNK, F.lit(0)).withColumn(HOME, F.lit(True))
    lo = -floor_div(F.lit(after_us) - t, chunk_us) - 1
    hi = floor_div(t + F.lit(before_us), chunk_us)
    return (
        df.withColumn(MICROS, t)
        .withColumn(CHUNK, F.explode(F.sequence(lo, hi)))
        .withColumn(HOME, F.col(CHUNK) == floor_div(F.col(MICROS), chunk_us))
    )


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row's home copy and drop the helper columns."""
    return df.where(F.col(HOME)).drop(CHUNK, HOME, MICROS)
