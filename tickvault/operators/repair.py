"""Bring ticks that came too late for the incremental runs into the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import event_micros, floor_div
from tickvault.operators.dimensions import open_versions
from tickvault.operators.facts import intraday_fact_full, late_ticks_missed

DAY_US = 24 * config.HOUR_US


def merged_ranges(points: DataFrame, before_us: int, after_us: int, key: str = "asset_id", time_col: str = "event_time") -> DataFrame:
    """``key, lo, hi``: the times within reach of any point, as separate closed ranges of microseconds per key.

    Points are first summed up per hour, which changes nothing as long as their reach is longer than that. So a key
    with very many points brings no more rows than it has hours.
    """
    if before_us + after_us < config.HOUR_US:
        raise ValueError("ranges must reach over an hour at least")
    t = event_micros(time_col)
    cells = points.groupBy(key, floor_div(t, config.HOUR_US).alias("_h")).agg(
        (F.min(t) - before_us).alias("lo"), (F.max(t) + after_us).alias("hi"))
    in_order = Window.partitionBy(key).orderBy("lo")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = cells.withColumn("_new", F.coalesce(F.col("lo") > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_range", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_range")


def within_ranges(rows: DataFrame, ranges: DataFrame, key: str = "asset_id", time_col: str = "event_time",
                  more_before_us: int = 0, more_after_us: int = 0) -> DataFrame:
    """The rows whose time lies in a range of their key, each once; ranges can be widened. They meet by key and day."""
    lo, hi = F.col("lo") - more_before_us, F.col("hi") + more_after_us
    days = ranges.select(F.col(key).alias("_key"), lo.alias("_lo"), hi.alias("_hi"),
                         F.explode(F.sequence(floor_div(lo, DAY_US), floor_div(hi, DAY_US))).alias("_day"))
    t = event_micros(time_col)
    return rows.join(days, (F.col(key) == F.col("_key")) & (floor_div(t, DAY_US) == F.col("_day")) & t.between(F.col("_lo"), F.col("_hi")), "left_semi")


def touched_facts(staged: DataFrame, changed: DataFrame, history: DataFrame) -> DataFrame:
    """The facts of all ticks whose indicators or labels reach a changed tick (asset_id, event_time) of the same asset.

    Each is computed from all ticks in its own reach, as in a full build; no other tick is read twice.
    """
    touched = merged_ranges(changed, config.FUTURE_NEEDED_US, config.HISTORY_NEEDED_US)
    context = within_ranges(staged, touched, more_before_us=config.HISTORY_NEEDED_US, more_after_us=config.FUTURE_NEEDED_US)
    keys = within_ranges(staged, touched).select(F.col("price_sk").alias("fact_sk"))
    return intraday_fact_full(context, history).join(keys, "fact_sk", "left_semi")


def repaired_facts(staged: DataFrame, facts: DataFrame, history: DataFrame) -> DataFrame:
    """The facts to merge so that ``facts`` holds the late ticks it missed: those, and all that they touch.

    Late ticks of assets without an open version stay out. Once merged, there is nothing left to repair.
    """
    return touched_facts(staged, late_ticks_missed(staged, facts).join(open_versions(history), "asset_id", "left_semi"), history)


# Reference SQL (DuckDB dialect) over ``asset_ticks``, ``asset_history`` and ``intraday_facts``.

def _repair_sql() -> str:
    from tickvault.operators.facts import FACT_SCHEMA_SYNC_SQL, INTRADAY_FACT_FULL_SQL, LATE_TICKS_MISSED_SQL
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE},
late AS (SELECT asset_id, event_time FROM ({LATE_TICKS_MISSED_SQL})
         WHERE asset_id IN (SELECT asset_id FROM asset_history WHERE valid_to IS NULL)),
touched AS (SELECT DISTINCT s.price_sk FROM staged s JOIN late l ON l.asset_id = s.asset_id
            AND s.event_time BETWEEN l.event_time - INTERVAL 1470 MINUTE AND l.event_time + INTERVAL 1830 MINUTE)
SELECT * FROM ({INTRADAY_FACT_FULL_SQL}) WHERE fact_sk IN (SELECT price_sk FROM touched)
UNION ALL
SELECT * FROM ({FACT_SCHEMA_SYNC_SQL}) WHERE fact_sk NOT IN (SELECT price_sk FROM touched)"""


REPAIRED_FACTS_SQL = _repair_sql()
