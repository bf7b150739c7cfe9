"""Point-in-time values: for each row the last change of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import event_micros, floor_div
from tickvault.operators.dimensions import TRACKED


def carry_forward(rows: DataFrame, changes: DataFrame, key: str, time_col: str = "event_time",
                  chunk_us: int = config.SERIES_CHUNK_US) -> DataFrame:
    """``rows`` with a column ``value``: that of the last of ``changes`` (key, at, value) at or before the row's time, else null.

    Rows and changes form one series per key, cut into chunks of time. Inside a chunk the last change is carried
    from row to row; each chunk also starts with the last one of the chunks before it, found from one row per
    chunk. So no key's rows meet in a single task. A key has one change per time at most.
    """
    def series(t: F.Column, change: F.Column, row: F.Column) -> list[F.Column]:
        return [F.col(key).alias("_key"), floor_div(t, chunk_us).alias("_chunk"), t.alias("_t"), change.alias("_change"), row.alias("_row")]

    packed, change = F.struct(*[F.col(c) for c in rows.columns]), F.struct("value")
    a = rows.select(series(event_micros(time_col), F.lit(None), packed))
    b = changes.select(series(event_micros("at"), change, F.lit(None)))
    both = a.select("_key", "_chunk", "_t", F.lit(None).cast(b.schema["_change"].dataType).alias("_change"), "_row").unionByName(
        b.select("_key", "_chunk", "_t", "_change", F.lit(None).cast(a.schema["_row"].dataType).alias("_row")))

    within = Window.partitionBy("_key", "_chunk").orderBy("_t", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_last", F.last("_change", ignorenulls=True).over(within)).where(F.col("_row").isNotNull())
    chunks = both.groupBy("_key", "_chunk").agg(F.max_by("_change", F.when(F.col("_change").isNotNull(), F.col("_t"))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("_key", "_chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_start")).where(F.col("_start").isNotNull())
    found = carried.join(starts, ["_key", "_chunk"], "left")
    return found.select("_row.*", F.coalesce("_last", "_start")["value"].alias("value"))


def version_timeline(history: DataFrame) -> DataFrame:
    """``asset_id, at, value``: the version valid from each time on at which an asset's validity changes, null for none.

    Versions may overlap: of several valid ones the one with the newest ``valid_from`` counts, then the greatest id.
    An asset has few versions, so they are compared with its times of change directly.
    """
    times = history.select("asset_id", F.explode(F.array_distinct(F.array("valid_from", "valid_to"))).alias("at"))
    versions = history.select("asset_id", "valid_from", "valid_to", "version_id", *TRACKED, "updated_at")
    valid = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    version = F.struct("valid_from", "version_id", *TRACKED, "updated_at", "valid_to")
    return times.where("at is not null").distinct().join(versions, "asset_id").groupBy("asset_id", "at").agg(
        F.max(F.when(valid, version)).alias("value"))


def asset_history_as_of(staged: DataFrame, history: DataFrame, **kw) -> DataFrame:
    """Every staged tick with the asset version that was valid at its event time; six nulls where there was none."""
    found = carry_forward(staged.select("price_sk", "asset_id", "event_time", "price_usd"), version_timeline(history), "asset_id", **kw)
    return found.select("price_sk", "asset_id", "event_time", "price_usd", F.col("value.version_id").alias("asset_sk"),
                        *[F.col(f"value.{c}").alias(c) for c in (*TRACKED, "valid_from", "valid_to")])


# Reference SQL (DuckDB dialect) over ``asset_ticks`` and ``asset_history``, the history taken as it is.

def _as_of_sql() -> str:
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE},
valid AS (
  SELECT s.price_sk, h.*, row_number() OVER (PARTITION BY s.price_sk ORDER BY h.valid_from DESC, h.version_id DESC) AS rn
  FROM staged s JOIN asset_history h ON h.asset_id = s.asset_id AND h.valid_from <= s.event_time
                                     AND (h.valid_to IS NULL OR h.valid_to > s.event_time))
SELECT s.price_sk, s.asset_id, s.event_time, s.price_usd, v.version_id AS asset_sk, v.symbol, v.name, v.explorer, v.valid_from, v.valid_to
FROM staged s LEFT JOIN valid v ON v.price_sk = s.price_sk AND v.rn = 1"""


ASSET_HISTORY_AS_OF_SQL = _as_of_sql()
