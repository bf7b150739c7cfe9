"""Staging: clean silver ticks into one keyed row per asset and second.

The key hashes the lower-cased id with the time to the second, so repeats of a snapshot,
collectors polling in the same second and ids differing only in case collapse into one row. The
surviving row is chosen by an aggregate (``min`` over a struct of sort keys), which combines
map-side and never gathers a key's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import asc_key, desc_time_key, tick_key
from tickvault.functions.keys import lower_id

STAGED_COLUMNS = ["price_sk", "asset_id", "price_usd", "volume_usd_24h", "event_time"]


def valid_ticks(silver: DataFrame) -> DataFrame:
    """Rows that can be staged: a non-null event time and an asset id neither null nor empty.

    Rows with a null price stay; the price is a measure, not part of the key.
    """
    return silver.where(
        F.col("event_time").isNotNull() & F.col("asset_id").isNotNull() & (F.col("asset_id") != "")
    )


def fixed_decimal(col: Column | str, dtype: str) -> Column:
    """A double as a fixed-point decimal: its shortest decimal text (the number as the feed sent
    it) rounded half away from zero. NaN, infinities and values too large for the type are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c).try_cast(dtype)


def stage_order() -> list[Column]:
    """Preference among rows sharing a key: newest event time, then newest processing time,
    then smallest asset id, price and volume, nulls last."""
    return (
        desc_time_key("event_time")
        + desc_time_key("processed_at")
        + asc_key("asset_id")
        + asc_key("price_usd")
        + asc_key("volume_usd_24h")
    )


def keyed_ticks(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid silver rows with their tick key and the sort struct that ranks rows of one key (plus ``keep``)."""
    return valid_ticks(silver).select(
        tick_key("asset_id", "event_time").alias("price_sk"),
        F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(stage_order())]).alias("_order"),
        "asset_id",
        "price_usd",
        "volume_usd_24h",
        "event_time",
        "processed_at",
        *keep,
    )


def pick_staged(keyed: DataFrame, by: tuple[str, ...] = ("price_sk",), carry: tuple[str, ...] = (), **also: Column) -> DataFrame:
    """One row per ``by`` (the tick key) from keyed rows, keeping the sort struct and ``carry``; ``also`` adds aggregates."""
    best = keyed.groupBy(*by).agg(
        F.min(F.struct("_order", "asset_id", "price_usd", "volume_usd_24h", "event_time",
                       "processed_at", *carry)).alias("_b"),
        *[value.alias(name) for name, value in also.items()],
    )
    return best.select(*by, "_b.*", *also)


def finish_staged(picked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project picked rows to the staged schema with fixed-point measures (plus ``keep``)."""
    return picked.select(
        "price_sk",
        "asset_id",
        fixed_decimal("price_usd", config.PRICE_TYPE).alias("price_usd"),
        fixed_decimal("volume_usd_24h", config.VOLUME_TYPE).alias("volume_usd_24h"),
        "event_time",
        *keep,
    )


def staged_prices(silver: DataFrame) -> DataFrame:
    """Clean, keyed, unique ticks: ``price_sk, asset_id, price_usd, volume_usd_24h, event_time``.

    Price is ``decimal(18,8)`` and volume ``decimal(24,8)``. Input order and repeated rows do not
    change the result.
    """
    return finish_staged(pick_staged(keyed_ticks(silver)))


def duplicate_tick_report(silver: DataFrame) -> DataFrame:
    """Tick keys carried by two or more valid silver rows, with what collapses into each key."""
    keyed = valid_ticks(silver).withColumn("price_sk", tick_key("asset_id", "event_time"))
    return (
        keyed.groupBy("price_sk")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("asset_id").alias("distinct_asset_ids"),
            F.count_distinct("price_usd").alias("distinct_prices"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .where(F.col("row_count") >= 2)
    )


def case_colliding_asset_ids(silver: DataFrame) -> DataFrame:
    """Asset ids that differ only in letter case: one row per lower-cased id with two spellings.

    Two aggregations: rows per exact id first (combined map-side), then the spellings of each
    lower-cased id, so a busy asset contributes one row to the second step.
    """
    ids = silver.where(F.col("asset_id").isNotNull() & (F.col("asset_id") != ""))
    per_id = ids.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(lower_id("asset_id").alias("lower_id"))
        .agg(F.sort_array(F.collect_list("asset_id")).alias("variants"),
             F.sum("n").cast("long").alias("row_count"))
        .where(F.size("variants") >= 2)
    )


# Reference SQL (DuckDB dialect) stating the same results over a view named ``asset_ticks``;
# the tests compare the jobs above with it.

STAGED_PRICES_CTE = """
staged_keyed AS (
  SELECT *,
         upper(md5(lower(asset_id) || strftime(timezone('UTC', event_time), '%Y%m%d%H%M%S'))) AS price_sk
  FROM asset_ticks
  WHERE event_time IS NOT NULL AND asset_id IS NOT NULL AND asset_id <> ''
),
staged_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY price_sk
      ORDER BY event_time DESC, processed_at DESC NULLS LAST, asset_id ASC NULLS LAST,
               price_usd ASC NULLS LAST, volume_usd_24h ASC NULLS LAST) AS rn
  FROM staged_keyed
),
staged AS (
  SELECT price_sk, asset_id,
         TRY_CAST(CAST(CASE WHEN NOT isnan(price_usd) THEN price_usd END AS VARCHAR) AS DECIMAL(18,8)) AS price_usd,
         TRY_CAST(CAST(CASE WHEN NOT isnan(volume_usd_24h) THEN volume_usd_24h END AS VARCHAR) AS DECIMAL(24,8))
           AS volume_usd_24h,
         event_time
  FROM staged_ranked WHERE rn = 1
)"""

STAGED_PRICES_SQL = f"WITH {STAGED_PRICES_CTE}\nSELECT * FROM staged"

DUPLICATE_TICK_REPORT_SQL = """
SELECT upper(md5(lower(asset_id) || strftime(timezone('UTC', event_time), '%Y%m%d%H%M%S'))) AS price_sk,
       count(*) AS row_count, count(DISTINCT asset_id) AS distinct_asset_ids,
       count(DISTINCT price_usd) AS distinct_prices,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM asset_ticks
WHERE event_time IS NOT NULL AND asset_id IS NOT NULL AND asset_id <> ''
GROUP BY 1 HAVING count(*) >= 2"""

CASE_COLLIDING_ASSET_IDS_SQL = """
SELECT lower(asset_id) AS lower_id, list_sort(list(DISTINCT asset_id)) AS variants, count(*) AS row_count
FROM asset_ticks WHERE asset_id IS NOT NULL AND asset_id <> ''
GROUP BY 1 HAVING count(DISTINCT asset_id) >= 2"""
