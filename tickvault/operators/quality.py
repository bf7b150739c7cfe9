"""Data tests of the build: not-null rules, relationships, freshness and partition sanity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import config

SOURCE_NOT_NULL = ["asset_id", "symbol", "price_usd"]
LATEST_NOT_NULL = ["asset_id", "date_key", "price_usd", "processed_at"]


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, failures``: one row per column, from a single pass over ``df``.

    The counts are one global aggregate (combined map-side), then unpivoted; an empty input
    still gives one row per column with zero failures.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failures"))
        for c in columns])).alias("r"))
    return stacked.select("r.*")


def _status(failures: F.Column) -> F.Column:
    return F.when(failures > 0, "fail").otherwise("pass")


def source_null_checks(silver: DataFrame) -> DataFrame:
    """Silver rows breaking each source not-null rule (an empty string is not null here)."""
    out = null_counts(silver, SOURCE_NOT_NULL)
    return out.select("column_name", "failures", _status(F.col("failures")).alias("status"))


def freshness_status(newest: F.Column, now: dt.datetime,
                     warn_h: float = config.FRESHNESS_WARN_HOURS,
                     error_h: float = config.FRESHNESS_ERROR_HOURS) -> tuple[F.Column, F.Column]:
    """``(age_hours, status)`` of the newest processing time: error beyond ``error_h`` or when
    missing, warn beyond ``warn_h``, else pass. Exactly 24 h passes; exactly 48 h warns."""
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(newest)) / F.lit(float(config.HOUR_US))
    status = (F.when(newest.isNull() | (age > error_h), "error")
              .when(age > warn_h, "warn").otherwise("pass"))
    return age, status


def source_freshness(silver: DataFrame, now: dt.datetime, **kw) -> DataFrame:
    """One row: the newest ``processed_at``, its age in hours at ``now``, and the grade."""
    newest = silver.agg(F.max("processed_at").alias("max_processed_at"))
    age, status = freshness_status(F.col("max_processed_at"), now, **kw)
    return newest.select("max_processed_at", age.alias("age_hours"), status.alias("status"))


def orphan_count(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``col`` has no match in ``parent``; a null key never fails."""
    keys = parent.select(F.col(parent_col).alias("_key")).distinct()
    c = child.where(F.col(col).isNotNull()).select(F.col(col).alias("_key"))
    return c.join(keys, "_key", "left_anti").agg(F.count(F.lit(1)).alias("failures"))


def _tests(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "column_name", "failures",
                     _status(F.col("failures")).alias("status"))


def latest_price_tests(latest: DataFrame, calendar: DataFrame, history: DataFrame) -> DataFrame:
    """Four not-null rules and two relationships of the latest-price fact, one row each."""
    def orphans(column: str, parent: DataFrame) -> DataFrame:
        found = orphan_count(latest, column, parent, column).withColumn("column_name", F.lit(column))
        return _tests(found, "relationships", "latest_price_fact")
    return _tests(null_counts(latest, LATEST_NOT_NULL), "not_null", "latest_price_fact").unionByName(
        orphans("asset_id", history)).unionByName(orphans("date_key", calendar))


def quality_report(silver: DataFrame, latest: DataFrame, calendar: DataFrame, history: DataFrame,
                   now: dt.datetime) -> DataFrame:
    """Ten rows ``check_name, table_name, column_name, failures, status``: three source and four
    latest-price not-null rules, two relationships of the latest-price fact and source freshness."""
    fresh = source_freshness(silver, now).select(
        F.lit("freshness").alias("check_name"), F.lit("source").alias("table_name"),
        F.lit("processed_at").alias("column_name"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("long").alias("failures"),
        "status")
    return _tests(null_counts(silver, SOURCE_NOT_NULL), "not_null", "source").unionByName(
        latest_price_tests(latest, calendar, history)).unionByName(fresh)


def silver_partition_mismatch(silver: DataFrame) -> DataFrame:
    """Snapshots with a row whose event date is not its storage partition's date.

    That is the mark of a seconds timestamp read as milliseconds. Null event times never count.
    """
    part_date = F.make_date("year", "month", "day")
    mismatch = F.col("event_time").isNotNull() & (F.to_date("event_time") != part_date)
    return (
        silver.groupBy("snapshot_id", "year", "month", "day")
        .agg(F.count_if(mismatch).alias("rows"),
             F.min("event_time").alias("min_event_time"),
             F.max("event_time").alias("max_event_time"))
        .where(F.col("rows") > 0)
    )


def snapshot_performance_rank(silver: DataFrame) -> DataFrame:
    """Rank of every silver row inside its snapshot by 24 h change: 1 + rows with a strictly
    greater change; null changes rank after all values. Repeated rows count each time."""
    from tickvault.operators.ingest import performance_rank
    return silver.select("snapshot_id", "asset_id", "change_percent_24h",
                         performance_rank().alias("performance_rank"))


# Reference SQL (DuckDB dialect) over views ``asset_ticks`` and ``asset_history``.

SOURCE_NULL_CHECKS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE asset_id IS NULL) AS a, count(*) FILTER (WHERE symbol IS NULL) AS s,
                  count(*) FILTER (WHERE price_usd IS NULL) AS p FROM asset_ticks),
r AS (SELECT 'asset_id' AS column_name, a AS failures FROM c UNION ALL SELECT 'symbol', s FROM c
      UNION ALL SELECT 'price_usd', p FROM c)
SELECT column_name, failures, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM r"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(processed_at) AS max_processed_at FROM asset_ticks),
run AS (SELECT to_timestamp((floor(epoch(max(processed_at)) / 3600) + 1) * 3600) AS now FROM asset_ticks),
a AS (SELECT max_processed_at, (epoch_us(run.now) - epoch_us(max_processed_at)) / 3600000000.0 AS age_hours
      FROM m, run)
SELECT max_processed_at, age_hours,
       CASE WHEN max_processed_at IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

SILVER_PARTITION_MISMATCH_SQL = """
SELECT snapshot_id, year, month, day,
       count(*) FILTER (WHERE event_time IS NOT NULL
                        AND CAST(timezone('UTC', event_time) AS DATE) <> make_date(year, month, day)) AS rows,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM asset_ticks GROUP BY snapshot_id, year, month, day
HAVING count(*) FILTER (WHERE event_time IS NOT NULL
                        AND CAST(timezone('UTC', event_time) AS DATE) <> make_date(year, month, day)) > 0"""

SNAPSHOT_PERFORMANCE_RANK_SQL = """
SELECT snapshot_id, asset_id, change_percent_24h,
       rank() OVER (PARTITION BY snapshot_id ORDER BY change_percent_24h DESC NULLS LAST) AS performance_rank
FROM asset_ticks"""


def _quality_report_sql() -> str:
    from tickvault.operators.dimensions import DATE_DIMENSION_SQL
    from tickvault.operators.facts import LATEST_PRICE_FACT_SQL
    return f"""
WITH latest AS ({LATEST_PRICE_FACT_SQL}),
calendar AS ({DATE_DIMENSION_SQL}),
fresh AS ({SOURCE_FRESHNESS_SQL}),
r AS (
  SELECT 'not_null' AS check_name, 'source' AS table_name, 'asset_id' AS column_name,
         (SELECT count(*) FROM asset_ticks WHERE asset_id IS NULL) AS failures
  UNION ALL SELECT 'not_null', 'source', 'symbol', (SELECT count(*) FROM asset_ticks WHERE symbol IS NULL)
  UNION ALL SELECT 'not_null', 'source', 'price_usd', (SELECT count(*) FROM asset_ticks WHERE price_usd IS NULL)
  UNION ALL SELECT 'not_null', 'latest_price_fact', 'asset_id', (SELECT count(*) FROM latest WHERE asset_id IS NULL)
  UNION ALL SELECT 'not_null', 'latest_price_fact', 'date_key', (SELECT count(*) FROM latest WHERE date_key IS NULL)
  UNION ALL SELECT 'not_null', 'latest_price_fact', 'price_usd', (SELECT count(*) FROM latest WHERE price_usd IS NULL)
  UNION ALL SELECT 'not_null', 'latest_price_fact', 'processed_at', (SELECT count(*) FROM latest WHERE processed_at IS NULL)
  UNION ALL SELECT 'relationships', 'latest_price_fact', 'asset_id',
         (SELECT count(*) FROM latest l WHERE l.asset_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM asset_history h WHERE h.asset_id = l.asset_id))
  UNION ALL SELECT 'relationships', 'latest_price_fact', 'date_key',
         (SELECT count(*) FROM latest l WHERE l.date_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date_key = l.date_key))
)
SELECT check_name, table_name, column_name, failures, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM r
UNION ALL
SELECT 'freshness', 'source', 'processed_at', CASE WHEN status = 'pass' THEN 0 ELSE 1 END, status FROM fresh"""


QUALITY_REPORT_SQL = _quality_report_sql()
