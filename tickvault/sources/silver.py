"""The silver table on storage: zstd Parquet partitioned by the payload's UTC date.

A tick can lie in another day's folder than its own time says. A small table beside silver therefore keeps the
first and last event time of each folder, so that reading a range of time opens only folders that can hold some of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators.ingest import SILVER_COLUMNS
from tickvault.sources import lake

PARTS = ["year", "month", "day"]
SILVER_SCHEMA = (
    "snapshot_id string, asset_id string, symbol string, name string, rank int, supply double, "
    "max_supply double, price_usd double, market_cap_usd double, volume_usd_24h double, "
    "change_percent_24h double, vwap_24h double, explorer string, event_time timestamp, "
    "processed_at timestamp, performance_rank bigint, year int, month int, day int"
)
BOUNDS_SCHEMA = "year int, month int, day int, first timestamp, last timestamp"


def _bounds_path(path: str) -> str:
    return f"{path.rstrip('/')}_times"


def _widen_bounds(rows: DataFrame, path: str) -> None:
    """Take the rows' event times into the bounds of their folders.

    This comes before the rows are written: bounds that are too wide cost a look into a folder, too narrow ones rows.
    """
    found = rows.groupBy(*PARTS).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    known = lake.read_version(rows.sparkSession, _bounds_path(path), BOUNDS_SCHEMA)
    if known is not None:
        found = found.unionByName(known).groupBy(*PARTS).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    lake.write_version(found.coalesce(1), _bounds_path(path))


def write_silver(rows: DataFrame, path: str) -> None:
    """Write silver rows; rows of a snapshot already stored are replaced, never duplicated.

    They are read more than once, so they should come from storage, as those of ``ingest_snapshots`` do.
    """
    rows = rows.select(*SILVER_COLUMNS)
    _widen_bounds(rows, path)
    lake.merge_partitions(rows, path, PARTS, key=["snapshot_id"])


def replace_days(rows: DataFrame, path: str, days: list[tuple]) -> None:
    """Let the folders of these days (year, month, day) hold ``rows`` and nothing else."""
    rows = lake.cut_lineage(rows.select(*SILVER_COLUMNS))
    _widen_bounds(rows, path)
    lake.replace_partitions(rows, path, PARTS, days)


def store_silver(rows: DataFrame, path: str) -> None:
    """Build the whole silver table from ``rows``, repeated ones included."""
    _widen_bounds(rows, path)
    lake.write_version(rows, path, PARTS)


def read_silver_table(spark: SparkSession, path: str) -> DataFrame:
    """The silver table as stored (empty before the first write)."""
    df = lake.read_partitioned(spark, path, SILVER_SCHEMA)
    if df is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return df.select(*SILVER_COLUMNS)


def scan_silver(spark: SparkSession, path: str, since: dt.datetime | None = None, after: dt.datetime | None = None,
                until: dt.datetime | None = None) -> DataFrame:
    """The silver history, or its ticks stamped at or after ``since``, after ``after`` and not after ``until``.

    Ticks without a time match no range. Only folders whose bounds meet the range are listed and read.
    """
    silver, folders = read_silver_table(spark, path), lake.read_version(spark, _bounds_path(path), BOUNDS_SCHEMA)
    if since is after is until is None or folders is None:
        return silver
    for bound, last, tick in (
            (since, F.col("last") >= F.lit(since), F.col("event_time") >= F.lit(since)),
            (after, F.col("last") > F.lit(after), F.col("event_time") > F.lit(after)),
            (until, F.col("first") <= F.lit(until), F.col("event_time") <= F.lit(until))):
        if bound is not None:
            silver, folders = silver.where(tick), folders.where(last)
    return silver.where(lake.partition_filter(PARTS, lake.touched_partitions(folders, PARTS)))


def latest_silver(spark: SparkSession, path: str, span: dt.timedelta = dt.timedelta(hours=72)) -> DataFrame:
    """The ticks of the last ``span`` up to the newest one, which the folders' bounds tell."""
    bounds = lake.read_version(spark, _bounds_path(path), BOUNDS_SCHEMA)
    newest = None if bounds is None else bounds.agg(F.max("last")).first()[0]
    if newest is None:
        return read_silver_table(spark, path).limit(0)
    return scan_silver(spark, path, after=newest - span, until=newest)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Keep unreadable documents by name and arrival day; writing one again replaces its row."""
    day = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none"))
    lake.merge_partitions(rows.withColumn("received_date", day), path, ["received_date"], key=["object_name"])
