"""Read the lake's tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.session import use_utc

SILVER = "asset_ticks"
HISTORY = "asset_history"
FACTS = "intraday_facts"
RAW = "raw_payloads"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the lake as a DataFrame; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_silver(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """The silver tick table, optionally only the ticks stamped at or after ``since``.

    The predicate is on the event time itself, because a tick may be stored under another day's
    folder; files and row groups whose statistics lie before ``since`` are skipped all the same.
    """
    df = read_table(spark, root, SILVER)
    if since is not None:
        df = df.where(F.col("event_time") >= F.lit(since))
    return df
