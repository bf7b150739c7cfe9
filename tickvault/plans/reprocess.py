"""Load chosen days again from the raw zone, after an outage or a parser fix, and correct the facts they touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions.keys import tick_key
from tickvault.operators import facts, ingest, repair, staging
from tickvault.plans import warehouse
from tickvault.session import cut_lineage
from tickvault.sources import lake, raw as raw_zone, silver as silver_store
from tickvault.sources.silver import PARTS

SECOND = dt.timedelta(seconds=1)


def _between(rows: DataFrame, time: Column, before_us: int = 0, after_us: int = 0) -> dict[str, dt.datetime]:
    """The span of the rows' times, widened and rounded outwards by a second, as arguments of a silver scan."""
    first, last = rows.agg(F.min(time), F.max(time)).first()
    return {"since": first - dt.timedelta(microseconds=before_us) - SECOND, "until": last + dt.timedelta(microseconds=after_us) + SECOND}


def reprocess_days(history: DataFrame, zone: str, silver_path: str, fact_path: str, quarantine_path: str,
                   first_day: dt.date, last_day: dt.date, now: dt.datetime) -> DataFrame:
    """Exchange silver's ticks of these days for what the landed documents give now, and correct the fact; returns the fact.

    Days on which nothing landed stay as they are. Only ticks that staging sees differently afterwards count as changed;
    facts within their reach are computed anew, and facts of ticks that are gone go. The fact is written before silver,
    so a run that was cut short finds the same changes again. Once both are written, repeating it changes nothing.
    """
    spark = history.sparkSession
    landed = raw_zone.read_raw_zone(spark, zone)
    day = F.make_date(*[F.col(p).cast("int") for p in PARTS])
    landed = landed.where(day.between(F.lit(first_day), F.lit(last_day)))
    days = [tuple(map(int, d)) for d in lake.touched_partitions(landed, PARTS)]
    rows, unreadable = ingest.ingest_snapshots(landed.drop(*PARTS), now)
    silver_store.write_quarantine(unreadable.withColumn("quarantined_at", F.lit(now).cast("timestamp")), quarantine_path)
    # a landed document is filed under its own date
    rows = rows.withColumns({"year": F.year("event_time"), "month": F.month("event_time"), "day": F.dayofmonth("event_time")})

    exchanged = lake.partition_filter(PARTS, days)
    replaced = silver_store.read_silver_table(spark, silver_path).where(exchanged)
    ticks = staging.valid_ticks(replaced.unionByName(rows))
    if days and not ticks.isEmpty():
        keys = ticks.select(tick_key("asset_id", "event_time").alias("price_sk")).distinct()
        around = silver_store.scan_silver(spark, silver_path, **_between(ticks, F.col("event_time")))

        def staged_again(silver: DataFrame) -> DataFrame:
            return cut_lineage(staging.finish_staged(staging.pick_staged(staging.keyed_ticks(silver).join(keys, "price_sk", "left_semi"))))

        before, after = staged_again(around), staged_again(around.where(~exchanged).unionByName(rows))
        changed = cut_lineage(before.exceptAll(after).unionByName(after.exceptAll(before)))
        if not changed.isEmpty():
            gone = before.join(after, "price_sk", "left_anti").select(F.col("price_sk").alias("fact_sk"))
            wide = silver_store.scan_silver(spark, silver_path, **_between(
                changed, F.col("event_time"), config.FUTURE_NEEDED_US + config.HISTORY_NEEDED_US, config.HISTORY_NEEDED_US + config.FUTURE_NEEDED_US))
            staged = cut_lineage(staging.staged_prices(wide.where(~exchanged).unionByName(rows)))
            _correct(repair.touched_facts(staged, changed, history), gone, fact_path)
        silver_store.replace_days(rows, silver_path, days)
    return warehouse.read_fact(spark, fact_path)


def _correct(fresh: DataFrame, gone: DataFrame, fact_path: str) -> None:
    """Put ``fresh`` facts in place of the stored ones and take out those that are gone, in the dates concerned only."""
    fresh, stored = cut_lineage(fresh.select(*facts.FACT_COLUMNS)), warehouse.read_fact(fresh.sparkSession, fact_path)
    dates = lake.touched_partitions(fresh.unionByName(stored.join(gone, "fact_sk", "left_semi")), ["date_key"])
    kept = stored.where(lake.partition_filter(["date_key"], dates)).join(fresh.select("fact_sk").unionByName(gone), "fact_sk", "left_anti")
    lake.replace_partitions(fresh.unionByName(kept.select(*facts.FACT_COLUMNS)), fact_path, ["date_key"], dates)
