"""What became of every asset entry of every landed document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.dimensions import open_versions
from tickvault.operators.ingest import parse_payloads, silver_rows, with_repeats
from tickvault.operators.staging import keyed_ticks


def payload_lineage(raw: DataFrame, history: DataFrame, now: dt.datetime) -> DataFrame:
    """``object_name, asset_id, price_sk, outcome``: one row per entry, and one per document without any.

    An entry has ``no_key`` (no time or asset id), is ``superseded`` by another of its key, has ``no_version`` (its
    asset has no open one) or became a ``fact``. A document without entries is ``invalid``, a ``repeat`` or
    ``empty``. Each entry keeps its document and its place there all the way through staging, so that the one
    row that a key leaves is known even among equal rows.
    """
    checked = with_repeats(parse_payloads(raw), raw)
    rows = silver_rows(checked, now, carry=("place",))
    keyed = keyed_ticks(rows, keep=("snapshot_id", "place"))
    best = keyed.groupBy("price_sk").agg(F.min(F.struct("_order", "snapshot_id", "place")).alias("_b"))
    kept = best.select(F.col("_b.snapshot_id").alias("snapshot_id"), F.col("_b.place").alias("place"), F.lit(True).alias("_kept"))
    known = open_versions(history).select("asset_id", F.lit(True).alias("_open"))
    entries = rows.select("snapshot_id", "place", "asset_id").join(
        keyed.select("snapshot_id", "place", "price_sk"), ["snapshot_id", "place"], "left").join(
        kept, ["snapshot_id", "place"], "left").join(known, "asset_id", "left")
    outcome = (F.when(F.col("price_sk").isNull(), "no_key").when(F.col("_kept").isNull(), "superseded")
               .when(F.col("_open").isNull(), "no_version").otherwise("fact"))
    without = checked.join(rows.select(F.col("snapshot_id").alias("object_name")).distinct(), "object_name", "left_anti")
    reason = F.when(~F.col("valid"), "invalid").when(F.col("repeat_of").isNotNull(), "repeat").otherwise("empty")
    nothing = F.lit(None).cast("string")
    return entries.select(F.col("snapshot_id").alias("object_name"), "asset_id", "price_sk", outcome.alias("outcome")).unionByName(
        without.select("object_name", nothing.alias("asset_id"), nothing.alias("price_sk"), reason.alias("outcome")))
