"""Repair of an asset history whose versions overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.keys import version_key
from tickvault.operators.asof import version_timeline
from tickvault.operators.dimensions import HISTORY_COLUMNS, TRACKED


def repaired_history(history: DataFrame) -> DataFrame:
    """The history with one version at most valid at any time: of several, the one opened last, then the greatest id.

    A version that others interrupt gets a row for each span left to it. It keeps its id on the first; the later
    ones have ids derived from it and their start. One that never applies has no row. Sound histories stay as they are.
    """
    series = Window.partitionBy("asset_id").orderBy("at")
    version = F.col("value.version_id")
    turns = version_timeline(history).withColumn("_before", F.lag(version).over(series)).where(~version.eqNullSafe(F.col("_before")))
    spans = turns.withColumn("_until", F.lead("at").over(series)).where("value is not null")
    nth = F.row_number().over(Window.partitionBy("asset_id", version).orderBy("at"))
    spans = spans.withColumn("version_id", F.when(nth == 1, version).otherwise(version_key(version, F.col("at"))))
    return spans.select("version_id", "asset_id", *[F.col(f"value.{c}").alias(c) for c in (*TRACKED, "updated_at")],
                        F.col("at").alias("valid_from"), F.col("_until").alias("valid_to")).select(*HISTORY_COLUMNS)


def rekeyed_facts(facts: DataFrame, history: DataFrame, repaired: DataFrame) -> DataFrame:
    """The facts whose version is gone from the repaired history, on the version in its place.

    That is the asset's version valid when the lost one opened, or else the nearest: the last one before, or the
    first. An asset that has no version left keeps its facts as they are.
    """
    lost = history.join(repaired.select("version_id"), "version_id", "left_anti").select("version_id", "asset_id", F.col("valid_from").alias("_opened"))
    others = repaired.select("asset_id", F.col("version_id").alias("_new"), "valid_from")
    earlier = F.when(F.col("valid_from") <= F.col("_opened"), F.col("valid_from"))
    heirs = lost.join(others, "asset_id").groupBy(F.col("version_id").alias("asset_sk")).agg(
        F.coalesce(F.max_by("_new", earlier), F.min_by("_new", "valid_from")).alias("_new"))
    return facts.join(heirs, "asset_sk").withColumn("asset_sk", F.col("_new")).select(*facts.columns)


# Reference SQL (DuckDB dialect) over ``asset_history``: every piece of time between two bounds looks up its version.

REPAIRED_HISTORY_SQL = """
WITH bounds AS (SELECT DISTINCT asset_id, unnest([valid_from, valid_to]) AS t FROM asset_history),
pieces AS (SELECT asset_id, t, lead(t) OVER (PARTITION BY asset_id ORDER BY t) AS until FROM bounds WHERE t IS NOT NULL),
applying AS (
  SELECT p.asset_id, p.t, p.until, arg_max(h.version_id, struct_pack(f := h.valid_from, v := h.version_id)) AS v
  FROM pieces p JOIN asset_history h ON h.asset_id = p.asset_id AND h.valid_from <= p.t AND (h.valid_to IS NULL OR h.valid_to > p.t) GROUP BY ALL),
starts AS (SELECT *, lag(until) OVER (PARTITION BY asset_id, v ORDER BY t) IS DISTINCT FROM t AS fresh FROM applying),
numbered AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY asset_id, v ORDER BY t) AS nth FROM starts),
spans AS (SELECT asset_id, v, nth, min(t) AS valid_from, arg_max(struct_pack(u := until), t).u AS valid_to FROM numbered GROUP BY ALL)
SELECT CASE WHEN nth = 1 THEN v ELSE upper(md5(v || '|' || epoch_us(s.valid_from))) END AS version_id, s.asset_id, h.symbol, h.name, h.explorer,
       h.updated_at, s.valid_from, s.valid_to
FROM spans s JOIN asset_history h ON h.version_id = s.v"""
