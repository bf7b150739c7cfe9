"""The type-2 asset dimension and the calendar.

A history step compares each asset's newest metadata in silver with its open version: new assets
and changed ones open a version at the run time, and a changed asset's open version closes at that
same instant. Versions are never edited in place beyond setting ``valid_to``; ids are derived from
the asset and the opening time, so replays reproduce the same history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import asc_key, calendar_attributes, desc_time_key
from tickvault.functions.keys import version_key
from tickvault.operators.staging import valid_ticks

TRACKED = ["symbol", "name", "explorer"]
HISTORY_COLUMNS = ["version_id", "asset_id", "symbol", "name", "explorer", "updated_at",
                   "valid_from", "valid_to"]


def _metadata_order() -> list[Column]:
    """Newest event time, then newest processing time, then smallest symbol, name, explorer."""
    return (desc_time_key("event_time") + desc_time_key("processed_at")
            + asc_key("symbol") + asc_key("name") + asc_key("explorer"))


def latest_metadata_rows(silver: DataFrame) -> DataFrame:
    """The silver row that each asset's newest metadata comes from: all that later runs need of older ones."""
    keys = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(_metadata_order())])
    kept = ["event_time", "processed_at", *TRACKED]
    best = valid_ticks(silver).groupBy("asset_id").agg(F.min(F.struct(keys.alias("_o"), *kept)).alias("_b"))
    return best.select("asset_id", *[f"_b.{c}" for c in kept])


def latest_asset_metadata(silver: DataFrame) -> DataFrame:
    """Newest ``symbol, name, explorer`` of every asset id in silver, ``updated_at`` its processing time."""
    return latest_metadata_rows(silver).select("asset_id", *TRACKED, F.col("processed_at").alias("updated_at"))


def open_versions(history: DataFrame) -> DataFrame:
    """The open version of each asset: null ``valid_to``; with several, the newest ``valid_from``,
    then the greatest ``version_id``. One row per asset, history columns."""
    best = history.where(F.col("valid_to").isNull()).groupBy("asset_id").agg(
        F.max(F.struct("valid_from", "version_id", *TRACKED, "updated_at")).alias("_b"))
    return best.select("_b.version_id", "asset_id", "_b.symbol", "_b.name", "_b.explorer",
                       "_b.updated_at", "_b.valid_from")


def version_at(rows: DataFrame, history: DataFrame, at: str, key: str) -> DataFrame:
    """``rows`` with ``asset_sk``, the version that was open at the time in column ``at``; rows without one go.

    Of several, the one with the newest ``valid_from`` counts, then the greatest id. ``key`` names each row.
    """
    bounds = history.select("asset_id", "version_id", "valid_from", "valid_to")
    open_then = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    best = rows.select(key, "asset_id", at).join(bounds, "asset_id").where(open_then).groupBy(key).agg(
        F.max(F.struct("valid_from", "version_id")).alias("_v"))
    return rows.join(best.select(key, F.col("_v.version_id").alias("asset_sk")), key)


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def asset_metadata_changes(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Status of each asset of ``latest`` against its open version: new, changed or unchanged.

    Null against a value differs, null equals null, and text compares exactly.
    """
    ov = open_versions(history).select(
        "asset_id", F.col("version_id").alias("open_version_id"),
        *[F.col(c).alias(f"_open_{c}") for c in TRACKED])
    joined = latest.join(ov, "asset_id", "left")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | _differs(c, f"_open_{c}")
    status = (F.when(F.col("open_version_id").isNull(), "new")
              .when(changed, "changed").otherwise("unchanged"))
    return joined.select("asset_id", status.alias("status"), "open_version_id", *TRACKED, "updated_at")


def asset_history_step(history: DataFrame, latest: DataFrame, now: dt.datetime) -> DataFrame:
    """One type-2 step at run time ``now`` (later than every ``valid_from``): the whole new history.

    Closes the open version of each changed asset at ``now``; opens a version for every new or
    changed asset; leaves everything else, ``updated_at`` included, as it was.
    """
    changes = asset_metadata_changes(latest, history)
    now_col = F.lit(now).cast("timestamp")
    to_close = changes.where(F.col("status") == "changed").select(
        F.col("open_version_id").alias("version_id"), F.lit(True).alias("_close"))
    kept = history.select(*HISTORY_COLUMNS).join(to_close, "version_id", "left")
    kept = kept.select(
        *[c for c in HISTORY_COLUMNS if c != "valid_to"],
        F.when(F.col("_close"), now_col).otherwise(F.col("valid_to")).alias("valid_to"),
    ).select(*HISTORY_COLUMNS)
    opened = changes.where(F.col("status").isin("new", "changed")).select(
        version_key(F.col("asset_id"), now_col).alias("version_id"),
        "asset_id", *TRACKED, "updated_at",
        now_col.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return kept.unionByName(opened)


def asset_history_replay(history: DataFrame, silver: DataFrame, visible: Column | None = None) -> DataFrame:
    """The history hourly steps would have produced over the whole silver table, in one plan.

    Runs fall on every whole UTC hour from the first after the oldest processing time to the first
    after the newest. A row takes part from the first run after it was processed, so each run's
    newest metadata is a running minimum (by the metadata order) over the rows visible by then. A
    version opens at a run exactly when that newest metadata differs from the previous run's (or,
    at an asset's first run, from its open version), and each version closes when the next opens.
    All windows run over one row per asset and run, which stays small and spreads over assets.
    ``visible`` names another run (epoch seconds) from which each row takes part.
    """
    hour = 3600
    if visible is None:
        visible = (F.floor(F.unix_seconds("processed_at") / hour) + 1) * hour
    visible = valid_ticks(silver).withColumn("_run", F.timestamp_seconds(visible))
    keys = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(_metadata_order())])
    per_run = visible.groupBy("asset_id", "_run").agg(
        F.min(F.struct(keys.alias("_o"), *TRACKED, F.col("processed_at").alias("updated_at"))).alias("_b"))
    by_asset = Window.partitionBy("asset_id").orderBy("_run")
    running = per_run.select(
        "asset_id", "_run",
        F.min("_b").over(by_asset.rowsBetween(Window.unboundedPreceding, 0)).alias("_m"))
    seq = running.select("asset_id", "_run", *[F.col(f"_m.{c}").alias(c) for c in TRACKED],
                         F.col("_m.updated_at").alias("updated_at"))
    prev = {c: F.lag(c).over(by_asset) for c in TRACKED}
    first = F.row_number().over(by_asset) == 1
    seq = seq.select("*", first.alias("_first"), *[v.alias(f"_prev_{c}") for c, v in prev.items()])

    ov = open_versions(history).select("asset_id", F.col("version_id").alias("_ov_id"),
                                       *[F.col(c).alias(f"_ov_{c}") for c in TRACKED])
    seq = seq.join(ov, "asset_id", "left")
    vs_prev = F.lit(False)
    vs_open = F.lit(False)
    for c in TRACKED:
        vs_prev = vs_prev | _differs(c, f"_prev_{c}")
        vs_open = vs_open | _differs(c, f"_ov_{c}")
    opens = F.when(F.col("_first"), F.col("_ov_id").isNull() | vs_open).otherwise(vs_prev)
    opened = seq.where(opens).select(
        "asset_id", *TRACKED, "updated_at", F.col("_run").alias("valid_from"))
    nxt = Window.partitionBy("asset_id").orderBy("valid_from")
    opened = opened.select(
        version_key(F.col("asset_id"), F.col("valid_from")).alias("version_id"),
        "asset_id", *TRACKED, "updated_at", "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"))
    first_open = opened.groupBy("asset_id").agg(F.min("valid_from").alias("_first_open"))
    closes = ov.select("asset_id", "_ov_id").join(first_open, "asset_id").select(
        F.col("_ov_id").alias("version_id"), "_first_open")
    kept = history.select(*HISTORY_COLUMNS).join(closes, "version_id", "left")
    kept = kept.select(
        *[c for c in HISTORY_COLUMNS if c != "valid_to"],
        F.coalesce(F.col("_first_open"), F.col("valid_to")).alias("valid_to"),
    ).select(*HISTORY_COLUMNS)
    return kept.unionByName(opened.select(*HISTORY_COLUMNS))


def asset_dimension(history: DataFrame) -> DataFrame:
    """Every version with its bounds and ``is_current`` = 1 when ``valid_to`` is null; nothing repaired."""
    return history.select(
        F.col("version_id").alias("asset_sk"), "asset_id", *TRACKED, "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), 1).otherwise(0).alias("is_current"))


def open_version_conflicts(history: DataFrame) -> DataFrame:
    """Assets with two or more open versions, which would duplicate facts on joining."""
    return (
        history.where(F.col("valid_to").isNull())
        .groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("open_versions"),
             F.sort_array(F.collect_list("version_id")).alias("version_ids"),
             F.min("valid_from").alias("first_valid_from"),
             F.max("valid_from").alias("last_valid_from"))
        .where(F.col("open_versions") >= 2)
    )


def date_dimension(staged: DataFrame, horizon_days: int = config.CALENDAR_HORIZON_DAYS) -> DataFrame:
    """Gap-free calendar from the first tick's UTC date to the last one's plus ``horizon_days``.

    The bounds are one aggregate; the days are generated from them, so the work is the size of
    the calendar, not of the ticks. No ticks give no rows.
    """
    bounds = staged.agg(F.to_date(F.min("event_time")).alias("lo"),
                        F.date_add(F.to_date(F.max("event_time")), horizon_days).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    attrs = calendar_attributes("full_date")
    return days.select(*[v.alias(k) for k, v in attrs.items()])


# Reference SQL (DuckDB dialect) over views ``asset_ticks`` and ``asset_history``.

LATEST_METADATA_CTE = """
latest_meta AS (
  SELECT asset_id, symbol, name, explorer, processed_at AS updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY asset_id
        ORDER BY event_time DESC, processed_at DESC NULLS LAST, symbol ASC NULLS LAST,
                 name ASC NULLS LAST, explorer ASC NULLS LAST) AS rn
    FROM asset_ticks
    WHERE event_time IS NOT NULL AND asset_id IS NOT NULL AND asset_id <> '')
  WHERE rn = 1
)"""

OPEN_VERSION_CTE = """
open_version AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM asset_history WHERE valid_to IS NULL)
  WHERE rn = 1
)"""

LATEST_ASSET_METADATA_SQL = f"WITH {LATEST_METADATA_CTE}\nSELECT * FROM latest_meta"

ASSET_METADATA_CHANGES_SQL = f"""WITH {LATEST_METADATA_CTE}, {OPEN_VERSION_CTE}
SELECT l.asset_id,
       CASE WHEN o.version_id IS NULL THEN 'new'
            WHEN l.symbol IS DISTINCT FROM o.symbol OR l.name IS DISTINCT FROM o.name
                 OR l.explorer IS DISTINCT FROM o.explorer THEN 'changed'
            ELSE 'unchanged' END AS status,
       o.version_id AS open_version_id
FROM latest_meta l LEFT JOIN open_version o ON l.asset_id = o.asset_id"""

ASSET_DIMENSION_SQL = """
SELECT version_id AS asset_sk, asset_id, symbol, name, explorer, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current
FROM asset_history"""

OPEN_VERSION_CONFLICTS_SQL = """
SELECT asset_id, count(*) AS open_versions, list_sort(list(version_id)) AS version_ids,
       min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM asset_history WHERE valid_to IS NULL
GROUP BY asset_id HAVING count(*) >= 2"""


def _date_dimension_sql() -> str:
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE},
bounds AS (
  SELECT CAST(timezone('UTC', min(event_time)) AS DATE) AS lo,
         CAST(timezone('UTC', max(event_time)) AS DATE) + 365 AS hi
  FROM staged
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM bounds WHERE lo IS NOT NULL
)
SELECT strftime(d, '%Y%m%d') AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, rpad(monthname(d), 9, ' ') AS month_name,
       CAST(quarter(d) AS VARCHAR) AS quarter, lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS week_of_year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM days"""


DATE_DIMENSION_SQL = _date_dimension_sql()

RUN_TIME_CTE = """
run AS (SELECT to_timestamp((floor(epoch(max(processed_at)) / 3600) + 1) * 3600) AS now FROM asset_ticks)"""

ASSET_HISTORY_STEP_SQL = f"""WITH {LATEST_METADATA_CTE}, {OPEN_VERSION_CTE}, {RUN_TIME_CTE},
changes AS (
  SELECT l.*, o.version_id AS open_version_id,
         CASE WHEN o.version_id IS NULL THEN 'new'
              WHEN l.symbol IS DISTINCT FROM o.symbol OR l.name IS DISTINCT FROM o.name
                   OR l.explorer IS DISTINCT FROM o.explorer THEN 'changed'
              ELSE 'unchanged' END AS status
  FROM latest_meta l LEFT JOIN open_version o ON l.asset_id = o.asset_id
)
SELECT h.version_id, h.asset_id, h.symbol, h.name, h.explorer, h.updated_at, h.valid_from,
       CASE WHEN c.asset_id IS NOT NULL THEN run.now ELSE h.valid_to END AS valid_to
FROM asset_history h CROSS JOIN run
LEFT JOIN changes c ON c.open_version_id = h.version_id AND c.status = 'changed'
UNION ALL
SELECT upper(md5(c.asset_id || '|' || CAST(epoch_us(run.now) AS VARCHAR))), c.asset_id, c.symbol, c.name,
       c.explorer, c.updated_at, run.now, NULL
FROM changes c CROSS JOIN run WHERE c.status IN ('new', 'changed')"""
