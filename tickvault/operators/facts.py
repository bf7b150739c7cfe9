"""The price facts: latest price per asset and the intraday fact with indicators and labels.

The intraday fact is keyed by the tick key and carries the asset's *current* version, even for
old ticks. Indicators are computed per asset series before the dimension is attached; attaching
first only drops whole series of assets without an open version, which changes nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import config
from tickvault.functions import date_key, day_of_week_text, desc_time_key, asc_key
from tickvault.operators.dimensions import open_versions
from tickvault.operators.indicators import tick_indicators
from tickvault.operators.staging import pick_staged, finish_staged, keyed_ticks

FACT_SCHEMA: list[tuple[str, str]] = [
    ("fact_sk", "string"),
    ("asset_sk", "string"),
    ("date_key", "string"),
    ("event_time", "timestamp"),
    ("price_usd", config.PRICE_TYPE),
    ("ma_24h_usd", "double"),
    ("z_score_24h", "double"),
    ("rsi_24h", "double"),
    ("pct_change_since_last", "double"),
    ("volume_pct_change", "double"),
    ("target_price_next_24h", config.PRICE_TYPE),
    ("target_price_next_6h", config.PRICE_TYPE),
    ("target_direction_next_6h", "int"),
    ("hour_of_day", "int"),
    ("day_of_week", "string"),
]
"""The current intraday fact schema, in column order."""

FACT_COLUMNS = [name for name, _ in FACT_SCHEMA]


def current_version_ids(history: DataFrame) -> DataFrame:
    """``asset_id, asset_sk``: each asset's open version (newest ``valid_from``, then greatest id)."""
    return open_versions(history).select("asset_id", F.col("version_id").alias("asset_sk"))


def intraday_fact_full(staged: DataFrame, history: DataFrame, **window_kw) -> DataFrame:
    """Every staged tick of an asset with an open version, with indicators, labels and time features."""
    dim = current_version_ids(history)
    with_sk = staged.join(dim, "asset_id", "inner")
    ind = tick_indicators(with_sk, **window_kw)
    return ind.select(
        F.col("price_sk").alias("fact_sk"),
        "asset_sk",
        date_key("event_time").alias("date_key"),
        "event_time",
        "price_usd",
        "ma_24h_usd",
        "z_score_24h",
        "rsi_24h",
        "pct_change_since_last",
        "volume_pct_change",
        "target_price_next_24h",
        "target_price_next_6h",
        "target_direction_next_6h",
        F.hour("event_time").alias("hour_of_day"),
        day_of_week_text("event_time").alias("day_of_week"),
    )


def sync_fact_schema(df: DataFrame, schema: list[tuple[str, str]] = FACT_SCHEMA) -> DataFrame:
    """Align a stored fact to ``schema``: shared columns cast to the current type, new ones null,
    removed ones dropped, in the schema's order. No row is added or removed."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in schema])


def high_water_mark(target: DataFrame) -> dt.datetime | None:
    """Newest ``event_time`` of the stored fact; a single-row aggregate brought to the driver so it
    can prune the silver scan."""
    return target.agg(F.max("event_time")).first()[0]


def staged_since(silver: DataFrame, after: dt.datetime | None) -> DataFrame:
    """Staged ticks with ``event_time`` strictly after ``after`` (all when ``None``).

    Filtering before de-duplication keeps the same rows: all rows of a key share its second and
    the kept one is the newest, so it survives the filter whenever any row of its key does.
    """
    if after is not None:
        silver = silver.where(F.col("event_time") > F.lit(after))
    return finish_staged(pick_staged(keyed_ticks(silver)))


def intraday_fact_incremental(
    target: DataFrame,
    silver: DataFrame,
    history: DataFrame,
    lookback_us: int = config.LOOKBACK_US,
    warmup_us: int = config.WARMUP_US,
    hwm: dt.datetime | None = None,
    **window_kw,
) -> DataFrame:
    """One incremental run: recompute ticks newer than the high-water mark minus ``lookback_us``
    from ``warmup_us`` of extra history, and merge them over the stored fact by ``fact_sk``.

    ``warmup_us=0`` reproduces the older behaviour in which rows near the boundary lose their past.
    An empty target is a full build. The result has the current fact schema; ``silver`` should
    already be pruned to the partitions the run needs (``tickvault.sources.tables.read_silver``).
    """
    if hwm is None:
        hwm = high_water_mark(target)
    fresh = recent_facts(silver, history, hwm, lookback_us, warmup_us, **window_kw)
    if hwm is None:
        return fresh
    kept = sync_fact_schema(target).join(fresh.select("fact_sk"), "fact_sk", "left_anti")
    return fresh.unionByName(kept)


def recent_facts(
    silver: DataFrame,
    history: DataFrame,
    hwm: dt.datetime | None,
    lookback_us: int = config.LOOKBACK_US,
    warmup_us: int = config.WARMUP_US,
    **window_kw,
) -> DataFrame:
    """The rows an incremental run writes: facts of ticks newer than ``hwm - lookback_us``,
    computed from ``warmup_us`` of earlier ticks as well. No ``hwm`` means every tick."""
    if hwm is None:
        return intraday_fact_full(staged_since(silver, None), history, **window_kw)
    boundary = hwm - dt.timedelta(microseconds=lookback_us)
    start = boundary - dt.timedelta(microseconds=warmup_us)
    fresh = intraday_fact_full(staged_since(silver, start), history, **window_kw)
    return fresh.where(F.col("event_time") > F.lit(boundary))


def fact_drift_report(stored: DataFrame, fresh: DataFrame, rtol: float = 1e-9) -> DataFrame:
    """Rows where a stored intraday fact differs from a fresh build of the same ticks.

    ``status`` is ``only_stored``, ``only_fresh`` or ``differs``; ``columns`` names the fact
    columns that differ (doubles within a relative ``rtol`` count as equal, nulls equal nulls).
    Shows, for example, rows an incremental run left with truncated windows.
    """
    cols = [c for c in FACT_COLUMNS if c != "fact_sk"]
    a = sync_fact_schema(stored).select("fact_sk", *[F.col(c).alias(f"s_{c}") for c in cols],
                                        F.lit(True).alias("_in_s"))
    b = fresh.select("fact_sk", *[F.col(c).alias(f"f_{c}") for c in cols], F.lit(True).alias("_in_f"))
    both = a.join(b, "fact_sk", "full")
    types = dict(FACT_SCHEMA)

    def differs(c: str) -> F.Column:
        x, y = F.col(f"s_{c}"), F.col(f"f_{c}")
        if types[c] == "double":
            close = (F.abs(x - y) <= F.lit(rtol) * F.greatest(F.abs(x), F.abs(y))) | (F.isnan(x) & F.isnan(y))
            return ~(x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
        return ~x.eqNullSafe(y)

    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in cols]), lambda v: v.isNotNull())
    status = (F.when(F.col("_in_f").isNull(), "only_stored")
              .when(F.col("_in_s").isNull(), "only_fresh").otherwise("differs"))
    out = both.select("fact_sk", F.coalesce("s_event_time", "f_event_time").alias("event_time"),
                      status.alias("status"),
                      F.when(F.col("_in_s") & F.col("_in_f"), changed).alias("columns"))
    return out.where((F.col("status") != "differs") | (F.size("columns") > 0))


def late_ticks_missed(staged: DataFrame, facts: DataFrame,
                      lookback_us: int = config.LOOKBACK_US) -> DataFrame:
    """Staged ticks at or before the fact's look-back boundary that the fact does not hold."""
    hwm = high_water_mark(facts)
    if hwm is None:
        return staged.where(F.lit(False)).select(
            "price_sk", "asset_id", "event_time", F.lit(None).cast("double").alias("hours_before_boundary"))
    boundary = hwm - dt.timedelta(microseconds=lookback_us)
    b = F.lit(boundary).cast("timestamp")
    old = staged.where(F.col("event_time") <= b)
    missing = old.join(facts.select(F.col("fact_sk").alias("price_sk")), "price_sk", "left_anti")
    return missing.select(
        "price_sk", "asset_id", "event_time",
        ((F.unix_micros(b) - F.unix_micros("event_time")) / F.lit(float(config.HOUR_US)))
        .alias("hours_before_boundary"))


def latest_ticks(staged: DataFrame) -> DataFrame:
    """Each asset's staged row with the greatest ``event_time`` (ids compared case-sensitively)."""
    keys = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(desc_time_key("event_time") + asc_key("price_sk"))])
    best = staged.groupBy("asset_id").agg(
        F.min(F.struct(keys.alias("_o"), "price_sk", "price_usd", "volume_usd_24h", "event_time")).alias("_b"))
    return best.select("asset_id", "_b.price_sk", "_b.price_usd", "_b.volume_usd_24h", "_b.event_time")


def latest_price_fact(staged: DataFrame, history: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest staged price of every asset, however stale, on each of its open versions.

    An asset with two open versions gives two rows; one without any is dropped.
    """
    opened = history.where(F.col("valid_to").isNull()).select(
        "asset_id", F.col("version_id").alias("asset_sk"))
    latest = latest_ticks(staged)
    return latest.join(opened, "asset_id", "inner").select(
        "asset_sk", "asset_id", date_key("event_time").alias("date_key"), "price_usd", "event_time",
        F.lit(now).cast("timestamp").alias("processed_at"))


# Reference SQL (DuckDB dialect) over views ``asset_ticks``, ``asset_history`` and ``intraday_facts``.

def _fact_select(features: str) -> str:
    return f"""
SELECT f.price_sk AS fact_sk, o.version_id AS asset_sk,
       strftime(timezone('UTC', f.event_time), '%Y%m%d') AS date_key, f.event_time, f.price_usd,
       f.ma_24h_usd, f.z_score_24h, f.rsi_24h, f.pct_change_since_last, f.volume_pct_change,
       f.target_price_next_24h, f.target_price_next_6h, f.target_direction_next_6h,
       CAST(hour(timezone('UTC', f.event_time)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', f.event_time)) + 1 AS VARCHAR) AS day_of_week
FROM {features} f JOIN open_version o ON f.asset_id = o.asset_id"""


def _fact_sql() -> str:
    from tickvault.operators.dimensions import OPEN_VERSION_CTE
    from tickvault.operators.indicators import tick_features_cte
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"WITH {STAGED_PRICES_CTE}, {OPEN_VERSION_CTE}, {tick_features_cte()}" + _fact_select("features_z")


INTRADAY_FACT_FULL_SQL = _fact_sql()

FACT_SCHEMA_SYNC_SQL = """
SELECT fact_sk, asset_sk, date_key, event_time, CAST(price_usd AS DECIMAL(18,8)) AS price_usd, ma_24h_usd,
       z_score_24h, rsi_24h, pct_change_since_last, CAST(NULL AS DOUBLE) AS volume_pct_change,
       CAST(target_price_next_24h AS DECIMAL(18,8)) AS target_price_next_24h,
       CAST(target_price_next_6h AS DECIMAL(18,8)) AS target_price_next_6h,
       CAST(target_direction_next_6h AS INTEGER) AS target_direction_next_6h,
       CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(day_of_week AS VARCHAR) AS day_of_week
FROM intraday_facts"""


def _incremental_sql() -> str:
    from tickvault.operators.dimensions import OPEN_VERSION_CTE
    from tickvault.operators.indicators import tick_features_cte
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE}, {OPEN_VERSION_CTE},
bound AS (SELECT max(event_time) - INTERVAL 72 HOUR AS b FROM intraday_facts),
recent AS (SELECT s.* FROM staged s, bound WHERE s.event_time > bound.b - INTERVAL 30 HOUR - INTERVAL 30 MINUTE),
{tick_features_cte("recent")},
fresh AS ({_fact_select("features_z")}),
fresh_kept AS (SELECT fresh.* FROM fresh, bound WHERE fresh.event_time > bound.b),
old AS ({FACT_SCHEMA_SYNC_SQL})
SELECT * FROM fresh_kept
UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM fresh_kept k WHERE k.fact_sk = old.fact_sk)"""


INTRADAY_FACT_INCREMENTAL_SQL = _incremental_sql()


def _late_ticks_sql() -> str:
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE},
bound AS (SELECT max(event_time) - INTERVAL 72 HOUR AS b FROM intraday_facts)
SELECT s.price_sk, s.asset_id, s.event_time,
       (epoch_us(bound.b) - epoch_us(s.event_time)) / 3600000000.0 AS hours_before_boundary
FROM staged s, bound
WHERE s.event_time <= bound.b
  AND NOT EXISTS (SELECT 1 FROM intraday_facts f WHERE f.fact_sk = s.price_sk)"""


LATE_TICKS_MISSED_SQL = _late_ticks_sql()


def _latest_price_sql() -> str:
    from tickvault.operators.dimensions import RUN_TIME_CTE
    from tickvault.operators.staging import STAGED_PRICES_CTE
    return f"""WITH {STAGED_PRICES_CTE}, {RUN_TIME_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY event_time DESC) AS rn
                          FROM staged) WHERE rn = 1)
SELECT h.version_id AS asset_sk, l.asset_id, strftime(timezone('UTC', l.event_time), '%Y%m%d') AS date_key,
       l.price_usd, l.event_time, run.now AS processed_at
FROM latest l JOIN asset_history h ON h.asset_id = l.asset_id AND h.valid_to IS NULL CROSS JOIN run"""


LATEST_PRICE_FACT_SQL = _latest_price_sql()
