"""Defaults shared by the jobs. Every one is also a keyword argument of the function that uses it."""

HOUR_US = 3_600_000_000
"""One hour in microseconds; window frames are expressed in microseconds of event time."""

MA_SPAN_US = 24 * HOUR_US
"""Moving-average, deviation and RSI frame: [t - 24 h, t]."""

LAG_OFFSET_US = 6 * HOUR_US
LAG_TOLERANCE_US = HOUR_US // 2
"""The lagged tick is the newest one in [t - 6.5 h, t - 5.5 h]."""

LABEL_6H_US = (5 * HOUR_US + HOUR_US // 2, 6 * HOUR_US + HOUR_US // 2)
LABEL_24H_US = (23 * HOUR_US + HOUR_US // 2, 24 * HOUR_US + HOUR_US // 2)
"""Forward label frames: the earliest tick in [t + 5.5 h, t + 6.5 h] and [t + 23.5 h, t + 24.5 h]."""

HISTORY_NEEDED_US = MA_SPAN_US + LAG_OFFSET_US + LAG_TOLERANCE_US
"""How far back a row's indicators reach: 24 h of gains, each needing a lag 6.5 h further back."""

FUTURE_NEEDED_US = LABEL_24H_US[1]
"""How far forward a row's labels reach."""

SERIES_CHUNK_US = 7 * 24 * HOUR_US
"""Width of the time chunks a series is split into so that one busy asset spreads over many tasks."""

LOOKBACK_US = 72 * HOUR_US
"""The incremental fact recomputes ticks newer than its high-water mark minus 72 h."""

WARMUP_US = HISTORY_NEEDED_US
"""Extra history read before the look-back boundary so recomputed rows keep their full windows."""

FRESHNESS_WARN_HOURS = 24.0
FRESHNESS_ERROR_HOURS = 48.0

CALENDAR_HORIZON_DAYS = 365

PRICE_TYPE = "decimal(18,8)"
VOLUME_TYPE = "decimal(24,8)"
