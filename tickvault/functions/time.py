"""Time expressions. All assume the session zone is UTC (``tickvault.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch; window frames are ranges over this number."""
    return F.unix_micros(_col(ts))


def floor_div(x: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity, exact for any long."""
    return ((x - F.pmod(x, F.lit(divisor))) / F.lit(divisor)).cast("long")


def normalize_epoch(epoch: Column | str) -> Column:
    """An epoch number as a UTC timestamp: above 10^10 it is milliseconds, otherwise seconds."""
    e = _col(epoch)
    return F.when(e > F.lit(10**10), F.timestamp_millis(e)).otherwise(F.timestamp_seconds(e))


def partition_texts(ts: Column | str) -> tuple[Column, Column, Column]:
    """Year, two-digit month and two-digit day of a timestamp, as text for raw-zone folders."""
    t = _col(ts)
    return F.date_format(t, "yyyy"), F.date_format(t, "MM"), F.date_format(t, "dd")


def date_key(ts: Column | str) -> Column:
    """``YYYYMMDD`` text of a timestamp or date."""
    return F.date_format(_col(ts), "yyyyMMdd")


def day_of_week_text(ts: Column | str) -> Column:
    """Day of week as text, ``'1'`` for Sunday to ``'7'`` for Saturday."""
    return F.dayofweek(_col(ts)).cast("string")


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """The calendar dimension's attributes of a date.

    ``year`` and ``month`` are calendar numbers, not the ISO year; ``month_name`` is the English
    name padded with spaces to nine characters; ``week_of_year`` is the two-digit ISO week.
    """
    d = _col(day)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
        "quarter": F.quarter(d).cast("string"),
        "week_of_year": F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        "is_weekend": F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0),
    }
