"""Column expressions shared by the jobs. Each returns a ``Column`` built only from Spark built-ins."""

from tickvault.functions.keys import tick_key
from tickvault.functions.ordering import asc_key, desc_key, desc_time_key, first_by_order
from tickvault.functions.signals import SIGNAL_CODES, classify_signal
from tickvault.functions.time import (
    calendar_attributes,
    date_key,
    day_of_week_text,
    event_micros,
    floor_div,
    normalize_epoch,
    partition_texts,
)

__all__ = [
    "SIGNAL_CODES",
    "asc_key",
    "calendar_attributes",
    "classify_signal",
    "date_key",
    "day_of_week_text",
    "desc_key",
    "desc_time_key",
    "event_micros",
    "first_by_order",
    "floor_div",
    "normalize_epoch",
    "partition_texts",
    "tick_key",
]
