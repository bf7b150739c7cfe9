"""Pick one row per group by a multi-column order, as an aggregate rather than a sort.

``min(struct(...))`` compares field by field, so a struct of sort keys followed by the payload
selects the first row of the order. Being an ordinary aggregate it combines map-side before the
shuffle, which keeps a hot group from ever collecting its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_key(col: Column | str, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields for ascending order (any orderable type); nulls last unless told otherwise."""
    c = _col(col)
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc_key(col: Column | str, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields for descending order. Timestamps order by their microsecond count."""
    c = _col(col)
    return [c.isNull() if nulls_last else c.isNotNull(), -c]


def desc_time_key(col: Column | str, nulls_last: bool = True) -> list[Column]:
    """Descending order of a timestamp column."""
    return desc_key(F.unix_micros(_col(col)), nulls_last)


def first_by_order(keys: list[Column], payload: dict[str, Column], name: str = "_first") -> Column:
    """Aggregate returning, as a struct named ``name``, the payload of the first row by ``keys``."""
    fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    fields += [v.alias(n) for n, v in payload.items()]
    return F.min(F.struct(*fields)).alias(name)
