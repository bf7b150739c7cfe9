"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_key(asset_id: Column | str, event_time: Column | str) -> Column:
    """Upper-case hex MD5 of the lower-cased asset id followed by the UTC time to the second.

    Ids differing only in case share a key, while ``asset_id`` itself keeps its case.
    Requires the session zone to be UTC (``tickvault.session.use_utc``).
    """
    asset_id = F.col(asset_id) if isinstance(asset_id, str) else asset_id
    event_time = F.col(event_time) if isinstance(event_time, str) else event_time
    text = F.concat(F.lower(asset_id), F.date_format(event_time, "yyyyMMddHHmmss"))
    return F.upper(F.md5(text))


def lower_id(asset_id: Column | str) -> Column:
    """An id in lower case, the same for all spellings that differ in letter case only.

    Letters beyond ASCII are lowered one by one: at the end of a word, a capital sigma would turn into another letter.
    """
    asset_id = F.col(asset_id) if isinstance(asset_id, str) else asset_id
    by_letter = F.array_join(F.transform(F.split(asset_id, ""), F.lower), "")
    return F.when(F.octet_length(asset_id) == F.char_length(asset_id), F.lower(asset_id)).otherwise(by_letter)


def version_key(asset_id: Column | str, valid_from: Column | str) -> Column:
    """Id of a dimension version: upper-case MD5 of the asset id and its opening time in microseconds.

    Deterministic, so replaying a history step with the same inputs yields the same ids.
    """
    asset_id = F.col(asset_id) if isinstance(asset_id, str) else asset_id
    valid_from = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.upper(F.md5(F.concat_ws("|", asset_id, F.unix_micros(valid_from).cast("string"))))
