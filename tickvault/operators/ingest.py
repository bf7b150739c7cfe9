"""From landed snapshot documents to the typed, ranked silver table.

Each document is parsed once into a Spark ``VARIANT``; the parse is JVM-side and tolerant, so
text and bare numbers, missing and extra fields and escaped text all read the same way, and a
truncated document simply fails to parse. Identical documents stored under several names are
found by a hash of their text, grouped with a map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import normalize_epoch
from tickvault.session import cut_lineage, new_workspace
from tickvault.sources.lake import rebuilt

TEXT_FIELDS = {"asset_id": "id", "symbol": "symbol", "name": "name", "explorer": "explorer"}
NUMBER_FIELDS = {
    "supply": "supply",
    "max_supply": "maxSupply",
    "price_usd": "priceUsd",
    "market_cap_usd": "marketCapUsd",
    "volume_usd_24h": "volumeUsd24Hr",
    "change_percent_24h": "changePercent24Hr",
    "vwap_24h": "vwap24Hr",
}
"""Silver column → field of a snapshot element."""

SILVER_COLUMNS = [
    "snapshot_id", "asset_id", "symbol", "name", "rank", "supply", "max_supply", "price_usd",
    "market_cap_usd", "volume_usd_24h", "change_percent_24h", "vwap_24h", "explorer", "event_time",
    "processed_at", "performance_rank", "year", "month", "day",
]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FOLDER = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/"


def _folder_part(col: Column, i: int) -> Column:
    return F.regexp_extract(col, _FOLDER, i)


def folder_date(object_name: Column) -> Column:
    """The ``year=/month=/day=`` folder of a landing path as a date (null when absent)."""
    y, m, d = (_folder_part(object_name, i) for i in (1, 2, 3))
    return F.when(y != "", F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_doc`` (the parsed document), ``valid``, ``ts_raw``, ``event_time``,
    ``asset_count`` and ``_hash`` (SHA-256 of the exact text).

    Valid means one well-formed JSON object, white space and line breaks allowed. ``ts_raw`` is
    the top-level timestamp only when it is a JSON integer.
    """
    text = F.col("payload")
    # Parsed inside brackets, text after the first value makes the array invalid or longer
    # than one element, so only a single well-formed document passes.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.coalesce(F.size(F.try_variant_get(wrapped, "$", "array<variant>")), F.lit(0)) == 1
    doc = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = single & doc.isNotNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    parsed = raw.select("*", doc.alias("_d"), F.sha2(text, 256).alias("_hash"))
    parsed = parsed.select(
        "*",
        F.when(is_object.isNull(), False).otherwise(is_object).alias("valid"),
    ).withColumn("_doc", F.when(F.col("valid"), F.col("_d"))).drop("_d")
    ts_node = F.variant_get(F.col("_doc"), "$.timestamp", "variant")
    ts_is_int = F.schema_of_variant(ts_node).isin(*_INTEGER_TYPES)
    ts_raw = F.when(ts_is_int, F.try_variant_get(F.col("_doc"), "$.timestamp", "long"))
    data = F.try_variant_get(F.col("_doc"), "$.data", "array<variant>")
    return parsed.select(
        "*",
        ts_raw.alias("ts_raw"),
        normalize_epoch(ts_raw).alias("event_time"),
        F.when(F.col("valid"), F.coalesce(F.size(data), F.lit(0))).cast("int").alias("asset_count"),
    )


def repeated_texts(raw: DataFrame) -> DataFrame:
    """``_hash, _first``: per document text that arrived more than once, the object name of its first copy
    (earliest ``received_at``, then smallest name)."""
    hashed = raw.select(F.sha2("payload", 256).alias("_hash"), "received_at", "object_name")
    return hashed.groupBy("_hash").agg(F.min(F.struct("received_at", "object_name")).alias("_f"), F.count(F.lit(1)).alias("_n")).where(
        "_n > 1").select("_hash", F.col("_f.object_name").alias("_first"))


def with_repeats(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``repeat_of``: the first copy's object name for every later copy, else null.

    The few repeated texts are stored first. Spark then knows their size and sends them to the documents, which
    are not shuffled unless the repeats are too many for that.
    """
    repeated = rebuilt(repeated_texts(raw), new_workspace(raw.sparkSession, "repeated"))
    joined = parsed.join(repeated, "_hash", "left")
    return joined.withColumn(
        "repeat_of", F.when(F.col("_first") != F.col("object_name"), F.col("_first"))).drop("_first")


class InvalidPayload(ValueError):
    """Raised in fail-fast mode with the object name of the first unreadable document."""


def validate_raw_payloads(raw: DataFrame, fail_fast: bool = False) -> DataFrame:
    """One row per landed document: validity, epoch, asset count, repeat and folder-date checks.

    With ``fail_fast`` the first invalid document (by arrival, then name) raises
    ``InvalidPayload`` instead; by default invalid documents are only flagged.
    """
    parsed = parse_payloads(raw)
    if fail_fast:
        first_bad = parsed.where(~F.col("valid")).select("received_at", "object_name").orderBy(
            "received_at", "object_name").limit(1).collect()
        if first_bad:
            raise InvalidPayload(first_bad[0].object_name)
    checked = with_repeats(parsed, raw)
    fd = folder_date(F.col("object_name"))
    return checked.select(
        "object_name", "valid", "ts_raw", "event_time", "asset_count", "repeat_of",
        F.when(F.col("event_time").isNotNull(), fd == F.to_date("event_time")).alias("folder_date_ok"),
    )


def performance_rank(change: str = "change_percent_24h", snapshot: str = "snapshot_id") -> Column:
    """1 + rows of the same snapshot with a strictly greater change; nulls rank after all values.

    A snapshot lists at most the assets of one poll, so each window partition stays small.
    """
    w = Window.partitionBy(snapshot).orderBy(F.col(change).desc_nulls_last())
    return F.rank().over(w).cast("long")


def _number(text: Column) -> Column:
    """A field read by its text: numeric text (or a bare number) as double, 'NaN' as NaN, else null.

    The pattern keeps out what a cast alone would take for a number, such as ``1d`` and ``2f``.
    """
    numeric = text.rlike(r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$")
    return F.when(numeric, text.try_cast("double"))


def silver_rows(checked: DataFrame, now: dt.datetime | Column, carry: tuple[str, ...] = (), unreadable: bool = False) -> DataFrame:
    """Silver rows of the valid, first copies among ``checked`` documents; ``processed_at`` = ``now``,
    a time or a column of the documents.

    One row per element of ``data``; an empty array gives none. ``carry`` may name ``place``, the element's
    number in its document, and ``received_at``. With ``unreadable``, each invalid document gives a row without a place.
    """
    keep = checked.where((F.col("valid") & F.col("repeat_of").isNull()) | (~F.col("valid") & F.lit(unreadable)))
    elements = keep.select(
        "valid", "received_at",
        F.col("object_name").alias("snapshot_id"), "event_time",
        (now if isinstance(now, Column) else F.lit(now)).cast("timestamp").alias("processed_at"),
        F.posexplode_outer(F.try_variant_get(F.col("_doc"), "$.data", "array<variant>")).alias("place", "_e"))
    elements = elements.where(F.col("place").isNotNull() | ~F.col("valid"))

    def field(name: str) -> Column:
        return F.try_variant_get(F.col("_e"), f"$.{name}", "string")

    cols = [F.col("snapshot_id")]
    cols += [field(src).alias(dst) for dst, src in TEXT_FIELDS.items() if dst != "explorer"]
    cols += [field("rank").try_cast("int").alias("rank")]
    cols += [_number(field(src)).alias(dst) for dst, src in NUMBER_FIELDS.items()]
    cols += [field("explorer").alias("explorer"), F.col("event_time"),
             F.col("processed_at"), F.col("place"), F.col("received_at")]
    rows = elements.select(*cols)
    sid = F.col("snapshot_id")
    return rows.select(
        "*",
        performance_rank().alias("performance_rank"),
        _folder_part(sid, 1).cast("int").alias("year"),
        _folder_part(sid, 2).cast("int").alias("month"),
        _folder_part(sid, 3).cast("int").alias("day"),
    ).select(*SILVER_COLUMNS, *carry)


def ingest_snapshots(raw: DataFrame, now: dt.datetime | Column) -> tuple[DataFrame, DataFrame]:
    """``(silver, quarantine)`` for a batch of landed documents.

    Repeated documents are ingested once (their first copy); invalid ones go to quarantine with
    their object name and arrival time. Both come from one pass over the documents, which is stored.
    """
    rows = cut_lineage(silver_rows(with_repeats(parse_payloads(raw), raw), now, carry=("place", "received_at"), unreadable=True))
    quarantine = rows.where("place is null").select(F.col("snapshot_id").alias("object_name"), "received_at")
    return rows.where("place is not null").select(*SILVER_COLUMNS), quarantine
