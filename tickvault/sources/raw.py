"""The raw zone: landed documents kept as text under ``year=/month=/day=`` folders of their own UTC date.

A record holds the object's name, its arrival in microseconds and the document, with tabs between them. Name
and text thus land in one write, and the zone itself tells what has landed: landing rows again, or once more
after a stop halfway, adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import partition_texts
from tickvault.operators.ingest import parse_payloads
from tickvault.session import cut_lineage
from tickvault.sources.lake import partition_filter, path_exists, touched_partitions

PARTS = ["year", "month", "day"]
RECORDS = "value string, year string, month string, day string"


def dated(raw: DataFrame) -> DataFrame:
    """Documents with ``valid`` and their ``event_time``, each parsed once.

    They are stored before anything selects by the time or makes folder names from it: Spark would put the
    parse in place of every mention of it.
    """
    return cut_lineage(parse_payloads(raw).select("object_name", "payload", "received_at", "valid", "event_time"))


def land_raw(raw: DataFrame, zone: str) -> DataFrame:
    """Land ``raw`` rows into the raw zone at ``zone``; returns the rejected object names."""
    return land_dated(dated(raw), zone)


def land_dated(documents: DataFrame, zone: str) -> DataFrame:
    """Land documents whose time is known already, in the folder of their day; returns the names of those without one.

    Line breaks become spaces so that each document stays one record. Only the days being landed are read to
    see which objects are there already.
    """
    spark = documents.sparkSession
    y, m, d = partition_texts("event_time")
    landed = documents.where(F.col("event_time").isNotNull()).select(
        "object_name", "payload", "received_at", y.alias("year"), m.alias("month"), d.alias("day"))
    rejected = documents.where(F.col("event_time").isNull()).select("object_name")
    if path_exists(spark, zone):
        there = read_raw_zone(spark, zone).where(partition_filter(PARTS, touched_partitions(landed, PARTS)))
        landed = landed.join(there.select("object_name"), "object_name", "left_anti")
    record = F.concat_ws("\t", "object_name", F.coalesce(F.unix_micros("received_at").cast("string"), F.lit("")),
                         F.regexp_replace("payload", r"[\r\n]+", " "))
    (landed.select(record.alias("value"), *PARTS).hint("rebalance", *[F.col(p) for p in PARTS])
     .write.mode("append").partitionBy(*PARTS).text(zone))
    return rejected


def read_raw_zone(spark: SparkSession, zone: str) -> DataFrame:
    """The landed documents: ``object_name, payload, received_at`` and their ``year, month, day`` folder as text."""
    fields = F.split("value", "\t", 3)
    return spark.read.schema(RECORDS).text(zone).select(
        fields[0].alias("object_name"), fields[2].alias("payload"),
        F.timestamp_micros(fields[1].try_cast("long")).alias("received_at"), *PARTS)


def landed_rows(spark: SparkSession, zone: str) -> DataFrame:
    """What the raw zone holds, by object name: ``object_name, event_time, year, month, day``."""
    return parse_payloads(read_raw_zone(spark, zone)).select("object_name", "event_time", *PARTS)


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot documents stored one per file, line breaks included, as ``object_name, payload, received_at``.

    The file names the object, and its modification time counts as its arrival.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("object_name"), F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("received_at"))
