"""Bounded labelled samples for fitting, kept apart from held-out rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """A fixed quarter of all keys that no model learns from."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> pa.Table:
    """Texts and labels of at most ``most`` rows of ``labels`` (doc_id, label), the same ones in every run."""
    picked = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.where("text is not null").join(F.broadcast(picked), "doc_id")
    return rows.select("text", "label").orderBy(F.xxhash64("text"), "label").toArrow()
