"""Exact copies against a plain grouping of the same texts, over several arrivals and with digests that clash."""

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose
from tickvault.llm.copies import exact_copies, same_text

CAPITALS = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def expected(rows):
    """(doc_id, keep_id, group_size) of every row."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(CAPITALS), []).append(doc_id)
    return sorted((i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids if i is not None)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size) for r in df.collect() if r.doc_id is not None)


def write(spark, rows, path, mode="append"):
    spark.createDataFrame([(i, t, None, "s", 0.5, "h") for i, t in rows], SCHEMA).repartition(2).write.mode(mode).parquet(path)


ROWS = [(i, t) for i, t in enumerate(["Same Text", "same text", "same text ", "", None, "ÄRGER", "ärger", "ÄRGEr", prose(1, 30_000), prose(1, 30_000)])]


@pytest.mark.parametrize("digest", ["all of it", "one digit"])
def test_copies_over_two_arrivals(spark, scratch, digest):
    options = {} if digest == "all of it" else {"digest": lambda t: F.substring(F.sha2(t, 256), 1, 1)}
    first, second = ROWS[::2], ROWS[1::2] + [(20 + i, "many") for i in range(40)]
    write(spark, first, f"{scratch}/docs")
    assert found(exact_copies(spark, f"{scratch}/docs", f"{scratch}/state", **options)) == expected(first)
    write(spark, second, f"{scratch}/docs")
    both = exact_copies(spark, f"{scratch}/docs", f"{scratch}/state", **options)
    assert found(both) == expected(first + second)
    assert both.where("kept").count() == len({(t or "").translate(CAPITALS) for _, t in first + second})
    assert both.where("kept and doc_id <> keep_id").isEmpty()


def test_repeated_rows_null_keys_and_no_rows(spark, scratch):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None)]
    write(spark, rows, f"{scratch}/docs")
    got = exact_copies(spark, f"{scratch}/docs", f"{scratch}/state")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got.collect()) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True)]
    write(spark, [], f"{scratch}/none")
    assert exact_copies(spark, f"{scratch}/none", f"{scratch}/none-state").count() == 0


def test_only_ascii_case_is_ignored(spark):
    rows = spark.createDataFrame([("ABC z",), ("ÀB İ",), (None,)], "t string")
    assert [r[0] for r in rows.select(same_text(F.col("t"))).collect()] == ["abc z", "Àb İ", ""]


def test_settings_are_put_back(spark, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    write(spark, [(1, "a")], f"{scratch}/docs")
    exact_copies(spark, f"{scratch}/docs", f"{scratch}/state").count()
    assert spark.conf.get(name, None) == before
