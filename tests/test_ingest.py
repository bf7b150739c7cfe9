"""Raw documents to silver, checked against a plain-Python reading of the same documents."""

import datetime as dt
import json
import math
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickvault.operators import ingest
from tickvault.plans import warehouse
from tickvault.sources.lake import read_partitioned
from tickvault.sources import raw as raw_zone
from tickvault.sources.silver import read_silver_table
from tickvault.streaming.ingest import ingest_batch

UTC = dt.timezone.utc
FIELDS = ["id", "symbol", "name", "rank", "supply", "maxSupply", "priceUsd", "marketCapUsd",
          "volumeUsd24Hr", "changePercent24Hr", "vwap24Hr", "explorer"]


def _doc(text):
    try:
        d = json.loads(text)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _epoch(ts):
    if ts is None:
        return None
    if ts > 10**10:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)


def brute_validate(raw: pd.DataFrame) -> pd.DataFrame:
    raw = raw.sort_values(["received_at", "object_name"])
    first = {}
    out = []
    for r in raw.itertuples():
        first.setdefault(r.payload, r.object_name)
    for r in raw.itertuples():
        d = _doc(r.payload)
        valid = d is not None
        ts = d.get("timestamp") if valid else None
        ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63 else None
        et = _epoch(ts)
        data = d.get("data") if valid else None
        count = (len(data) if isinstance(data, list) else 0) if valid else None
        m = re.search(r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/", r.object_name)
        fd = dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
        out.append((r.object_name, valid, ts, et, count,
                    None if first[r.payload] == r.object_name else first[r.payload],
                    None if et is None else fd == et.date()))
    return pd.DataFrame(out, columns=["object_name", "valid", "ts_raw", "event_time", "asset_count",
                                      "repeat_of", "folder_date_ok"])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_validation_matches_plain_python(spark, data_dir, table_set):
    raw = spark.read.parquet(f"{data_dir}/{table_set}/raw_payloads.parquet")
    got = ingest.validate_raw_payloads(raw).toPandas().set_index("object_name").sort_index()
    exp = brute_validate(raw.toPandas()).set_index("object_name").sort_index()
    assert list(got.index) == list(exp.index)
    for c in ["valid", "ts_raw", "asset_count", "repeat_of", "folder_date_ok"]:
        g = [None if pd.isna(v) else v for v in got[c].tolist()]
        e = [None if pd.isna(v) else v for v in exp[c].tolist()]
        assert g == e, c
    g = [None if pd.isna(v) else pd.Timestamp(v).to_pydatetime().replace(tzinfo=None) for v in got["event_time"]]
    e = [None if pd.isna(v) else pd.Timestamp(v).to_pydatetime() for v in exp["event_time"]]
    assert g == e


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _num(v):
    t = _text(v)
    if t is None:
        return None
    try:
        return float(t.strip()) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*", t) else None
    except ValueError:
        return None


def brute_silver(raw: pd.DataFrame) -> list[tuple]:
    checked = brute_validate(raw)
    keep = set(checked[(checked.valid) & (checked.repeat_of.isna())].object_name)
    rows = []
    for r in raw.itertuples():
        if r.object_name not in keep:
            continue
        d = _doc(r.payload)
        for e in d.get("data") or []:
            e = e if isinstance(e, dict) else {}
            rank = _text(e.get("rank"))
            rank = int(rank.strip()) if rank is not None and re.fullmatch(r"\s*[+-]?\d+\s*", rank) else None
            rows.append((r.object_name, _text(e.get("id")), rank, _num(e.get("priceUsd")),
                         _num(e.get("changePercent24Hr"))))
    return rows


def test_silver_rows_match_plain_python(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_payloads.parquet")
    now = dt.datetime(2026, 2, 1)
    rows, _ = ingest.ingest_snapshots(raw, now)
    got = sorted(
        ((r.snapshot_id, r.asset_id, r.rank, r.price_usd, r.change_percent_24h)
         for r in rows.select("snapshot_id", "asset_id", "rank", "price_usd", "change_percent_24h").collect()),
        key=repr)
    exp = sorted(brute_silver(raw.toPandas()), key=repr)
    assert len(got) == len(exp)

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return a == b

    bad = [(g, e) for g, e in zip(got, exp) if not all(same(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]


def test_performance_rank_ties_and_nulls(spark):
    rows = [("s1", "a", 5.0), ("s1", "b", 5.0), ("s1", "c", 1.0), ("s1", "d", None), ("s2", "e", 1.0)]
    df = spark.createDataFrame(rows, "snapshot_id string, asset_id string, change_percent_24h double")
    got = {r.asset_id: r.r for r in df.select("asset_id", ingest.performance_rank().alias("r")).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 1}


def test_one_payload_and_epoch_units(spark):
    # made up for the test: two invented assets with most fields absent, and a time in seconds
    doc = json.dumps({"data": [{"id": "zephyr", "rank": "7", "vwap24Hr": "0.25"}, {"priceUsd": 12.5, "id": "aldane"}],
                      "timestamp": 987654321})
    raw = spark.createDataFrame([("raw/year=2001/month=04/day=19/a.json", doc, dt.datetime(2026, 1, 1))],
                                "object_name string, payload string, received_at timestamp")
    rows, bad = ingest.ingest_snapshots(raw, dt.datetime(2026, 1, 1))
    out = rows.orderBy("asset_id").collect()
    assert [r.asset_id for r in out] == ["aldane", "zephyr"]
    assert (out[0].price_usd, out[0].symbol, out[1].rank, out[1].vwap_24h) == (12.5, None, 7, 0.25)
    assert out[0].event_time == dt.datetime(2001, 4, 19, 4, 25, 21)
    assert bad.count() == 0
    for epoch, expected in [(10000000000, dt.datetime(2286, 11, 20, 17, 46, 40)),
                            (10000000001, dt.datetime(1970, 4, 26, 17, 46, 40, 1000)),
                            (1773706327123, dt.datetime(2026, 3, 17, 0, 12, 7, 123000))]:
        assert _epoch(epoch) == expected
        d = json.dumps({"data": [], "timestamp": epoch})
        r = spark.createDataFrame([("x", d, dt.datetime(2026, 1, 1))],
                                  "object_name string, payload string, received_at timestamp")
        assert ingest.validate_raw_payloads(r).first().event_time == expected


def test_landing_is_idempotent_and_rejects_unusable_documents(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/raw_payloads.parquet")
    zone = f"{scratch}/raw"
    landed, rejected = warehouse.land_payloads(raw, zone)
    n_text = spark.read.text(zone).count()
    checked = ingest.validate_raw_payloads(raw)
    assert landed.count() == checked.where("event_time IS NOT NULL").count() == n_text
    assert rejected.count() == checked.where("event_time IS NULL").count()
    warehouse.land_payloads(raw, zone)
    assert spark.read.text(zone).count() == n_text
    one = landed.where("year IS NOT NULL").first()
    assert len(one.month) == 2 and len(one.day) == 2
    texts = {r.payload for r in raw_zone.read_raw_zone(spark, zone).collect()}
    originals = {r.payload.replace("\r\n", " ").replace("\n", " ").replace("\r", " ")
                 for r in raw.join(landed.select("object_name"), "object_name").collect()}
    assert {re.sub(" +", " ", t) for t in texts} == {re.sub(" +", " ", t) for t in originals}


def test_landing_goes_on_after_a_stop_halfway(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/raw_payloads.parquet")
    landed, _ = warehouse.land_payloads(raw.where(F.crc32("object_name") % 2 == 0), f"{scratch}/raw")
    part = landed.count()
    again, _ = warehouse.land_payloads(raw, f"{scratch}/raw")
    assert 0 < part < again.count() == again.select("object_name").distinct().count()
    back = raw_zone.read_raw_zone(spark, f"{scratch}/raw").join(raw.select("object_name", F.col("received_at").alias("r")), "object_name")
    assert back.where("received_at <=> r").count() == again.count()


def test_rerunning_ingest_replaces_rows(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/raw_payloads.parquet")
    now = dt.datetime(2026, 2, 1)
    first = warehouse.ingest_payloads(raw, now, f"{scratch}/silver", f"{scratch}/q").count()
    again = warehouse.ingest_payloads(raw, now, f"{scratch}/silver", f"{scratch}/q").count()
    assert first == again > 0
    assert read_partitioned(spark, f"{scratch}/q").count() == ingest.validate_raw_payloads(raw).where("NOT valid").count()


def test_fail_fast_stops_on_the_first_invalid_document(spark):
    # made-up documents: one well formed, one cut off mid-way
    rows = [("raw/year=2026/month=01/day=01/a.json", '{"data": [], "timestamp": 1767225600}', dt.datetime(2026, 1, 1, 1)),
            ("raw/year=2026/month=01/day=01/b.json", '{"data": [{"id": "x"', dt.datetime(2026, 1, 1, 2))]
    raw = spark.createDataFrame(rows, "object_name string, payload string, received_at timestamp")
    assert ingest.validate_raw_payloads(raw).where("NOT valid").count() == 1
    with pytest.raises(ingest.InvalidPayload, match="b.json"):
        ingest.validate_raw_payloads(raw, fail_fast=True)


def test_only_single_well_formed_objects_are_valid(spark):
    # made-up documents, most of them deliberately malformed
    texts = {'{"a":1} {"b":2}': False, '{"a":1} x': False, '{"a": NaN}': False, '{"a":1}}': False,
             '[{"a":1}]': False, '{"a":1},{"b":2}': False, '  {"data": [], "timestamp": 5}\n ': True,
             '{"data": [{"id": "x"}]}': True}
    rows = [(f"o{i}", t, dt.datetime(2026, 1, 1)) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "object_name string, payload string, received_at timestamp")
    got = {r.object_name: r.valid for r in ingest.validate_raw_payloads(raw).collect()}
    assert [got[f"o{i}"] for i in range(len(texts))] == list(texts.values())


def test_no_document_text_is_shuffled(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_payloads.parquet")
    checked = ingest.with_repeats(ingest.parse_payloads(raw), raw)
    assert checked.where("repeat_of is not null").count() > 0
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_seen_texts_take_few_files_and_old_folders_count(spark, scratch):
    now, seen = dt.datetime(2026, 1, 1, 12), f"{scratch}/seen"
    # made-up documents of one asset each
    docs = spark.range(400).select(
        F.format_string("raw/year=2026/month=01/day=01/made-up-%d.json", "id").alias("object_name"),
        F.format_string('{"timestamp": 1767268800000, "data": [{"id": "made-up-%d", "priceUsd": "1"}]}', "id").alias("payload"),
        F.lit(now).alias("received_at")).repartition(8)
    known = docs.where("object_name like '%-7.json'").select(F.sha2("payload", 256).alias("_hash"))
    known.withColumn("_part", F.substring("_hash", 1, 2)).write.partitionBy("_part").parquet(seen)
    for _ in range(2):
        ingest_batch(docs, now, f"{scratch}/silver", f"{scratch}/quarantine", seen)
        assert read_silver_table(spark, f"{scratch}/silver").count() == 399
    assert len(list(Path(seen).rglob("*.parquet"))) <= 1 + 16


def test_landing_parses_each_document_once(spark, scratch):
    """What selects by a document's time must read it, not parse the text again for every mention."""
    made_up = [("a", '{"data": [], "timestamp": 1767571200000}', dt.datetime(2026, 1, 5)), ("b", "{", dt.datetime(2026, 1, 5)), ("c", None, None)]
    rejected = raw_zone.land_raw(spark.createDataFrame(made_up, "object_name string, payload string, received_at timestamp"), f"{scratch}/raw")
    assert "variant" not in rejected._jdf.queryExecution().optimizedPlan().toString().lower()
    assert {r.object_name for r in rejected.collect()} == {"b", "c"}
    assert [r.object_name for r in raw_zone.landed_rows(spark, f"{scratch}/raw").collect()] == ["a"]
