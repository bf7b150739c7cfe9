"""Every document is accounted for, and the entries that became facts are the rebuilt fact's rows."""

import datetime as dt

import pytest

from tickvault.operators.ingest import validate_raw_payloads
from tickvault.operators.lineage import payload_lineage
from tickvault.plans import queries as Q

T0 = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_facts_match_one_to_one(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    rows = Q.payload_lineage(spark, root).toPandas()
    assert set(rows.object_name) == {r[0] for r in Q._raw(spark, root).select("object_name").collect()}
    facts = Q.rebuild_facts_from_raw(spark, root).toPandas().fact_sk
    assert sorted(rows[rows.outcome == "fact"].price_sk) == sorted(facts)
    checked = validate_raw_payloads(Q._raw(spark, root)).toPandas()
    alone = dict(zip(rows.object_name, rows.outcome))
    assert {alone[x] for x in checked[~checked.valid].object_name} <= {"invalid"}
    assert {alone[x] for x in checked[checked.valid & checked.repeat_of.notna()].object_name} <= {"repeat"}
    assert (rows.price_sk.isna() == rows.outcome.isin(["no_key", "invalid", "repeat", "empty"])).all()


def test_each_outcome(spark):
    """Made-up documents for every way an entry can go."""
    def doc(*ids, ts=1767225600):
        return '{"data": [%s], "timestamp": %s}' % (", ".join('{"id": %s, "priceUsd": "1"}' % i for i in ids), ts)
    texts = {"a": doc('"btc"', '"btc"', '"new"', '""', "null"), "b": doc('"btc"', ts="1767225600 "), "c": doc(), "d": "{", "e": doc('"btc"', ts="null")}
    texts["f"] = texts["a"]
    raw = spark.createDataFrame([(k, v, T0) for k, v in texts.items()], "object_name string, payload string, received_at timestamp")
    history = spark.createDataFrame([("v", "btc", None, None, None, T0, T0, None)], "version_id string, asset_id string, symbol string, name string, "
                                    "explorer string, updated_at timestamp, valid_from timestamp, valid_to timestamp")
    got = sorted((r.object_name, r.asset_id or "", r.outcome) for r in payload_lineage(raw, history, T0).collect())
    assert got == [("a", "", "no_key"), ("a", "", "no_key"), ("a", "btc", "fact"), ("a", "btc", "superseded"), ("a", "new", "no_version"),
                   ("b", "btc", "superseded"), ("c", "", "empty"), ("d", "", "invalid"), ("e", "btc", "no_key"), ("f", "", "repeat")]
