"""Plan checks: no Python in the hot paths, every window partitioned, scans pruned."""

import json
import re

import pytest

from tickvault.plans import queries as Q
from tickvault.operators import staging
from tickvault.sources import lake, raw, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    
    "current_signals_from_ticks", "market_status_by_asset", "asset_history_as_of", "asset_history_replay",
    "signal_transitions",
])
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            assert ", [], [" not in line  # partition spec never empty


def test_scans_read_only_needed_columns(spark, sf001):
    df = staging.staged_prices(tables.read_silver(spark, sf001))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert schemas == ["ReadSchema: struct<asset_id:string,price_usd:double,volume_usd_24h:double,"
                       "event_time:timestamp,processed_at:timestamp>"]
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(asset_id), Not(EqualTo(asset_id,))]" in text


def test_multiline_documents_and_publishing(spark, scratch):
    # made-up pretty-printed documents, one per file
    docs = [{"data": [{"id": "a", "priceUsd": "1"}], "timestamp": 1767225600000},
            {"data": [], "timestamp": 1767229200}]
    import os
    os.makedirs(f"{scratch}/docs")
    for i, d in enumerate(docs):
        with open(f"{scratch}/docs/d{i}.json", "w") as fh:
            fh.write(json.dumps(d, indent=2))
    got = raw.scan_documents(spark, f"{scratch}/docs")
    assert got.count() == 2
    from tickvault.operators import ingest
    checked = ingest.validate_raw_payloads(got).collect()
    assert all(r.valid for r in checked) and sorted(r.asset_count for r in checked) == [0, 1]
    view = lake.publish(got, "landed_docs")
    assert spark.sql("SELECT count(*) FROM landed_docs").first()[0] == 2 and view is got
    table = lake.publish(got.select("object_name"), "landed_names", kind="table", path=f"{scratch}/names")
    assert table.count() == 2
