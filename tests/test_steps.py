"""The jobs leave their tables and reports behind, not just a result."""

import datetime as dt
import os

import pytest

from tickvault.plans import queries as Q
from tickvault.plans.warehouse import SourceTestFailure
from tickvault.sources import lake


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


@pytest.mark.parametrize("job,table", [
    (Q.staged_prices, "staged_prices"), (Q.asset_history_step, "asset_history"), (Q.date_dimension, "date_dimension"),
    (Q.latest_price_fact, "latest_price_fact"), (Q.intraday_fact_full, "intraday_fact"), (Q.fact_schema_sync, "intraday_fact"),
    (Q.intraday_fact_incremental, "intraday_fact")], ids=lambda x: getattr(x, "__name__", ""))
def test_results_are_read_back_from_the_table(spark, data_dir, scratch, job, table):
    got = job(spark, f"{data_dir}/sf0.001", out=scratch)
    stored = lake.read_version(spark, f"{scratch}/{table}", schema=", ".join(f"`{n}` {t}" for n, t in got.dtypes))
    assert got.count() > 0 and same(got, stored)
    path = lake.latest_version_path(spark, f"{scratch}/{table}")
    assert any(d.startswith("date_key=") for d in os.listdir(path)) == (table == "intraday_fact")


def test_checks_come_with_the_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    Q.staged_prices(spark, root, out=scratch)
    assert same(Q.source_null_checks(spark, root), lake.read_version(spark, f"{scratch}/source_checks"))
    Q.latest_price_fact(spark, root, out=scratch)
    assert lake.read_version(spark, f"{scratch}/latest_price_tests").count() == 6
    checked = Q.validate_raw_payloads(spark, root, out=scratch)
    bad = lake.read_version(spark, f"{scratch}/quarantine")
    assert same(checked.where("not valid").select("object_name"), bad.select("object_name")) and bad.count() > 0


def test_quality_report_by_run(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = Q.silver_run_time(spark, root)
    grades = []
    for hours in (0, 30, 60, 60):
        report = Q.quality_report(spark, root, now=first + dt.timedelta(hours=hours), out=scratch)
        grades.append(report.where("check_name = 'freshness'").first().status)
    assert grades == ["pass", "warn", "error", "error"]
    assert lake.read_version(spark, f"{scratch}/quality_report").count() == 30  # a rerun replaces its rows
    assert Q.source_freshness(spark, root, first + dt.timedelta(hours=60)).first().status == "error"
    with pytest.raises(SourceTestFailure):
        Q.quality_report(spark, root, out=f"{scratch}/strict", strict=True)
    assert not lake.path_exists(spark, f"{scratch}/strict/latest_price_fact")
