"""Jobs that write: outputs land where promised and reruns add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shelfwatch.plans import  ledger_reports, quality, tenancy


class Stopped(Exception):
    """Stands for a lost driver in these tests."""


def stop_after(monkeypatch, module, name: str, calls: int) -> None:
    """Let ``module.name`` work ``calls`` times and then stop the job."""
    real, made = getattr(module, name), []

    def counted(*args):
        if len(made) == calls:
            raise Stopped
        made.append(name)
        return real(*args)

    monkeypatch.setattr(module, name, counted)


def test_append_ledger_twice_stores_each_id_once(spark, sf0001, scratch):
    from shelfwatch.sources.tables import read_table
    feed = read_table(spark, sf0001, "stock_movement")
    ledger, rejects = os.path.join(scratch, "ledger"), os.path.join(scratch, "rejects")
    ledger_reports.append_to_ledger(spark, feed, ledger, rejects)
    n = spark.read.parquet(ledger).count()
    v = ledger_reports.append_to_ledger(spark, feed, ledger, rejects)
    assert v.where("verdict = 'appended'").count() == 0
    assert spark.read.parquet(ledger).count() == n == spark.read.parquet(ledger).select("id").distinct().count()


def test_monthly_layout_round_trip(spark, sf0001, scratch):
    from shelfwatch.sources.tables import read_table
    path = os.path.join(scratch, "months")
    counts = {r.month: r.rows for r in ledger_reports.monthly_ledger_layout(spark, sf0001, path).collect()}
    distinct = read_table(spark, sf0001, "stock_movement").dropDuplicates(["id"])
    assert sum(counts.values()) == distinct.count()
    back = spark.read.parquet(path).drop("month")
    assert back.exceptAll(distinct.select(*back.columns)).count() == 0
    one = spark.read.parquet(path).where(F.col("month") == "2025_01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month" in plan
    assert one.count() == counts.get("2025_01", 0)


def test_quality_and_export_folders(spark, sf0001, scratch):
    paths = quality.write_checked_rows(spark, sf0001, os.path.join(scratch, "checked"))
    bad = spark.read.parquet(paths["stock_lot"])
    assert bad.where(F.size("violations") == 0).count() == 0
    org = tenancy.busiest_tenant(spark.read.parquet(os.path.join(sf0001, "stock_lot.parquet")))
    out = tenancy.write_tenant_export(spark, sf0001, os.path.join(scratch, "export"), org)
    counts = {r.table_name: r.rows for r in tenancy.tenant_export(spark, sf0001, org).collect()}
    for name, path in out.items():
        assert spark.read.parquet(path).count() == counts[name]
    lots = spark.read.parquet(out["stock_lot"])
    assert lots.where(F.col("organization_id") != org).count() == 0
    assert tenancy.tenant_export(spark, sf0001, "no-such-tenant").where("rows > 0").count() == 0
