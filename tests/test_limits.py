"""Answers that must not depend on size, arrival order or width, and reports worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import d, ts, write_tables
from shelfwatch.plans import ledger_reports, listing, tenancy
from shelfwatch.plans.csv_import import stage_csv_upload
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import jobs


def _lot(i, org="o1", **more):
    return {"id": f"lot-{i}", "organization_id": org, "location_id": "out-1", "product_id": "p1", "batch_number": f"B{i}",
            "expiry_date": d("2026-07-20"), "expiry_precision": "day", "quantity_on_hand": 10, "quantity_reserved": 0,
            "quantity_received": 10, "unit_cost_minor": 100, "currency": "NGN", "status": "active",
            "received_at": ts("2026-01-01T00:00:00Z"), "source_kind": "manual", **more}


def test_no_tenant_exports_nothing(spark, sf0001):
    for nobody in (None, "no-such-tenant"):
        assert tenancy.tenant_export(spark, sf0001, organization_id=nobody).agg(F.sum("rows")).first()[0] == 0
    assert tenancy.tenant_export(spark, sf0001).agg(F.sum("rows")).first()[0] > 0


def test_csv_columns_far_to_the_right_are_read(spark, scratch):
    os.makedirs(os.path.join(scratch, "o1"))
    with open(os.path.join(scratch, "o1", "wide.csv"), "w") as f:
        f.write(",".join([*(f"col{i}" for i in range(69)), "qty"]) + "\n" + "," * 69 + "42\n")
    folder = write_tables(spark, os.path.join(scratch, "tables"))
    staged = stage_csv_upload(spark, os.path.join(scratch, "o1"), {"quantity": "qty"}, read_table(spark, folder, "product"),
                              read_table(spark, folder, "outlet"))
    assert [r.raw["quantity"] for r in staged.select("raw").collect()] == ["42"]


def test_hourly_dispensing_counts_files_delivered_newest_first(spark, scratch):
    path = os.path.join(scratch, "in", "stock_movement.parquet")
    schema = read_table(spark, write_tables(spark, os.path.join(scratch, "t")), "stock_movement").schema
    for i, month in enumerate((12, 6, 1)):
        row = {"id": f"m{i}", "location_id": "out-1", "batch_id": "lot-1", "quantity_delta": -2, "reason": "dispense",
               "occurred_at": ts(f"2025-{month:02}-01T10:15:00Z"), "seq": i}
        spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).coalesce(1).write.mode("append").parquet(path)
    out = os.path.join(scratch, "out")
    jobs.run_stream_hourly_dispense(spark, os.path.join(scratch, "in"), out, os.path.join(scratch, "ck"), max_files=1).awaitTermination()
    hours = {r.window_start.month for r in jobs.read_epochs(spark, out, jobs.HOURLY_OUT).collect()}
    assert hours == {1, 6, 12}


def test_ledger_reads_only_the_columns_it_needs(spark, sf0001):
    for query in (ledger_reports.movement_verdicts, ledger_reports.lot_snapshot):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.split("\n") if "FileScan" in line and "quantity_delta" in line]
        assert scans and not any(name in scan for scan in scans for name in ("notes", "actor_id", "recorded_at", "reason"))


def test_roster_lists_owners_first_then_names(spark, scratch):
    people = [("a", "Zoe", "owner"), ("b", "Ada", "viewer"), ("c", "Bo", "staff"), ("d", "Al", "staff"), ("e", "Eve", "admin")]
    folder = write_tables(spark, scratch, app_user=[{"id": i, "name": n} for i, n, _ in people],
                          membership=[{"id": f"m{i}", "organization_id": "o1", "user_id": i, "role": r} for i, _, r in people])
    rows = sorted(listing.staff_roster(spark, folder, viewer="c").collect(), key=lambda r: r.position)
    assert [r.name for r in rows] == ["Zoe", "Eve", "Al", "Bo", "Ada"]
    assert [r.name for r in rows if r.is_you] == ["Bo"]
