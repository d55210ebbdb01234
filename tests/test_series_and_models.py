"""Daily stock against a plain loop; the forecast and the risk model against outcomes they have not seen."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import ts, write_tables
from shelfwatch.plans import ledger_reports, models
from shelfwatch.sources.tables import Tables


def test_daily_series_matches_a_plain_loop(spark, scratch):
    rnd, end = random.Random(4), dt.date(2026, 6, 30)
    lots = [{"id": f"lot{i}", "organization_id": "o", "location_id": f"L{i % 2}", "product_id": "P", "expiry_date": end,
             "expiry_precision": "day", "quantity_on_hand": 0, "quantity_reserved": 0, "quantity_received": 1, "status": "active",
             "received_at": ts("2026-05-01T00:00:00Z"), "source_kind": "manual"} for i in range(4)]
    moves = []
    for seq in range(60):
        when = ts("2026-05-20T00:00:00Z") + dt.timedelta(hours=rnd.randint(0, 24 * 45))
        moves.append({"id": f"m{seq:02d}", "organization_id": "o", "location_id": "L0", "batch_id": f"lot{seq % 4}", "product_id": "P",
                      "quantity_delta": rnd.randint(1, 9), "reason": "receipt", "occurred_at": when, "recorded_at": when, "seq": seq})
    want = {}
    for outlet in ("L0", "L1"):
        mine = [(m["occurred_at"].date(), m["quantity_delta"]) for m in moves if int(m["batch_id"][3:]) % 2 == int(outlet[1])]
        day = min(mine)[0]
        while day <= end:
            want[outlet, day] = sum(delta for at, delta in mine if at <= day)
            day += dt.timedelta(days=1)
    rows = ledger_reports.daily_stock_series(spark, write_tables(spark, scratch, stock_lot=lots, stock_movement=moves)).collect()
    assert {(r.location_id, r.day): r.closing_on_hand for r in rows} == want and len(rows) == len(want)


def test_forecast_beats_last_months_rate(spark, sf001):
    sold = Tables(spark, sf001).stock_movement.dropDuplicates(["id"]).where("reason in ('dispense', 'sale') and quantity_delta < 0")

    def units(start: str, end: str, name: str):
        return (sold.where(F.col("occurred_at").between(F.lit(ts(start)), F.lit(ts(end)))).groupBy("location_id", "product_id")
                .agg(F.sum(-F.col("quantity_delta")).alias(name)))

    key = ["location_id", "product_id"]
    both = (models.demand_forecast(spark, sf001).join(units("2026-06-01T00:00:00Z", "2026-06-30T23:59:59.999999Z", "june"), key, "left")
            .join(units("2026-05-01T00:00:00Z", "2026-05-31T23:59:59.999999Z", "may"), key, "left").fillna(0))
    ours, naive = both.agg(F.sum(F.abs(F.col("forecast_units") - F.col("june"))),
                           F.sum(F.abs(F.col("may") * 30 / 31 - F.col("june")))).first()
    assert 0 < ours <= naive


def test_risk_model_ranks_lots_written_off_later(spark, sf001):
    lost = {r.batch_id for r in Tables(spark, sf001).stock_movement.where("reason = 'expiry_writeoff'").select("batch_id").distinct().collect()}
    scored = sorted((r.risk, r.batch_id in lost) for r in models.writeoff_risk_model(spark, sf001).collect())
    ranks = [i for i, (_, written_off) in enumerate(scored) if written_off]
    n = len(ranks)
    assert (sum(ranks) - n * (n - 1) / 2) / (n * (len(scored) - n)) >= 0.7
