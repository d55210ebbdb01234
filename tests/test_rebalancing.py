"""Transfer suggestions against a plain loop over small random stock."""

from __future__ import annotations

import datetime as dt
import random

from helpers import ts, write_tables
from shelfwatch.plans.rebalancing import transfer_suggestions

AS_OF = dt.date(2026, 7, 1)


def _expected(lots, outlets, units):
    """The same rules, lot by lot: {(lot, outlet): quantity}."""
    stock = sorted((l for l in lots if l["status"] == "active" and l["quantity_on_hand"] > 0 and l["expiry_date"] >= AS_OF
                    and l["deleted_at"] is None), key=lambda l: (l["expiry_date"], l["id"]))

    def can_sell(outlet, lot):
        return units.get((outlet, lot["product_id"]), 0) * ((lot["expiry_date"] - AS_OF).days + 1) // 90

    sold, surplus = {}, {}
    for lot in stock:
        pair = lot["location_id"], lot["product_id"]
        sells = min(lot["quantity_on_hand"], max(0, can_sell(pair[0], lot) - sold.get(pair, 0)))
        sold[pair] = sold.get(pair, 0) + sells
        surplus[lot["id"]] = lot["quantity_on_hand"] - sells
    promised, found = {}, {}
    for lot in stock:
        rooms = []
        for o in outlets:
            if o["organization_id"] != lot["organization_id"] or o["id"] == lot["location_id"] or not o["is_active"]:
                continue
            own = sum(l["quantity_on_hand"] for l in stock if (l["location_id"], l["product_id"]) == (o["id"], lot["product_id"]))
            rooms.append((-(can_sell(o["id"], lot) - own - promised.get((o["id"], lot["product_id"]), 0)), o["id"]))
        for room, outlet in sorted(rooms):
            given = min(surplus[lot["id"]], -room)
            if given > 0:
                surplus[lot["id"]] -= given
                promised[outlet, lot["product_id"]] = promised.get((outlet, lot["product_id"]), 0) + given
                found[lot["id"], outlet] = given
    return found


def test_suggestions_match_a_plain_loop(spark, scratch):
    rnd = random.Random(8)
    start = ts("2026-01-01T00:00:00Z")
    outlets = [{"id": f"{org}{i}", "organization_id": org, "name": "n", "code": f"c{i}", "kind": "retail", "created_at": start,
                "is_active": i != 4} for org in "ab" for i in range(5)]
    lots, moves, units = [], [], {}
    for i in range(120):
        outlet, product = rnd.choice(outlets), f"p{rnd.randint(0, 1)}"
        org = outlet["organization_id"]
        lots.append({"id": f"lot{i:03d}", "organization_id": org, "location_id": outlet["id"], "product_id": org + product,
                     "expiry_date": AS_OF + dt.timedelta(days=rnd.randint(-5, 150)), "expiry_precision": "day",
                     "quantity_on_hand": rnd.randint(0, 40), "quantity_reserved": 0, "quantity_received": 1,
                     "status": rnd.choice(["active"] * 5 + ["quarantined"]), "received_at": start, "source_kind": "manual",
                     "deleted_at": start if i % 17 == 0 else None})
        sale = rnd.choice([0, 0, rnd.randint(1, 120)])
        for seq, (delta, reason, when) in enumerate([(500, "receipt", start), (-sale, "sale", ts("2026-06-01T00:00:00Z"))]):
            moves.append({"id": f"m{i:03d}{seq}", "organization_id": org, "location_id": outlet["id"], "batch_id": lots[-1]["id"],
                          "product_id": org + product, "quantity_delta": delta, "reason": reason, "occurred_at": when,
                          "recorded_at": when, "seq": seq + 1})
        units[outlet["id"], org + product] = units.get((outlet["id"], org + product), 0) + sale
    tables = write_tables(spark, scratch, outlet=outlets, stock_lot=lots, stock_movement=moves)
    got = {(r.batch_id, r.to_location_id): r.quantity for r in transfer_suggestions(spark, tables).collect()}
    assert got == _expected(lots, outlets, units) and len(got) > 10


def test_nothing_to_suggest_without_stock(spark, scratch):
    assert transfer_suggestions(spark, write_tables(spark, scratch)).count() == 0
