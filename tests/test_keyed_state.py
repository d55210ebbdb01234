"""Streams fold many keys in one call and keep what each key remembers apart."""

from __future__ import annotations

import pandas as pd

from shelfwatch.streaming import jobs


class Remembered:
    """State of one group between micro-batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def folded(fold, state, columns, *rows):
    frames = [pd.DataFrame([row], columns=columns) for row in rows]
    return [tuple(r) for frame in fold((0,), iter(frames), state) for r in frame.itertuples(index=False)]


def test_totals_retract_each_lot_of_a_group():
    state, columns = Remembered(), ["id", "organization_id", "modified", "file", "row", "counted", "units"]
    assert folded(jobs._retract_and_add, state, columns, ("a", "t", 1, "f", 0, True, 5), ("b", "t", 1, "f", 1, True, 7)) == [("t", 2, 12)]
    assert folded(jobs._retract_and_add, state, columns, ("a", "t", 2, "g", 0, False, 5), ("b", "u", 2, "g", 1, True, 1)) == [
        ("t", -2, -12), ("u", 1, 1)]


def test_ledger_keeps_the_balances_of_a_group_of_lots_apart():
    columns = [*jobs._LEDGER_IN, "lot_ref", "lot_floor", "lot_stored_status"]

    def move(seq, lot, delta):
        return (f"m{seq}", lot, seq, "t", "o", "p", delta, "sale", pd.NaT, pd.NaT, lot, 0, "active")

    state = Remembered()
    assert [r[-3:] for r in folded(jobs._ledger_fold, state, columns, move(2, "b", 3), move(1, "a", 5))] == [
        ("accepted", 5, "active"), ("accepted", 3, "active")]
    later = folded(jobs._ledger_fold, state, columns, move(2, "b", 3), move(3, "b", -5), move(4, "a", -5))
    assert [(r[0], r[-3], r[-1]) for r in later] == [("m3", "insufficient_stock", "active"), ("m4", "accepted", "depleted")]


def test_receipts_of_a_group_conflict_only_within_their_identity():
    columns = ["_key", "id", "pre_code", "held", *(name for name, _ in jobs._RECEIPT_PASS)]

    def request(key, id_):
        given = {"_key": key, "id": id_, "held": False, "batch_number": "B1", "received_at": pd.Timestamp("2026-01-01")}
        return tuple(given.get(c) for c in columns)

    state = Remembered()
    assert [r[:2] for r in folded(jobs._decide_receipts, state, columns, request("x", "1"), request("y", "2"), request("x", "3"))] == [
        ("1", "accepted"), ("2", "accepted"), ("3", "conflict")]
    assert [r[:2] for r in folded(jobs._decide_receipts, state, columns, request("y", "2"), request("y", "4"))] == [("4", "conflict")]
