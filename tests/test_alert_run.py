"""The nightly alert run: all kinds at once, never twice, also after an interruption."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import spark_rows, ts, write_tables
from shelfwatch.plans import  duplicates

FIRST, SECOND = ts("2026-07-01T02:00:00Z"), ts("2026-07-02T02:00:00Z")


def test_duplicate_products_follow_chains_of_any_length(spark, scratch):
    base = {"organization_id": "o", "created_at": FIRST, "storage_condition": "ambient", "is_controlled": False}
    # A chain whose neighbours share a barcode and a name in turn.
    chain = [dict(base, id=f"c{i:02d}", name=f" Näme {(i + 1) // 2} " if i % 2 else f"NÄME {(i + 1) // 2}", barcode=f"{i // 2} " if i % 2 else str(i // 2))
             for i in range(40)]
    others = [dict(base, id="x1", name="Name 1", barcode=""), dict(base, id="x2", name="", barcode=" "), dict(base, id="x3", name="\u00a0été"),
              dict(base, id="x4", name="ÉTÉ "), dict(base, id="x5", name="NÄME 1", organization_id="p"),
              dict(base, id="a1", name="Näme 3", deleted_at=FIRST), dict(base, id="d1", name="one", catalog_id="k"), dict(base, id="d2", name="two", barcode="77")]
    drugs = [{"id": "k", "generic_name": "g", "gtin": "77"}]
    tables = write_tables(spark, scratch, product=chain + others, drug_catalog=drugs)
    got = spark_rows(duplicates.duplicate_products(spark, tables), ["product_id", "organization_id", "group_id", "group_size"])
    want = [(p["id"], "o", "c00", 40) for p in chain] + [("x3", "o", "x3", 2), ("x4", "o", "x3", 2), ("d1", "o", "d1", 2), ("d2", "o", "d1", 2)]
    assert got == sorted(want, key=repr)
