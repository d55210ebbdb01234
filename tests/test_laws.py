"""Laws over whole tables: paging, conservation, tenant independence, and odd rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import ledger_reports, listing
from shelfwatch.sources.tables import read_table


def test_following_next_keys_concatenates_to_the_full_order(spark, sf0001):
    full = {}
    for r in listing.offset_page_lots(spark, sf0001, offset=0, limit=100_000).collect():
        full.setdefault(r.organization_id, []).append((r.position, r.batch_id))
    tenant = max(full, key=lambda k: len(full[k]))
    want = [b for _, b in sorted(full[tenant])]
    got, after = [], None
    while True:
        page = sorted(listing.list_lots_page(spark, sf0001, limit=37, after=after)
                      .where(F.col("organization_id") == tenant).collect(), key=lambda r: r.position)
        got += [r.batch_id for r in page]
        if not page or not page[-1].has_more:
            break
        assert page[-1].next_after_id == page[-1].batch_id
        after = (page[-1].effective_expiry_date, page[-1].next_after_id)
    assert got == want


def test_accepted_plus_refused_is_the_distinct_feed(spark, sf0001):
    feed = read_table(spark, sf0001, "stock_movement").select("id").distinct().count()
    v = ledger_reports.movement_verdicts(spark, sf0001)
    assert v.count() == feed == v.select("movement_id").distinct().count()
    assert v.where((F.col("verdict") == "accepted") != F.col("balance_after").isNotNull()).count() == 0
    assert v.where(F.col("balance_after") < 0).count() == 0


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scales")
    return path


def test_odd_rows_keep_the_ledger_laws(spark, odd):
    v = ledger_reports.verdicts(spark, odd)
    distinct = read_table(spark, odd, "stock_movement").select("id").distinct().count()
    assert v.count() == distinct
    bal = ledger_reports.apply_ledger(spark, odd)
    assert bal.where(F.col("quantity_on_hand") < 0).count() == 0
    sums = dict(v.where(F.col("verdict") == "accepted").groupBy("batch_id").agg(F.sum("quantity_delta")).collect())
    for r in bal.collect():
        assert r.quantity_on_hand == sums.get(r.batch_id, 0)
