"""Physical plan properties that matter at scale."""

from __future__ import annotations

from shelfwatch.plans import  ledger_reports, listing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_tenant_top_k_limits_before_the_shuffle(spark, sf0001):
    for df in (listing.expiry_scan(spark, sf0001), listing.list_lots_page(spark, sf0001),
               listing.offset_page_lots(spark, sf0001)):
        assert "WindowGroupLimit" in _plan(df)


def test_ledger_reads_and_shuffles_the_feed_once(spark, sf0001):
    plan = _plan(ledger_reports.movement_verdicts(spark, sf0001))
    assert plan.count("stock_movement.parquet") == 1
    assert plan.count("Exchange hashpartitioning(batch_id") == 1
    assert "MapInArrow" in plan


def test_keyset_predicate_is_an_expanded_or(spark, sf0001):
    import datetime as dt
    plan = _plan(listing.list_lots_page(spark, sf0001, after=(dt.date(2026, 7, 1), "0190")))
    assert "struct(" not in plan.split("Filter")[1].split("\n")[0]
