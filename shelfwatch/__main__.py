"""Run a nightly or batch job: ``spark-submit -m shelfwatch <job> <tables folder> <output folder>``.

Jobs that write take an output folder (on shared storage); report jobs write
their result there as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

JOBS = {
    "apply-ledger": "shelfwatch.plans.ledger_reports:run_apply_ledger",
    "publish-lot-snapshot": "shelfwatch.plans.ledger_reports:publish_lot_snapshot",
    "receive-stock": "shelfwatch.plans.ingest:run_receive_stock",
    "adjust-stock": "shelfwatch.plans.ingest:run_adjust_stock",
    "ingest-products": "shelfwatch.plans.ingest:run_ingest_products",
    "onboard-tenants": "shelfwatch.plans.ingest:run_onboarding",
    "check-rows": "shelfwatch.plans.quality:write_checked_rows",
    "expiry-scan": "shelfwatch.plans.alerts:run_expiry_scan",
    "recall-hits": "shelfwatch.plans.alerts:write_recall_hits",
    "monthly-ledger-layout": "shelfwatch.plans.ledger_reports:monthly_ledger_layout",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    parser.add_argument("job", help="a job name, or module:function of a report (spark, tables) -> DataFrame")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="output folder")
    args = parser.parse_args(argv)

    from shelfwatch.session import build_session

    spark = build_session(f"shelfwatch-{args.job}")
    target = JOBS.get(args.job, args.job)
    module, _, name = target.partition(":")
    fn = getattr(importlib.import_module(module), name)
    result = fn(spark, args.tables, args.output) if args.job in JOBS else fn(spark, args.tables)
    if hasattr(result, "write"):
        result.write.mode("errorifexists").parquet(args.output)
    print(result if not hasattr(result, "write") else args.output)


if __name__ == "__main__":
    main()
