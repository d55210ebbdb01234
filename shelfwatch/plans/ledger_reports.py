"""Ledger jobs and reports: verdicts, balances, history and flow summaries.

Everything that needs to know whether a movement was accepted starts from
``movement_verdicts_of``; the reports then aggregate accepted rows with plain
DataFrame operations.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import date_lit, instant_lit, utc_date, utc_month
from shelfwatch.functions.predicates import distinct_by_id
from shelfwatch.operators.ledger import (
    ACCEPTED, accepted_movements, lot_balances, movement_verdicts_of, running_balance_of,
)
from shelfwatch.operators.lots import with_effective_expiry
from shelfwatch.session import fresh_dir
from shelfwatch.sources import fs
from shelfwatch.sources.sinks import append_rows, publish_snapshot, row_fingerprint, stored_rows, write_monthly
from shelfwatch.sources.tables import Tables

SERIES_END = dt.date(2026, 6, 30)


def _zero():
    return F.lit(0).cast("long")


def verdicts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """All distinct proposed movements with verdict and balance, the lot's columns, and the movement ``columns`` named."""
    t = Tables(spark, tables_dir)
    return movement_verdicts_of(t.stock_movement, t.stock_lot, columns=columns)


def movement_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every proposed movement's verdict and, when accepted, the balance right after it."""
    return verdicts(spark, tables_dir).select(
        F.col("id").alias("movement_id"), "batch_id", "seq", "verdict", "balance_after")


def apply_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lot's new balance, status and counts after applying the proposed feed."""
    t = Tables(spark, tables_dir)
    lots = t.stock_lot.select("id", "status")
    v = movement_verdicts_of(t.stock_movement, t.stock_lot, columns=())
    return (lot_balances(lots, v)
            .select(F.col("id").alias("batch_id"), F.col("ledger_on_hand").alias("quantity_on_hand"),
                    F.col("ledger_status").alias("status"), "accepted_count", "rejected_count"))


def lot_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lot snapshot every report reads: ledger balance and status, effective expiry."""
    t = Tables(spark, tables_dir)
    lots = t.stock_lot
    v = movement_verdicts_of(t.stock_movement, lots, columns=())
    snap = with_effective_expiry(lot_balances(lots, v), t.product, t.drug_catalog)
    return snap.select(
        F.col("id").alias("batch_id"), "organization_id", "location_id", "product_id",
        "batch_number", "expiry_date", "effective_expiry_date",
        F.col("ledger_on_hand").alias("quantity_on_hand"), F.col("ledger_status").alias("status"),
        "unit_cost_minor", "currency", "deleted_at")


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unguarded running balance per lot of an already accepted ledger."""
    return (running_balance_of(Tables(spark, tables_dir).stock_movement)
            .select(F.col("id").alias("movement_id"), "batch_id", "seq", "balance_after"))


def balance_as_of(spark: SparkSession, tables_dir: str,
                  at: dt.datetime | str = "2026-03-31T23:59:59.999999Z",
                  known_at: dt.datetime | str = "2026-04-30T23:59:59.999999Z") -> DataFrame:
    """Each lot's balance at an event time, as known at a record time (bitemporal)."""
    return (accepted_movements(verdicts(spark, tables_dir, "occurred_at", "recorded_at"))
            .where((F.col("occurred_at") <= instant_lit(at)) & (F.col("recorded_at") <= instant_lit(known_at)))
            .groupBy("batch_id")
            .agg(F.sum("quantity_delta").alias("balance"), F.count(F.lit(1)).alias("movements")))


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots whose cached on-hand quantity disagrees with the ledger's balance."""
    t = Tables(spark, tables_dir)
    lots = t.stock_lot.select("id", "status", "quantity_on_hand")
    b = lot_balances(lots, movement_verdicts_of(t.stock_movement, t.stock_lot, columns=()))
    return (b.where(F.col("quantity_on_hand") != F.col("ledger_on_hand"))
            .select(F.col("id").alias("batch_id"), F.col("quantity_on_hand").alias("cached_on_hand"),
                    F.col("ledger_on_hand").alias("ledger_on_hand"),
                    (F.col("quantity_on_hand") - F.col("ledger_on_hand")).alias("drift")))


def movement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lot's movements in event order with the acting user's name."""
    t = Tables(spark, tables_dir)
    m = distinct_by_id(t.stock_movement).select("id", "batch_id", "occurred_at", "quantity_delta",
                                                "reason", "actor_id")
    users = t.app_user.select(F.col("id").alias("_uid"), F.col("name").alias("actor_name"))
    w = Window.partitionBy("batch_id").orderBy("occurred_at", "id")
    return (m.join(users, m["actor_id"] == users["_uid"], "left")
            .select(F.col("id").alias("movement_id"), "batch_id",
                    F.row_number().over(w).alias("position"), "occurred_at", "quantity_delta",
                    "reason", "actor_name"))


def late_movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late movements reach the ledger, per outlet and month of recording."""
    m = distinct_by_id(Tables(spark, tables_dir).stock_movement)
    lag_us = F.unix_micros("recorded_at") - F.unix_micros("occurred_at")
    return (m.groupBy("organization_id", "location_id", utc_month("recorded_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.count(F.when(lag_us > F.lit(24 * 3_600_000_000), F.lit(1))).alias("late_movements"),
                 (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours")))


def ledger_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted stock flows per tenant, outlet (as on the movement), month and reason."""
    d = F.col("quantity_delta")
    return (accepted_movements(verdicts(spark, tables_dir, "organization_id", "location_id", "occurred_at", "reason"))
            .groupBy("organization_id", "location_id", utc_month("occurred_at").alias("month"), "reason")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.coalesce(F.sum(F.when(d > 0, d)), _zero()).alias("units_in"),
                 F.coalesce(F.sum(F.when(d < 0, -d)), _zero()).alias("units_out")))


def daily_stock_series(spark: SparkSession, tables_dir: str, end: dt.date = SERIES_END) -> DataFrame:
    """Closing on-hand per outlet and product for every day from its first accepted movement.

    Accepted deltas are summed per pair and active day (combined map-side, so
    even a very busy pair shuffles at most one row per day). A window over each
    pair's active days gives the running closing balance and the next active
    day; each active day then expands to itself and the quiet days up to the
    next one. No calendar is joined back.
    """
    acc = accepted_movements(verdicts(spark, tables_dir, "occurred_at")).select(
        F.col("lot_location_id").alias("location_id"), F.col("lot_product_id").alias("product_id"),
        utc_date("occurred_at").alias("day"), "quantity_delta")
    daily = acc.groupBy("location_id", "product_id", "day").agg(F.sum("quantity_delta").alias("_net"))
    w = Window.partitionBy("location_id", "product_id").orderBy("day")
    last = date_lit(end)
    runs = (daily.withColumn("closing_on_hand", F.sum("_net").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next", F.lead("day").over(w))
            .where(F.col("day") <= last))
    until = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), last), last)
    return runs.select("location_id", "product_id", F.explode(F.sequence("day", until)).alias("day"),
                       "closing_on_hand")


def writeoff_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and money lost to expiry, disposal and damage per tenant, currency and month."""
    acc = accepted_movements(verdicts(spark, tables_dir, "organization_id", "occurred_at", "reason")).where(
        F.col("reason").isin("expiry_writeoff", "disposal", "damage") & (F.col("quantity_delta") < 0))
    currency = F.when(F.col("lot_unit_cost_minor").isNotNull(), F.col("lot_currency"))
    lost = -F.col("quantity_delta")
    return (acc.groupBy("organization_id", currency.alias("currency"),
                        utc_month("occurred_at").alias("month"))
            .agg(F.sum(lost).alias("units_lost"),
                 F.sum(lost * F.col("lot_unit_cost_minor")).alias("_value"))
            .withColumn("value_lost", F.when(F.col("currency").isNotNull(), F.col("_value")))
            .drop("_value"))


def controlled_drug_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly register of controlled products per outlet: opening, in, out, closing."""
    t = Tables(spark, tables_dir)
    controlled = t.product.where(F.col("is_controlled")).select(F.col("id").alias("_pid"))
    acc = accepted_movements(movement_verdicts_of(t.stock_movement, t.stock_lot, columns=("occurred_at",)))
    acc = acc.join(controlled, acc["lot_product_id"] == controlled["_pid"], "left_semi")
    d = F.col("quantity_delta")
    monthly = (acc.groupBy(F.col("lot_location_id").alias("location_id"),
                           F.col("lot_product_id").alias("product_id"),
                           utc_month("occurred_at").alias("month"))
               .agg(F.coalesce(F.sum(F.when(d > 0, d)), _zero()).alias("units_in"),
                    F.coalesce(F.sum(F.when(d < 0, -d)), _zero()).alias("units_out")))
    w = (Window.partitionBy("location_id", "product_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    net = F.col("units_in") - F.col("units_out")
    return (monthly.withColumn("opening", F.coalesce(F.sum(net).over(w), _zero()))
            .withColumn("closing", F.col("opening") + net)
            .select("location_id", "product_id", "month", "opening", "units_in", "units_out", "closing"))


# ---------------------------------------------------------------- append-only ledger

APPEND_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def append_verdicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per distinct incoming id: 'appended', 'noop' (stored identically) or 'rejected'.

    An id is rejected when the stored row differs, or when incoming copies of
    it differ among themselves. Rows are compared by a fingerprint of every
    column, so NULLs compare equal and nothing is re-read row by row.
    """
    inc = (incoming.withColumn("_fp", row_fingerprint(incoming))
           .groupBy("id").agg(F.count_distinct("_fp").alias("_variants"), F.min("_fp").alias("_fp")))
    sto = (stored.withColumn("_sfp", row_fingerprint(stored))
           .groupBy(F.col("id").alias("_sid")).agg(F.min("_sfp").alias("_sfp")))
    j = inc.join(sto, inc["id"] == sto["_sid"], "left")
    verdict = (F.when(F.col("_variants") > 1, F.lit("rejected"))
               .when(F.col("_sfp").isNull(), F.lit("appended"))
               .when(F.col("_sfp") == F.col("_fp"), F.lit("noop"))
               .otherwise(F.lit("rejected")))
    return j.select(F.col("id").alias("movement_id"), verdict.alias("verdict"))


def append_ledger(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = APPEND_CUTOFF) -> DataFrame:
    """Verdict per delivered movement id against the ledger stored before ``cutoff``."""
    m = Tables(spark, tables_dir).stock_movement
    return append_verdicts(m, m.where(F.col("recorded_at") < instant_lit(cutoff)))


def append_to_ledger(spark: SparkSession, incoming: DataFrame, ledger_path: str, rejects_path: str) -> DataFrame:
    """Append the new rows of a delivered batch to the ledger folder; stored rows never change.

    Rejected ids are written to ``rejects_path``. Running again with the same
    input appends nothing, because every id is then stored identically.
    """
    stored = (spark.read.schema(incoming.schema).parquet(ledger_path) if fs.has_children(spark, ledger_path)
              else spark.createDataFrame([], incoming.schema))
    v = append_verdicts(incoming, stored).persist()
    new = distinct_by_id(incoming).join(v.where(F.col("verdict") == "appended")
                                        .select(F.col("movement_id").alias("id")), "id", "left_semi")
    bad = incoming.join(v.where(F.col("verdict") == "rejected").select(F.col("movement_id").alias("id")),
                        "id", "left_semi")
    append_rows(new, ledger_path)
    append_rows(bad, rejects_path)
    return v


# ---------------------------------------------------------------- monthly layout

def monthly_ledger_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct movements as one folder per UTC month of event time; rows per month.

    The counts are read back from the written folders, so they confirm that
    every distinct row landed exactly once.
    """
    path = out_dir or os.path.join(fresh_dir(spark, "monthly-ledger"), "stock_movement")
    write_monthly(distinct_by_id(Tables(spark, tables_dir).stock_movement), "occurred_at", path)
    return spark.read.parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- nightly jobs that write

SNAPSHOT_ORDER = ["organization_id", "effective_expiry_date", "batch_id"]


def publish_lot_snapshot(spark: SparkSession, tables_dir: str, snapshot_root: str) -> str:
    """Nightly: rebuild the lot snapshot from the ledger and switch readers to it when complete."""
    return publish_snapshot(spark, lot_snapshot(spark, tables_dir), snapshot_root, SNAPSHOT_ORDER)


def run_apply_ledger(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Apply the proposed feed on top of the stored ledger under ``out_root``.

    Every movement is stored with its verdict and ``balance_after`` in one
    write, accepted and refused ones in folders of their own, so no
    interruption parts them; then a new lot snapshot is published under
    ``snapshots``. Ids decided in an earlier run are skipped and each lot
    continues from its stored balance, so replaying a feed changes nothing.
    """
    t = Tables(spark, tables_dir)
    decided = os.path.join(out_root, "movements")
    columns = [*t.stock_movement.columns, "verdict", "balance_after"]
    outcome = F.when(F.col("verdict") == ACCEPTED, F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome")
    layout = movement_verdicts_of(t.stock_movement, t.stock_lot).select(*columns, outcome).schema
    earlier = stored_rows(spark, decided, layout)
    opening = (earlier.where(F.col("outcome") == "accepted").groupBy("batch_id")
               .agg(F.sum("quantity_delta").alias("balance")))
    feed = distinct_by_id(t.stock_movement).join(earlier.select("id"), "id", "left_anti")
    (movement_verdicts_of(feed, t.stock_lot, opening).select(*columns, outcome)
     .write.mode("append").partitionBy("outcome").parquet(decided))
    all_accepted = stored_rows(spark, decided, layout).where(F.col("outcome") == "accepted")
    snap = with_effective_expiry(lot_balances(t.stock_lot, all_accepted), t.product, t.drug_catalog).select(
        F.col("id").alias("batch_id"), "organization_id", "location_id", "product_id", "batch_number",
        "expiry_date", "effective_expiry_date", F.col("ledger_on_hand").alias("quantity_on_hand"),
        F.col("ledger_status").alias("status"), "unit_cost_minor", "currency", "deleted_at")
    snapshot = publish_snapshot(spark, snap, os.path.join(out_root, "snapshots"), SNAPSHOT_ORDER)
    return {"ledger": os.path.join(decided, "outcome=accepted"), "rejected": os.path.join(decided, "outcome=refused"),
            "snapshot": snapshot}


# Reference SQL (DuckDB): the guarded fold as a recursive CTE, one step per row of a lot.
MOVEMENT_VERDICTS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT ON (id) * FROM stock_movement
), k AS (
  SELECT m.id, m.batch_id, m.seq, m.quantity_delta, l.id IS NOT NULL AS known,
         coalesce(l.quantity_reserved, 0) AS floor_qty,
         row_number() OVER (PARTITION BY m.batch_id ORDER BY m.seq, m.id COLLATE "C") AS rn
  FROM m LEFT JOIN stock_lot l ON l.id = m.batch_id
), step AS (
  SELECT k.*, CASE WHEN quantity_delta = 0 THEN 'zero_delta' WHEN NOT known THEN 'unknown_lot'
                   WHEN quantity_delta < 0 THEN 'insufficient_stock'
                   WHEN quantity_delta < floor_qty THEN 'below_reserved' ELSE 'accepted' END AS verdict,
         CASE WHEN known AND quantity_delta > 0 AND quantity_delta >= floor_qty THEN quantity_delta ELSE 0 END AS bal
  FROM k WHERE rn = 1
  UNION ALL
  SELECT k.*, CASE WHEN k.quantity_delta = 0 THEN 'zero_delta' WHEN NOT k.known THEN 'unknown_lot'
                   WHEN s.bal + k.quantity_delta < 0 THEN 'insufficient_stock'
                   WHEN s.bal + k.quantity_delta < k.floor_qty THEN 'below_reserved' ELSE 'accepted' END,
         CASE WHEN k.known AND k.quantity_delta <> 0 AND s.bal + k.quantity_delta >= 0
                   AND s.bal + k.quantity_delta >= k.floor_qty THEN s.bal + k.quantity_delta ELSE s.bal END
  FROM step s JOIN k ON k.batch_id = s.batch_id AND k.rn = s.rn + 1
)
SELECT id AS movement_id, batch_id, seq, verdict, CASE WHEN verdict = 'accepted' THEN bal END AS balance_after
FROM step
"""

RUNNING_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movement WHERE quantity_delta <> 0)
SELECT id AS movement_id, batch_id, seq,
       CAST(sum(quantity_delta) OVER (PARTITION BY batch_id ORDER BY seq, id COLLATE "C"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after
FROM m
"""

MOVEMENT_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movement)
SELECT m.id AS movement_id, m.batch_id,
       CAST(row_number() OVER (PARTITION BY m.batch_id ORDER BY m.occurred_at, m.id COLLATE "C") AS INTEGER) AS position,
       m.occurred_at, m.quantity_delta, m.reason, u.name AS actor_name
FROM m LEFT JOIN app_user u ON u.id = m.actor_id
"""

LATE_MOVEMENT_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movement)
SELECT organization_id, location_id, strftime(timezone('UTC', recorded_at), '%Y-%m') AS month,
       count(*) AS movements,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(occurred_at) > 86400000000) AS late_movements,
       max(epoch_us(recorded_at) - epoch_us(occurred_at)) / 3600000000.0 AS max_lag_hours
FROM m GROUP BY ALL
"""

# Accepted movements with their lot's columns, on top of the recursive fold above.
_ACCEPTED_SQL = ("WITH acc AS (SELECT m.*, l.location_id AS lot_location_id, l.product_id AS lot_product_id, "
                 "l.currency AS lot_currency, l.unit_cost_minor AS lot_unit_cost_minor "
                 "FROM (" + MOVEMENT_VERDICTS_SQL + ") v "
                 "JOIN (SELECT DISTINCT ON (id) * FROM stock_movement) m ON m.id = v.movement_id "
                 "JOIN stock_lot l ON l.id = m.batch_id WHERE v.verdict = 'accepted')\n")

APPLY_LEDGER_SQL = """
WITH v AS (""" + MOVEMENT_VERDICTS_SQL + """),
per AS (SELECT v.batch_id, sum(CASE WHEN verdict = 'accepted' THEN m.quantity_delta END) AS bal,
               count(*) FILTER (WHERE verdict = 'accepted') AS acc, count(*) FILTER (WHERE verdict <> 'accepted') AS rej
        FROM v JOIN (SELECT DISTINCT ON (id) * FROM stock_movement) m ON m.id = v.movement_id
        WHERE verdict <> 'unknown_lot' GROUP BY v.batch_id)
SELECT l.id AS batch_id, CAST(coalesce(per.bal, 0) AS BIGINT) AS quantity_on_hand,
       CASE WHEN l.status IN ('quarantined', 'disposed') OR coalesce(per.acc, 0) = 0 THEN l.status
            WHEN coalesce(per.bal, 0) = 0 THEN 'depleted' ELSE 'active' END AS status,
       coalesce(per.acc, 0) AS accepted_count, coalesce(per.rej, 0) AS rejected_count
FROM stock_lot l LEFT JOIN per ON per.batch_id = l.id
"""

BALANCE_AS_OF_SQL = _ACCEPTED_SQL + """
SELECT batch_id, CAST(sum(quantity_delta) AS BIGINT) AS balance, count(*) AS movements FROM acc
WHERE occurred_at <= TIMESTAMPTZ '2026-03-31 23:59:59.999999+00' AND recorded_at <= TIMESTAMPTZ '2026-04-30 23:59:59.999999+00'
GROUP BY batch_id
"""

RECONCILE_LEDGER_SQL = _ACCEPTED_SQL + """, b AS (SELECT batch_id, sum(quantity_delta) AS bal FROM acc GROUP BY batch_id)
SELECT l.id AS batch_id, l.quantity_on_hand AS cached_on_hand, CAST(coalesce(b.bal, 0) AS BIGINT) AS ledger_on_hand,
       CAST(l.quantity_on_hand - coalesce(b.bal, 0) AS BIGINT) AS drift
FROM stock_lot l LEFT JOIN b ON b.batch_id = l.id WHERE l.quantity_on_hand <> coalesce(b.bal, 0)
"""

LEDGER_MONTHLY_SUMMARY_SQL = _ACCEPTED_SQL + """
SELECT organization_id, location_id, strftime(timezone('UTC', occurred_at), '%Y-%m') AS month, reason,
       count(*) AS movements,
       CAST(coalesce(sum(quantity_delta) FILTER (WHERE quantity_delta > 0), 0) AS BIGINT) AS units_in,
       CAST(coalesce(sum(-quantity_delta) FILTER (WHERE quantity_delta < 0), 0) AS BIGINT) AS units_out
FROM acc GROUP BY ALL
"""

WRITEOFF_LOSS_REPORT_SQL = _ACCEPTED_SQL + """
SELECT organization_id, CASE WHEN lot_unit_cost_minor IS NOT NULL THEN lot_currency END AS currency,
       strftime(timezone('UTC', occurred_at), '%Y-%m') AS month,
       CAST(sum(-quantity_delta) AS BIGINT) AS units_lost,
       CAST(CASE WHEN lot_unit_cost_minor IS NOT NULL THEN sum(-quantity_delta * lot_unit_cost_minor) END AS BIGINT) AS value_lost
FROM acc WHERE reason IN ('expiry_writeoff', 'disposal', 'damage') AND quantity_delta < 0
GROUP BY organization_id, CASE WHEN lot_unit_cost_minor IS NOT NULL THEN lot_currency END,
         strftime(timezone('UTC', occurred_at), '%Y-%m'), lot_unit_cost_minor IS NOT NULL
"""

CONTROLLED_DRUG_REGISTER_SQL = _ACCEPTED_SQL + """,
mm AS (SELECT lot_location_id AS location_id, lot_product_id AS product_id,
              strftime(timezone('UTC', occurred_at), '%Y-%m') AS month,
              coalesce(sum(quantity_delta) FILTER (WHERE quantity_delta > 0), 0) AS units_in,
              coalesce(sum(-quantity_delta) FILTER (WHERE quantity_delta < 0), 0) AS units_out
       FROM acc JOIN product p ON p.id = acc.lot_product_id AND p.is_controlled GROUP BY ALL)
SELECT location_id, product_id, month,
       CAST(coalesce(sum(units_in - units_out) OVER (PARTITION BY location_id, product_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening,
       CAST(units_in AS BIGINT) AS units_in, CAST(units_out AS BIGINT) AS units_out,
       CAST(sum(units_in - units_out) OVER (PARTITION BY location_id, product_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing
FROM mm
"""

# The streaming ledger's answer: the batch verdicts plus the lot status after each row.
STREAM_LEDGER_SQL = MOVEMENT_VERDICTS_SQL.replace(
    """SELECT id AS movement_id, batch_id, seq, verdict, CASE WHEN verdict = 'accepted' THEN bal END AS balance_after
FROM step""",
    """SELECT step.id AS movement_id, step.batch_id, step.seq, verdict,
       CASE WHEN verdict = 'accepted' THEN bal END AS balance_after,
       CASE WHEN NOT known THEN NULL WHEN l.status IN ('quarantined', 'disposed') THEN l.status
            WHEN bal = 0 THEN 'depleted' ELSE 'active' END AS status_after
FROM step LEFT JOIN stock_lot l ON l.id = step.batch_id""")

STREAM_HOURLY_DISPENSE_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movement WHERE reason IN ('dispense', 'sale') AND quantity_delta < 0)
SELECT location_id, time_bucket(INTERVAL 1 HOUR, occurred_at) AS window_start, count(*) AS movements,
       CAST(sum(-quantity_delta) AS BIGINT) AS units
FROM m GROUP BY ALL
"""

STREAM_ALERT_DEDUP_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM alert_event)
SELECT id AS event_id, alert_rule_id, batch_id FROM e
WHERE batch_id IS NULL
   OR id = (SELECT x.id FROM e x WHERE x.alert_rule_id = e.alert_rule_id AND x.batch_id = e.batch_id
            ORDER BY x.fired_at, x.id COLLATE "C" LIMIT 1)
"""

APPEND_LEDGER_SQL = """
WITH inc AS (SELECT id, count(DISTINCT m) AS variants, any_value(m) AS row FROM stock_movement m GROUP BY id),
sto AS (SELECT id, any_value(m) AS row FROM stock_movement m
        WHERE recorded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY id)
SELECT inc.id AS movement_id,
       CASE WHEN inc.variants > 1 THEN 'rejected' WHEN sto.id IS NULL THEN 'appended'
            WHEN sto.row IS NOT DISTINCT FROM inc.row THEN 'noop' ELSE 'rejected' END AS verdict
FROM inc LEFT JOIN sto ON sto.id = inc.id
"""

MONTHLY_LEDGER_LAYOUT_SQL = """
SELECT strftime(timezone('UTC', occurred_at), '%Y_%m') AS month, count(*) AS rows
FROM (SELECT DISTINCT ON (id) * FROM stock_movement) GROUP BY 1
"""

LOT_SNAPSHOT_SQL = """
WITH led AS (""" + APPLY_LEDGER_SQL + """),
ee AS (SELECT l.id,
         CASE WHEN l.opened_at IS NULL OR c.id IS NULL OR c.shelf_life_after_opening_days IS NULL
                   OR (c.organization_id IS NOT NULL AND c.organization_id <> l.organization_id)
              THEN l.expiry_date
              ELSE least(l.expiry_date, CAST(CAST(timezone('UTC', l.opened_at) AS DATE)
                                            + c.shelf_life_after_opening_days AS DATE)) END AS eed
       FROM stock_lot l LEFT JOIN product p ON p.id = l.product_id LEFT JOIN drug_catalog c ON c.id = p.catalog_id)
SELECT l.id AS batch_id, l.organization_id, l.location_id, l.product_id, l.batch_number, l.expiry_date,
       ee.eed AS effective_expiry_date, led.quantity_on_hand, led.status, l.unit_cost_minor, l.currency, l.deleted_at
FROM stock_lot l JOIN led ON led.batch_id = l.id JOIN ee ON ee.id = l.id
"""
