"""Data-quality jobs: the constraints Parquet cannot enforce, run as set operations.

Row rules are evaluated in one pass per table into an array of broken rule
names. Unique keys and first-arrival rules aggregate the winner per key with
``min_by`` (map-side partial aggregation, so a hot key never lands whole in one
task) and join it back, instead of ranking each key's rows in a window.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.predicates import (
    ALERT_KINDS, EXPIRY_PRECISIONS, LOT_STATUSES, MOVEMENT_REASONS, distinct_by_id, live,
)
from shelfwatch.sources.tables import Tables


def _violations(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition is true; a NULL condition passes."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def lot_rules() -> list[tuple[str, Column]]:
    return [
        ("batch_quantity_non_negative", F.col("quantity_on_hand") < 0),
        ("batch_reserved_within_hand",
         (F.col("quantity_reserved") < 0) | (F.col("quantity_reserved") > F.col("quantity_on_hand"))),
        ("batch_expiry_after_manufacture", F.col("expiry_date") <= F.col("manufactured_date")),
        ("batch_status_enum", ~F.col("status").isin(*LOT_STATUSES)),
        ("batch_precision_enum", ~F.col("expiry_precision").isin(*EXPIRY_PRECISIONS)),
    ]


def movement_rules() -> list[tuple[str, Column]]:
    return [
        ("stock_movement_delta_non_zero", F.col("quantity_delta") == 0),
        ("stock_movement_reason_enum", ~F.col("reason").isin(*MOVEMENT_REASONS)),
    ]


def alert_rule_rules() -> list[tuple[str, Column]]:
    return [
        ("alert_rule_expiry_needs_threshold",
         (F.col("kind") == "expiry") & F.col("threshold_days").isNull()),
        ("alert_rule_kind_enum", ~F.col("kind").isin(*ALERT_KINDS)),
    ]


def checked(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows of one table with ``table_name`` and their ``violations``."""
    return df.withColumn("table_name", F.lit(table)).withColumn("violations", _violations(rules))


def check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of lots, movements and alert rules that breaks a rule, with the rules broken."""
    t = Tables(spark, tables_dir)
    parts = [checked(t.stock_lot, "stock_lot", lot_rules()),
             checked(t.stock_movement, "stock_movement", movement_rules()),
             checked(t.alert_rule, "alert_rule", alert_rule_rules())]
    out = None
    for p in parts:
        # Only rows that break a rule are shuffled to drop their copies.
        p = distinct_by_id(p.where(F.size("violations") > 0).select("table_name", F.col("id").alias("row_id"), "violations"), "row_id")
        out = p if out is None else out.unionByName(p)
    return out


UNIQUE_KEYS = {
    # table: (key columns, arrival order)
    "stock_lot": (("location_id", "product_id", "batch_number", "expiry_date"), ("received_at", "id")),
    "product": (("organization_id", "sku"), ("created_at", "id")),
    "outlet": (("organization_id", "code"), ("created_at", "id")),
    "membership": (("organization_id", "user_id"), ("created_at", "id")),
    "organization": (("slug",), ("created_at", "id")),
    "app_user": (("email",), ("id",)),
}


def first_holders(rows: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Per key: the id of the first row in ``order``, as ``kept_id``."""
    return rows.groupBy(*key).agg(F.min_by("id", F.struct(*order)).alias("kept_id"))


def unique_key_conflicts(rows: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Live rows (one per id) that lose a key to an earlier row. NULL key parts never conflict."""
    live_rows = distinct_by_id(rows.where(live()))
    for k in key:
        live_rows = live_rows.where(F.col(k).isNotNull())
    live_rows = live_rows.select("id", *key, *[o for o in order if o != "id"])
    winners = first_holders(live_rows, key, order)
    return (live_rows.join(winners, list(key), "inner")
            .where(F.col("id") != F.col("kept_id"))
            .select(F.col("id").alias("row_id"), "kept_id"))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losing rows of the partial unique keys of live rows, with the row that kept the key."""
    t = Tables(spark, tables_dir)
    out = None
    for table, (key, order) in UNIQUE_KEYS.items():
        part = unique_key_conflicts(getattr(t, table), key, order).select(
            F.lit(table).alias("table_name"), "row_id", "kept_id")
        out = part if out is None else out.unionByName(part)
    return out


# (child table, reference column, parent table); every parent is keyed by id.
REFERENCES = (
    ("stock_lot", "product_id", "product"),
    ("stock_lot", "location_id", "outlet"),
    ("stock_movement", "batch_id", "stock_lot"),
    ("product", "catalog_id", "drug_catalog"),
    ("membership", "user_id", "app_user"),
    ("alert_rule", "location_id", "outlet"),
    ("alert_rule", "product_id", "product"),
    ("alert_event", "alert_rule_id", "alert_rule"),
    ("alert_event", "batch_id", "stock_lot"),
    ("recall", "catalog_id", "drug_catalog"),
)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_has_owner: bool) -> DataFrame:
    """Children whose reference is missing or owned by another tenant; NULL references pass."""
    c = distinct_by_id(child.where(F.col(column).isNotNull())).select(
        F.col("id").alias("child_id"), F.col(column).alias("_ref"), F.col("organization_id").alias("_c_org"))
    p_org = F.col("organization_id") if parent_has_owner else F.lit(None).cast("string")
    p = parent.select(F.col("id").alias("_p_id"), p_org.alias("_p_org")).dropDuplicates(["_p_id"])
    j = c.join(p, c["_ref"] == p["_p_id"], "left")
    verdict = (F.when(F.col("_p_id").isNull(), F.lit("missing"))
               .when(F.col("_p_org").isNotNull() & F.col("_c_org").isNotNull()
                     & (F.col("_p_org") != F.col("_c_org")), F.lit("other_tenant")))
    return j.select("child_id", verdict.alias("verdict")).where(F.col("verdict").isNotNull())


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose reference points at no parent, or at a parent of another tenant."""
    t = Tables(spark, tables_dir)
    out = None
    for child, column, parent in REFERENCES:
        pdf = getattr(t, parent)
        part = orphans(getattr(t, child), column, pdf, "organization_id" in pdf.columns).select(
            F.lit(f"{child}.{column}").alias("reference"), "child_id", "verdict")
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_alerts_of(events: DataFrame) -> DataFrame:
    """Each distinct event with ``verdict``: one 'kept' event per (rule, lot) for ever."""
    e = distinct_by_id(events).select("id", "alert_rule_id", "batch_id", "fired_at")
    with_lot = e.where(F.col("batch_id").isNotNull())
    winners = first_holders(with_lot, ("alert_rule_id", "batch_id"), ("fired_at", "id"))
    return (e.join(winners, ["alert_rule_id", "batch_id"], "left")
            .withColumn("verdict", F.when(F.col("batch_id").isNull() | (F.col("id") == F.col("kept_id")),
                                          F.lit("kept")).otherwise(F.lit("duplicate"))))


def dedupe_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert event per rule and lot, whatever its status; events without a lot are exempt."""
    return (dedupe_alerts_of(Tables(spark, tables_dir).alert_event)
            .select(F.col("id").alias("event_id"), "verdict"))


def match_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link live products to catalog drugs: keep a link, else barcode = GTIN, own rows first."""
    t = Tables(spark, tables_dir)
    p = t.product.where(live()).select("id", "organization_id", "catalog_id", "barcode")
    c = t.drug_catalog.where(live() & F.col("gtin").isNotNull()).select(
        F.col("id").alias("_cid"), F.col("organization_id").alias("_corg"), F.col("gtin").alias("_gtin"))
    unlinked = p.where(F.col("catalog_id").isNull() & F.col("barcode").isNotNull())
    cand = (unlinked.join(c, unlinked["barcode"] == c["_gtin"], "inner")
            .where(F.col("_corg").isNull() | (F.col("_corg") == F.col("organization_id")))
            .groupBy(F.col("id").alias("_pid"))
            .agg(F.min_by("_cid", F.struct(F.col("_corg").isNull(), F.col("_cid"))).alias("_match")))
    j = p.join(cand, p["id"] == cand["_pid"], "left")
    return j.select(
        F.col("id").alias("product_id"),
        F.coalesce(F.col("catalog_id"), F.col("_match")).alias("catalog_id"),
        F.when(F.col("catalog_id").isNotNull(), F.lit("linked"))
         .when(F.col("_match").isNotNull(), F.lit("barcode")).otherwise(F.lit("none")).alias("match"))


# Error class of each rejection code.
REJECT_CLASSES = {
    "conflict": "conflict",
    "invalid_state": "invalid_state",
    "insufficient_stock": "invalid_state",
    "below_reserved": "invalid_state",
    "zero_delta": "invalid_state",
    "invalid_reference": "invalid_reference",
    "unknown_lot": "invalid_reference",
    "no_location": "invalid_reference",
    "location_required": "invalid_reference",
    "invalid_expiry": "validation",
}


def reject_class(code: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in REJECT_CLASSES.items() for x in kv]), code)


def reject_report_of(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Count rejected receipts and movements per tenant and error class."""
    r = receipts.where(F.col("verdict") != "accepted").select(
        F.lit("receipt").alias("source"), "organization_id", F.col("verdict").alias("code"))
    m = movements.where(F.col("verdict") != "accepted").select(
        F.lit("movement").alias("source"), "organization_id", F.col("verdict").alias("code"))
    return (r.unionByName(m).withColumn("class", reject_class(F.col("code")))
            .groupBy("source", "organization_id", "class").agg(F.count(F.lit(1)).alias("rejected")))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected receipts and movements by tenant and error class."""
    from shelfwatch.operators.ledger import movement_verdicts_of
    from shelfwatch.plans.ingest import receipt_verdicts

    t = Tables(spark, tables_dir)
    return reject_report_of(receipt_verdicts(t.stock_receipt, t.stock_lot, t.outlet, t.product),
                            movement_verdicts_of(t.stock_movement, t.stock_lot, columns=("organization_id",)))


def write_checked_rows(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Split lots, movements and alert rules into accepted and quarantined folders.

    Quarantined rows keep all their columns plus the names of the rules they break.
    """
    t = Tables(spark, tables_dir)
    paths = {}
    for table, rules in (("stock_lot", lot_rules()), ("stock_movement", movement_rules()),
                         ("alert_rule", alert_rule_rules())):
        c = distinct_by_id(checked(getattr(t, table), table, rules)).drop("table_name").persist()
        ok, bad = os.path.join(out_root, "accepted", table), os.path.join(out_root, "quarantine", table)
        c.where(F.size("violations") == 0).drop("violations").write.parquet(ok)
        c.where(F.size("violations") > 0).write.parquet(bad)
        c.unpersist()
        paths[table] = bad
    return paths


# Reference SQL (DuckDB) for the integrity checks.
CHECK_UNIQUE_KEYS_SQL = """
WITH lot AS (SELECT DISTINCT ON (id) * FROM stock_lot WHERE deleted_at IS NULL
               AND location_id IS NOT NULL AND product_id IS NOT NULL AND batch_number IS NOT NULL AND expiry_date IS NOT NULL),
lot_w AS (SELECT id, first_value(id) OVER (PARTITION BY location_id, product_id, batch_number, expiry_date
                                          ORDER BY received_at, id COLLATE "C") AS kept FROM lot),
prod AS (SELECT id, first_value(id) OVER (PARTITION BY organization_id, sku ORDER BY created_at, id COLLATE "C") AS kept
         FROM (SELECT DISTINCT ON (id) * FROM product WHERE deleted_at IS NULL AND organization_id IS NOT NULL AND sku IS NOT NULL)),
outl AS (SELECT id, first_value(id) OVER (PARTITION BY organization_id, code ORDER BY created_at, id COLLATE "C") AS kept
         FROM (SELECT DISTINCT ON (id) * FROM outlet WHERE deleted_at IS NULL AND organization_id IS NOT NULL AND code IS NOT NULL)),
mem AS (SELECT id, first_value(id) OVER (PARTITION BY organization_id, user_id ORDER BY created_at, id COLLATE "C") AS kept
        FROM (SELECT DISTINCT ON (id) * FROM membership WHERE deleted_at IS NULL AND organization_id IS NOT NULL AND user_id IS NOT NULL)),
org AS (SELECT id, first_value(id) OVER (PARTITION BY slug ORDER BY created_at, id COLLATE "C") AS kept
        FROM (SELECT DISTINCT ON (id) * FROM organization WHERE deleted_at IS NULL AND slug IS NOT NULL)),
usr AS (SELECT id, first_value(id) OVER (PARTITION BY email ORDER BY id COLLATE "C") AS kept
        FROM (SELECT DISTINCT ON (id) * FROM app_user WHERE deleted_at IS NULL AND email IS NOT NULL))
SELECT 'stock_lot' AS table_name, id AS row_id, kept AS kept_id FROM lot_w WHERE id <> kept
UNION ALL SELECT 'product', id, kept FROM prod WHERE id <> kept
UNION ALL SELECT 'outlet', id, kept FROM outl WHERE id <> kept
UNION ALL SELECT 'membership', id, kept FROM mem WHERE id <> kept
UNION ALL SELECT 'organization', id, kept FROM org WHERE id <> kept
UNION ALL SELECT 'app_user', id, kept FROM usr WHERE id <> kept
"""

DEDUPE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM alert_event)
SELECT id AS event_id,
       CASE WHEN batch_id IS NULL THEN 'kept'
            WHEN id = first_value(id) OVER (PARTITION BY alert_rule_id, batch_id ORDER BY fired_at, id COLLATE "C")
            THEN 'kept' ELSE 'duplicate' END AS verdict
FROM e
"""

MATCH_CATALOG_SQL = """
WITH p AS (SELECT * FROM product WHERE deleted_at IS NULL),
cand AS (
  SELECT p.id AS pid, c.id AS cid,
         row_number() OVER (PARTITION BY p.id ORDER BY (c.organization_id IS NULL), c.id COLLATE "C") AS rn
  FROM p JOIN drug_catalog c ON c.gtin = p.barcode AND c.deleted_at IS NULL
   AND (c.organization_id IS NULL OR c.organization_id = p.organization_id)
  WHERE p.catalog_id IS NULL
)
SELECT p.id AS product_id, coalesce(p.catalog_id, cand.cid) AS catalog_id,
       CASE WHEN p.catalog_id IS NOT NULL THEN 'linked' WHEN cand.cid IS NOT NULL THEN 'barcode' ELSE 'none' END AS match
FROM p LEFT JOIN cand ON cand.pid = p.id AND cand.rn = 1
"""

CHECK_ROWS_SQL = """
WITH lot AS (SELECT DISTINCT ON (id) * FROM stock_lot),
mv AS (SELECT DISTINCT ON (id) * FROM stock_movement),
ru AS (SELECT DISTINCT ON (id) * FROM alert_rule),
v AS (
  SELECT 'stock_lot' AS table_name, id AS row_id, list_filter([
    CASE WHEN quantity_on_hand < 0 THEN 'batch_quantity_non_negative' END,
    CASE WHEN quantity_reserved < 0 OR quantity_reserved > quantity_on_hand THEN 'batch_reserved_within_hand' END,
    CASE WHEN manufactured_date IS NOT NULL AND expiry_date <= manufactured_date THEN 'batch_expiry_after_manufacture' END,
    CASE WHEN status NOT IN ('active', 'quarantined', 'depleted', 'disposed') THEN 'batch_status_enum' END,
    CASE WHEN expiry_precision NOT IN ('day', 'month') THEN 'batch_precision_enum' END], lambda x: x IS NOT NULL) AS violations
  FROM lot
  UNION ALL
  SELECT 'stock_movement', id, list_filter([
    CASE WHEN quantity_delta = 0 THEN 'stock_movement_delta_non_zero' END,
    CASE WHEN reason NOT IN ('receipt', 'dispense', 'sale', 'return_from_customer', 'adjustment', 'stock_count',
         'transfer_out', 'transfer_in', 'disposal', 'return_to_supplier', 'recall', 'damage', 'expiry_writeoff')
         THEN 'stock_movement_reason_enum' END], lambda x: x IS NOT NULL)
  FROM mv
  UNION ALL
  SELECT 'alert_rule', id, list_filter([
    CASE WHEN kind = 'expiry' AND threshold_days IS NULL THEN 'alert_rule_expiry_needs_threshold' END,
    CASE WHEN kind NOT IN ('expiry', 'low_stock', 'out_of_stock', 'licence_expiry', 'no_movement') THEN 'alert_rule_kind_enum' END],
    lambda x: x IS NOT NULL)
  FROM ru
)
SELECT table_name, row_id, list_sort(violations) AS violations FROM v WHERE len(violations) > 0
"""

ORPHAN_REPORT_SQL = """
WITH refs AS (
  SELECT 'stock_lot.product_id' AS reference, c.id AS child_id, c.organization_id AS corg, p.id AS pid, p.organization_id AS porg
    FROM (SELECT DISTINCT ON (id) * FROM stock_lot) c LEFT JOIN product p ON p.id = c.product_id WHERE c.product_id IS NOT NULL
  UNION ALL SELECT 'stock_lot.location_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM stock_lot) c LEFT JOIN outlet p ON p.id = c.location_id WHERE c.location_id IS NOT NULL
  UNION ALL SELECT 'stock_movement.batch_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM stock_movement) c LEFT JOIN stock_lot p ON p.id = c.batch_id WHERE c.batch_id IS NOT NULL
  UNION ALL SELECT 'product.catalog_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM product) c LEFT JOIN drug_catalog p ON p.id = c.catalog_id WHERE c.catalog_id IS NOT NULL
  UNION ALL SELECT 'membership.user_id', c.id, c.organization_id, p.id, NULL
    FROM (SELECT DISTINCT ON (id) * FROM membership) c LEFT JOIN app_user p ON p.id = c.user_id WHERE c.user_id IS NOT NULL
  UNION ALL SELECT 'alert_rule.location_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM alert_rule) c LEFT JOIN outlet p ON p.id = c.location_id WHERE c.location_id IS NOT NULL
  UNION ALL SELECT 'alert_rule.product_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM alert_rule) c LEFT JOIN product p ON p.id = c.product_id WHERE c.product_id IS NOT NULL
  UNION ALL SELECT 'alert_event.alert_rule_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM alert_event) c LEFT JOIN alert_rule p ON p.id = c.alert_rule_id WHERE c.alert_rule_id IS NOT NULL
  UNION ALL SELECT 'alert_event.batch_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM alert_event) c LEFT JOIN stock_lot p ON p.id = c.batch_id WHERE c.batch_id IS NOT NULL
  UNION ALL SELECT 'recall.catalog_id', c.id, c.organization_id, p.id, p.organization_id
    FROM (SELECT DISTINCT ON (id) * FROM recall) c LEFT JOIN drug_catalog p ON p.id = c.catalog_id WHERE c.catalog_id IS NOT NULL
)
SELECT reference, child_id, CASE WHEN pid IS NULL THEN 'missing' ELSE 'other_tenant' END AS verdict
FROM refs WHERE pid IS NULL OR (porg IS NOT NULL AND corg IS NOT NULL AND porg <> corg)
"""


def _reject_report_sql() -> str:
    from shelfwatch.plans.ingest import RECEIVE_STOCK_SQL
    from shelfwatch.plans.ledger_reports import MOVEMENT_VERDICTS_SQL

    classes = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REJECT_CLASSES.items())
    return f"""
WITH rj AS (
  SELECT 'receipt' AS source, r.organization_id, v.verdict FROM ({RECEIVE_STOCK_SQL}) v
  JOIN (SELECT DISTINCT ON (id) * FROM stock_receipt) r ON r.id = v.request_id WHERE v.verdict <> 'accepted'
  UNION ALL
  SELECT 'movement', m.organization_id, v.verdict FROM ({MOVEMENT_VERDICTS_SQL}) v
  JOIN (SELECT DISTINCT ON (id) * FROM stock_movement) m ON m.id = v.movement_id WHERE v.verdict <> 'accepted'
)
SELECT source, organization_id, CASE verdict {classes} END AS class, count(*) AS rejected FROM rj GROUP BY ALL
"""


REJECT_REPORT_SQL = _reject_report_sql()
