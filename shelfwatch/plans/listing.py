"""Ordered lists and pages per tenant: FEFO scans, keyset pages, rosters.

Per-tenant top-k uses ``row_number() <= k`` over a tenant window. Spark plans
that as a ``WindowGroupLimit`` that trims each partition to k rows per tenant
before the shuffle, so a large tenant sends at most k rows per map task.
Keyset predicates are written as the expanded OR, never a struct comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import DEFAULT_AS_OF, date_lit
from shelfwatch.functions.predicates import filter_lots, live, live_active_lot, live_rows, may_expire_by
from shelfwatch.functions.text import contains_ci
from shelfwatch.operators.lots import with_effective_expiry
from shelfwatch.plans.stock_reports import product_rollup_of
from shelfwatch.sources.tables import Tables

ROLE_ORDER = ("owner", "admin", "pharmacist", "staff")


def _fefo_window() -> Window:
    return Window.partitionBy("organization_id").orderBy("effective_expiry_date", "id")


def keyset_after(first: str, second: str, key: tuple | None) -> Column:
    """Rows strictly after ``key`` in (first, second) order, as a pushable OR."""
    if key is None:
        return F.lit(True)
    a, b = key
    return (F.col(first) > F.lit(a)) | ((F.col(first) == F.lit(a)) & (F.col(second) > F.lit(b)))


def expiry_scan(spark: SparkSession, tables_dir: str, days: int = 90, k: int = 50,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, the k live active lots expiring first within the horizon (FEFO)."""
    t = Tables(spark, tables_dir)
    limit = date_lit(as_of + dt.timedelta(days=days))
    lots = with_effective_expiry(t.stock_lot.where(live_active_lot() & may_expire_by(limit)), t.product, t.drug_catalog)
    return (lots.where(F.col("effective_expiry_date") <= limit)
            .withColumn("position", F.row_number().over(_fefo_window()))
            .where(F.col("position") <= k)
            .select("organization_id", "position", F.col("id").alias("batch_id"), "effective_expiry_date"))


def page_with_more(rows: DataFrame, window: Window, limit: int) -> DataFrame:
    """First ``limit`` rows per partition of ``window`` with ``has_more`` and the next key id.

    One extra row per tenant decides ``has_more``; ``next_after_id`` is the id of
    the last kept row when more follow.
    """
    part = Window.partitionBy("organization_id")
    ranked = (rows.withColumn("position", F.row_number().over(window))
              .where(F.col("position") <= limit + 1)
              .withColumn("_n", F.count(F.lit(1)).over(part)))
    has_more = F.col("_n") > limit
    last_id = F.max(F.when(F.col("position") == limit, F.col("id"))).over(part)
    return (ranked.withColumn("has_more", has_more)
            .withColumn("next_after_id", F.when(has_more, last_id))
            .where(F.col("position") <= limit)
            .drop("_n"))


def list_lots_page(spark: SparkSession, tables_dir: str, location_id: str | None = None,
                   product_id: str | None = None, q: str | None = None,
                   within_days: int | None = None, include_depleted: bool = False,
                   after: tuple[dt.date, str] | None = None, limit: int = 50,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A keyset page of each tenant's lots in (effective expiry, id) order."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be within 1..200")
    if within_days is not None and not 0 <= within_days <= 3650:
        raise ValueError("within_days must be within 0..3650")
    t = Tables(spark, tables_dir)
    lots = filter_lots(live_rows(t.stock_lot, active_only=not include_depleted), location_id, product_id)
    if q is not None:
        lots = lots_matching(lots, t.product, q)
    lots = with_effective_expiry(lots, t.product, t.drug_catalog)
    if within_days is not None:
        lots = lots.where(F.col("effective_expiry_date") <= F.date_add(date_lit(as_of), within_days))
    if after is not None:
        after = (after[0] if isinstance(after[0], dt.date) else dt.date.fromisoformat(after[0]), after[1])
    lots = lots.where(keyset_after("effective_expiry_date", "id", after))
    return (page_with_more(lots, _fefo_window(), limit)
            .select("organization_id", "position", F.col("id").alias("batch_id"),
                    "effective_expiry_date", "has_more", "next_after_id"))


def offset_page(rows: DataFrame, window: Window, offset: int, limit: int) -> DataFrame:
    """Positions offset+1 .. offset+limit within each partition of ``window``, with ``position``.

    The upper bound lets Spark trim every map task to offset+limit rows per
    partition before the shuffle.
    """
    return (rows.withColumn("position", F.row_number().over(window))
            .where((F.col("position") > offset) & (F.col("position") <= offset + limit)))


def offset_page_lots(spark: SparkSession, tables_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """Positions offset+1 .. offset+limit of each tenant's live active lots in FEFO order."""
    t = Tables(spark, tables_dir)
    lots = with_effective_expiry(t.stock_lot.where(live_active_lot()), t.product, t.drug_catalog)
    return (offset_page(lots, _fefo_window(), offset, limit)
            .select("organization_id", "position", F.col("id").alias("batch_id")))


def lots_matching(lots: DataFrame, product: DataFrame, q: str) -> DataFrame:
    """Lots whose product name or SKU, or whose lot number, contains ``q`` ignoring case."""
    p = product.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"), F.col("sku").alias("_psku"))
    hit = contains_ci(F.col("_pname"), q) | contains_ci(F.col("_psku"), q) | contains_ci(F.col("batch_number"), q)
    return (lots.join(p, lots["product_id"] == p["_pid"], "left")
            .where(F.coalesce(hit, F.lit(False)))
            .drop("_pid", "_pname", "_psku"))


def text_search_lots(spark: SparkSession, tables_dir: str, q: str = "lot1") -> DataFrame:
    """Live lots of any status matching a search text on product name, SKU or lot number."""
    t = Tables(spark, tables_dir)
    return (lots_matching(t.stock_lot.where(live()), t.product, q)
            .select(F.col("id").alias("batch_id"), "organization_id"))


def list_products_page(spark: SparkSession, tables_dir: str, q: str | None = None,
                       after: tuple[str, str] | None = None, limit: int = 50) -> DataFrame:
    """A keyset page of each tenant's live products by (name, id), with stock rollups.

    The page is cut first; only lots of the page's products are aggregated.
    """
    t = Tables(spark, tables_dir)
    prods = t.product.where(live()).select("id", "organization_id", "name", "sku")
    if q is not None:
        prods = prods.where(F.coalesce(contains_ci(F.col("name"), q) | contains_ci(F.col("sku"), q),
                                       F.lit(False)))
    prods = prods.where(keyset_after("name", "id", after))
    page = page_with_more(prods, Window.partitionBy("organization_id").orderBy("name", "id"), limit)
    lots = t.stock_lot.where(live_active_lot())
    lots = lots.join(page.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    lots = with_effective_expiry(lots, t.product, t.drug_catalog)
    return (product_rollup_of(page, lots)
            .select("organization_id", "position", F.col("id").alias("product_id"), "name",
                    "quantity", "lots", "nearest_expiry", "has_more"))


def list_alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's live alert rules, disabled too, most urgent first."""
    w = Window.partitionBy("organization_id").orderBy(
        F.col("severity").asc(), F.col("threshold_days").asc_nulls_last(), F.col("id").asc())
    return (Tables(spark, tables_dir).alert_rule.where(live())
            .select(F.col("id").alias("rule_id"), "organization_id",
                    F.row_number().over(w).alias("position"), "name", "kind", "threshold_days",
                    "severity", "is_enabled"))


def role_rank(role: Column) -> Column:
    rank = F.lit(len(ROLE_ORDER))
    for i, r in reversed(list(enumerate(ROLE_ORDER))):
        rank = F.when(role == r, F.lit(i)).otherwise(rank)
    return rank


def staff_roster(spark: SparkSession, tables_dir: str, viewer: str | None = None) -> DataFrame:
    """Each tenant's staff, owners first, then by name, with the viewer marked."""
    t = Tables(spark, tables_dir)
    m = t.membership.where(live()).select(F.col("id").alias("membership_id"), "organization_id",
                                          "user_id", "role", "status")
    u = t.app_user.select(F.col("id").alias("user_id"), "name", "email")
    w = Window.partitionBy("organization_id").orderBy(role_rank(F.col("role")), "name", "membership_id")
    is_you = (F.col("user_id") == F.lit(viewer)) if viewer is not None else F.lit(False)
    return (m.join(u, "user_id", "inner")
            .select("membership_id", "organization_id", F.row_number().over(w).alias("position"),
                    "user_id", "name", "email", "role", "status", is_you.alias("is_you")))


# Reference SQL (DuckDB) for the per-tenant FEFO lists.
EXPIRY_SCAN_SQL = """
WITH lots_ee AS (
  SELECT l.*, CASE WHEN l.opened_at IS NULL OR c.id IS NULL OR c.shelf_life_after_opening_days IS NULL
                        OR (c.organization_id IS NOT NULL AND c.organization_id <> l.organization_id)
                   THEN l.expiry_date
                   ELSE least(l.expiry_date, CAST(CAST(timezone('UTC', l.opened_at) AS DATE)
                                                 + c.shelf_life_after_opening_days AS DATE)) END AS eed
  FROM stock_lot l LEFT JOIN product p ON p.id = l.product_id LEFT JOIN drug_catalog c ON c.id = p.catalog_id
  WHERE l.deleted_at IS NULL AND l.status = 'active'
), ranked AS (
  SELECT organization_id, id, eed,
         row_number() OVER (PARTITION BY organization_id ORDER BY eed, id COLLATE "C") AS rn
  FROM lots_ee WHERE eed <= DATE '2026-07-01' + 90
)
SELECT organization_id, CAST(rn AS INTEGER) AS position, id AS batch_id, eed AS effective_expiry_date
FROM ranked WHERE rn <= 50
"""

LIST_ALERT_RULES_SQL = """
SELECT id AS rule_id, organization_id,
       CAST(row_number() OVER (PARTITION BY organization_id ORDER BY severity, threshold_days NULLS LAST,
                                id COLLATE "C") AS INTEGER) AS position,
       name, kind, threshold_days, severity, is_enabled
FROM alert_rule WHERE deleted_at IS NULL
"""

_LIVE_LOTS_EE_SQL = """
lots_ee AS (
  SELECT l.*, CASE WHEN l.opened_at IS NULL OR c.id IS NULL OR c.shelf_life_after_opening_days IS NULL
                        OR (c.organization_id IS NOT NULL AND c.organization_id <> l.organization_id)
                   THEN l.expiry_date
                   ELSE least(l.expiry_date, CAST(CAST(timezone('UTC', l.opened_at) AS DATE)
                                                 + c.shelf_life_after_opening_days AS DATE)) END AS eed
  FROM stock_lot l LEFT JOIN product p ON p.id = l.product_id LEFT JOIN drug_catalog c ON c.id = p.catalog_id
  WHERE l.deleted_at IS NULL
)
"""

OFFSET_PAGE_LOTS_SQL = "WITH" + _LIVE_LOTS_EE_SQL + """,
r AS (SELECT organization_id, id, row_number() OVER (PARTITION BY organization_id ORDER BY eed, id COLLATE "C") AS rn
      FROM lots_ee WHERE status = 'active')
SELECT organization_id, CAST(rn AS INTEGER) AS position, id AS batch_id FROM r WHERE rn > 100 AND rn <= 150
"""

LIST_LOTS_PAGE_SQL = "WITH" + _LIVE_LOTS_EE_SQL + """,
r AS (SELECT organization_id, id, eed, row_number() OVER (PARTITION BY organization_id ORDER BY eed, id COLLATE "C") AS rn,
             count(*) OVER (PARTITION BY organization_id) AS n
      FROM lots_ee WHERE status = 'active')
SELECT organization_id, CAST(rn AS INTEGER) AS position, id AS batch_id, eed AS effective_expiry_date,
       n > 50 AS has_more,
       CASE WHEN n > 50 THEN max(CASE WHEN rn = 50 THEN id END) OVER (PARTITION BY organization_id) END AS next_after_id
FROM r WHERE rn <= 50
"""

TEXT_SEARCH_LOTS_SQL = """
SELECT l.id AS batch_id, l.organization_id
FROM stock_lot l LEFT JOIN product p ON p.id = l.product_id
WHERE l.deleted_at IS NULL AND (lower(p.name) LIKE '%lot1%' OR lower(p.sku) LIKE '%lot1%' OR lower(l.batch_number) LIKE '%lot1%')
"""

LIST_PRODUCTS_PAGE_SQL = "WITH" + _LIVE_LOTS_EE_SQL + """,
p AS (SELECT id, organization_id, name,
             row_number() OVER (PARTITION BY organization_id ORDER BY name COLLATE "C", id COLLATE "C") AS rn,
             count(*) OVER (PARTITION BY organization_id) AS n
      FROM product WHERE deleted_at IS NULL),
agg AS (SELECT product_id, sum(quantity_on_hand) AS q, count(*) AS c, min(eed) AS ne FROM lots_ee
        WHERE status = 'active' GROUP BY product_id)
SELECT p.organization_id, CAST(p.rn AS INTEGER) AS position, p.id AS product_id, p.name,
       CAST(coalesce(agg.q, 0) AS BIGINT) AS quantity, coalesce(agg.c, 0) AS lots, agg.ne AS nearest_expiry,
       p.n > 50 AS has_more
FROM p LEFT JOIN agg ON agg.product_id = p.id WHERE p.rn <= 50
"""
