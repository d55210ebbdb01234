"""Tenancy and access jobs: memberships, tenant attribution, capability checks, exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.dates import DEFAULT_AS_OF, instant_lit
from shelfwatch.functions.predicates import distinct_by_id, live
from shelfwatch.sources.tables import Tables

# Capabilities of each role preset; presets nest from viewer up to owner.
ROLE_CAPABILITIES = {
    "viewer": ("inventory.read",),
    "staff": ("inventory.read", "inventory.write", "alerts.acknowledge"),
    "pharmacist": ("inventory.read", "inventory.write", "alerts.acknowledge", "inventory.adjust",
                   "catalog.write", "disposal.approve"),
    "admin": ("inventory.read", "inventory.write", "alerts.acknowledge", "inventory.adjust",
              "catalog.write", "disposal.approve", "staff.manage"),
    "owner": ("inventory.read", "inventory.write", "alerts.acknowledge", "inventory.adjust",
              "catalog.write", "disposal.approve", "staff.manage", "org.manage"),
}

EXPORT_TABLES = ("organization", "outlet", "membership", "product", "stock_lot", "stock_movement",
                 "alert_rule", "alert_event", "recall", "drug_catalog")
SHARED_TABLES = ("recall", "drug_catalog")


def role_capabilities(role: Column) -> Column:
    """The capability list of a role preset (empty for an unknown role), as a literal map lookup."""
    m = F.create_map(*[x for r, caps in ROLE_CAPABILITIES.items()
                       for x in (F.lit(r), F.array(*[F.lit(c) for c in caps]))])
    return F.coalesce(F.element_at(m, role), F.array().cast("array<string>"))


def live_active_memberships(membership: DataFrame, organization: DataFrame) -> DataFrame:
    """Memberships that are live and active, in live organizations."""
    orgs = organization.where(live()).select(F.col("id").alias("_org_id"))
    m = membership.where(live() & (F.col("status") == "active"))
    return m.join(orgs, m["organization_id"] == orgs["_org_id"], "left_semi")


def user_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's live active memberships with role and extra grants."""
    t = Tables(spark, tables_dir)
    return (live_active_memberships(t.membership, t.organization)
            .select(F.col("id").alias("membership_id"), "user_id", "organization_id", "role",
                    F.coalesce(F.col("permissions"), F.array().cast("array<string>")).alias("permissions")))


def resolve_active_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenant each receipt is attributed to: the requested one if a member, else the sole one."""
    t = Tables(spark, tables_dir)
    memberships = (live_active_memberships(t.membership, t.organization)
                   .groupBy(F.col("user_id").alias("_uid"))
                   .agg(F.collect_set("organization_id").alias("_orgs")))
    r = distinct_by_id(t.stock_receipt).select("id", "submitted_by", "organization_id")
    j = r.join(memberships, r["submitted_by"] == memberships["_uid"], "left")
    orgs = F.coalesce(F.col("_orgs"), F.array().cast("array<string>"))
    resolved = (F.when(F.col("organization_id").isNotNull(),
                       F.when(F.array_contains(orgs, F.col("organization_id")), F.col("organization_id")))
                .when(F.size(orgs) == 1, F.element_at(orgs, 1)))
    return j.select(F.col("id").alias("receipt_id"), resolved.alias("resolved_organization_id"))


def authorize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each movement's actor held the needed capability in that tenant."""
    t = Tables(spark, tables_dir)
    grants = (live_active_memberships(t.membership, t.organization)
              .select("user_id", "organization_id",
                      F.array_union(role_capabilities(F.col("role")),
                                    F.coalesce(F.col("permissions"), F.array().cast("array<string>")))
                      .alias("_caps"))
              .groupBy(F.col("user_id").alias("_uid"), F.col("organization_id").alias("_org"))
              .agg(F.array_distinct(F.flatten(F.collect_list("_caps"))).alias("_caps")))
    m = distinct_by_id(t.stock_movement).select("id", "actor_id", "organization_id", "reason")
    capability = F.when(F.col("reason") == "receipt", F.lit("inventory.write")).otherwise(F.lit("inventory.adjust"))
    j = m.withColumn("capability", capability).join(
        grants, (F.col("actor_id") == grants["_uid"]) & (F.col("organization_id") == grants["_org"]), "left")
    allowed = F.coalesce(F.array_contains(F.col("_caps"), F.col("capability")), F.lit(False))
    return j.select(F.col("id").alias("movement_id"), "capability", allowed.alias("allowed"))


def identity_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member session: every membership of the tenant plus the member's own elsewhere."""
    t = Tables(spark, tables_dir)
    sessions = live_active_memberships(t.membership, t.organization).select(
        F.col("id").alias("session_id"), F.col("organization_id").alias("_s_org"),
        F.col("user_id").alias("_s_user"))
    visible = t.membership.where(live()).select(F.col("id").alias("visible_id"),
                                                F.col("organization_id").alias("_v_org"),
                                                F.col("user_id").alias("_v_user"))
    same_tenant = sessions.join(visible, sessions["_s_org"] == visible["_v_org"])
    own = sessions.join(visible, sessions["_s_user"] == visible["_v_user"])
    return (same_tenant.select("session_id", "visible_id")
            .unionByName(own.select("session_id", "visible_id")).distinct())


def busiest_tenant(lots: DataFrame) -> str | None:
    """The tenant with the most lot rows (smallest id on a tie); a single value."""
    row = (lots.groupBy("organization_id").count()
           .orderBy(F.col("count").desc(), F.col("organization_id")).select("organization_id").first())
    return row[0] if row else None


def known_tenant(t: Tables, organization_id: str | None) -> str | None:
    """The id itself when an organization row has it, else None (one pruned lookup)."""
    if organization_id is None:
        return None
    hit = t.organization.where(F.col("id") == organization_id).select("id").limit(1).collect()
    return organization_id if hit else None


def tenant_rows(t: Tables, organization_id: str | None) -> dict[str, DataFrame]:
    """One tenant's rows of every exported table, plus the shared rows it may read.

    An unknown or missing tenant exports nothing, shared rows included.
    """
    organization_id = known_tenant(t, organization_id)
    out = {}
    for name in EXPORT_TABLES:
        df = getattr(t, name)
        if organization_id is None:
            out[name] = df.where(F.lit(False))
        elif name == "organization":
            out[name] = df.where(F.col("id") == organization_id)
        elif name in SHARED_TABLES:
            out[name] = df.where(F.col("organization_id").isNull() | (F.col("organization_id") == organization_id))
        else:
            out[name] = df.where(F.col("organization_id") == organization_id)
    return out


#: Stands for "no tenant named", which a null id must never mean.
BUSIEST = object()


def tenant_export(spark: SparkSession, tables_dir: str, organization_id: str | None | object = BUSIEST) -> DataFrame:
    """Row counts of one tenant's export, per table; a null or unknown id exports nothing.

    Left out, ``organization_id`` is the tenant with the most lots.
    """
    t = Tables(spark, tables_dir)
    if organization_id is BUSIEST:
        organization_id = busiest_tenant(t.stock_lot)
    out = None
    for name, df in tenant_rows(t, organization_id).items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def write_tenant_export(spark: SparkSession, tables_dir: str, out_dir: str,
                        organization_id: str | None) -> dict[str, str]:
    """Write each table's exported rows to its own folder under ``out_dir``."""
    paths = {}
    for name, df in tenant_rows(Tables(spark, tables_dir), organization_id).items():
        paths[name] = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def tenant_activity_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's size and recent activity, for plan and billing review."""
    t = Tables(spark, tables_dir)

    def count_by_org(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("organization_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        count_by_org(t.outlet.where(live()), "outlets"),
        count_by_org(t.product.where(live()), "products"),
        count_by_org(t.stock_lot.where(live()), "lots"),
        count_by_org(t.membership.where(live() & (F.col("status") == "active")), "members"),
        count_by_org(distinct_by_id(t.stock_movement.where(
            (F.col("occurred_at") >= instant_lit(as_of - dt.timedelta(days=30)))
            & (F.col("occurred_at") < instant_lit(as_of)))), "movements_30d"),
        count_by_org(distinct_by_id(t.stock_receipt), "receipts"),
    ]
    out = t.organization.select(F.col("id").alias("organization_id"))
    for p in parts:
        out = out.join(p, "organization_id", "left")
    names = ["outlets", "products", "lots", "members", "movements_30d", "receipts"]
    return out.select("organization_id", *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names])


# Reference SQL (DuckDB) for the membership and access jobs.
_LIVE_ACTIVE_MEMBERSHIP_SQL = """
lam AS (SELECT m.* FROM membership m JOIN organization o ON o.id = m.organization_id AND o.deleted_at IS NULL
        WHERE m.deleted_at IS NULL AND m.status = 'active')
"""

USER_MEMBERSHIPS_SQL = "WITH" + _LIVE_ACTIVE_MEMBERSHIP_SQL + """
SELECT id AS membership_id, user_id, organization_id, role, coalesce(permissions, []) AS permissions FROM lam
"""

RESOLVE_ACTIVE_ORG_SQL = "WITH" + _LIVE_ACTIVE_MEMBERSHIP_SQL + """,
r AS (SELECT DISTINCT ON (id) * FROM stock_receipt),
per_user AS (SELECT user_id, list(DISTINCT organization_id) AS orgs FROM lam GROUP BY user_id)
SELECT r.id AS receipt_id,
       CASE WHEN r.organization_id IS NOT NULL THEN
                 CASE WHEN list_contains(coalesce(u.orgs, []), r.organization_id) THEN r.organization_id END
            WHEN len(coalesce(u.orgs, [])) = 1 THEN u.orgs[1] END AS resolved_organization_id
FROM r LEFT JOIN per_user u ON u.user_id = r.submitted_by
"""

AUTHORIZE_ACTIONS_SQL = "WITH" + _LIVE_ACTIVE_MEMBERSHIP_SQL + """,
roles(role, caps) AS (VALUES
  ('viewer', ['inventory.read']),
  ('staff', ['inventory.read', 'inventory.write', 'alerts.acknowledge']),
  ('pharmacist', ['inventory.read', 'inventory.write', 'alerts.acknowledge', 'inventory.adjust', 'catalog.write', 'disposal.approve']),
  ('admin', ['inventory.read', 'inventory.write', 'alerts.acknowledge', 'inventory.adjust', 'catalog.write', 'disposal.approve', 'staff.manage']),
  ('owner', ['inventory.read', 'inventory.write', 'alerts.acknowledge', 'inventory.adjust', 'catalog.write', 'disposal.approve', 'staff.manage', 'org.manage'])),
m AS (SELECT DISTINCT ON (id) id, actor_id, organization_id,
             CASE WHEN reason = 'receipt' THEN 'inventory.write' ELSE 'inventory.adjust' END AS capability
      FROM stock_movement)
SELECT m.id AS movement_id, m.capability,
       coalesce(bool_or(list_contains(coalesce(roles.caps, []), m.capability)
                        OR list_contains(coalesce(lam.permissions, []), m.capability)), false) AS allowed
FROM m LEFT JOIN lam ON lam.user_id = m.actor_id AND lam.organization_id = m.organization_id
LEFT JOIN roles ON roles.role = lam.role
GROUP BY m.id, m.capability
"""

IDENTITY_SCOPE_SQL = "WITH" + _LIVE_ACTIVE_MEMBERSHIP_SQL + """,
vis AS (SELECT * FROM membership WHERE deleted_at IS NULL)
SELECT DISTINCT s.id AS session_id, v.id AS visible_id
FROM lam s JOIN vis v ON v.organization_id = s.organization_id OR v.user_id = s.user_id
"""

TENANT_ACTIVITY_SUMMARY_SQL = """
SELECT o.id AS organization_id,
  (SELECT count(*) FROM outlet x WHERE x.organization_id = o.id AND x.deleted_at IS NULL) AS outlets,
  (SELECT count(*) FROM product x WHERE x.organization_id = o.id AND x.deleted_at IS NULL) AS products,
  (SELECT count(*) FROM stock_lot x WHERE x.organization_id = o.id AND x.deleted_at IS NULL) AS lots,
  (SELECT count(*) FROM membership x WHERE x.organization_id = o.id AND x.deleted_at IS NULL AND x.status = 'active') AS members,
  (SELECT count(DISTINCT id) FROM stock_movement x WHERE x.organization_id = o.id
      AND x.occurred_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND x.occurred_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS movements_30d,
  (SELECT count(DISTINCT id) FROM stock_receipt x WHERE x.organization_id = o.id) AS receipts
FROM organization o
"""

TENANT_EXPORT_SQL = """
WITH t AS (SELECT organization_id AS org FROM stock_lot GROUP BY 1 ORDER BY count(*) DESC, org COLLATE "C" LIMIT 1)
SELECT 'organization' AS table_name, (SELECT count(*) FROM organization, t WHERE id = t.org) AS rows
UNION ALL SELECT 'outlet', (SELECT count(*) FROM outlet, t WHERE organization_id = t.org)
UNION ALL SELECT 'membership', (SELECT count(*) FROM membership, t WHERE organization_id = t.org)
UNION ALL SELECT 'product', (SELECT count(*) FROM product, t WHERE organization_id = t.org)
UNION ALL SELECT 'stock_lot', (SELECT count(*) FROM stock_lot, t WHERE organization_id = t.org)
UNION ALL SELECT 'stock_movement', (SELECT count(*) FROM stock_movement, t WHERE organization_id = t.org)
UNION ALL SELECT 'alert_rule', (SELECT count(*) FROM alert_rule, t WHERE organization_id = t.org)
UNION ALL SELECT 'alert_event', (SELECT count(*) FROM alert_event, t WHERE organization_id = t.org)
UNION ALL SELECT 'recall', (SELECT count(*) FROM recall, t WHERE organization_id IS NULL OR organization_id = t.org)
UNION ALL SELECT 'drug_catalog', (SELECT count(*) FROM drug_catalog, t WHERE organization_id IS NULL OR organization_id = t.org)
"""
