"""Row predicates shared by every report: liveness, lot status and tenancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOT_STATUSES = ("active", "quarantined", "depleted", "disposed")
EXPIRY_PRECISIONS = ("day", "month")
# Reasons a ledger movement may carry.
MOVEMENT_REASONS = (
    "receipt", "dispense", "sale", "return_from_customer", "adjustment", "stock_count",
    "transfer_out", "transfer_in", "disposal", "return_to_supplier", "recall", "damage",
    "expiry_writeoff",
)
ALERT_KINDS = ("expiry", "low_stock", "out_of_stock", "licence_expiry", "no_movement")
DISPENSE_REASONS = ("dispense", "sale")


def live(prefix: str = "") -> Column:
    """Not soft-deleted."""
    return F.col(f"{prefix}deleted_at").isNull()


def live_active_lot(prefix: str = "") -> Column:
    """A lot that counts as stock on the shelf: not deleted and stored status active."""
    return F.col(f"{prefix}deleted_at").isNull() & (F.col(f"{prefix}status") == F.lit("active"))


def tenant_scope(df: DataFrame, organization_id: str | None, column: str = "organization_id") -> DataFrame:
    """Keep one tenant's rows. No tenant gives no rows, never all of them."""
    if organization_id is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(organization_id))


def tenant_or_global_scope(df: DataFrame, organization_id: str | None,
                           column: str = "organization_id") -> DataFrame:
    """A tenant's own rows plus shared rows that belong to no tenant."""
    own = F.col(column) == F.lit(organization_id) if organization_id is not None else F.lit(False)
    return df.where(F.col(column).isNull() | own)


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse rows that repeat an id (they are exact copies) to one."""
    return df.dropDuplicates([key])


def live_rows(df: DataFrame, active_only: bool = False) -> DataFrame:
    """Drop soft-deleted rows and, for lots when asked, every status but 'active'."""
    return df.where(live_active_lot() if active_only else live())


def filter_lots(lots: DataFrame, location_id: str | None = None, product_id: str | None = None,
                lot_id: str | None = None) -> DataFrame:
    """Optional equality filters on outlet, product and lot id; each one given becomes a pushed filter."""
    for column, value in (("location_id", location_id), ("product_id", product_id), ("id", lot_id)):
        if value is not None:
            lots = lots.where(F.col(column) == F.lit(value))
    return lots


def may_expire_by(limit: Column) -> Column:
    """Holds for every lot whose effective expiry can be ``limit`` or earlier, from columns of the lot alone.

    Only opening a lot brings its printed date forward, so this filter reaches the scan ahead of the joins that
    the exact date needs.
    """
    return (F.col("expiry_date") <= limit) | F.col("opened_at").isNotNull()
