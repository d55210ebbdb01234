"""Lot-level derivations every stock report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expiry import effective_expiry


def shelf_life_by_product(product: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """Per product id: the owner and shelf life after opening of its catalog row, and ``more`` columns of the product.

    Products and catalog rows are dimensions; joining them first keeps the
    large lot table to a single join. Soft-deleted rows still count.
    """
    p = product.select(F.col("id").alias("_p_id"), F.col("catalog_id").alias("_p_catalog_id"), *more)
    c = catalog.select(F.col("id").alias("_c_id"), F.col("organization_id").alias("_c_org"),
                       F.col("shelf_life_after_opening_days").alias("_c_shelf"))
    return (p.join(c, p["_p_catalog_id"] == c["_c_id"], "left")
            .select("_p_id", "_p_catalog_id", "_c_id", "_c_org", "_c_shelf", *more))


def with_effective_expiry(lots: DataFrame, product: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """Add ``effective_expiry_date`` to lots, and ``more`` columns of their products.

    A catalog row counts only when it is global or owned by the lot's own
    tenant; a row of another tenant is treated as no link.
    """
    shelf = shelf_life_by_product(product, catalog, *more)
    joined = lots.join(shelf, lots["product_id"] == shelf["_p_id"], "left")
    usable = F.col("_c_org").isNull() | (F.col("_c_org") == F.col("organization_id"))
    days = F.when(usable, F.col("_c_shelf"))
    return (joined
            .withColumn("effective_expiry_date",
                        effective_expiry(F.col("expiry_date"), F.col("opened_at"), days))
            .withColumn("_catalog_usable_id", F.when(F.col("_c_id").isNotNull() & usable, F.col("_c_id")))
            .drop("_p_id", "_p_catalog_id", "_c_org", "_c_shelf", "_c_id"))
