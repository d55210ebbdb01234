"""Products that a tenant entered more than once for the same drug."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.predicates import live
from shelfwatch.operators.components import components
from shelfwatch.plans.quality import match_catalog
from shelfwatch.sources.tables import Tables


def trimmed(text: Column | str) -> Column:
    """Text without white space of any script at either end; null if nothing is left."""
    text = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(text != "", text)


def duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live products in a group of two or more that share a catalog drug, a barcode or a name, directly or by a chain.

    Every product is linked to the lowest id that shares one of its values, so a value shared by very many products
    gives as many links, not all their pairs; chains of any length are then followed to their lowest id.
    """
    products = Tables(spark, tables_dir).product.where(live()).select("id", "organization_id", "barcode", "name")
    catalog = match_catalog(spark, tables_dir).select(F.col("product_id").alias("id"), "catalog_id")
    values = F.array(F.struct(F.lit("catalog").alias("by"), F.when(F.col("catalog_id") != "", F.col("catalog_id")).alias("value")),
                     F.struct(F.lit("barcode").alias("by"), trimmed("barcode").alias("value")),
                     F.struct(F.lit("name").alias("by"), F.lower(trimmed("name")).alias("value")))
    shared = products.join(catalog, "id", "left").select("id", "organization_id", F.inline(values)).where("value is not null")
    key = ["organization_id", "by", "value"]
    lowest = shared.groupBy(*key).agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
    links = shared.join(lowest, key).select(F.col("id").alias("a"), F.col("lowest").alias("b"))
    groups = components(links).select(F.col("id").alias("product_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes, "group_id").join(products.select(F.col("id").alias("product_id"), "organization_id"), "product_id")
            .select("product_id", "organization_id", "group_id", "group_size"))
