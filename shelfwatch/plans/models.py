"""Learned estimates: next-month demand per outlet-product and write-off risk per lot.

Features are built with DataFrame aggregations over the ledger; the write-off
classifier is Spark ML (distributed training and scoring), so nothing is
pulled to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.dates import instant_lit, utc_date
from shelfwatch.functions.predicates import DISPENSE_REASONS, distinct_by_id
from shelfwatch.sources.tables import Tables

FORECAST_CUTOFF = dt.date(2026, 6, 1)
FORECAST_DAYS = 30
HISTORY_DAYS = 365
# Shrinks the trailing daily rate toward zero: absolute error is minimised by a
# median, and per-pair demand is skewed with many quiet pairs. Chosen on months
# held out before the cutoff.
FORECAST_SHRINK = 0.8

RISK_SPLIT = dt.date(2025, 7, 1)
EARLY_DAYS = 30
STORAGE = ("ambient", "cold_chain", "frozen", "controlled_room")


def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = FORECAST_CUTOFF,
                    history_days: int = HISTORY_DAYS, shrink: float = FORECAST_SHRINK) -> DataFrame:
    """Units each outlet-product will dispense in the 30 days from the cutoff.

    Only movements that occurred and were recorded before the cutoff are used:
    the trailing ``history_days`` daily dispensing rate, scaled to 30 days.
    """
    t = Tables(spark, tables_dir)
    start = cutoff - dt.timedelta(days=history_days)
    m = distinct_by_id(t.stock_movement.where(
        (F.col("occurred_at") < instant_lit(cutoff)) & (F.col("recorded_at") < instant_lit(cutoff))
        & (F.col("occurred_at") >= instant_lit(start))
        & F.col("reason").isin(*DISPENSE_REASONS) & (F.col("quantity_delta") < 0)))
    hist = m.groupBy("location_id", "product_id").agg(F.sum(-F.col("quantity_delta")).alias("_units"))
    pairs = t.stock_lot.select("location_id", "product_id").distinct()
    rate = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(float(history_days))
    return (pairs.join(hist, ["location_id", "product_id"], "left")
            .select("location_id", "product_id",
                    (rate * F.lit(FORECAST_DAYS * shrink)).alias("forecast_units")))


def writeoff_features(t: Tables) -> DataFrame:
    """Per lot: its label and features known within 30 days of receipt."""
    lots = t.stock_lot.select("id", "product_id", "expiry_date", "expiry_precision", "received_at",
                              "quantity_received", "unit_cost_minor", "opened_at", "source_kind")
    m = distinct_by_id(t.stock_movement).select("batch_id", "reason", "quantity_delta", "occurred_at")
    label = (m.where(F.col("reason") == "expiry_writeoff").select(F.col("batch_id").alias("id")).distinct()
             .withColumn("label", F.lit(1.0)))
    early = (m.join(lots.select(F.col("id").alias("batch_id"), "received_at"), "batch_id", "inner")
             .where((F.col("occurred_at") >= F.col("received_at"))
                    & (F.col("occurred_at") < F.col("received_at") + F.expr(f"interval {EARLY_DAYS} days")))
             .groupBy(F.col("batch_id").alias("id"))
             .agg(F.sum(F.when(F.col("reason").isin(*DISPENSE_REASONS) & (F.col("quantity_delta") < 0),
                               -F.col("quantity_delta"))).alias("early_units"),
                  F.count(F.lit(1)).alias("early_moves")))
    prods = t.product.select(F.col("id").alias("product_id"), "storage_condition", "is_controlled", "catalog_id")
    cat = t.drug_catalog.select(F.col("id").alias("catalog_id"), "shelf_life_after_opening_days")
    f = (lots.join(label, "id", "left").join(early, "id", "left")
         .join(prods, "product_id", "left").join(cat, "catalog_id", "left"))
    shelf = F.datediff("expiry_date", utc_date("received_at")).cast("double")
    qty = F.greatest(F.coalesce(F.col("quantity_received"), F.lit(0)).cast("double"), F.lit(1.0))
    units = F.coalesce(F.col("early_units"), F.lit(0)).cast("double")
    feats = {
        "shelf_days": shelf,
        "log_qty": F.log1p(qty),
        "log_cost": F.log1p(F.greatest(F.coalesce(F.col("unit_cost_minor"), F.lit(0)).cast("double"), F.lit(0.0))),
        "early_units": units,
        "early_moves": F.coalesce(F.col("early_moves"), F.lit(0)).cast("double"),
        "sell_through": units / F.lit(float(EARLY_DAYS)) * F.greatest(shelf, F.lit(0.0)) / qty,
        "month_precision": (F.col("expiry_precision") == "month").cast("double"),
        "controlled": F.coalesce(F.col("is_controlled").cast("double"), F.lit(0.0)),
        "opened": F.col("opened_at").isNotNull().cast("double"),
        "open_life": F.coalesce(F.col("shelf_life_after_opening_days").cast("double"), F.lit(-1.0)),
    }
    for s in STORAGE:
        feats[f"storage_{s}"] = (F.col("storage_condition") == s).cast("double")
    return f.select("id", "received_at", F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
                    *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in feats.items()])


def writeoff_risk_model(spark: SparkSession, tables_dir: str, split: dt.date = RISK_SPLIT,
                        seed: int = 7) -> DataFrame:
    """Risk in [0, 1] that a lot ends in an expiry write-off, for lots received from ``split``.

    A gradient-boosted tree classifier is trained on lots received before the
    split, whose outcome is known.
    """
    f = writeoff_features(Tables(spark, tables_dir))
    cols = [c for c in f.columns if c not in ("id", "received_at", "label")]
    train = f.where(F.col("received_at") < instant_lit(split))
    score = f.where(F.col("received_at") >= instant_lit(split))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                            GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4,
                                          seed=seed)])
    model = pipe.fit(train)
    return (model.transform(score)
            .select(F.col("id").alias("batch_id"), vector_to_array("probability")[1].alias("risk")))
