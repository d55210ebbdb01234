"""What happened to stock over time: month-end values, outcomes of alerts, unsafe dispenses, stockouts, reorder points.

All jobs start from the accepted movements. None compares every movement with every date or alert: balances turn into
spans with a start and an end, and running sums over these answer for every moment.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import DEFAULT_AS_OF, date_lit, utc_date
from shelfwatch.functions.predicates import DISPENSE_REASONS, live
from shelfwatch.operators.ledger import accepted_movements
from shelfwatch.operators.lots import with_effective_expiry
from shelfwatch.plans.alerts import recall_hits
from shelfwatch.plans.ledger_reports import SERIES_END, verdicts
from shelfwatch.plans.quality import dedupe_alerts_of
from shelfwatch.session import fresh_dir
from shelfwatch.sources.sinks import publish_snapshot, read_snapshot
from shelfwatch.sources.tables import Tables

FIRST_MONTH, MONTHS = dt.date(2024, 7, 1), 24
USED, MOVED, LOST = DISPENSE_REASONS, ("return_to_supplier", "transfer_out"), ("expiry_writeoff", "disposal", "damage")


def _accepted(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return accepted_movements(verdicts(spark, tables_dir, *columns))


def _dispensed() -> Column:
    return F.col("reason").isin(*DISPENSE_REASONS) & (F.col("quantity_delta") < 0)


def stock_valuation(spark: SparkSession, tables_dir: str, first_month: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Lots, units and money that every outlet held at each month's end, per currency, from the ledger alone.

    A lot's balance holds from the month that changed it until the next change. What it adds to its outlet at the
    first and takes away at the last is summed over lots, so months without movements cost nothing.
    """
    day = utc_date("occurred_at")
    month = F.greatest(F.lit(0), (F.year(day) - first_month.year) * 12 + F.month(day) - first_month.month)
    changes = (_accepted(spark, tables_dir, "occurred_at").groupBy("batch_id", month.alias("month")).agg(F.sum("quantity_delta").alias("change"))
               .where(F.col("month") < months))
    by_month = Window.partitionBy("batch_id").orderBy("month")
    held = changes.select("batch_id", "month", F.sum("change").over(by_month).alias("units"),
                          F.lead("month", 1, months).over(by_month).alias("until")).where("units <> 0")
    lots = Tables(spark, tables_dir).stock_lot.select(
        F.col("id").alias("batch_id"), "organization_id", "location_id", "unit_cost_minor",
        F.when(F.col("unit_cost_minor").isNotNull(), F.col("currency")).alias("currency"))
    ends = F.array(F.struct(F.col("month").alias("at"), F.lit(1).cast("long").alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).cast("long").alias("sign")))
    group = ["organization_id", "location_id", "currency"]
    steps = (held.join(lots, "batch_id").select(*group, "units", (F.col("units") * F.col("unit_cost_minor")).alias("value"), F.inline(ends))
             .groupBy(*group, "at").agg(F.sum("sign").alias("lots"), F.sum(F.col("sign") * F.col("units")).alias("units"),
                                        F.sum(F.col("sign") * F.coalesce("value", F.lit(0))).alias("value")))
    in_order = Window.partitionBy(*group).orderBy("at")
    totals = steps.select(*group, "at", *(F.sum(c).over(in_order).alias(c) for c in ("lots", "units", "value")),
                          F.lead("at", 1, months).over(in_order).alias("until")).where("lots > 0 and at < until")
    return (totals.withColumn("at", F.explode(F.sequence("at", F.col("until") - 1)))
            .select(*group, F.date_format(F.add_months(date_lit(first_month), F.col("at")), "yyyy-MM").alias("month"),
                    "lots", "units", F.when(F.col("currency").isNotNull(), F.col("value")).alias("value_minor")))


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of stock after its expiry alerts, per tenant, threshold and currency.

    Alerts and movements of a lot are read backwards in time, so running sums give every alert what left later.
    """
    t = Tables(spark, tables_dir)
    lots = t.stock_lot.select(F.col("id").alias("batch_id"), "unit_cost_minor",
                              F.when(F.col("unit_cost_minor").isNotNull(), F.col("currency")).alias("currency"))
    events = t.alert_event.where(F.col("kind") == "expiry")
    # Other kinds can hold the place of a (rule, lot) pair too, so copies are told apart over all events.
    kept = dedupe_alerts_of(t.alert_event).where("verdict = 'kept'").select("id")
    alerts = events.dropDuplicates(["id"]).join(kept, "id", "left_semi").select(
        "batch_id", "organization_id", "threshold_days", F.col("fired_at").alias("at"), F.lit(0).alias("moves"))
    left = _accepted(spark, tables_dir, "reason", "occurred_at").where("quantity_delta < 0")
    moves = left.select("batch_id", F.col("occurred_at").alias("at"), F.lit(1).alias("moves"), *(
        F.when(F.col("reason").isin(*reasons), -F.col("quantity_delta")).otherwise(0).alias(name)
        for name, reasons in (("used", USED), ("moved", MOVED), ("lost", LOST))))
    # At one instant alerts come first: only what left after an alert counts.
    backwards = Window.partitionBy("batch_id").orderBy(F.desc("at"), "moves").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = alerts.unionByName(moves, allowMissingColumns=True).select(
        "batch_id", "organization_id", "threshold_days", "moves", *(F.coalesce(F.sum(c).over(backwards), F.lit(0)).alias(c) for c in ("used", "moved", "lost")))
    rows = after.where("moves = 0").join(lots, "batch_id")
    cost = F.col("unit_cost_minor")
    out = rows.groupBy("organization_id", "threshold_days", "currency").agg(
        F.count("*").alias("alerts"), F.sum("used").alias("units_used"), F.sum("moved").alias("units_moved"), F.sum("lost").alias("units_lost"),
        F.sum((F.col("used") + F.col("moved")) * cost).alias("_saved"), F.sum(F.col("lost") * cost).alias("_lost"))
    known = F.col("currency").isNotNull()
    return out.withColumn("value_saved_minor", F.when(known, F.col("_saved"))).withColumn("value_lost_minor", F.when(known, F.col("_lost"))).drop("_saved", "_lost")


def unsafe_dispenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted dispense or sale from a lot that had expired or was under recall at that moment."""
    t = Tables(spark, tables_dir)
    issued = t.recall.select(F.col("id").alias("recall_id"), "issued_at")
    # If any recall was out by then, so was the lot's first one.
    recalled = (recall_hits(t).select("recall_id", F.col("id").alias("batch_id")).join(issued, "recall_id")
                .groupBy("batch_id").agg(F.min(F.struct("issued_at", "recall_id")).alias("recall")))
    lots = with_effective_expiry(t.stock_lot, t.product, t.drug_catalog).select(F.col("id").alias("batch_id"), "organization_id", "effective_expiry_date")
    given = _accepted(spark, tables_dir, "reason", "occurred_at").where(_dispensed()).select("id", "batch_id", "quantity_delta", "occurred_at")
    late = F.datediff(utc_date("occurred_at"), "effective_expiry_date")
    return (given.join(lots, "batch_id").join(recalled, "batch_id", "left")
            .select(F.col("id").alias("movement_id"), "organization_id", "batch_id", (-F.col("quantity_delta")).alias("units"),
                    F.when(late > 0, late).alias("days_expired"),
                    F.when(F.col("recall.issued_at") <= F.col("occurred_at"), F.col("recall.recall_id")).alias("recall_id"))
            .where("days_expired is not null or recall_id is not null"))


def stockouts(spark: SparkSession, tables_dir: str, last_day: dt.date = SERIES_END) -> DataFrame:
    """Every unbroken run of days on which an outlet had no usable stock of a product, with the demand it probably missed."""
    t = Tables(spark, tables_dir)
    end = F.date_add(date_lit(last_day), 1)
    daily = (_accepted(spark, tables_dir, "reason", "occurred_at").withColumn("day", utc_date("occurred_at")).where(F.col("day") < end)
             .groupBy(F.col("lot_location_id").alias("location_id"), F.col("lot_product_id").alias("product_id"), "batch_id", "day")
             .agg(F.sum("quantity_delta").alias("change"), F.sum(F.when(_dispensed(), -F.col("quantity_delta")).otherwise(0)).alias("demand")))
    by_day = Window.partitionBy("location_id", "product_id", "batch_id").orderBy("day")
    expiry = with_effective_expiry(t.stock_lot, t.product, t.drug_catalog).select(F.col("id").alias("batch_id"), "effective_expiry_date")
    spans = (daily.withColumn("units", F.greatest(F.sum("change").over(by_day), F.lit(0))).withColumn("next", F.coalesce(F.lead("day").over(by_day), end))
             .join(expiry, "batch_id").withColumn("until", F.least("next", F.date_add("effective_expiry_date", 1))))
    usable = F.when(F.col("until") > F.col("day"), F.col("units")).otherwise(0)
    pair = ["location_id", "product_id"]
    steps = spans.select(*pair, F.inline(F.array(
        F.struct(F.col("day").alias("day"), usable.alias("change"), F.col("demand").alias("demand")),
        F.struct(F.greatest("until", "day").alias("day"), (-usable).alias("change"), F.lit(0).cast("long").alias("demand")))))
    in_order = Window.partitionBy(*pair).orderBy("day")
    # Ninety days before a day, itself left out.
    before = Window.partitionBy(*pair).orderBy(F.unix_date("day")).rangeBetween(-90, -1)
    days = (steps.groupBy(*pair, "day").agg(F.sum("change").alias("change"), F.sum("demand").alias("demand"))
            .select(*pair, "day", F.sum("change").over(in_order).alias("units"), F.coalesce(F.sum("demand").over(before), F.lit(0)).alias("recent")))
    # A run begins where stock ends, and lasts until the next day with stock.
    turns = (days.where(F.col("day") < end).withColumn("was", F.lag("units").over(in_order))
             .where((F.col("units") == 0) & (F.coalesce("was", F.lit(1)) != 0) | (F.col("units") != 0) & (F.col("was") == 0))
             .withColumn("next", F.coalesce(F.lead("day").over(in_order), end)).where("units = 0"))
    length = F.datediff("next", "day")
    return turns.select(*pair, F.col("day").alias("first_day"), length.alias("days"), (F.col("next") == end).alias("ongoing"),
                        F.expr("recent * datediff(next, day) div 90").alias("missed_units"))


def reorder_points(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, lead_days: int = 14, history_days: int = 180) -> DataFrame:
    """For every live outlet and product that it ever stocked, the most units it needed in ``lead_days`` days in a row.

    Stock ordered at that level would always have lasted until delivery.
    """
    t = Tables(spark, tables_dir)
    outlets = t.outlet.where(live()).select(F.col("id").alias("location_id"), "organization_id")
    products = t.product.where(live()).select(F.col("id").alias("product_id"))
    pairs = t.stock_lot.select("location_id", "product_id").distinct().join(outlets, "location_id").join(products, "product_id", "left_semi")
    day = utc_date("occurred_at")
    demand = (_accepted(spark, tables_dir, "reason", "occurred_at")
              .where(_dispensed() & (day < date_lit(as_of)) & (day >= date_lit(as_of - dt.timedelta(days=history_days))))
              .groupBy(F.col("lot_location_id").alias("location_id"), F.col("lot_product_id").alias("product_id"), F.unix_date(day).alias("day"))
              .agg(F.sum(-F.col("quantity_delta")).alias("units")))
    # The busiest stretch can always be moved to end on a day with demand.
    stretch = Window.partitionBy("location_id", "product_id").orderBy("day").rangeBetween(1 - lead_days, 0)
    most = (demand.withColumn("units", F.sum("units").over(stretch)).groupBy("location_id", "product_id").agg(F.max("units").alias("units")))
    return pairs.join(most, ["location_id", "product_id"], "left").select(
        "location_id", "product_id", "organization_id", F.coalesce("units", F.lit(0)).cast("long").alias("reorder_point"))


def publish_reorder_points(spark: SparkSession, tables_dir: str, root: str, **parameters) -> None:
    """Write the reorder points as the current settings table below ``root``; readers keep the former one until then."""
    publish_snapshot(spark, reorder_points(spark, tables_dir, **parameters), root, ["location_id", "product_id"])


def outlet_reorder_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder points as published for every outlet and product."""
    root = os.path.join(fresh_dir(spark, "reorder-points"))
    publish_reorder_points(spark, tables_dir, root)
    return read_snapshot(spark, root)
