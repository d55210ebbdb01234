"""Moving stock between a tenant's outlets before it expires.

What an outlet can still sell of a lot follows from its recent demand and the lot's expiry date. The rest is
surplus, offered to the tenant's other outlets in the order in which it expires.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import DEFAULT_AS_OF, date_lit
from shelfwatch.functions.predicates import live, live_active_lot
from shelfwatch.operators.components import stored
from shelfwatch.operators.ledger import accepted_movements, movement_verdicts_of
from shelfwatch.operators.lots import with_effective_expiry
from shelfwatch.plans.analytics import PAIR, dispensed_units
from shelfwatch.sources.tables import Tables

DEMAND_DAYS = 90
SUGGESTION = ("batch_id string, to_location_id string, organization_id string, from_location_id string, "
              "product_id string, quantity long")


def surplus_of(lots: DataFrame) -> DataFrame:
    """``lots`` (outlet, product, batch_id, ee, days, quantity, units) with the ``surplus`` that will not be sold.

    Lots sell in order of expiry, each until its own date, at ``units`` per ``DEMAND_DAYS`` days. As later lots may
    always sell at least as much as earlier ones, the units sold so far are a running minimum.
    """
    order = Window.partitionBy(*PAIR).orderBy("ee", "batch_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lots.withColumn("held", F.sum("quantity").over(so_far))
            .withColumn("slack", F.min(F.expr(f"units * days div {DEMAND_DAYS}") - F.col("held")).over(so_far))
            .withColumn("sold", F.col("held") + F.least(F.lit(0), F.col("slack")))
            .withColumn("surplus", F.col("quantity") - F.col("sold") + F.coalesce(F.lag("sold").over(order), F.lit(0)))
            .drop("held", "slack", "sold"))


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal surplus lots to outlets; each product's outlets come first, then its lots in order of expiry.

    Only the outlets of one product are held, with the units each is already promised or owns.
    """
    product, outlets = None, {}
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if (row["organization_id"], row["product_id"]) != product:
                product, outlets = (row["organization_id"], row["product_id"]), {}
            if row["batch_id"] is None:
                outlets[row["location_id"]] = [row["units"], row["quantity"]]
                continue
            left = row["quantity"]
            rooms = sorted((taken - units * row["days"] // DEMAND_DAYS, outlet)
                           for outlet, (units, taken) in outlets.items() if outlet != row["location_id"])
            for room, outlet in rooms:
                given = min(left, -room)
                if given <= 0:
                    break
                outlets[outlet][1] += given
                left -= given
                found.append({"batch_id": row["batch_id"], "to_location_id": outlet, "organization_id": product[0],
                              "from_location_id": row["location_id"], "product_id": product[1], "quantity": given})
        yield pa.RecordBatch.from_pylist(found, pa.schema(
            [(field.split()[0], pa.int64() if field.endswith("long") else pa.string()) for field in SUGGESTION.split(", ")]))


def transfer_suggestions(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which lots to send where, so that stock that would expire unsold is sold by another outlet.

    An outlet has room for what it can sell by the lot's expiry beyond its own stock and what it is already promised.
    Lots that expire first choose first, and fill the outlet with the most room first. The lots of one product of one
    tenant depend on one another and stream through one task; only lots with a surplus get there.
    """
    t = Tables(spark, tables_dir)
    end = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    accepted = accepted_movements(movement_verdicts_of(t.stock_movement, t.stock_lot, columns=("reason", "occurred_at")))
    # Both the lots and the outlets need the demand; the ledger is folded once for them.
    demand = stored(dispensed_units(accepted, end - dt.timedelta(days=DEMAND_DAYS), end), "demand")
    lots = (with_effective_expiry(t.stock_lot.where(live_active_lot() & (F.col("quantity_on_hand") > 0)), t.product, t.drug_catalog)
            .where(F.col("effective_expiry_date") >= date_lit(as_of))
            .select("organization_id", *PAIR, F.col("id").alias("batch_id"), F.col("effective_expiry_date").alias("ee"),
                    (F.datediff("effective_expiry_date", date_lit(as_of)) + 1).cast("long").alias("days"),
                    F.col("quantity_on_hand").alias("quantity")))
    surplus = (surplus_of(lots.join(demand, list(PAIR), "left").fillna(0, ["units"])).where("surplus > 0")
               .select("organization_id", *PAIR, "batch_id", "ee", "days", F.col("surplus").alias("quantity")))
    outlets = (demand.join(t.outlet.where(live() & F.col("is_active")).select(F.col("id").alias("location_id"), "organization_id"), "location_id")
               .join(lots.groupBy(*PAIR).agg(F.sum("quantity").alias("quantity")), list(PAIR), "left").fillna(0, ["quantity"]))
    return (surplus.unionByName(outlets, allowMissingColumns=True).repartition("organization_id", "product_id")
            .sortWithinPartitions("organization_id", "product_id", F.col("batch_id").isNotNull(), "ee", "batch_id")
            .mapInArrow(_fill, SUGGESTION))
