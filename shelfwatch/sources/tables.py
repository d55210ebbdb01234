"""Declared schemas and readers for the stock tables.

Every table is read with an explicit schema, never inferred, so a file that
drifts from its declared types fails loudly instead of silently changing them.
Readers return lazy DataFrames: Catalyst prunes the columns each job selects
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
SH = T.ShortType()
STRS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "organization": _schema(
        ("id", S), ("name", S), ("slug", S), ("timezone", S), ("default_currency", S),
        ("country_code", S), ("billing_status", S), ("plan_code", S),
        ("created_at", TS), ("deleted_at", TS),
    ),
    "outlet": _schema(
        ("id", S), ("organization_id", S), ("name", S), ("code", S), ("kind", S),
        ("timezone", S), ("licence_expires_at", TS), ("is_active", B),
        ("created_at", TS), ("deleted_at", TS),
    ),
    "app_user": _schema(
        ("id", S), ("email", S), ("name", S), ("timezone", S), ("deleted_at", TS),
    ),
    "membership": _schema(
        ("id", S), ("organization_id", S), ("user_id", S), ("role", S),
        ("permissions", STRS), ("status", S), ("all_locations", B),
        ("created_at", TS), ("deleted_at", TS),
    ),
    "drug_catalog": _schema(
        ("id", S), ("organization_id", S), ("generic_name", S), ("brand_name", S),
        ("strength", S), ("dosage_form", S), ("gtin", S),
        ("shelf_life_after_opening_days", I), ("deleted_at", TS),
    ),
    "product": _schema(
        ("id", S), ("organization_id", S), ("catalog_id", S), ("category_id", S),
        ("name", S), ("sku", S), ("barcode", S), ("storage_condition", S),
        ("is_controlled", B), ("reorder_point", L), ("target_stock_level", L),
        ("created_at", TS), ("deleted_at", TS),
    ),
    "stock_lot": _schema(
        ("id", S), ("organization_id", S), ("location_id", S), ("product_id", S),
        ("supplier_id", S), ("batch_number", S), ("expiry_date", D),
        ("expiry_precision", S), ("manufactured_date", D), ("opened_at", TS),
        ("quantity_on_hand", L), ("quantity_reserved", L), ("quantity_received", L),
        ("unit_cost_minor", L), ("currency", S), ("status", S), ("received_at", TS),
        ("source_kind", S), ("notes", S), ("deleted_at", TS),
    ),
    "stock_movement": _schema(
        ("id", S), ("organization_id", S), ("location_id", S), ("batch_id", S),
        ("product_id", S), ("quantity_delta", L), ("reason", S),
        ("unit_cost_minor", L), ("currency", S), ("occurred_at", TS),
        ("recorded_at", TS), ("actor_id", S), ("notes", S), ("seq", L),
    ),
    "stock_receipt": _schema(
        ("id", S), ("organization_id", S), ("product_id", S), ("location_id", S),
        ("supplier_id", S), ("batch_number", S), ("expiry_label", S),
        ("manufactured_date", D), ("quantity", L), ("unit_cost_minor", L),
        ("currency", S), ("notes", S), ("received_at", TS),
        ("idempotency_key", S), ("submitted_by", S),
    ),
    "alert_rule": _schema(
        ("id", S), ("organization_id", S), ("name", S), ("kind", S),
        ("threshold_days", I), ("severity", SH), ("location_id", S),
        ("category_id", S), ("product_id", S), ("conditions", S),
        ("channels", STRS), ("cadence", S), ("is_enabled", B),
        ("created_at", TS), ("deleted_at", TS),
    ),
    "alert_event": _schema(
        ("id", S), ("organization_id", S), ("location_id", S), ("alert_rule_id", S),
        ("batch_id", S), ("product_id", S), ("kind", S), ("threshold_days", I),
        ("severity", SH), ("days_remaining", I), ("quantity_at_alert", L),
        ("value_at_risk_minor", L), ("status", S), ("fired_at", TS),
    ),
    "recall": _schema(
        ("id", S), ("organization_id", S), ("catalog_id", S), ("reference", S),
        ("issued_by", S), ("classification", S), ("title", S), ("description", S),
        ("affected_batch_numbers", STRS), ("affected_expiry_from", D),
        ("affected_expiry_to", D), ("status", S), ("issued_at", TS), ("closed_at", TS),
    ),
    "scan": _schema(
        ("id", S), ("organization_id", S), ("location_id", S), ("provider", S), ("model", S),
        ("extracted_drug_name", S), ("extracted_expiry_date", D), ("extracted_batch_number", S),
        ("confidence", S), ("status", S), ("corrected_fields", S), ("reviewed_by", S),
        ("reviewed_at", TS), ("created_batch_id", S), ("input_tokens", I), ("output_tokens", I),
        ("latency_ms", I), ("created_at", TS),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table under a tables folder (a file or a folder of parts)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stock table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder.

    ``Tables(spark, path).stock_lot`` is a DataFrame; nothing is read until an
    action runs, and each access builds a fresh scan so Catalyst can prune it
    independently for every consumer.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, name: str, predicates: list[str] | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one stock table from a live database into its declared schema.

    ``predicates`` (for example one tenant range or one month each) become
    one partition apiece, so the read is parallel. Array columns that the
    database hands over as JSON text are parsed with ``from_json``; other
    columns are cast to their declared types.
    """
    from pyspark.sql import functions as F

    props = dict(properties or {})
    df = (spark.read.jdbc(url, name, predicates=predicates, properties=props) if predicates
          else spark.read.jdbc(url, name, properties=props))
    source = dict(df.dtypes)
    cols = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType) and source.get(field.name) == "string":
            cols.append(F.from_json(c, field.dataType).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
