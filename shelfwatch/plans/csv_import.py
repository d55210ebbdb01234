"""Staging of CSV stock-receipt uploads for review before they are committed.

Records keep line breaks inside quotes and carry the exact number of their first
line, however a file is split among tasks.

Each record is parsed with the file's header into raw text per column,
mapped onto receipt fields, normalised (expiry label, integers, currency,
references) and given per-field errors. A file whose content fingerprint
equals an earlier file of the same tenant is flagged as a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expiry import parse_expiry_label
from shelfwatch.operators.components import stored
from shelfwatch.sources.csv_records import csv_records

RECEIPT_FIELDS = ("product_id", "location_id", "supplier_id", "batch_number", "expiry_label",
                  "manufactured_date", "quantity", "unit_cost_minor", "currency", "notes")


def _widest_header(lines: DataFrame) -> int:
    """The most columns any file can have: one more than the commas of its header."""
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    return 1 + (lines.where(F.col("line_number") == 1).agg(F.max(commas)).first()[0] or 0)


#: A quote inside quotes is doubled.
CSV_OPTIONS = {"escape": '"'}


def _csv_schema(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def _header_index(lines: DataFrame, width: int) -> DataFrame:
    header = lines.where(F.col("line_number") == 1).select(
        "file", F.from_csv("value", _csv_schema(width), CSV_OPTIONS).alias("_h"))
    names = F.array(*[F.col("_h")[f"c{i}"] for i in range(width)])
    return header.select("file", F.transform(names, lambda x: F.coalesce(F.trim(x), F.lit(""))).alias("_columns"))


def _int_or_null(text: Column) -> Column:
    return F.when(F.trim(text).rlike(r"^-?[0-9]{1,18}\z"), F.trim(text).cast("long"))


def stage_csv_upload(spark: SparkSession, path: str, mapping: dict[str, str], product: DataFrame,
                     outlet: DataFrame, tenant_of_file: Column | None = None) -> DataFrame:
    """Staged rows of CSV uploads: raw columns, normalised receipt fields, errors and status.

    ``mapping`` names, for each receipt field, the CSV column that holds it.
    The tenant of a file is the name of its parent folder unless
    ``tenant_of_file`` (an expression over ``file``) says otherwise.
    """
    lines = stored(csv_records(spark, path), "csv-records")
    width = _widest_header(lines)
    tenant = tenant_of_file if tenant_of_file is not None else F.regexp_extract("file", r"/([^/]+)/[^/]+$", 1)
    fingerprints = (lines.groupBy("file", "modified_at")
                    .agg(F.bit_xor(F.xxhash64("line_number", "value")).alias("fingerprint"),
                         F.count(F.lit(1)).alias("_lines"))
                    .withColumn("organization_id", tenant))
    first_seen = Window.partitionBy("organization_id", "fingerprint", "_lines").orderBy("modified_at", "file")
    fingerprints = (fingerprints.withColumn("repeat_of", F.first("file").over(first_seen))
                    .withColumn("repeat_of", F.when(F.col("repeat_of") != F.col("file"), F.col("repeat_of")))
                    .select("file", "organization_id", "fingerprint", "repeat_of"))
    data = (lines.where((F.col("line_number") > 1) & (F.trim("value") != ""))
            .join(_header_index(lines, width), "file")
            .withColumn("_cells", F.from_csv("value", _csv_schema(width), CSV_OPTIONS)))
    cells = F.array(*[F.col("_cells")[f"c{i}"] for i in range(width)])

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("_columns"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at(cells, pos))

    staged = data.join(fingerprints.select("file", "organization_id", "repeat_of"), "file")
    raw = F.map_from_arrays(F.array(*[F.lit(f) for f in mapping]), F.array(*[cell(c) for c in mapping.values()]))
    staged = staged.withColumn("raw", raw)
    for field in RECEIPT_FIELDS:
        staged = staged.withColumn("_r_" + field, F.trim(F.element_at("raw", field)) if field in mapping
                                   else F.lit(None).cast("string"))
    expiry, precision = parse_expiry_label(F.col("_r_expiry_label"))
    prods = product.select(F.col("id").alias("_pid"), F.col("organization_id").alias("_porg"))
    outs = outlet.select(F.col("id").alias("_oid"), F.col("organization_id").alias("_oorg"))
    staged = (staged.join(prods, (F.col("_r_product_id") == prods["_pid"])
                          & (F.col("organization_id") == prods["_porg"]), "left")
              .join(outs, (F.col("_r_location_id") == outs["_oid"])
                    & (F.col("organization_id") == outs["_oorg"]), "left"))
    qty, cost = _int_or_null(F.col("_r_quantity")), _int_or_null(F.col("_r_unit_cost_minor"))
    made = F.try_to_date(F.col("_r_manufactured_date"), "yyyy-MM-dd")

    def err(cond: Column, field: str, code: str, message: str) -> Column:
        return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"),
                                     F.lit(message).alias("message")))

    errors = F.array_compact(F.array(
        err(F.col("unclosed"), "record", "unclosed_quote", "a quote opened here or above is never closed"),
        err(F.col("_r_product_id").isNull(), "product_id", "missing_field", "product is required"),
        err(F.col("_r_product_id").isNotNull() & F.col("_pid").isNull(), "product_id", "invalid_reference",
            "no such product in this organization"),
        err(F.col("_r_location_id").isNotNull() & F.col("_oid").isNull(), "location_id", "invalid_reference",
            "no such outlet in this organization"),
        err(expiry.isNull(), "expiry_label", "invalid_expiry", "give the expiry as year-month-day, or as year-month"),
        err(qty.isNull() | (qty < 1), "quantity", "invalid_field", "quantity must be a whole number of at least 1"),
        err(F.col("_r_unit_cost_minor").isNotNull() & (cost.isNull() | (cost < 0)), "unit_cost_minor",
            "invalid_field", "cost must be a whole number of at least 0"),
        err(F.col("_r_currency").isNotNull() & ~F.upper("_r_currency").rlike(r"^[A-Z]{3}\z"), "currency",
            "invalid_field", "currency must be a 3-letter code"),
        err(F.col("_r_manufactured_date").isNotNull() & made.isNull(), "manufactured_date", "invalid_field",
            "manufactured date must be YYYY-MM-DD"),
    ))
    normalised = F.struct(
        F.col("_pid").alias("product_id"), F.col("_oid").alias("location_id"),
        F.col("_r_supplier_id").alias("supplier_id"), F.col("_r_batch_number").alias("batch_number"),
        expiry.alias("expiry_date"), precision.alias("expiry_precision"), made.alias("manufactured_date"),
        qty.alias("quantity"), cost.alias("unit_cost_minor"), F.upper("_r_currency").alias("currency"),
        F.col("_r_notes").alias("notes"))
    out = staged.withColumn("errors", errors)
    return out.select(
        "organization_id", "file", "line_number", "raw", normalised.alias("normalised"), "errors",
        F.when(F.col("repeat_of").isNotNull(), F.lit("repeat"))
         .when(F.size("errors") == 0, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        "repeat_of")


def upload_summary(staged: DataFrame) -> DataFrame:
    """Per uploaded file: rows, valid and invalid rows, and the file it repeats, if any."""
    return (staged.groupBy("organization_id", "file", "repeat_of")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("status") == "valid", F.lit(1))).alias("valid"),
                 F.count(F.when(F.col("status") == "invalid", F.lit(1))).alias("invalid")))


def import_uploads(spark: SparkSession, path: str, mapping: dict[str, str], product: DataFrame, outlet: DataFrame,
                   tenant_of_file: Column | None = None) -> DataFrame:
    """The staged rows of every upload, each with its file's counts of rows: ``file_rows``, ``file_valid``, ``file_invalid``."""
    staged = stored(stage_csv_upload(spark, path, mapping, product, outlet, tenant_of_file), "staged-rows")
    counts = upload_summary(staged).select("file", *(F.col(c).alias(f"file_{c}") for c in ("rows", "valid", "invalid")))
    return staged.join(counts, "file").select(*staged.columns, "file_rows", "file_valid", "file_invalid")
