"""Stable shard numbers for documents by jump consistent hashing.

A document's shard follows from its id and the number of shards alone: no ring
table, no state. When a shard is appended, only about 1/n of the documents
move, all of them into the new shard. The constants are those of the published
algorithm, so other implementations agree on the shard of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.sources.tables import table_path

MULTIPLIER = 2862933555777941757
LOW_16, LOW_32 = (1 << 16) - 1, (1 << 32) - 1
ROWS_PER_PART = 1_000_000


def _low_product(value: Column, factor: int) -> tuple[Column, Column]:
    """The bits below 32, and those from 32 to 63, of a 32-bit value times a 32-bit constant, without overflow."""
    small = value * F.lit(factor & LOW_16)
    large = value * F.lit(factor >> 16)
    low = small + F.shiftleft(large.bitwiseAND(F.lit(LOW_16)), 16)
    return low.bitwiseAND(F.lit(LOW_32)), F.shiftright(low, 32) + F.shiftright(large, 16)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a whole-number key; a null key counts as 0."""
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(LOW_32)).alias("low"),
                     F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def drawn(state: Column) -> Column:
        """The next state of the generator: 64-bit key * MULTIPLIER + 1, kept as two halves."""
        low, carry = _low_product(state["low"], MULTIPLIER & LOW_32)
        low = low + 1
        high = (carry + F.shiftright(low, 32) + _low_product(state["high"], MULTIPLIER & LOW_32)[0]
                + _low_product(state["low"], MULTIPLIER >> 32)[0])
        return F.struct(high.bitwiseAND(F.lit(LOW_32)).alias("high"), low.bitwiseAND(F.lit(LOW_32)).alias("low"),
                        state["next"].alias("shard"), state["next"].alias("next"))

    def jumped(state: Column) -> Column:
        reach = (state["shard"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(state["high"], 1) + 1))
        return F.struct(state["high"].alias("high"), state["low"].alias("low"), state["shard"].alias("shard"),
                        F.floor(reach).alias("next"))

    def step(state: Column, _: Column) -> Column:
        return F.when(state["next"] >= shards, state).otherwise(
            F.transform(F.array(drawn(state)), jumped)[0])

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def with_slots(rows: DataFrame, order: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` (with a ``shard`` column) plus ``slot``, counting from 0 without gaps in every shard.

    Each shard is numbered in parts by hash, and every part starts where the parts before it end, so no task
    sorts a whole shard. Rows that agree in all ``order`` columns take their slots in any order.
    """
    parts = max(1, -(-rows.count() // rows_per_part))
    parted = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = parted.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order)).cast("long") - 1
    return (parted.withColumn("place", place).join(starts, ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("part", "place", "start"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with a ``shard`` column from doc_id; a column of that name is replaced. Nothing is shuffled."""
    return docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size in bytes, checksum, and its shard if one more is added.

    A null text has no bytes; ``size`` counts one more than the bytes, for a separator.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    rows = assign_shards(docs, shards).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
