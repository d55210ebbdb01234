"""Streaming reads of the stock tables and helpers for exactly-once micro-batch sinks.

``foreachBatch`` sinks write each micro-batch to its own folder named by the
batch id, replacing it on a retry. A batch that is re-run after a failure
therefore rewrites the same folder instead of appending twice, which together
with the query checkpoint gives exactly-once effects.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.sources import fs
from shelfwatch.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema.

    A table stored as a folder of part files streams those files (optionally
    ``max_files`` per micro-batch); a single-file table is picked out of the
    tables folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


#: Place of a row in a feed of files: later files beat earlier ones, and later rows of a file earlier ones.
ARRIVED = T.StructType([T.StructField("modified", T.TimestampType()), T.StructField("file", T.StringType()),
                        T.StructField("row", T.LongType())])


def with_arrival(stream: DataFrame) -> DataFrame:
    """A file stream with ``arrived``, which orders its rows whatever tasks read them."""
    return stream.withColumn("arrived", F.struct(F.col("_metadata.file_modification_time").alias("modified"),
                                                 F.col("_metadata.file_path").alias("file"),
                                                 F.col("_metadata.row_index").alias("row")))


def sink_of(spark: SparkSession, root: str, checkpoint: str) -> tuple[str, list[str]]:
    """The folder below ``root`` that the stream with this checkpoint writes to, and those of all other streams.

    The folder's name is kept in the checkpoint, so a restarted stream goes on in its own folder and a new
    checkpoint never overwrites what an older one has stored.
    """
    note = os.path.join(checkpoint, "sink")
    name = fs.read_text(spark, note)
    if not name:
        name = f"stream-{uuid.uuid4().hex}"
        fs.write_text_atomically(spark, note, name)
    return os.path.join(root, name), [os.path.join(root, c) for c in fs.children(spark, root) if c != name]


def epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"batch-{epoch_id:012d}")


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows (with an ``epoch`` column) to its own folder."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").parquet(epoch_path(root, epoch_id)))


def read_epochs(spark: SparkSession, root: str, schema: T.StructType,
                before_epoch: int | None = None) -> DataFrame:
    """Committed micro-batch rows under ``root`` (only batches before ``before_epoch`` if given)."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    if not fs.has_children(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.option("recursiveFileLookup", "true").schema(full).parquet(root)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df
