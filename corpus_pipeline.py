"""From raw documents to a sharded training corpus.

Each stage takes all documents the stage before it kept. Run it with::

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.partitionBy("shard").parquet("/data/ready")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.language_id import keep_known_languages
from shelfwatch.llm.near_duplicates import drop_near_duplicates
from shelfwatch.llm.sharding import assign_shards
from shelfwatch.llm.source_mixing import repeat_to_targets
from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the labelled languages."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of words."""
    return repeat_to_targets(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return assign_shards(docs)


STAGES = [
    ("languages", known_languages),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("mixing", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
