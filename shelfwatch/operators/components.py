"""Intermediate tables that outlive lost executors, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import fresh_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a task, not the whole lineage, and nothing is computed twice.
    The shuffle files of the steps before are removed at once.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, label)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the lowest id among a and all its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(lowest, "a")


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the lowest id reachable from every id of the edge list (a, b).

    Union-find for edges spread over a cluster: every pass first hooks larger
    neighbours, then smaller ones, onto the lowest id around them, until each
    component is a star around its lowest member. The number of passes grows
    with the logarithm of the longest chain; minima combine before the shuffle,
    so a member with very many links is no burden. Edges to itself are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = (_lowest_neighbour(both).where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        merged = _lowest_neighbour(hooked)
        merged = (merged.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                  .where("a <> b").distinct())
        merged = stored(merged, "links")
        # A finished edge list is a set of stars: no id is both a member and a centre, none has two centres.
        centres = merged.select(F.col("b").alias("a")).distinct()
        unfinished = (merged.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
                      .unionByName(merged.join(centres, "a", "left_semi").select("a")))
        edges = merged
        if unfinished.isEmpty():
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())
