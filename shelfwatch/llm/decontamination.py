"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some words of a short window and ignores the others by a fixed
mask, so a passage is still found where single words were replaced. The seeds of
the benchmark are broadcast in slices of bounded size and looked up for every
word position of every document. A hit lays an item against a document; there
the words of both are compared place by place, and a stretch with enough equal
words makes the document contaminated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path

#: 1 marks the words a seed reads, 0 those it ignores; then the fewest and most words of the items it serves.
#: Together they find every item of which 80% of the words are in place, whichever words were replaced.
MASKS = (("11101", 5, None), ("111001", 6, None), ("10111", 5, 10), ("11011", 5, 10), ("1111", 4, 10),
         ("111", 3, 3), ("11", 2, 2), ("1", 1, 1))
STRETCH = 15
SEEDS_PER_SLICE = 1_000_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _serves(size: Column, fewest: int, most: int | None) -> Column:
    """Whether a mask for items of ``fewest`` to ``most`` words serves one of ``size`` words."""
    return size.between(fewest, most) if most else size >= fewest


def _masks(benchmark: DataFrame) -> list[tuple[str, int, int | None]]:
    """The masks that any item of ``benchmark`` needs; those for short items cost nothing without such items."""
    size = F.size(_words(F.col("text")))
    needed = benchmark.agg(*(F.max(_serves(size, *lengths)) for _, *lengths in MASKS)).first()
    return [mask for mask, is_needed in zip(MASKS, needed) if is_needed]


def _seeds(rows: DataFrame, key: str, masks: list[tuple[str, int, int | None]], items: bool = False) -> DataFrame:
    """(key, place, seed) for every mask at every word position of ``rows`` (key, text) where it fits.

    The ``place``-th seed begins at word ``place // len(masks)``. Items have only the seeds of masks that serve them.
    """
    words = rows.select(key, F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)).alias("words"))
    size = F.size("words")

    def hashes(at: Column) -> Column:
        return F.array(*(F.when((at + len(mask) <= size) & (_serves(size, *lengths) if items else F.lit(True)), F.xxhash64(
            F.lit(n), *(F.get("words", at + i) for i, read in enumerate(mask) if read == "1")))
            for n, (mask, *lengths) in enumerate(masks)))

    last = size - min((len(mask) for mask, *_ in masks))
    seeds = F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), hashes)))
    return words.select(key, F.posexplode(seeds).alias("place", "seed")).where("seed is not null")


def _best_share(words: Column, item: Column, start: Column) -> Column:
    """The highest share of equal words in any stretch of the item laid against the text at ``start``."""
    equal = F.transform(item, lambda word, i: F.when((start + i >= 0) & (F.get(words, start + i) == word), 1).otherwise(0))
    counts = F.transform(F.sequence(F.lit(0), F.greatest(F.size(item) - STRETCH, F.lit(0))), lambda first: F.aggregate(
        F.slice(equal, first + 1, STRETCH), F.lit(0), lambda n, same: n + same))
    return F.array_max(counts) / F.least(F.size(item), F.lit(STRETCH))


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, similarity, at): documents that hold a passage of a benchmark item.

    ``similarity`` is the highest share of equal words, in place, in a stretch of 15 words of the item (all of
    a shorter one), and at least ``percent`` percent; ``at`` is the first word position where the item was laid
    against the document. Case, punctuation and white space do not count. Null texts and items
    without words match nothing. An item of a few words matches wherever they stand in a row. A large benchmark is looked up slice by slice, with the same result.
    """
    docs = docs.select("doc_id", "text")
    # Any mask will do for a benchmark without words.
    masks = _masks(benchmark) or [MASKS[0]]
    wanted = stored(_seeds(benchmark, "item_id", masks, items=True).withColumnRenamed("place", "item_place"), "seeds")
    slices = 1 + wanted.count() // SEEDS_PER_SLICE
    found = [_seeds(docs, "doc_id", masks).join(F.broadcast(wanted.where(F.pmod("seed", F.lit(slices)) == n)), "seed")
             for n in range(slices)]

    def position(place: str) -> Column:
        return F.floor(F.col(place) / len(masks)).cast("int")

    # Written first, so that Spark knows their size when it picks the join with the texts.
    hits = stored(reduce(DataFrame.unionByName, found).select(
        F.col("doc_id").alias("hit_id"), "item_id", (position("place") - position("item_place")).alias("start")).distinct(), "hits")
    items = benchmark.select("item_id", _words(F.col("text")).alias("item"))
    laid = docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"])).join(items, "item_id")
    # A lambda over a one-element array splits the text once, not once for every word that is compared.
    share = F.transform(F.array(_words(F.col("text"))), lambda words: _best_share(words, F.col("item"), F.col("start")))[0]
    return (laid.select("doc_id", "item_id", "start", share.alias("similarity"))
            .where(F.col("similarity") * 100 >= percent).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.min(F.greatest("start", F.lit(0))).alias("at")))


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of ``benchmark``, with the items it holds."""
    return contaminated(spark.read.parquet(table_path(tables_dir, "documents")),
                        spark.read.parquet(table_path(tables_dir, "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay as they are."""
    found = stored(contaminated(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
