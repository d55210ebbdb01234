"""Phrases that belong together, found by mining the corpus shard by shard.

A phrase that is frequent in the whole corpus is, in at least one shard, as frequent as that shard's share of the
corpus asks. So every shard is mined completely at its lowered support, level by level: single words and pairs
first, then longer phrases, all of whose pairs were frequent. The phrases found in any shard are the candidates.
All of them are counted over all texts by their hashes, which are small, and those with enough occurrences once more
by their words, so that phrases with equal hashes stay apart.

Between passes the frequent phrases travel as a bit set of fixed size. Where it is full, it lets through more than
it should, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import BASE, BYTE_VALUES, hashed_words, mixed, outside
from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path

BREAKS = b".,;:!?\n\x0b\x0c\r"
BETWEEN_WORDS = outside(BREAKS + b" \t")
BREAKING = ~outside(BREAKS)
LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SHARDS = 10
#: Bits of the set of frequent phrases: 16 for each phrase, at most 32 MB in all.
BITS_PER_PHRASE, MOST_BITS = 16, 1 << 28
#: Bytes of text whose phrases a task holds at once.
HELD_BYTES = 1 << 21


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with about ``HELD_BYTES`` of ``text`` each, or one longer text."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) for text in batch.column("text")])
        edges = np.append(np.flatnonzero(np.diff(sizes // HELD_BYTES, prepend=0)), len(batch))
        for start, end in zip(np.append(0, edges), edges):
            if end > start:
                yield batch.slice(start, end - start)


class Texts:
    """The texts of a batch as one, a line each, with their words. Line ends part phrases, so none spans two texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.codes = np.frombuffer(b"\n".join(text.as_buffer() for text in texts), np.uint8)
        self.words, self.starts, self.ends = hashed_words(self.codes, BYTE_VALUES, BETWEEN_WORDS)
        text_ends = np.cumsum([len(text.as_buffer()) + 1 for text in texts])
        #: Number of the text that every word stands in.
        self.rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, text_ends), prepend=0))

    def phrases(self, seeds: np.ndarray, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Keys of the phrases of 1 to ``longest`` words at every word, and which of them lie in one piece."""
        pieces, seeds = np.cumsum(BREAKING[self.codes])[self.starts], seeds[self.rows]
        keys, whole, runs = [], [], self.words
        for n in range(1, min(longest, len(self.words)) + 1):
            if n > 1:
                runs = mixed(runs[:-1] * BASE + self.words[n - 1:])
            keys.append(mixed(runs ^ seeds[:len(runs)]))
            whole.append(pieces[n - 1:] == pieces[:len(runs)])
        return keys, whole

    def spelled(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The phrases from word ``first`` to word ``last``, in lower case with one space between words."""
        solid = BETWEEN_WORDS[self.codes]
        kept = solid.copy()
        kept[1:] |= solid[:-1]
        places = np.concatenate([[0], np.cumsum(kept)])
        letters = np.where(solid, LOWERED[self.codes], np.uint8(32))[kept]
        starts = places[self.starts[first]]
        lengths = places[self.ends[last]] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        found = letters[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found))


class PhraseSet:
    """Phrase keys as a bit set: never misses a member, and may take others for members."""

    def __init__(self, bits: bytes) -> None:
        self.bits = np.frombuffer(bits, np.uint8)
        self.size = np.uint64(8 * len(bits))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % self.size
        return (self.bits[(slots >> np.uint64(3)).astype(np.intp)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrase_set(keys: DataFrame) -> bytes:
    """The bits of a ``PhraseSet`` of all ``key`` values, put together on the cluster."""
    block = 1 << 15
    size = min(-(-keys.count() * BITS_PER_PHRASE // block) + 1, MOST_BITS // block) * block
    # pmod treats the key as signed; adding 2^64 mod size to negative ones gives the unsigned remainder.
    slot = F.pmod(F.pmod("key", F.lit(size)) + F.when(F.col("key") < 0, F.lit((1 << 64) % size)).otherwise(0), F.lit(size)) + 1
    blocks = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = bytearray(size // 8)
    for row in blocks:
        bits[(row.block - 1) * block // 8:row.block * block // 8] = row.bits
    return bytes(bits)


def _all_phrases(keys: list[np.ndarray], whole: list[np.ndarray], known: None) -> list[np.ndarray]:
    return [k[w] for k, w in zip(keys, whole)]


def _members(keys: list[np.ndarray], whole: list[np.ndarray], known: PhraseSet) -> list[np.ndarray]:
    return [k[w & known.holds(k)] for k, w in zip(keys, whole)]


def _long_enough(keys: list[np.ndarray], whole: list[np.ndarray], frequent: PhraseSet) -> list[np.ndarray]:
    """Keys of the phrases of three and more words all of whose pairs are frequent."""
    if len(keys) < 3:
        return []
    pairs = whole[1] & frequent.holds(keys[1])
    found, joined = [], pairs
    for n in range(2, len(keys)):
        joined = joined[:-1] & pairs[n - 1:]
        found.append(keys[n][joined])
    return found


def _occurrences(docs: DataFrame, longest: int, chosen: Callable, known=None) -> DataFrame:
    """(key, n): the phrases that ``chosen`` picks from every text, summed up within a task's batches only."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = known and PhraseSet(known.value)
        for batch in _slices(rows):
            found = chosen(*Texts(batch.column(1)).phrases(batch.column(0).to_numpy().view(np.uint64), longest), members)
            keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.select("seed", "text").mapInArrow(batches, "key long, n long")


def _mined(occurrences: DataFrame, supports: list[int]) -> DataFrame:
    """(key) of the phrases that reach their support in some shard."""
    shard = F.spark_partition_id() % len(supports)
    counted = occurrences.groupBy(shard.alias("shard"), "key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= F.element_at(F.array(*map(F.lit, supports)), F.col("shard") + 1)).select("key").distinct()


def _counted(docs: DataFrame, longest: int, frequent) -> DataFrame:
    """(lang, phrase, size, n): how often every phrase of a set occurs; size 0 counts all words of the language."""
    names = ["lang", "phrase", "size", "n"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PhraseSet(frequent.value)
        for batch in _slices(rows):
            texts, langs = Texts(batch.column(1)), batch.column(2)
            keys, whole = texts.phrases(batch.column(0).to_numpy().view(np.uint64), longest)
            at = [np.flatnonzero(w & known.holds(k)) for k, w in zip(keys, whole)]
            sizes = np.repeat(np.arange(1, len(at) + 1), [len(a) for a in at])
            first = np.concatenate([np.empty(0, np.int64), *at])
            _, one, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(k[a] for k, a in zip(keys, at))]), return_index=True, return_counts=True)
            first, sizes = first[one], sizes[one]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(texts.rows[first])), texts.spelled(first, first + sizes - 1), pa.array(sizes.astype(np.int32)), pa.array(counts)], names)
            words = np.bincount(texts.rows, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(batch)), pa.array(np.zeros(len(batch), np.int32)), pa.array(words)], names)

    return (docs.select("seed", "text", "lang").mapInArrow(batches, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, size, n): words and phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` has text, lang and any other columns. A-Z count as a-z; punctuation and line ends part phrases. Rows of
    size 0 hold the number of all words of a language. A null lang is ``und``; a null text has no words.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.where("text is not null").select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    shares = {r.shard: r.size for r in docs.groupBy((F.spark_partition_id() % shards).alias("shard"))
              .agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    total = max(sum(shares.values()), 1)
    supports = [-(-least * shares.get(shard, 0) // total) or 1 for shard in range(shards)]
    context = docs.sparkSession.sparkContext
    short = stored(_mined(_occurrences(docs, 2, _all_phrases), supports), "short-phrases")
    pairs = context.broadcast(_phrase_set(short))
    candidates = stored(short.unionByName(_mined(_occurrences(docs, longest, _long_enough, pairs), supports)), "phrases")
    found = _occurrences(docs, longest, _members, context.broadcast(_phrase_set(candidates)))
    frequent = stored(found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "frequent-phrases")
    return _counted(docs, longest, context.broadcast(_phrase_set(frequent))).where((F.col("n") >= least) | (F.col("size") == 0))


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of every language whose parts stand together most of the time.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its parts), n (words of the language) and
    score, 2,000,000 * a / (l + r) for the cut into two parts that gives the lowest score, the shortest first part
    if several do. A phrase goes if a longer one around it has ``covered_percent`` percent of its occurrences.
    """
    counts = stored(frequent_phrases(docs, least, longest), "phrase-counts")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    parts = counts.where("size >= 1").select("lang", F.col("phrase").alias("part"), "n")
    cut = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = (cut.join(parts.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(28, 0))) div (cast(l as decimal(28, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                             "at -> array_join(slice(words, at, n), ' '))))"))
    covered = phrases.where("size >= 3").select("lang", F.col("a").alias("outer"), inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("outer").isNull() | (F.col("outer") * 100 < F.col("a") * covered_percent)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("lang", F.col("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language of ``documents``."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
