"""Language identification with a bit-sliced Bloom filter of letter trigrams.

Every slot of the filter holds one bit per language. Looking up a trigram reads
a few slots and combines them with AND: the bits left are all languages that use
the trigram. The language with most trigrams of a text wins, after taking off
the hits that the filter's false positives explain.

The trigrams are learned from a bounded sample of labelled texts; every text is
then read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import mixed
from shelfwatch.operators.components import stored
from shelfwatch.llm.texts import describe_texts
from shelfwatch.sources.tables import table_path

SAMPLE_PER_LANGUAGE = 2_000
#: A trigram counts as used from this share of a language's trigrams on, so no language has more than 1 / LEAST_SHARE.
LEAST_SHARE = 1 / 20_000
#: It must also be at least this common compared with the language that uses it most.
LEAST_RATIO = 0.2
SLOT_BITS = 19
LOOKUPS = 3
BLOCK_CHARS = 1 << 17
LEAST_SCORE = 0.2
UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def trigrams(text: str):
    """Arrays of the trigrams of the lower-cased letters of ``text``, words padded by one space, in blocks."""
    letters = NO_LETTERS.sub(" ", f" {text.lower()} ")
    for start in range(0, len(letters) - 2, BLOCK_CHARS):
        codes = np.frombuffer(letters[start:start + BLOCK_CHARS + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.astype(np.uint64)
        yield codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


@dataclass
class LanguageFilter:
    """``slots`` has a row of bits per slot, one bit per language; ``false_rates`` how often a lookup errs in each."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, grams: list[tuple[str, int]], languages: list[str]) -> LanguageFilter:
        bits = np.zeros((1 << SLOT_BITS, len(languages)), bool)
        for number, language in enumerate(languages):
            own = np.array([gram for name, gram in grams if name == language], np.uint64)
            for places in cls.places(own):
                bits[places, number] = True
        return cls(languages, np.packbits(bits, axis=1), bits.mean(axis=0) ** LOOKUPS)

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        hashes = mixed(grams)
        return [(hashes >> np.uint64(SLOT_BITS * i) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.intp)
                for i in range(LOOKUPS)]

    def decide(self, text: str) -> tuple[str, float]:
        """The language whose trigrams cover most of ``text``, and the share they cover."""
        found, total = np.zeros(len(self.languages)), 0
        for grams in trigrams(text):
            users = np.bitwise_and.reduce([self.slots[places] for places in self.places(grams)])
            found += np.unpackbits(users, axis=1, count=len(self.languages)).sum(axis=0)
            total += len(grams)
        shares = (found / max(total, 1) - self.false_rates) / (1 - self.false_rates)
        best = int(np.argmax(shares))
        return self.languages[best], float(min(max(shares[best], 0.0), 1.0))


def learn_languages(labelled: DataFrame) -> LanguageFilter | None:
    """A filter learned from rows of (doc_id, text, lang); None if no row has both a text and a label.

    At most ``SAMPLE_PER_LANGUAGE`` whole texts per language are read, chosen by a hash of doc_id.
    """
    rows = labelled.where("lang is not null and text is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(rows.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= SAMPLE_PER_LANGUAGE)
                    .select("doc_id").distinct(), "sample")

    def counted(text: str) -> tuple[list[dict]]:
        counts: Counter = Counter()
        for grams in trigrams(text):
            counts.update(dict(zip(*(x.tolist() for x in np.unique(grams, return_counts=True)))))
        return ([{"gram": gram, "n": n} for gram, n in counts.items()],)

    grams = describe_texts(rows.join(chosen, "doc_id").select("lang", "text"), "grams array<struct<gram:long,n:long>>", counted)
    counts = grams.select("lang", F.inline("grams")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    used = shares.where(F.col("share") >= LEAST_SHARE)
    most = F.max("share").over(Window.partitionBy("gram"))
    known = used.withColumn("most", most).where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").collect()
    if not known:
        return None
    return LanguageFilter.of([tuple(row) for row in known], sorted({row.lang for row in known}))


def identify_languages(docs: DataFrame, languages: LanguageFilter | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, any other columns).

    ``score`` is the share of the text's trigrams that its language uses. A null text, one without any letter,
    and every text if nothing was learned, is ``und`` with a score of 0.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    decide = languages.decide if languages else lambda text: (UNDETERMINED, 0.0)
    said = describe_texts(rows, "lang string, share double", decide)
    return said.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("share")).otherwise(0.0).alias("score"))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without texts in none of the languages it has labels for; all columns stay as they are.

    Without any label there is nothing to learn, and only texts without letters go.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    languages = learn_languages(docs)
    if languages is None:
        return docs.where(letters)
    # The row travels as one struct, so no column of it can clash with the decision.
    rows = docs.where(letters).select(F.struct("*").alias("row"), "text")
    return describe_texts(rows, "lang string, share double", languages.decide).where(
        F.col("share") >= least_score).select("row.*")
