"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A rolling hash of the last eight bytes decides where a piece of text ends, so an
edit moves only the boundaries near it. Each piece becomes one character of the
signature. Longer texts get longer pieces, by powers of two; a fingerprint has
signatures for two neighbouring piece lengths, and fingerprints are compared by
edit distance where a length is common to both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import mixed
from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
SHORTEST_PIECE = 4
PIECES = 64
COMMON_RUN = 3
BLOCK_BYTES = 1 << 20
DOCS_PER_RANGE = 20_000
BYTES = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
STEPS = [np.uint32(0x9E3779B1 ** n & 0xFFFFFFFF) for n in (1, 2, 4)]


def _rolling(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of every run of eight bytes."""
    sums = BYTES[data]
    for width, step in zip((1, 2, 4), STEPS):
        sums = sums[:-width] * step + sums[width:]
    sums = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return sums ^ (sums >> np.uint32(13))


def fingerprint(text: str) -> str:
    """``length:signature:signature`` with pieces of about ``length`` and twice as many bytes."""
    data = np.frombuffer(b"\0" * 7 + text.encode(), np.uint8)
    size = len(data) - 7
    length = SHORTEST_PIECE
    while length * PIECES < size:
        length *= 2
    ends, sums = [], []
    for start in range(0, size, BLOCK_BYTES):
        hashes = _rolling(data[start:start + BLOCK_BYTES + 7])
        # Sums up to each possible boundary, so that pieces of any longer length follow from them.
        at = np.flatnonzero(hashes < np.uint32((1 << 32) // length))
        ends.append(hashes[at])
        pieces = np.add.reduceat(hashes, np.concatenate([[0], at + 1])[:len(at) + (len(at) == 0 or at[-1] + 1 < len(hashes))], dtype=np.uint64)
        if len(sums) and len(pieces):
            pieces[0] += sums.pop()
        sums.extend(pieces.tolist())
        if len(at) and at[-1] + 1 == len(hashes):
            sums.append(0)
    marks = np.concatenate(ends) if ends else np.empty(0, np.uint32)
    sums = np.array(sums or [0], np.uint64)

    def signature(length: int) -> np.ndarray:
        kept = np.flatnonzero(marks < np.uint32((1 << 32) // length))
        pieces = np.add.reduceat(sums, np.concatenate([[0], kept + 1]))
        return LETTERS[(mixed(pieces) >> np.uint64(58)).astype(np.intp)]

    if not size:
        return f"{length}::"
    # A text that repeats itself can end a piece in every repetition: lengthen pieces until they are few.
    while (marks < np.uint32((1 << 32) // length)).sum() >= 8 * PIECES:
        length *= 2
    return ":".join([str(length), *(signature(n).tobytes().decode() for n in (length, 2 * length))])


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: how alike two fingerprints are, by edit distance of signatures for the same piece length.

    Equal fingerprints give 1. Signatures without three characters in a row in common give 0, as do texts whose
    piece lengths differ too much.
    """
    def alike(x: Column, y: Column) -> Column:
        run = F.least(F.lit(COMMON_RUN), F.length(x), F.length(y))
        shared = F.exists(F.sequence(F.lit(1), F.greatest(F.length(x) - run + 1, F.lit(1))),
                          lambda at: F.contains(y, F.substring(x, at, run)))
        near = 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))
        return F.when((run > 0) & shared, near).otherwise(0.0)

    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")
    return (F.when(one == other, 1.0)
            .when(size_a == size_b, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
            .when(size_a == 2 * size_b, alike(a[1], b[2]))
            .when(size_b == 2 * size_a, alike(a[2], b[1])).otherwise(0.0))


def _with_followers(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in ranges of descending doc_id, each range closed by the document that follows it.

    Ids are cut into ranges of equal width; a range's last document finds its follower in a copy of the next
    range's first one, marked ``closing``. Texts are shuffled once, and no task orders more than its ranges.
    """
    span = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, n = span[0] or 0, span[1] or 0, span[2]
    width = max(1, (high - low + 1) * DOCS_PER_RANGE // max(n, 1))
    # A null id counts as one below the lowest.
    place = F.coalesce("doc_id", F.lit(low - 1))
    number = F.floor((F.lit(high) - place) / width)
    firsts = docs.groupBy(number.alias("closed")).agg(F.max(place).alias("own_first"))
    ordered = Window.orderBy("closed")
    follower = F.coalesce(F.lead("own_first").over(ordered), F.max("own_first").over(Window.partitionBy()))
    # One row per range, written first, so that Spark knows its size when it picks the join.
    closing = stored(firsts.select("closed", follower.alias("first")), "ranges")
    marked = docs.select("doc_id", "text", place.alias("place"), number.alias("own")).join(
        closing, F.col("place") == F.col("first"), "left")
    copies = F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("closing")),
                     F.struct(F.col("closed").alias("range"), F.lit(True).alias("closing")))
    return (marked.select("doc_id", "text", "place", F.inline(copies)).where("range is not null")
            .repartition("range").sortWithinPartitions("range", "closing", F.desc("place"))
            .select("range", "closing", "doc_id", "text"))


def compare_with_followers(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they and the next document's are.

    Documents are taken by descending doc_id, the first following the last. The edited text has its last third
    replaced by the first as many code points of the next document. A null text is empty.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in rows:
            out = []
            for number, closing, doc_id, text in zip(*(column for column in batch.columns)):
                text = text.as_py() or ""
                now = (number.as_py(), doc_id.as_py(), text, fingerprint(text), closing.as_py())
                if before and before[0] == now[0] and not before[4]:
                    _, own_id, own, print_, _ = before
                    third = len(own) // 3
                    edited = own[:len(own) - third] + text[:third]
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), print_, fingerprint(edited), now[3]))
                before = now
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, (pa.int64(), pa.int64(), *[pa.string()] * 4))],
                                             ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    made = _with_followers(docs.select("doc_id", "text")).mapInArrow(
        batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
    return made.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_followers(spark.read.parquet(table_path(tables_dir, "documents")))
