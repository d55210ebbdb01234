"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find groups.

1. One pass hashes every text into its set of word shingles and the set into a
   signature. Texts with the same words form one class; only one member of a
   class is compared further, so thousands of copies cost no comparisons.
2. Bands of the signature put similar classes into common buckets. Every member
   of a bucket is checked against the bucket's lowest id, on the full sets.
3. What remains apart is compared again: in buckets that still hold several
   components, all members of different components are compared, block against
   block, by signature and then on the full sets. Only pairs that join two
   components leave a task, so a bucket of near copies never turns into all its
   pairs.

With 24 bands of 4 slots, two texts of similarity 0.8 miss each other in all
bands with a probability of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import sequence_key, shingle_set, word_hashes
from shelfwatch.llm.signatures import band_keys, signature
from shelfwatch.operators.components import components, stored
from shelfwatch.sources.tables import table_path

BANDS = 24
BAND_ROWS = 4
#: Shingles of the members that one block of a bucket holds, on average; 4 MB.
BLOCK_SHINGLES = 500_000
#: Five standard deviations of the similarity that a signature of 96 slots estimates for linked texts.
NEAR_MARGIN = 0.2


def _hashed(docs: DataFrame, words: int) -> DataFrame:
    """Per row: id, number of shingles, key of the word sequence, band keys and one byte per signature slot."""
    schema = "id {}, n_shingles long, key_1 long, key_2 long, bands array<long>, sketch binary"
    slots = BANDS * BAND_ROWS

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text in batch.column(1):
                hashes = word_hashes(text.as_buffer()) if text.is_valid else np.empty(0, np.uint64)
                shingles = shingle_set(hashes, words)
                ranks = signature(shingles, slots)
                out.append((len(shingles), *sequence_key(hashes),
                            band_keys(ranks, BAND_ROWS) if len(shingles) else None, ranks.astype(np.uint8).tobytes()))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "n_shingles", "key_1", "key_2", "bands", "sketch"])

    return docs.mapInArrow(batches, schema.format(dict(docs.dtypes)["id"]))


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` percent of their union.

    Texts are shuffled once by id; only those that some pair names travel on to meet their partner.
    """
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    texts = sides.join(docs.where("text is not null"), "id")
    met = texts.groupBy("a", "b").agg(F.max(F.when(F.col("id") == F.col("a"), F.col("text"))).alias("text_a"),
                                      F.max(F.when(F.col("id") == F.col("b"), F.col("text"))).alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (shingle_set(word_hashes(t.as_buffer()), words) for t in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return met.where("text_a is not null and text_b is not null").mapInArrow(check, pairs.select("a", "b").schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Neighbouring rows with an equal first column as one table each, also where they span batches."""
    held, last = [], None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if held and end > start and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
                last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _links_apart(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between components that share a bucket, as many as it takes to join them.

    ``members`` has bucket, id, component, sketch and n_shingles. All members of a bucket are compared: first
    by signature, then, where that is nearly enough, on the full sets. Large buckets are dealt out as pairs of
    blocks, so no task holds more than two blocks of a bucket at once.
    """
    mixed = members.groupBy("bucket").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = members.join(mixed.select("bucket", "blocks"), "bucket").drop("n_shingles")
    id_type = dict(members.dtypes)["id"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(word_hashes(t.as_buffer()), words).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    wanted = stored(apart.select("id").distinct(), "apart")
    shingles = (docs.where("text is not null").join(wanted, "id").select("id", "text")
                .mapInArrow(sets, f"id {id_type}, shingles binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (apart.join(shingles, "id").withColumn("own", own).withColumn("other", other)
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("deal"),
                     "id", "component", "own", "sketch", "shingles")
             .repartition("deal").sortWithinPartitions("deal"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            found = linking_pairs(*(run.column(n) for n in ("component", "own", "sketch", "shingles")), percent)
            ids = run.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array([p[k] for p in found], pa.int64())) for k in (0, 1)],
                                             ["a", "b"])

    return dealt.mapInArrow(joined, f"a {id_type}, b {id_type}")


def linking_pairs(components, blocks, sketches, shingles, percent: int) -> list[tuple[int, int]]:
    """Places of linked members that join all components with a link between them; one pair for every join.

    Members of one block meet where that block is dealt alone; of two blocks, only members of different ones
    are compared.
    """
    parts, blocks = np.unique(components.to_numpy(), return_inverse=True)[1], blocks.to_numpy()
    two_blocks = blocks.min() != blocks.max()
    ranks = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(parts), -1)
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    own, found = np.zeros(len(numbers), bool), []
    for i in range(len(parts) - 1):
        apart = parts[i + 1:] != parts[i]
        if two_blocks:
            apart &= blocks[i + 1:] != blocks[i]
        others = i + 1 + np.flatnonzero(apart)
        near = others[(ranks[others] == ranks[i]).mean(axis=1) >= percent / 100 - NEAR_MARGIN]
        own[sets[i]] = True
        for j in near:
            shared = np.count_nonzero(own[sets[j]])
            if parts[j] != parts[i] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                found.append((i, int(j)))
                parts[parts == parts[j]] = parts[i]
        own[sets[i]] = False
    return found


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, any other columns).

    Two documents are linked when their sets of ``words``-word shingles share at least ``percent`` percent of
    their union; a group is what links connect. ``component_id`` is the lowest doc_id of the group and
    ``kept`` marks that document. A text with fewer words is one shingle. A null text, or one without words,
    has no shingles and stands alone. Rows that repeat a doc_id share its group. A null doc_id takes the
    group's id from documents with the same words, and is kept only if there are none.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    rows = stored(_hashed(docs, words), "shingles")
    classes = rows.where("n_shingles > 0").groupBy("key_1", "key_2").agg(F.min("id").alias("class_id"))
    leaders = rows.join(classes.withColumnRenamed("class_id", "id"), ["key_1", "key_2", "id"], "left_semi")
    members = leaders.select("id", "sketch", "n_shingles", F.explode("bands").alias("bucket"))

    lowest = members.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    first = (members.select("bucket", F.col("id").alias("b")).join(lowest, "bucket").where("a <> b")
             .select("a", "b").distinct())
    links = stored(_linked(first, docs, words, percent), "links")

    groups = components(links)
    labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = stored(_links_apart(labelled, docs, words, percent), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    named = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "key_1", "key_2", F.coalesce("component", "class_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (rows.where("n_shingles > 0").join(named, ["key_1", "key_2"]).select("id", "n_shingles", "component_id")
            .unionByName(alone)
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), words=4)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of every near-duplicate group; columns stay as they are.

    The row with the lowest doc_id stays, one without a doc_id only if no other has one. Different texts with the same
    doc_id are different documents. Rows without words are in no group and all stay.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("unclear"))
    if unclear.isEmpty():
        groups = near_duplicate_groups(docs, words, percent)
        dropped = stored(groups.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
        return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    # Rows that share a doc_id get ids of their own from their text: below all others, or above them without a doc_id.
    own = F.shiftright(F.xxhash64("doc_id", "text"), 2)
    number = (F.when(F.col("doc_id").isNull(), own + (1 << 62)).when(F.col("unclear").isNotNull(), own - (1 << 62)).otherwise(F.col("doc_id")))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(has_words).select("doc_id", "text", F.struct("*").alias("row")).join(unclear, F.col("doc_id") == F.col("unclear"), "left")
    single = stored(rows.select(number.alias("doc_id"), "text", "row").dropDuplicates(["doc_id"]), "numbered")
    return drop_near_duplicates(single, words, percent).select("row.*").unionByName(docs.where(~has_words))
