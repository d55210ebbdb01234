"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every conversation is a path of turns from a common root. Totals of whole subtrees are found by time-forward
processing: a task takes the conversations of its shard, sorts their nodes by reverse level order, deepest first, and
every node passes its totals to its parent through a priority queue that spills to disk. A node counts for one shard
only, that of its lowest conversation, so the totals of a node that several shards hold add up to the right ones.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.components import stored

NODE = ["depth", "key_1", "key_2"]
#: Messages that the queue of one task keeps in memory, about 100 MB.
QUEUED = 500_000


class SpillingQueue:
    """Tuples in ascending order; beyond ``most`` of them, sorted runs go to files where Spark puts its own spills."""

    def __init__(self, most: int = QUEUED) -> None:
        self.most, self.held, self.runs = most, [], []

    def push(self, message: tuple) -> None:
        heappush(self.held, message)
        if len(self.held) > self.most:
            run = self._read(self._spill(sorted(self.held)))
            heappush(self.runs, (next(run), len(self.runs), run))
            self.held = []

    def pop_all(self, address: tuple) -> Iterator[tuple]:
        """Remove and return the messages that begin with ``address``, which no message may precede."""
        size = len(address)
        while self.held and self.held[0][:size] == address:
            yield heappop(self.held)
        while self.runs and self.runs[0][0][:size] == address:
            message, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heappop(self.runs)
            else:
                heapreplace(self.runs, (following, number, run))
            yield message

    @staticmethod
    def _spill(messages: list[tuple]):
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        file = tempfile.TemporaryFile(dir=folder)
        for start in range(0, len(messages), 1000):
            pickle.dump(messages[start:start + 1000], file)
        file.seek(0)
        return file

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: the key of the turns so far and of one turn less."""
    hashes = [F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))) for seed in (1, 2)]
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("level"), "turn", *(h.alias(f"hash_{i}") for i, h in enumerate(hashes, 1)),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().withColumn("level", F.lit(0))
    order = Window.partitionBy("conv_id").orderBy("level", F.asc_nulls_first("turn"), "hash_1", "hash_2")
    placed = (rows.unionByName(roots, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
              .withColumn("ends", F.lead("level").over(order).isNull().cast("long")))
    # The exclusive or of hashes that depend on the place tells sequences apart, and can be taken back by one turn.
    for i in (1, 2):
        placed = placed.withColumn(f"own_{i}", F.when(F.col("level") == 0, F.lit(0)).otherwise(F.xxhash64("depth", f"hash_{i}", F.lit(i))))
    keys = [F.expr(f"bit_xor(own_{i})").over(order).alias(f"key_{i}") for i in (1, 2)]
    return (placed.select("conv_id", "depth", *keys, "own_1", "own_2", F.coalesce("bytes", F.lit(0)).alias("bytes"), "ends")
            .select("conv_id", *NODE, *(F.col(f"key_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"parent_{i}") for i in (1, 2)), "bytes", "ends"))


def _passed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every node of a shard, from rows by descending depth; rows of one node are neighbours."""
    queue, node, out = SpillingQueue(), None, []

    def finish() -> None:
        address, parent, counted, leaves, saved = node
        children = 0
        for *_, child, below, value in queue.pop_all(address):
            children, leaves, saved = children + child, leaves + below, saved + value
        out.append((-address[0], *address[1:], children, leaves, saved))
        if address[0]:
            queue.push((address[0] + 1, *parent, counted, leaves, saved))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 6
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 5))],
                                          [*NODE, "n_children", "n_leaves", "saved_tokens"])

    for rows in batches:
        for depth, key_1, key_2, parent_1, parent_2, counted, leaf, saved in zip(*(c.to_pylist() for c in rows.columns)):
            address = (-depth, key_1, key_2)
            if node and node[0] == address:
                node = (address, node[1], node[2] + counted, node[3] + leaf, node[4] + saved)
            else:
                if node:
                    finish()
                node = (address, (parent_1, parent_2), counted, leaf, saved)
        yield batch()
    if node:
        finish()
        yield batch()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of every node, from rows by node and id; ids are never held together."""
    node, digest = None, None
    for rows in batches:
        out = []
        for *now, conv_id in zip(*(c.to_pylist() for c in rows.columns)):
            if now != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digest_rows(out)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                                      [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``turns`` has conv_id, turn, role, text and any other columns. A conversation is its turns by ``turn``, null
    first, equal ones by content; a null role or text is empty. ``conversations`` (conv_id) may name more
    conversations, which have no turns. Rows without a conv_id are left out; without any conversation there is no row.

    Columns: conv_id (the lowest conversation with this opening), depth (its turns), parent_conv_id (that of the
    opening with one turn less), n_convs, n_children, n_leaves (openings below, itself included, that none
    continues), saved_tokens (bytes of text that need not be stored or read again, over all openings below and
    itself) and ends_sha256 (digest of the comma-joined ids of the conversations that end here).
    """
    paths = stored(_paths(turns, turns if conversations is None else conversations), "paths")
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"),
        F.max("bytes").alias("bytes"), F.max("parent_1").alias("parent_1"), F.max("parent_2").alias("parent_2")), "nodes")

    step = [*NODE, "parent_1", "parent_2"]
    own = nodes.select("conv_id", *step, F.lit(1).alias("counted"), (F.col("n_ends") == F.col("n_convs")).cast("int").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    held = paths.select("conv_id", *step, F.lit(0).alias("counted"), F.lit(0).alias("leaf"), F.lit(0).cast("long").alias("saved"))
    totals = (own.unionByName(held).repartition("conv_id").sortWithinPartitions(F.desc("depth"), "key_1", "key_2").drop("conv_id")
              .mapInArrow(_passed_up, "depth int, key_1 long, key_2 long, n_children long, n_leaves long, saved_tokens long")
              .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))

    ends = (paths.where("ends = 1").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digests, "depth int, key_1 long, key_2 long, ends_sha256 string"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, NODE).join(ends, NODE, "left").join(parents, ["depth", "parent_1", "parent_2"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
