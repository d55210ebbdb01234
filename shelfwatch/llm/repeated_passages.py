"""Removal of word-for-word passages that documents with lower ids already have.

1. Every document is cut into blocks of half a window, end to end; their hashes are the index. Wherever a
   repeated window starts, it holds one whole block of the document it repeats.
2. A rolling hash of the same length probes the index from every word of every document. Probes travel packed,
   about five bytes each, to the task that holds their part of the index.
3. Hits are extended on both sides: every window around a hit, in the probing and in the indexed document, meets
   its equals by a 128-bit hash. Windows that a lower document has too join to maximal repeats.

Only texts that may take part in a repeat are shuffled; a small bitmap of hashed ids tells the others apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import byte_values, hashed_words, mixed, rolled
from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path

WINDOW = 50
#: Blocks in one part of the index; a task holds one part at a time, in about 12 MB.
PART_BLOCKS = 1_000_000
#: Numbers of 64 bits in a bitmap of documents: at most 4 MB. With more documents it lets more of them pass, never fewer.
BITMAP = 1 << 19
EXACT = byte_values(bytes(range(256)))
PACKED = "part int, probing boolean, ids binary, counts binary, prints binary"


def _words(text) -> np.ndarray:
    return hashed_words(text.as_buffer(), EXACT)[0] if text.is_valid else np.empty(0, np.uint64)


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What is compared of a hash: its part of the index, and 32 bits within that part."""
    return (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, hash) of the blocks of ``size`` words that lie end to end in every document."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [rolled(_words(text), size)[::size] for text in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64))], ["doc_id", "hash"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, hash long")


def _packed(ids: np.ndarray, keys: np.ndarray, probing: bool) -> pa.RecordBatch:
    """One row per part of the index: its keys in the order given, and the ids they belong to, run by run."""
    parts = (keys >> np.uint64(32)).astype(np.int32)
    order = np.argsort(parts, kind="stable")
    ids, parts, prints = ids[order], parts[order], keys[order].astype(np.uint32)
    new_part = np.diff(parts, prepend=-1) != 0
    runs = np.flatnonzero(new_part | (np.diff(ids, prepend=0) != 0))
    counts = np.diff(runs, append=len(ids)).astype(np.uint32)
    starts = np.flatnonzero(new_part)
    edges, run_edges = np.append(starts, len(ids)), np.append(np.searchsorted(runs, starts), len(runs))
    rows = [(ids[runs[a:b]].tobytes(), counts[a:b].tobytes(), prints[i:j].tobytes())
            for a, b, i, j in zip(run_edges, run_edges[1:], edges, edges[1:])]
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[starts]), pa.array([probing] * len(starts), pa.bool_()), *(pa.array(c, pa.binary()) for c in columns)],
        ["part", "probing", "ids", "counts", "prints"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key) of the probes that hit a block of a lower document; a part's blocks come before its probes."""
    part, blocks, index = None, [], None
    for batch in batches:
        for now, probing, ids, counts, prints in zip(*(column.to_pylist() for column in batch.columns)):
            if now != part:
                part, blocks, index = now, [], None
            owners = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32))
            prints = np.frombuffer(prints, np.uint32)
            if not probing:
                blocks.append((prints, owners))
            elif blocks:
                if index is None:
                    known, first = (np.concatenate(c) for c in zip(*blocks))
                    order = np.argsort(known)
                    index = known[order], first[order]
                places = np.minimum(np.searchsorted(index[0], prints), len(index[0]) - 1)
                hit = (index[0][places] == prints) & (index[1][places] < owners)
                keys = np.int64(part << 32) | prints[hit].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(owners[hit]), pa.array(keys)], ["doc_id", "key"])


def _hits(docs: DataFrame, blocks: DataFrame, size: int, parts: int) -> DataFrame:
    """(doc_id, key) wherever ``size`` words of a document are a block of a lower one."""
    def pack_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield _packed(batch.column(1).to_numpy(), batch.column(0).to_numpy().view(np.uint64), False)

    def pack_probes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [rolled(_words(text), size) for text in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield _packed(ids, _keys(np.concatenate([*found, np.empty(0, np.uint64)]), parts), True)

    index = blocks.groupBy("key").agg(F.min("doc_id").alias("first"))
    packed = index.mapInArrow(pack_blocks, PACKED).unionByName(docs.select("doc_id", "text").mapInArrow(pack_probes, PACKED))
    return packed.repartition("part").sortWithinPartitions("part", "probing").mapInArrow(_probe, "doc_id long, key long")


def _windows(docs: DataFrame, size: int, window: int, parts: int) -> DataFrame:
    """Every window that holds one of the row's ``keys``: hash_1, hash_2, doc_id, version, at.

    Where a batch also has the window in a lower document, the question is settled: such places come together as
    ``starts``, one row for each document, so a passage in very many documents travels about once a batch.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
            for text, keys in zip(batch.column(2), batch.column(3)):
                words = _words(text)
                hit = np.isin(_keys(rolled(words, size), parts), keys.values.to_numpy().view(np.uint64))
                # A window holds a hit if one lies among its first window - size + 1 runs of words.
                before = np.concatenate([[0], np.cumsum(hit)])
                reach = window - size + 1
                at = np.flatnonzero(before[reach:] > before[:-reach]) if len(hit) >= reach else np.empty(0, np.int64)
                found.append((at, *(rolled(w, window)[at] for w in (words, mixed(words + np.uint64(1))))))
            row = np.repeat(np.arange(len(found) - 1), [len(at) for at, _, _ in found[1:]])
            at, one, two = (np.concatenate(c) for c in zip(*found))
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            order = np.lexsort((ids[row], two, one))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
            lowest = ids[row[order[new]]][np.cumsum(new) - 1] if len(order) else ids[:0]
            settled = np.zeros(len(order), bool)
            settled[order] = ids[row[order]] > lowest
            asked = ~settled
            yield _window_rows(one[asked], two[asked], ids[row[asked]], versions[row[asked]], pa.array(at[asked].astype(np.int32)), None)
            owners, first, counts = np.unique(row[settled], return_index=True, return_counts=True)
            places = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(at[settled].astype(np.int32)))
            yield _window_rows(one[settled][first], two[settled][first], ids[owners], versions[owners], None, places)

    return docs.select("doc_id", "version", "text", "keys").mapInArrow(
        batches, "hash_1 long, hash_2 long, doc_id long, version long, at int, starts array<int>")


def _window_rows(one: np.ndarray, two: np.ndarray, ids: np.ndarray, versions: np.ndarray, at, starts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(ids), pa.array(versions),
         pa.nulls(len(one), pa.int32()) if at is None else at, pa.nulls(len(one), pa.list_(pa.int32())) if starts is None else starts],
        ["hash_1", "hash_2", "doc_id", "version", "at", "starts"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, at) of the windows that a lower document has too, from rows by hash and doc_id."""
    last = None
    for batch in batches:
        settled = batch.filter(batch.column("starts").is_valid())
        counts = settled.column("starts").value_lengths().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.repeat(settled.column(c).to_numpy(), counts)) for c in ("doc_id", "version")), settled.column("starts").flatten()],
            ["doc_id", "version", "at"])
        asked = batch.filter(batch.column("at").is_valid())
        if not len(asked):
            continue
        one, two, ids = (asked.column(i).to_numpy() for i in range(3))
        new = np.ones(len(asked), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        lowest = ids[new]
        if last and last[:2] == (one[0], two[0]):
            lowest[0] = last[2]
        last = one[-1], two[-1], lowest[-1]
        yield asked.select(["doc_id", "version", "at"]).filter(pa.array(ids > lowest[np.cumsum(new) - 1]))


def _split(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose doc_id may be among ``ids``, and those whose doc_id is not, without a shuffle of ``docs``."""
    place = F.expr(f"pmod(xxhash64(cast(doc_id as long)), {64 * BITMAP})")
    block, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(pmod(xxhash64(cast(doc_id as long)), 64) as int))")
    marks = F.broadcast(ids.groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_bits")))
    marked = (block == F.col("_block")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return docs.join(marks, marked, "left_semi"), docs.join(marks, marked, "left_anti")


def _cut(window: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                _, first, end = hashed_words(raw, EXACT)
                depth = np.zeros(len(first) + 1, np.int64)
                if starts.is_valid:
                    blocks, bits = (f.to_numpy() for f in starts.values.flatten())
                    row, bit = np.nonzero(np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64))
                    at = 64 * blocks[row] + bit
                    depth[at] += 1
                    depth[at + window] -= 1
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                out.append((b" ".join([raw[i:j] for i, j in zip(first[kept], end[kept])]).decode(), len(first), len(first) - len(kept)))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64())))],
                                             ["doc_id", "text", "n_words", "n_removed"])
    return batches


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text, any other columns).

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a lower doc_id;
    the words that stay are joined by one space. Repeats within one document stay, as do those between rows that
    repeat a doc_id. Rows without a doc_id are neither cut nor compared. A null text has no words.
    """
    size = window // 2
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    named = docs.where("doc_id is not null and text is not null")
    blocks = stored(_blocks(named, size), "blocks")
    parts = blocks.count() // PART_BLOCKS + 1
    part, low = F.pmod(F.shiftrightunsigned("hash", 32), F.lit(parts)), F.col("hash").bitwiseAND(0xFFFFFFFF)
    blocks = blocks.select("doc_id", F.shiftleft(part, 32).bitwiseOR(low).alias("key"))
    hits = stored(_hits(named, blocks, size, parts), "hits")
    touched = stored(hits.unionByName(blocks.join(hits.select("key").distinct(), "key").select("doc_id", "key"))
                     .groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "touched")
    hashes = ["hash_1", "hash_2"]
    likely, _ = _split(named, touched)
    windows = _windows(likely.join(touched, "doc_id"), size, window, parts).repartition(*hashes).sortWithinPartitions(*hashes, "doc_id")
    # Starts are gathered as bits, 64 places in a number, which aggregate without keeping lists.
    bits = (windows.mapInArrow(_repeated, "doc_id long, version long, at int").groupBy("doc_id", "version", F.expr("at div 64").alias("block"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits")))
    repeated = stored(bits.groupBy("doc_id", "version").agg(F.collect_list(F.struct("block", "bits")).alias("starts")), "repeated")
    cut, whole = _split(docs, repeated)
    return (cut.join(repeated, ["doc_id", "version"], "left").unionByName(whole, allowMissingColumns=True).select("doc_id", "text", "starts")
            .mapInArrow(_cut(window), "doc_id long, text string, n_words long, n_removed long"))


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat lower documents, and a digest of the rest."""
    kept = drop_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
