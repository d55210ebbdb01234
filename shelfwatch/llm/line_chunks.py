"""Removal of multi-line passages that documents repeat.

1. A rolling hash over the lines cuts every document into chunks. It sees two lines at a time, so equal text is cut
   alike wherever it stands. A chunk that also stands further up or in a document with a lower id goes whole.
2. Repeats seldom start and end with a chunk. They are grown line by line: every two neighbouring lines between chunks,
   and inside chunks that stand nowhere earlier, are compared too. Such pairs overlap, so together with the chunks
   they cover a repeated passage from its first line to its last, be it of two lines only.
3. Both are found by hash. Before lines go, their text is compared with that of the first copy.

Passages with hardly any text, such as the closing braces of programs, stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.components import stored
from shelfwatch.llm.texts import describe_texts
from shelfwatch.sources.tables import table_path

#: Lines ``first`` to ``last``, of which ``skip`` at the start are no part of what a repeat covers.
SPAN = "hash:binary,first:int,last:int,skip:int"
CHUNKS = f"chunks array<struct<{SPAN},pairs:array<struct<{SPAN}>>>>, links array<struct<{SPAN}>>"
#: Lines in a chunk on average. Short chunks find short passages whole.
CHUNK_LINES = 3

#: Letters and digits that a passage needs to count as one.
LEAST_TEXT = 8


def _with_text(lines: list[str], gone: set[int]) -> set[int]:
    """The lines of ``gone`` that lie in a passage with at least ``LEAST_TEXT`` letters and digits."""
    kept, passage = set(), []
    for i in [*sorted(gone), -1]:
        if passage and i != passage[-1] + 1:
            if sum(c.isalnum() for n in passage for c in lines[n]) >= LEAST_TEXT:
                kept.update(passage)
            passage = []
        passage.append(i)
    return kept


def _hash(parts: list[bytes]) -> bytes:
    # With 16 bytes, different lines hardly ever meet in one hash at any size of corpus.
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def line_chunks(text: str) -> tuple[list[dict], list[dict]]:
    """Chunks of two or more lines with the pairs of neighbouring lines in them, and the pairs that lie in no chunk.

    Blank lines count to the pair around them. They neither start nor end a chunk.
    """
    lines = text.split("\n")
    hashes = [_hash([line.encode()]) for line in lines]
    chunks, links, pairs = [], [], []
    start = before = latest = None
    rolled = 0

    def close() -> None:
        if pairs:
            chunks.append({"hash": _hash(hashes[start:before + 1]), "first": start, "last": before, "skip": 0, "pairs": pairs})

    for i, line in enumerate(lines):
        if not line or line.isspace():
            continue
        if before is not None:
            pair = _hash(hashes[before:i + 1])
            # In a line said three times, the second pair shares a line with the first and covers only the rest.
            found = {"hash": pair, "first": before, "last": i, "skip": int(pair == latest)}
            latest = pair
            if rolled % CHUNK_LINES:
                pairs.append(found)
            else:
                close()
                links.append(found)
                start, pairs = i, []
        else:
            start = i
        before, rolled = i, (rolled << 8 | hashes[i][0]) & 0xFFFF
    close()
    return chunks, links


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, kept) from (text, spans): the text of every span."""
    for batch in batches:
        hashes, kept = [], []
        for text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            lines = text.split("\n")
            hashes += [span["hash"] for span in spans]
            kept += ["\n".join(lines[span["first"]:span["last"] + 1]) for span in spans]
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(kept, pa.string())], ["hash", "kept"])


def _covered(lines: list[str], spans: list[dict]) -> set[int]:
    """Numbers of the lines that repeat the first copy of a span letter for letter."""
    return {i for s in spans if "\n".join(lines[s["first"]:s["last"] + 1]) == s["kept"] for i in range(s["first"] + s["skip"], s["last"] + 1)}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, spans) without the lines that the spans cover, and how many passages and lines those were."""
    for batch in batches:
        texts, passages, removed = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = text.split("\n") if spans else []
            gone = _with_text(lines, _covered(lines, spans or []))
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
            passages.append(sum(i - 1 not in gone for i in gone))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(passages, pa.int32()), pa.array(removed, pa.int32())],
            ["doc_id", "text", "chunks_removed", "lines_removed"])


IDS = ["doc_id", "version"]
#: Order of copies: by document, then down the text.
PLACE = "struct(doc_id, version, last, first)"


def _first_copies(spans: DataFrame) -> DataFrame:
    """(hash, keeper): where a span that stands in several places stands first."""
    return (spans.groupBy("hash").agg(F.min(F.expr(PLACE)).alias("keeper"), F.max(F.expr(PLACE)).alias("latest"))
            .where("keeper <> latest").select("hash", "keeper"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, text, chunks_removed, lines_removed) for every row of ``docs`` (doc_id, text, any other columns).

    Passages of two or more lines are compared between documents and within one; the first copy of every line
    stays. A document that only repeats others keeps an empty text. Null texts stay null, and rows without a doc_id
    keep their text; rows that repeat a doc_id with the same text are one document. Blank lines alone are no passage.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    named = docs.where("doc_id is not null and text is not null")
    span = [*IDS, "hash", "first", "last", "skip"]
    cut = stored(describe_texts(named.select(*IDS, "text"), CHUNKS, line_chunks), "chunks")
    chunks = cut.select(*IDS, F.inline("chunks"))
    first_chunks = stored(_first_copies(chunks), "first-chunks")
    marked = chunks.join(first_chunks, "hash", "left")
    # The lines of a copied chunk are settled; only those of other chunks are compared two by two.
    copied = F.expr(f"coalesce({PLACE} > keeper, false)")
    spans = marked.withColumn("copied", copied).select(*IDS, "copied", F.inline(F.when(F.col("copied"), F.array(F.struct(*span[2:]))).otherwise(F.col("pairs"))))
    rest = stored(spans.unionByName(cut.select(*IDS, F.lit(False).alias("copied"), F.inline("links"))), "line-pairs")
    pairs = rest.where("not copied")
    first_pairs = stored(_first_copies(pairs), "first-pairs")
    repeated = rest.where("copied").select(*span).unionByName(
        pairs.join(first_pairs, "hash").where(f"{PLACE} > keeper").select(*span))
    keepers = (first_chunks.unionByName(first_pairs).groupBy("hash").agg(F.min("keeper").alias("keeper")).select("hash", "keeper.*")
               .groupBy(*IDS).agg(F.collect_list(F.struct("hash", "first", "last")).alias("spans")))
    kept = named.join(keepers, IDS).select("text", "spans").mapInArrow(_kept_lines, "hash binary, kept string")
    removed = stored(repeated.join(kept, "hash").groupBy(*IDS).agg(
        F.collect_set(F.struct("first", "last", "skip", "kept")).alias("spans")), "repeats")
    return docs.join(removed, IDS, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, chunks_removed int, lines_removed int")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages it repeats."""
    return drop_repeated_chunks(spark.read.parquet(table_path(tables_dir, "documents")))
