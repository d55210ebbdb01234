"""Mixing sources to target weights by repeating or leaving out whole documents.

Every source gets a target number of words. The ratio of target to size says how
often each of its documents should appear: the whole part is certain, the
fraction is decided by pivotal rounding. Two documents meet, and words pass from one
to the other until one of them is certain to appear or to stay out; the undecided
one meets the next. Chances are as given and the sum of words never changes. Only
the last document open in a source is rounded to the nearer side, so a source
misses its target by at most half of one document.

Documents meet largest first, in parts of bounded length; the one left open in
each part meets those of other parts at the next level of a tree. All random
draws are hashes, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.components import stored
from shelfwatch.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
ROWS_PER_PART = 1_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and ``target``, for rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share all words by weight, but none
    gets more than ``most`` times its own words; what is over goes to the others by weight. Sources fill up in
    order of room per weight: ``level`` is the words per weight left for a source once those before it are
    full, and peaks at the first source that stays below its limit. The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
               .withColumn("most", F.col("source_size") * most))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    open_weight = F.sum("weight").over(whole) - F.sum("weight").over(by_room) + F.col("weight")
    open_words = F.sum("source_size").over(whole) - F.sum("most").over(by_room) + F.col("most")
    levelled = (weighed.withColumn("level", open_words / open_weight)
                .withColumn("full", F.col("most") <= F.col("level") * F.col("weight")))
    return levelled.withColumn("shared", F.max("level").over(whole)).select(
        "source", "source_size", "n_docs",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def _met(rows: DataFrame, level: int) -> DataFrame:
    """One level of the tree: ``chosen`` is 1, 0, or null for the one document of each part still open.

    ``words`` is what the mix is still due of an open document, between 0 and its size. The largest documents
    meet first. Whenever two meet, words pass from one to the other until one is all in or all out; the
    direction is random, with odds that keep every document's expected share.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.lit(level), "doc_id"), 11) / float(1 << 53)
    fields = ("doc_id", "size", "words")
    row = F.struct((-F.col("size")).alias("order"), draw.alias("draw"), *fields)
    per_source = ("source", "source_size", "target", "whole", "part")
    queues = rows.groupBy(*per_source).agg(F.sort_array(F.collect_list(row)).alias("queue"))

    def fields_of(entry: Column, words: Column) -> Column:
        return F.struct(entry["doc_id"].alias("doc_id"), entry["size"].alias("size"), words.alias("words"))

    def meet(state: Column, new: Column) -> Column:
        held = state["open"]
        room, spare = held["size"] - held["words"], new["size"] - new["words"]
        up, down = F.least(room, new["words"]), F.least(held["words"], spare)
        rises = new["draw"] * (up + down) < down
        held_ends = F.when(rises, room <= new["words"]).otherwise(held["words"] <= spare)
        gain = F.when(rises, up).otherwise(-down)
        full = F.when(rises == held_ends, F.lit(1)).otherwise(F.lit(0))
        ended = F.when(held_ends, fields_of(held, F.lit(0.0))).otherwise(fields_of(new, F.lit(0.0)))
        return F.struct(
            F.when(held_ends, fields_of(new, new["words"] - gain)).otherwise(
                fields_of(held, held["words"] + gain)).alias("open"),
            F.array_append(state["ended"], ended.withField("chosen", full)).alias("ended"))

    none_yet = F.filter(F.array(fields_of(F.col("queue")[0], F.lit(0.0)).withField("chosen", F.lit(0))), lambda _: F.lit(False))
    start = F.struct(fields_of(F.col("queue")[0], F.col("queue")[0]["words"]).alias("open"), none_yet.alias("ended"))
    end = F.aggregate(F.slice("queue", 2, F.size("queue")), start, meet, lambda s: F.array_append(
        s["ended"], s["open"].withField("chosen", F.lit(None).cast("int"))))
    return queues.select(*per_source, F.inline(end))


def document_copies(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                    rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for rows of (doc_id, source, size).

    No document appears more than ``most`` times. Sources without words have a target of 0.
    """
    targets = stored(source_targets(sizes, weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    parts = F.ceil(F.col("n_docs") / rows_per_part)
    named = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"), parts.alias("parts"))
    rows = (sizes.join(named, sizes["source"].eqNullSafe(named["of"]))
            .withColumn("whole", F.floor("rate")).withColumn("words", F.col("size") * (F.col("rate") % 1))
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")))
            .select("doc_id", "size", "source", "source_size", "target", "whole", "part", "words"))
    open_rows, decided, level = rows.where("words > 0"), [rows.where("words = 0").withColumn("chosen", F.lit(0))], 0
    widest = targets.agg(F.max(parts)).first()[0] or 1
    while True:
        met = stored(_met(open_rows, level), "mixing")
        decided.append(met.where("chosen is not null"))
        open_rows, level = met.where("chosen is null").drop("chosen"), level + 1
        if widest == 1:
            break
        open_rows = open_rows.withColumn("part", F.floor(F.col("part") / rows_per_part))
        widest = -(-widest // rows_per_part)
    nearer = F.col("words") * 2 >= F.col("size")
    decided.append(open_rows.withColumn("chosen", nearer.cast("int")))
    return reduce(DataFrame.unionByName, decided).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chosen")).cast("int").alias("copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return document_copies(sizes).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("copies")).alias("taken"))


def repeat_to_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with every document as often as the mix takes it; columns stay as they are.

    Rows that repeat a doc_id all appear as often as the one of them that is taken most.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    copies = (document_copies(sizes, weights, most).groupBy(F.col("doc_id").alias("taken_id"))
              .agg(F.max("copies").alias("times_taken")).where("times_taken > 0"))
    rows = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times_taken"))).select("row.*")
