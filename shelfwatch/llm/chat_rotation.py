"""Dialogues rendered once from every speaker's point of view.

In each rendering one participant is the assistant to be learned from and all
others are named users; only the assistant's own words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.tables import table_path

INSTRUCTIONS = "system"
TURNS_PER_PART = 500
START, END = "<|im_start|>", "<|im_end|>"


def _rendered(turn: Column, perspective: Column) -> Column:
    """(head, body, tail) of a turn: role and name, the words, and the end mark."""
    speaker = turn["speaker"]
    head = (F.when(speaker == perspective, F.lit("assistant")).when(speaker == INSTRUCTIONS, F.lit(INSTRUCTIONS))
            .otherwise(F.concat(F.lit("user name="), speaker)))
    # A text that holds a mark itself must not end its turn early.
    body = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"), body.alias("body"),
                    F.lit(END + "\n").alias("tail"), (speaker == perspective).alias("own"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, perspective, part, n_turns, text, trained) for rows of (conv_id, turn, role, text).

    One rendering per participant of each conversation. ``trained`` lists the [start, end) code points of
    ``text`` that the perspective's speaker wrote, end mark included; all else is context. System turns stay
    system turns and are nobody's perspective, so a conversation of these alone gives no row. A null role is
    the speaker "unknown", a null text is empty, a null turn number comes first, and repeated rows are repeated
    turns. Turn numbers cut long conversations into parts of ``turns_per_part``; the parts' texts in order make
    up the whole rendering, and no task holds more of a conversation than one part.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        F.coalesce("text", F.lit("")).alias("text"))
    speakers = said.where(F.col("speaker") != INSTRUCTIONS).select(
        F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    parts = said.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    views = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["of"]))
    pieces = views.withColumn("pieces", F.transform("turns", lambda t: _rendered(t, F.col("perspective"))))

    def extend(state: Column, piece: Column) -> Column:
        start = state["length"] + F.length(piece["head"])
        end = start + F.length(piece["body"]) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("length"),
                        F.when(piece["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("length"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
    return pieces.select("conv_id", "perspective", "part", F.size("turns").alias("n_turns"), whole.alias("text"),
                         F.aggregate("pieces", start, extend, lambda s: s["spans"]).alias("trained"))


def rotate_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the point of view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(table_path(tables_dir, "conversations")))
