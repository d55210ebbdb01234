"""Records of CSV files, read in parallel, with the exact number of the line each begins on.

A quoted field may hold line breaks, so whether a line begins a record depends on every line before it. Each line is
reduced to what it does to an open quote: it leaves it as it is, turns it round, or settles it whatever came before.
Such steps combine in any grouping, so every file block is summed up on its own and blocks are then chained per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Inside of a quoted field: anything but a quote, and doubled quotes. Possessive, so no text makes it backtrack.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
#: A line that starts outside of quotes and ends inside of them, and one that starts inside and ends inside.
OPENS = rf'^{_FIELDS}"{_QUOTED}\z'
STAYS_OPEN = rf'^{_QUOTED}(?:"[^,]*+,{_FIELDS}"{_QUOTED})?+\z'


def _after(before: Column | int, turns: Column, settled: Column) -> Column:
    """1 if a quote is open after lines with this many ``turns``; ``settled`` is null if none of them settled it."""
    return (F.coalesce(settled, F.lit(before) if isinstance(before, int) else before) + turns) % 2


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, modified_at, line_number, value, unclosed) for every record of every file under ``path``.

    ``line_number`` counts from 1. Line breaks inside quotes become ``\\n``. If a file ends inside of quotes, the lines
    from that quote on are records of their own and ``unclosed``, so a stray quote never swallows the rest of a file.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   F.col("_metadata.file_modification_time").alias("modified_at"), F.monotonically_increasing_id().alias("row"),
                   F.col("value").rlike(OPENS).cast("int").alias("if_closed"), F.col("value").rlike(STAYS_OPEN).cast("int").alias("if_open")))
    in_block = Window.partitionBy("file", "block").orderBy("row")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (raw.withColumn("place", F.row_number().over(in_block).cast("long"))
             .withColumn("turns", F.sum(((F.col("if_closed") == 1) & (F.col("if_open") == 0)).cast("int")).over(so_far))
             .withColumn("settled", F.last(F.when(F.col("if_closed") == F.col("if_open"), (F.col("if_closed") + F.col("turns")) % 2),
                                           ignorenulls=True).over(so_far))
             .withColumn("turns_before", F.coalesce(F.lag("turns").over(in_block), F.lit(0)))
             .withColumn("settled_before", F.lag("settled").over(in_block)))

    def begins(before: Column | int) -> Column:
        return _after(before, F.col("turns_before"), F.col("settled_before")) == 0

    # One row per block: its lines, its last record's place for either state it may start in, and what it does to a quote.
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("n"), F.max(F.when(begins(0), F.col("place"))).alias("last_if_closed"),
        F.max(F.when(begins(1), F.col("place"))).alias("last_if_open"), F.max_by(F.struct("turns", "settled"), "row").alias("end"))
    in_file = Window.partitionBy("file").orderBy("block")
    earlier, upto = in_file.rowsBetween(Window.unboundedPreceding, -1), in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")
    blocks = (blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), zero))
              .withColumn("turns", F.sum(F.when(F.col("end.settled").isNull(), F.col("end.turns")).otherwise(0)).over(upto))
              .withColumn("settled", F.last(_after(0, F.col("end.turns") + F.col("turns"), F.col("end.settled"))
                                            + F.when(F.col("end.settled").isNull(), None).otherwise(0), ignorenulls=True).over(upto))
              .withColumn("after", _after(0, F.col("turns"), F.col("settled")))
              .withColumn("open", F.coalesce(F.lag("after").over(in_file), zero))
              .withColumn("last", F.col("offset") + F.when(F.col("open") == 0, F.col("last_if_closed")).otherwise(F.col("last_if_open"))))
    whole = Window.partitionBy("file")
    blocks = blocks.select("file", "block", "offset", "open", F.max("last").over(earlier).alias("begun"),
                           F.when(F.max_by("after", "block").over(whole) == 1, F.max("last").over(whole)).alias("unclosed_from"))
    number = F.col("offset") + F.col("place")
    lines = (lines.join(blocks, ["file", "block"]).withColumn("line_number", number)
             .withColumn("record", F.coalesce(F.last(F.when(begins(F.col("open")), number), ignorenulls=True).over(so_far), F.col("begun")))
             .withColumn("unclosed", F.coalesce(F.col("record") == F.col("unclosed_from"), F.lit(False)))
             .withColumn("ends", F.col("unclosed") | (_after(F.col("open"), F.col("turns"), F.col("settled")) == 0)))
    alone = F.col("unclosed") | (F.col("ends") & (F.col("record") == F.col("line_number")))
    # Only records of several lines are gathered.
    joined = (lines.where(~alone).groupBy("file", "modified_at", F.col("record").alias("line_number"))
              .agg(F.sort_array(F.collect_list(F.struct(F.col("line_number").alias("at"), "value"))).alias("parts"))
              .select("file", "modified_at", "line_number", F.array_join("parts.value", "\n").alias("value"), F.lit(False).alias("unclosed")))
    return lines.where(alone).select("file", "modified_at", "line_number", "value", "unclosed").unionByName(joined)
