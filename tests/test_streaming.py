"""Streaming jobs equal their batch twins across micro-batch splits and a restart."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from helpers import spark_rows
from shelfwatch.plans import ledger_reports, quality
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import jobs
from shelfwatch.streaming.sources import read_epochs


def _split_feed(spark, src_dir, dst_dir, table, order_col, parts):
    """Copy small tables and write ``table`` as ``parts`` files in arrival order."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            shutil.copy(os.path.join(src_dir, name), os.path.join(dst_dir, name))
    df = read_table(spark, src_dir, table)
    order = F.unix_micros(order_col) if dict(df.dtypes)[order_col] == "timestamp" else F.col(order_col)
    df = df.withColumn("_order", order)
    bounds = df.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0)
    staged = os.path.join(dst_dir, "_staged")
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_order") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_order") <= edges[i + 1])
        df.where(cond).drop("_order").coalesce(1).write.parquet(os.path.join(staged, f"part{i}"))
    return [os.path.join(staged, f"part{i}") for i in range(parts)]


def _publish(part_dir, feed_dir, i):
    os.makedirs(feed_dir, exist_ok=True)
    f = [x for x in os.listdir(part_dir) if x.endswith(".parquet")][0]
    shutil.copy(os.path.join(part_dir, f), os.path.join(feed_dir, f"part-{i:03d}.parquet"))
    time.sleep(0.05)


def test_stream_ledger_survives_restart_and_equals_batch(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    parts = _split_feed(spark, sf0001, tables, "stock_movement", "seq", 4)
    feed = os.path.join(tables, "stock_movement.parquet")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in range(2):
        _publish(parts[i], feed, i)
    jobs.run_stream_ledger(spark, tables, out, ck, max_files=1).awaitTermination()
    for i in range(2, 4):
        _publish(parts[i], feed, i)
    _publish(parts[1], feed, 9)  # a redelivered file: its rows must change nothing
    jobs.run_stream_ledger(spark, tables, out, ck, max_files=1).awaitTermination()
    streamed = read_epochs(spark, os.path.join(out, "verdicts"), jobs.LEDGER_OUT)
    cols = ["movement_id", "batch_id", "seq", "verdict", "balance_after"]
    assert spark_rows(streamed.select(*cols), cols) == \
        spark_rows(ledger_reports.movement_verdicts(spark, sf0001), cols)
    ledger = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "ledger"))
    assert ledger.count() == ledger.select("movement_id").distinct().count()


def test_stream_hourly_dispense_counts_every_row(spark, sf0001):
    m = read_table(spark, sf0001, "stock_movement").dropDuplicates(["id"]).where(
        F.col("reason").isin("dispense", "sale") & (F.col("quantity_delta") < 0))
    want = (m.groupBy("location_id", F.window("occurred_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("movements"), F.sum(-F.col("quantity_delta")).alias("units")))
    cols = ["location_id", "window_start", "movements", "units"]
    assert spark_rows(jobs.stream_hourly_dispense(spark, sf0001), cols) == spark_rows(want, cols)


def test_stream_alert_dedup_across_restart_and_replay(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    parts = _split_feed(spark, sf0001, tables, "alert_event", "fired_at", 3)
    feed = os.path.join(tables, "alert_event.parquet")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _publish(parts[0], feed, 0)
    jobs.run_stream_alert_dedup(spark, tables, out, ck, max_files=1).awaitTermination()
    for i in (1, 2):
        _publish(parts[i], feed, i)
    _publish(parts[0], feed, 9)  # the first file delivered again
    jobs.run_stream_alert_dedup(spark, tables, out, ck, max_files=1).awaitTermination()
    stored = read_epochs(spark, out, jobs.ALERT_OUT).select("event_id")
    kept = quality.dedupe_alerts(spark, sf0001).where("verdict = 'kept'").select("event_id")
    assert spark_rows(stored, ["event_id"]) == spark_rows(kept, ["event_id"])


def test_new_checkpoint_over_an_existing_sink_stores_nothing_twice(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    for checkpoint in ("first", "second"):
        jobs.run_stream_alert_dedup(spark, sf0001, out, os.path.join(scratch, checkpoint)).awaitTermination()
    stored = read_epochs(spark, out, jobs.ALERT_OUT).select("event_id")
    kept = quality.dedupe_alerts(spark, sf0001).where("verdict = 'kept'").select("event_id")
    assert spark_rows(stored, ["event_id"]) == spark_rows(kept, ["event_id"])
