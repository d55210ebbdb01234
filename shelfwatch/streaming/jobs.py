"""Structured Streaming versions of the ledger, expiry, alert and intake jobs.

Every job reads a table as a file stream, keeps its progress and keyed state
in a checkpoint folder, and writes through ``foreachBatch`` into per-batch
folders (replaced, never duplicated, when a batch is retried). Each ``run_*`` function starts the
query and returns it; the matching report function runs it to completion over
everything available and reads the result back, which equals the batch job's
answer for any split of the input into micro-batches.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from shelfwatch.functions.predicates import DISPENSE_REASONS, live_active_lot
from shelfwatch.operators.ledger import (
    ACCEPTED, BELOW_RESERVED, INSUFFICIENT, UNKNOWN_LOT, ZERO_DELTA,
)
from shelfwatch.operators.lots import with_effective_expiry
from shelfwatch.functions.ids import derived_id
from shelfwatch.plans.ingest import IDENTITY_KEY, lots_from_receipts, receipt_movements, receipt_prechecks
from shelfwatch.session import fresh_dir
from shelfwatch.sources.tables import Tables
from shelfwatch.streaming.keyed_state import fold_with_state, recall, remember, state_of
from shelfwatch.streaming.sources import ARRIVED, read_epochs, read_stream, sink_of, with_arrival, write_epoch



def _start(df_or_writer, checkpoint: str, available_now: bool, handler) -> StreamingQuery:
    w = df_or_writer.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()


# ---------------------------------------------------------------- ledger

LEDGER_OUT = T.StructType([
    T.StructField("movement_id", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("verdict", T.StringType()),
    T.StructField("balance_after", T.LongType()), T.StructField("status_after", T.StringType()),
    T.StructField("organization_id", T.StringType()), T.StructField("location_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("quantity_delta", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("occurred_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])
LEDGER_STATE = state_of(balance=T.LongType(), last_seq=T.LongType(), last_id=T.StringType())

_LEDGER_IN = ["id", "batch_id", "seq", "organization_id", "location_id", "product_id", "quantity_delta", "reason",
              "occurred_at", "recorded_at"]


def _ledger_fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Guarded fold of the rows that a group of lots has in this micro-batch, continuing from the stored state.

    Per lot, state is (balance, last applied (seq, id)); a row at or before that key is
    a redelivered copy and is skipped, so replays add nothing.
    """
    pdf = pd.concat(list(chunks), ignore_index=True)
    lots = recall(state)
    keep, verdicts, afters, statuses = [], [], [], []
    read = ("seq", "id", "batch_id", "quantity_delta", "lot_ref", "lot_floor", "lot_stored_status")
    for seq, id_, lot, d, ref, floor, stored, i in sorted(zip(*(pdf[c].tolist() for c in read), range(len(pdf))),
                                                          key=itemgetter(0, 1)):
        balance, last_seq, last_id = lots.get(lot, (0, None, None))
        if last_seq is not None and (seq, id_) <= (last_seq, last_id):
            continue
        known, after = isinstance(ref, str), None
        if d == 0:
            verdict = ZERO_DELTA
        elif not known:
            verdict = UNKNOWN_LOT
        elif balance + d < 0:
            verdict = INSUFFICIENT
        elif balance + d < floor:
            verdict = BELOW_RESERVED
        else:
            verdict, balance = ACCEPTED, int(balance + d)
            after = balance
        lots[lot] = balance, int(seq), id_
        keep.append(i)
        verdicts.append(verdict)
        afters.append(after)
        fixed = stored if stored in ("quarantined", "disposed") else None
        statuses.append(None if not known else fixed or ("depleted" if balance == 0 else "active"))
    remember(state, lots)
    out = pdf[_LEDGER_IN].take(keep)
    out.columns = ["movement_id"] + _LEDGER_IN[1:]
    out["verdict"] = verdicts
    out["balance_after"] = pd.array(afters, dtype="Int64")
    out["status_after"] = statuses
    yield out


def run_stream_ledger(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply the movement stream to lots continuously; per-lot balance is kept as state.

    Writes every verdict to ``out_root/verdicts`` and accepted movements with
    their balance to ``out_root/ledger``. There is no watermark or timeout:
    late rows are applied when they arrive and lot state never expires.
    """
    lots = Tables(spark, tables_dir).stock_lot.select(
        F.col("id").alias("lot_ref"),
        F.coalesce(F.col("quantity_reserved"), F.lit(0).cast("long")).alias("lot_floor"),
        F.col("status").alias("lot_stored_status"))
    feed = read_stream(spark, tables_dir, "stock_movement", max_files)
    joined = feed.join(lots, feed["batch_id"] == lots["lot_ref"], "left")
    decided = fold_with_state(joined, F.col("batch_id"), _ledger_fold, LEDGER_OUT, LEDGER_STATE)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch(batch, os.path.join(out_root, "verdicts"), epoch_id)
        write_epoch(batch.where(F.col("verdict") == ACCEPTED), os.path.join(out_root, "ledger"), epoch_id)
        batch.unpersist()

    return _start(decided, checkpoint, available_now, handle)


def stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict, balance and lot status per movement, decided by the streaming ledger."""
    root = fresh_dir(spark, "stream-ledger")
    _finish(run_stream_ledger(spark, tables_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint")))
    return read_epochs(spark, os.path.join(root, "out", "verdicts"), LEDGER_OUT).select(
        "movement_id", "batch_id", "seq", "verdict", "balance_after", "status_after")


# ---------------------------------------------------------------- effective expiry

EE_OUT = T.StructType([T.StructField("batch_id", T.StringType()),
                       T.StructField("effective_expiry_date", T.DateType()),
                       T.StructField("shortened", T.BooleanType()),
                       T.StructField("arrived", ARRIVED)])


def run_stream_effective_expiry(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                                max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Effective expiry for each arriving lot via stateless stream-static joins.

    Every result carries when its lot arrived, so that the newest of several versions can be told.
    """
    t = Tables(spark, tables_dir)
    lots = with_arrival(read_stream(spark, tables_dir, "stock_lot", max_files))
    ee = (with_effective_expiry(lots, t.product, t.drug_catalog)
          .select(F.col("id").alias("batch_id"), "effective_expiry_date",
                  (F.col("effective_expiry_date") < F.col("expiry_date")).alias("shortened"), "arrived"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_root, epoch_id)

    return _start(ee, checkpoint, available_now, handle)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row that arrived last for each key, by micro-batch, then by its place in the feed."""
    cols = [c for c in df.columns if c not in (key, "epoch", "arrived")]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("epoch", "arrived")).alias("_v"))
            .select(key, *[F.col("_v")[c].alias(c) for c in cols]))


def stream_effective_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-expiry")
    _finish(run_stream_effective_expiry(spark, tables_dir, os.path.join(root, "out"),
                                        os.path.join(root, "checkpoint")))
    return latest_per_key(read_epochs(spark, os.path.join(root, "out"), EE_OUT), "batch_id")


# ---------------------------------------------------------------- alert dedup

ALERT_OUT = T.StructType([T.StructField("event_id", T.StringType()),
                          T.StructField("alert_rule_id", T.StringType()),
                          T.StructField("batch_id", T.StringType()),
                          T.StructField("fired_at", T.TimestampType())])


ALERT_STATE = state_of(stored_event_id=T.StringType())


def _alert_key() -> Column:
    return F.when(F.col("batch_id").isNull(), F.concat(F.lit("event\u0000"), F.col("event_id"))) \
        .otherwise(F.concat_ws("\u0000", F.lit("pair"), F.col("alert_rule_id"), F.col("batch_id")))


def _store_first(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Store the first event of every key, once: later events and replays of the key store nothing."""
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(["fired_at", "event_id"], kind="mergesort")
    stored = recall(state)
    first = pdf.drop_duplicates("_key")
    first = first[~first["_key"].isin(list(stored))]
    remember(state, stored | {k: (event,) for k, event in zip(first["_key"], first["event_id"])})
    yield first[ALERT_OUT.fieldNames()]


def run_stream_alert_dedup(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Store each (rule, lot) alert once across micro-batches, restarts, replays and new checkpoints.

    The de-duplication key is (rule, lot), or the event id for events without
    a lot. Keyed state remembers the keys that this checkpoint has stored, so
    they are never looked up again, and no watermark can let an alert fire
    twice. Keys that are new to it are looked up among the events that other
    checkpoints have stored in the same sink.
    """
    events = read_stream(spark, tables_dir, "alert_event", max_files).select(
        F.col("id").alias("event_id"), "alert_rule_id", "batch_id", "fired_at")
    first = fold_with_state(events.withColumn("_key", _alert_key()), F.col("_key"), _store_first, ALERT_OUT, ALERT_STATE)
    own, others = sink_of(spark, out_root, checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if others:
            known = (batch.sparkSession.read.option("recursiveFileLookup", "true").schema(ALERT_OUT).parquet(*others)
                     .select(_alert_key().alias("_key")))
            batch = batch.withColumn("_key", _alert_key()).join(known, "_key", "left_anti").select(*ALERT_OUT.names)
        write_epoch(batch, own, epoch_id)

    return _start(first, checkpoint, available_now, handle)


def stream_alert_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-alerts")
    _finish(run_stream_alert_dedup(spark, tables_dir, os.path.join(root, "out"),
                                   os.path.join(root, "checkpoint")))
    return read_epochs(spark, os.path.join(root, "out"), ALERT_OUT).select("event_id", "alert_rule_id", "batch_id")


# ---------------------------------------------------------------- receipt intake

RECEIPT_OUT = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("verdict", T.StringType()),
    T.StructField("location_id", T.StringType()), T.StructField("expiry_date", T.DateType()),
    T.StructField("expiry_precision", T.StringType()), T.StructField("new_lot_id", T.StringType()),
])


RECEIPT_STATE = state_of(winner=T.StringType(), decided=T.ArrayType(T.StringType()))
_RECEIPT_PASS = [  # receipt fields carried through the keyed decision for the writers
    ("organization_id", T.StringType()), ("product_id", T.StringType()), ("supplier_id", T.StringType()),
    ("batch_number", T.StringType()), ("manufactured_date", T.DateType()), ("quantity", T.LongType()),
    ("unit_cost_minor", T.LongType()), ("currency", T.StringType()), ("notes", T.StringType()),
    ("received_at", T.TimestampType()), ("submitted_by", T.StringType()),
    ("resolved_location_id", T.StringType()), ("expiry_date", T.DateType()), ("expiry_precision", T.StringType()),
]
_DECIDED_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("verdict", T.StringType())]
                               + [T.StructField(n, t) for n, t in _RECEIPT_PASS])


def _decide_receipts(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Verdicts for a group of keys: lot identities (first accepted request wins) and single request ids.

    State keeps an identity's winner and every request id already decided,
    so resubmits are skipped and later micro-batches still see the winner.
    """
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(["received_at", "id"], kind="mergesort")
    known = {k: (winner, dict.fromkeys(ids)) for k, (winner, ids) in recall(state).items()}
    keep, verdicts = [], []
    for i, (name, id_, pre_code, held, number) in enumerate(zip(*(pdf[c].tolist() for c in (
            "_key", "id", "pre_code", "held", "batch_number")))):
        winner, decided = known.get(name, (None, {}))
        if id_ in decided:
            continue
        decided[id_] = None
        if isinstance(pre_code, str):
            verdict = pre_code
        elif isinstance(number, str) and (held or winner is not None):
            verdict = "conflict"
        else:
            verdict = "accepted"
            if isinstance(number, str):
                winner = id_
        known[name] = winner, decided
        keep.append(i)
        verdicts.append(verdict)
    remember(state, {k: (winner, list(ids)) for k, (winner, ids) in known.items()})
    yield pdf.take(keep).assign(verdict=verdicts)[_DECIDED_SCHEMA.fieldNames()]


def run_stream_receipt_intake(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                              max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate receipts as they arrive; lots created by earlier micro-batches count for conflicts.

    The checks that need no other request are stream-static joins. Requests
    that pass them and carry a lot identity are keyed by that identity, all
    others by their id; keyed state then decides first-arrival conflicts and
    skips resubmitted ids without re-reading earlier output.
    """
    t = Tables(spark, tables_dir)
    receipts = read_stream(spark, tables_dir, "stock_receipt", max_files)
    pre = receipt_prechecks(receipts, t.stock_lot, t.outlet, t.product)
    identity = F.concat_ws("\u0000", F.lit("lot"), *[F.col(c).cast("string") for c in IDENTITY_KEY])
    key = F.when(F.col("_pre").isNull() & F.col("batch_number").isNotNull(), identity) \
        .otherwise(F.concat(F.lit("request\u0000"), F.col("id")))
    keyed = pre.withColumn("_key", key).select(
        "_key", "id", F.col("_pre").alias("pre_code"), F.col("_held").alias("held"),
        *[n for n, _ in _RECEIPT_PASS])
    decided = fold_with_state(keyed, F.col("_key"), _decide_receipts, _DECIDED_SCHEMA, RECEIPT_STATE)
    verdict_root = os.path.join(out_root, "verdicts")
    lot_root = os.path.join(out_root, "lots")
    move_root = os.path.join(out_root, "movements")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ok = F.col("verdict") == "accepted"
        rows = (batch.withColumn("location_id", F.when(ok, F.col("resolved_location_id")))
                .withColumn("expiry_date", F.when(ok, F.col("expiry_date")))
                .withColumn("expiry_precision", F.when(ok, F.col("expiry_precision")))
                .withColumn("new_lot_id", F.when(ok, derived_id(F.lit("lot"), F.col("id"))))).persist()
        accepted = rows.where(ok)
        write_epoch(rows.select(F.col("id").alias("request_id"), "verdict", "location_id", "expiry_date",
                                "expiry_precision", "new_lot_id"), verdict_root, epoch_id)
        write_epoch(lots_from_receipts(accepted), lot_root, epoch_id)
        write_epoch(receipt_movements(accepted), move_root, epoch_id)
        rows.unpersist()

    return _start(decided, checkpoint, available_now, handle)


def stream_receipt_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-receipts")
    _finish(run_stream_receipt_intake(spark, tables_dir, os.path.join(root, "out"),
                                      os.path.join(root, "checkpoint")))
    return read_epochs(spark, os.path.join(root, "out", "verdicts"), RECEIPT_OUT).drop("epoch")


# ---------------------------------------------------------------- hourly dispensing

HOURLY_OUT = T.StructType([T.StructField("location_id", T.StringType()),
                           T.StructField("window_start", T.TimestampType()),
                           T.StructField("movements", T.LongType()), T.StructField("units", T.LongType())])


def run_stream_hourly_dispense(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                               max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Dispensed units per outlet and UTC hour of event time, updated as rows arrive.

    There is no watermark, so no row is ever too late, whatever order files
    arrive in; the price is state that keeps every seen id and every hour.
    Each batch writes the windows it changed; the newest value per window wins.
    """
    m = (read_stream(spark, tables_dir, "stock_movement", max_files)
         .dropDuplicates(["id"])
         .where(F.col("reason").isin(*DISPENSE_REASONS) & (F.col("quantity_delta") < 0)))
    agg = (m.groupBy("location_id", F.window("occurred_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("movements"), F.sum(-F.col("quantity_delta")).alias("units"))
           .select("location_id", F.col("w.start").alias("window_start"), "movements", "units"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_root, epoch_id)

    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_hourly_dispense(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-hourly")
    _finish(run_stream_hourly_dispense(spark, tables_dir, os.path.join(root, "out"),
                                       os.path.join(root, "checkpoint")))
    rows = read_epochs(spark, os.path.join(root, "out"), HOURLY_OUT)
    return (rows.groupBy("location_id", "window_start")
            .agg(F.max_by(F.struct("movements", "units"), F.col("epoch")).alias("_v"))
            .select("location_id", "window_start", F.col("_v.movements").alias("movements"),
                    F.col("_v.units").alias("units")))


# ---------------------------------------------------------------- stock totals

TOTALS_DELTA = T.StructType([T.StructField("organization_id", T.StringType()),
                             T.StructField("d_lots", T.LongType()), T.StructField("d_units", T.LongType())])
LOT_VERSION_STATE = state_of(organization_id=T.StringType(), counted=T.BooleanType(), units=T.LongType())


def _retract_and_add(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Signed per-tenant deltas for a group of lots: retract their stored versions, add the newest ones."""
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(["modified", "file", "row"])
    lots, totals = recall(state), defaultdict(lambda: [0, 0])
    newest = pdf.drop_duplicates("id", keep="last")
    for lot, *version in zip(*(newest[c].tolist() for c in ("id", "organization_id", "counted", "units"))):
        for sign, (org, counted, units) in ((-1, lots.get(lot, (None, False, 0))), (1, version)):
            if counted:
                totals[org][0] += sign
                totals[org][1] += sign * units
        lots[lot] = tuple(version)
    remember(state, lots)
    yield pd.DataFrame([(org, *sums) for org, sums in totals.items()], columns=TOTALS_DELTA.fieldNames())


def run_stream_stock_totals(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per-tenant lot and unit totals kept current as lot versions stream in.

    Keyed state holds each lot's last counted contribution; a re-sent lot
    retracts it and adds the new one. Batches write signed per-tenant deltas,
    and the totals are their sums.
    """
    lots = (with_arrival(read_stream(spark, tables_dir, "stock_lot", max_files))
            .select("id", "organization_id", "arrived.*", F.coalesce(live_active_lot(), F.lit(False)).alias("counted"),
                    F.coalesce(F.col("quantity_on_hand"), F.lit(0).cast("long")).alias("units")))
    deltas = fold_with_state(lots, F.col("id"), _retract_and_add, TOTALS_DELTA, LOT_VERSION_STATE)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, os.path.join(out_root, "deltas"), epoch_id)

    return _start(deltas, checkpoint, available_now, handle)


def stream_stock_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-totals")
    _finish(run_stream_stock_totals(spark, tables_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint")))
    return (read_epochs(spark, os.path.join(root, "out", "deltas"), TOTALS_DELTA)
            .groupBy("organization_id")
            .agg(F.sum("d_lots").alias("active_lots"), F.sum("d_units").alias("units_on_hand"))
            .where(F.col("active_lots") > 0))
