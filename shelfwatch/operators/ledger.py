"""The guarded stock ledger.

Movements are applied per lot in arrival order ``(seq, id)``. A movement is
refused when its delta is zero, its lot is unknown, or the balance would fall
below zero or below the lot's reserved quantity; a refusal leaves the balance
unchanged and later movements still apply. That is a fold, not a prefix sum:
+100, -30, -500, -70 ends at 0 because -500 is refused and -70 then fits.

Plan: one hash repartition of the feed by lot, an external sort by
``(lot, seq, id)`` within partitions, and one ``mapInArrow`` pass. Per Arrow
batch, numpy settles every lot up to its first refusal with a segmented
cumulative sum (exact until then); only the rows from a lot's first refusal
onward go through a Python loop. The current lot, its balance and whether it
has already refused are carried from batch to batch, so a lot of any size
streams through its task in constant memory; nothing buffers a whole lot.
Copies of a movement share its lot and (seq, id), so they arrive next to each
other and are dropped in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.predicates import distinct_by_id

ACCEPTED = "accepted"
ZERO_DELTA = "zero_delta"
UNKNOWN_LOT = "unknown_lot"
INSUFFICIENT = "insufficient_stock"
BELOW_RESERVED = "below_reserved"
VERDICTS = np.array([ACCEPTED, ZERO_DELTA, UNKNOWN_LOT, INSUFFICIENT, BELOW_RESERVED], dtype=object)

_HELPERS = ("_lot_id", "_floor", "_opening")


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The guarded fold over rows sorted by (lot, seq, id), one Arrow batch at a time."""
    cur_lot, cur_key, cur_balance, cur_refused = None, None, 0, False
    for rb in batches:
        n = rb.num_rows
        if n == 0:
            continue
        lots = rb.column("batch_id")
        ids = rb.column("id")
        seq = rb.column("seq").to_numpy(zero_copy_only=False)
        delta = rb.column("quantity_delta").to_numpy(zero_copy_only=False).astype(np.int64)
        known = rb.column("_lot_id").is_valid().to_numpy(zero_copy_only=False)
        floor = pc.fill_null(rb.column("_floor"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        opening = pc.fill_null(rb.column("_opening"), 0).to_numpy(zero_copy_only=False).astype(np.int64)

        same_lot = np.empty(n, dtype=bool)
        same_lot[0] = lots[0].as_py() == cur_lot
        copy = np.zeros(n, dtype=bool)
        copy[0] = cur_key is not None and (lots[0].as_py(), int(seq[0]), ids[0].as_py()) == cur_key
        if n > 1:
            same_lot[1:] = pc.equal(lots.slice(1), lots.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            copy[1:] = (same_lot[1:] & (seq[1:] == seq[:-1])
                        & pc.equal(ids.slice(1), ids.slice(0, n - 1)).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(~same_lot | (np.arange(n) == 0))
        run = np.cumsum(~same_lot | (np.arange(n) == 0)) - 1
        continues = bool(same_lot[0])

        applies = known & (delta != 0) & ~copy
        eff = np.where(applies, delta, 0)
        cs = np.cumsum(eff)
        start_balance = opening[starts].copy()
        if continues:
            start_balance[0] = cur_balance
        running = start_balance[run] + cs - (cs[starts] - eff[starts])[run]
        bad = applies & (running < np.maximum(floor, 0))
        first_bad = np.full(len(starts), n)
        bad_idx = np.flatnonzero(bad)
        np.minimum.at(first_bad, run[bad_idx], bad_idx)
        if continues and cur_refused:
            first_bad[0] = 0
        tail = applies & (np.arange(n) >= first_bad[run])

        code = np.where(delta == 0, 1, np.where(~known, 2, 0))
        after = running.copy()
        has_after = applies & ~tail
        balance = None
        prev_run = -1
        for i in np.flatnonzero(tail):
            r = run[i]
            if r != prev_run:
                prev_run = r
                balance = int(cur_balance) if (r == 0 and continues and cur_refused) else int(running[i] - delta[i])
            nb = balance + int(delta[i])
            if nb < 0:
                code[i] = 3
            elif nb < floor[i]:
                code[i] = 4
            else:
                balance = nb
                after[i] = nb
                has_after[i] = True

        last_run = len(starts) - 1
        cur_lot = lots[n - 1].as_py()
        cur_key = (cur_lot, int(seq[n - 1]), ids[n - 1].as_py())
        if prev_run == last_run:
            cur_refused, cur_balance = True, balance
        elif not (last_run == 0 and continues and cur_refused):
            cur_refused, cur_balance = False, int(running[n - 1])

        keep = pa.array(~copy)
        kept = rb.filter(keep)
        cols = [n_ for n_ in kept.schema.names if n_ not in _HELPERS]
        verdict = pa.array(VERDICTS[code[~copy]], pa.string())
        bal = pa.array(after[~copy], pa.int64(), mask=~has_after[~copy])
        yield pa.RecordBatch.from_arrays([kept.column(c) for c in cols] + [verdict, bal],
                                         names=cols + ["verdict", "balance_after"])


#: Order number of the movement that opens a new lot: before every later movement of the lot.
OPENING_SEQ = 0


def movement_verdicts_of(movements: DataFrame, lots: DataFrame,
                         opening: DataFrame | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Every distinct movement with ``verdict`` and ``balance_after`` (NULL when refused).

    ``lots`` supplies the lot ids and their reserved floor; the lot's outlet,
    product, currency and cost ride along as ``lot_*`` columns so reports that
    place a movement at its lot need no second join. ``opening`` may give
    a starting balance per ``batch_id`` (default 0), for applying a new feed on
    top of a stored ledger. ``columns`` names the movement columns wanted beside
    the id, lot, order and delta (default: all); only these are read, shuffled
    and handed to the fold, which Spark cannot prune by itself.
    """
    if columns is not None:
        movements = movements.select("id", "batch_id", "seq", "quantity_delta", *columns)
    m = movements.repartition("batch_id")
    lot_keys = lots.select(F.col("id").alias("_lot_id"),
                           F.coalesce(F.col("quantity_reserved"), F.lit(0).cast("long")).alias("_floor"),
                           F.col("location_id").alias("lot_location_id"),
                           F.col("product_id").alias("lot_product_id"),
                           F.col("currency").alias("lot_currency"),
                           F.col("unit_cost_minor").alias("lot_unit_cost_minor"))
    j = m.join(lot_keys, m["batch_id"] == lot_keys["_lot_id"], "left")
    if opening is not None:
        o = opening.select(F.col("batch_id").alias("_o_lot"), F.col("balance").alias("_opening"))
        j = j.join(o, j["batch_id"] == o["_o_lot"], "left").drop("_o_lot")
    else:
        j = j.withColumn("_opening", F.lit(0).cast("long"))
    out_fields = [f for f in j.schema.fields if f.name not in _HELPERS]
    out_schema = T.StructType(out_fields + [T.StructField("verdict", T.StringType()),
                                            T.StructField("balance_after", T.LongType())])
    return j.sortWithinPartitions("batch_id", "seq", "id").mapInArrow(_fold_batches, out_schema)


def lot_balances(lots: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per stock lot: ledger balance, accepted and refused counts, and derived status.

    Quarantined and disposed lots keep their status, as does a lot with no
    accepted movement; otherwise a lot is ``depleted`` at 0 and ``active`` above.
    """
    per_lot = (verdicts.where(F.col("verdict") != UNKNOWN_LOT).groupBy("batch_id")
               .agg(F.sum(F.when(F.col("verdict") == ACCEPTED, F.col("quantity_delta"))).alias("_bal"),
                    F.count(F.when(F.col("verdict") == ACCEPTED, F.lit(1))).alias("accepted_count"),
                    F.count(F.when(F.col("verdict") != ACCEPTED, F.lit(1))).alias("rejected_count")))
    j = lots.join(per_lot, lots["id"] == per_lot["batch_id"], "left").drop(per_lot["batch_id"])
    bal = F.coalesce(F.col("_bal"), F.lit(0).cast("long"))
    acc = F.coalesce(F.col("accepted_count"), F.lit(0).cast("long"))
    status = (F.when(F.col("status").isin("quarantined", "disposed") | (acc == 0), F.col("status"))
              .when(bal == 0, F.lit("depleted"))
              .otherwise(F.lit("active")))
    return (j.withColumn("ledger_on_hand", bal)
            .withColumn("ledger_status", status)
            .withColumn("accepted_count", acc)
            .withColumn("rejected_count", F.coalesce(F.col("rejected_count"), F.lit(0).cast("long")))
            .drop("_bal"))


def accepted_movements(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("verdict") == ACCEPTED)


def running_balance_of(movements: DataFrame) -> DataFrame:
    """Unguarded running balance of an already accepted ledger, per lot in (seq, id) order."""
    w = (Window.partitionBy("batch_id").orderBy("seq", "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (distinct_by_id(movements.where(F.col("quantity_delta") != 0))
            .withColumn("balance_after", F.sum("quantity_delta").over(w)))
