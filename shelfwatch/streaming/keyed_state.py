"""State per key for streams with very many keys.

Python takes about a millisecond to start on a group, whatever its size. Keys therefore share groups by hash: a
group's rows are folded in one call, and its state is a table with one line per key. A micro-batch reads and writes
the groups that its rows fall into and no others. The number of groups is part of a stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEY_GROUPS = 2048


def state_of(**fields: T.DataType) -> T.StructType:
    """The state's type for keys that remember ``fields``: one array for the keys and one for each field."""
    return T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in {"key": T.StringType(), **fields}.items()])


def recall(state: GroupState) -> dict[str | None, tuple]:
    """What every key of the group remembers."""
    if not state.exists:
        return {}
    keys, *fields = state.get
    return dict(zip(keys, zip(*fields)))


def remember(state: GroupState, known: dict[str | None, tuple]) -> None:
    state.update((list(known), *(list(field) for field in zip(*known.values()))))


def fold_with_state(rows: DataFrame, key: Column, fold: Callable, out: T.StructType, state: T.StructType) -> DataFrame:
    """``fold(group, frames, state)`` over the new rows of all keys of a group, with state that never expires."""
    return rows.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("key_group").applyInPandasWithState(
        fold, out, state, "append", GroupStateTimeout.NoTimeout)
