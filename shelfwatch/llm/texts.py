"""One pass of a Python function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def describe_texts(rows: DataFrame, fields: str, describe: Callable[[str], tuple]) -> DataFrame:
    """All but the last column of ``rows``, then ``fields``: what ``describe`` says of the last, a null text being ''.

    Rows stay in their partitions, and a task holds one Arrow batch at a time.
    """
    kept = rows.columns[:-1]
    added = rows.sparkSession.createDataFrame([], fields).schema
    types = to_arrow_schema(added)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            said = [describe(text.as_py() or "") for text in batch.column(len(kept))]
            columns = list(zip(*said)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, f.type) for c, f in zip(columns, types))], [*kept, *types.names])

    schema = rows.select(*kept).schema
    for field in added:
        schema = schema.add(field)
    return rows.mapInArrow(batches, schema)
