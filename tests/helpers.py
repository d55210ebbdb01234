"""Comparison helpers for tests: DataFrames against DuckDB reference SQL or pandas."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("organization", "outlet", "app_user", "membership", "drug_catalog", "product", "stock_lot",
          "stock_movement", "stock_receipt", "alert_rule", "alert_event", "recall")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns) -> list[tuple]:
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)


def assert_same(df, con, sql: str):
    cols = df.columns
    got, want = spark_rows(df, cols), sql_rows(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]


def write_tables(spark, folder: str, **tables) -> str:
    """Write small tables (lists of dicts; missing columns are NULL) with the declared schemas."""
    from shelfwatch.sources.tables import SCHEMAS

    for name in SCHEMAS:
        rows = tables.get(name, [])
        schema = SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
