"""Comparison helpers: run a SQL statement of the expected result in DuckDB over the same Parquet tables and compare
result multisets with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["invoice", "invoice_item", "invoice_events", "item_events", "invoice_documents",
          "source_marks", "deletion_events", "orders", "lineitem", "part", "customer"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tdir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tdir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(canon(tuple(r)) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(canon(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"only in Spark: {extra}\nonly in SQL: {missing}")
