"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

from shopstream.sources.tables import SCHEMAS, table_path


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed found under ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object)
    return Counter(tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None))


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows(df.select(*columns).toPandas(), list(columns))


def sql_rows(base: str, sql: str, columns: list[str]) -> Counter:
    result = duck(base).execute(sql)
    table = result.to_arrow_table() if hasattr(result, "to_arrow_table") else result.fetch_arrow_table()
    return rows(table.to_pandas(), columns)


def assert_same(df, base: str, sql: str, columns=None, allow_empty: bool = False):
    columns = list(columns or df.columns)
    got = spark_rows(df, columns)
    want = sql_rows(base, sql, columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;"
            f" extra {extra}; missing {missing}")
    if not allow_empty:
        assert sum(got.values()) > 0, "empty result proves nothing"
