"""Helpers that compare a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LOG_TABLES = ["irc_log", "tweet_log", "commits"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOG_TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _cell(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or sdf.columns
    pdf = pd.DataFrame([r.asDict() for r in sdf.select(*columns).collect()], columns=columns)
    for c in columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: _cell(v))
    return rows(pdf, columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    pdf = pd.DataFrame(rel.fetchall(), columns=names)
    pdf.columns = columns
    for c in columns:
        pdf[c] = pdf[c].map(lambda v: _cell(v))
    return rows(pdf, columns)


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    if len(a) != len(b):
        extra_a = sorted(set(a) - set(b), key=str)[:3]
        extra_b = sorted(set(b) - set(a), key=str)[:3]
        return f"row counts {len(a)} vs {len(b)}; only left {extra_a}; only right {extra_b}"
    for x, y in zip(a, b):
        if x != y:
            return f"first difference {x} vs {y}"
    return ""
