"""Helpers to compare DataFrames with SQL results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("call_records", "agent_activity", "landing_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        v = float(v)
        if v == int(v) and abs(v) < 1e18:
            return float(v)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if not isinstance(v, str) and pd.isna(v):
        return None
    return str(v)


def rows(values) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_result(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(sdf, result: tuple[list[str], list[tuple]]) -> None:
    columns, values = result
    assert list(sdf.columns) == list(columns)
    a, b = rows(tuple(r) for r in sdf.collect()), rows(values)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only ours: {list(sa - sb)[:3]}; only SQL: {list(sb - sa)[:3]}"
        )
