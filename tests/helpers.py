"""Comparison helpers: results as sorted multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("log_lines", "log_files", "ingest_ledger", "stored_profiles")


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows_of_pandas(df: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple(_value(x) for x in row) for row in df.astype(object).itertuples(index=False)),
        key=repr,
    )


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.collect()), key=repr)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    df = duck(root).execute(sql).df()
    return list(df.columns), rows_of_pandas(df)
