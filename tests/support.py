"""Helpers for tests: compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = [
    "pulse_responses", "feed_pages", "students", "schools", "dim_response_item",
    "dim_survey", "dim_question", "dim_respondent", "fact_response",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, datetime):
        return pd.Timestamp(v).tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = Counter(tuple(_canon(x) for x in r) for r in df.collect())
    return cols, rows


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(_canon(x) for x in r) for r in rel.fetchall())
    return cols, rows


def assert_same(df, con, sql: str, ignore: tuple[str, ...] = ()):
    """The Spark DataFrame and the SQL result hold the same rows, repeats included."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duckdb(con, sql)
    assert list(scols) == list(dcols), (scols, dcols)
    if ignore:
        keep = [i for i, c in enumerate(scols) if c not in ignore]
        srows = Counter({tuple(r[i] for i in keep): n for r, n in srows.items()})
        drows = Counter({tuple(r[i] for i in keep): n for r, n in drows.items()})
    missing = drows - srows
    extra = srows - drows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
