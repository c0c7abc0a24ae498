"""Helpers to compare a job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("models", "catalog_snapshot", "subscribers", "catalog_pages", "fetch_log", "requests", "deliveries", "admin_commands")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    records = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return cols, Counter(records)


def assert_same_rows(spark_df, sql: str, sf_dir: str, float_tol: float = 1e-9) -> None:
    cols, got = spark_rows(spark_df)
    cur = duck(sf_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert want_cols == cols, f"columns differ: {want_cols} vs {cols}"
    want = Counter(tuple(_norm(x) for x in rec) for rec in cur.fetchall())
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(want.values())} expected, {sum(got.values())} got\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}"
        )
