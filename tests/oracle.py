"""Comparison of a Spark job with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo is not None else v
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False):
        out.append(tuple(None if (x is None or x is pd.NA or x is pd.NaT
                                  or (isinstance(x, float) and math.isnan(x)))
                         else _cell(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    for c in want.columns:
        if isinstance(want[c].dtype, pd.DatetimeTZDtype):
            want[c] = want[c].dt.tz_convert(None)
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w)
    assert g == w
