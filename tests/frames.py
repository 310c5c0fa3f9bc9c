"""Order-insensitive comparison of query results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

# Significant digits compared for floating-point values.
FLOAT_DIGITS = 9


def _cell(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        return "0" if f == 0 else f"%.{FLOAT_DIGITS}g" % f
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import numpy as np
        if isinstance(v, np.bool_):
            return str(bool(v))
        if isinstance(v, np.integer | np.floating):
            return _cell(float(v))
    except ImportError:
        pass
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Every cell as comparable text, rows sorted, so row order never matters."""
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object)] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def differences(spark_rows: pd.DataFrame, sql_rows: pd.DataFrame, limit: int = 5) -> str:
    """Empty when both hold the same rows; else a short report of the differences."""
    if list(spark_rows.columns) != list(sql_rows.columns):
        return f"columns differ: {list(spark_rows.columns)} vs {list(sql_rows.columns)}"
    a, b = canonical(spark_rows), canonical(sql_rows)
    if a.equals(b):
        return ""
    merged = a.merge(b, how="outer", indicator=True)
    left = merged[merged["_merge"] == "left_only"].drop(columns="_merge").head(limit)
    right = merged[merged["_merge"] == "right_only"].drop(columns="_merge").head(limit)
    return (f"{len(a)} rows vs {len(b)}\nonly in the query:\n{left.to_string()}\n"
            f"only in the reference SQL:\n{right.to_string()}")
