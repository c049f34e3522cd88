"""Helpers to compare a Spark DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "filing_index", "filings", "submissions", "num_facts", "watch_ciks", "watch_series",
    "stored_holdings", "stored_prospectus",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    out = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to 9 places)."""
    left = spark_df.toPandas()
    right = duckdb_frame(folder, sql)
    if sorted(left.columns) != sorted(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    cols = list(left.columns)
    a, b = rows_of(left, cols), rows_of(right, cols)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
