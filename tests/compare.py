"""Compare a Spark result with a DuckDB statement over the same input files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("hub_messages", "landed_files", "product_catalog", "store_directory")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    """Engine-neutral value: numbers as rounded floats, times as UTC text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0:
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        text = v.isoformat()
    elif hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        text = v.isoformat()
    else:
        if hasattr(v, "tolist"):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, (list, tuple)):
            return tuple(_norm(x) for x in v)
        return v
    return text[:-9] if text.endswith("T00:00:00") else text


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, duck_df: pd.DataFrame, columns=None):
    columns = list(columns or spark_df.columns)
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
