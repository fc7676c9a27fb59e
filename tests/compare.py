"""Compare a Spark result with a DuckDB SQL statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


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
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (list, tuple, str, bytes)) and _is_na(v)):
                vals.append(None)
            else:
                vals.append(_norm(pd.Timestamp(v) if _is_datetime(v) else v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is not None, repr(type(x)), x) if x is not None else (False, "", 0) for x in r))


def _is_na(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _is_datetime(v) -> bool:
    import datetime

    import numpy as np

    return isinstance(v, (datetime.datetime, np.datetime64))


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    left = spark_df.toPandas()
    right = duck_frame(sql, tables_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    a, b = rows_of(left, cols), rows_of(right, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
    return len(a)
