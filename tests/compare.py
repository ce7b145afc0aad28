"""Compare a Spark result with reference SQL run by DuckDB over the same folder."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, (list, tuple, dict)):
        return (1, str(v))
    if pd.isna(v):
        return (0, "")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (1, str(v.date()) if v == v.normalize() else str(v))
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return (1, v.isoformat())
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2 ** 53:
            return (1, int(v))
        return (1, round(v, 6))
    if isinstance(v, int):
        return (1, v)
    return (1, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same(spark_df, root: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
