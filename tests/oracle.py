"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "listing_pages asset_pages accounts posts nft_items profiles mentions statuses "
    "rating_messages opinion_words"
).split()


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist")):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
        return a.date() == b
    if isinstance(b, datetime.datetime) and isinstance(a, datetime.date) and not isinstance(a, datetime.datetime):
        return b.date() == a
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, columns=None, tol=1e-9, sort_cols=None):
    """Assert both results hold the same multiset of rows (floats within ``tol``)."""
    columns = list(columns or spark_df.columns)
    got = rows(spark_df.toPandas(), columns)
    want = rows(duck_df, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    idx = [columns.index(c) for c in (sort_cols or columns)]
    got.sort(key=lambda r: _key([r[i] for i in idx]))
    want.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n oracle {w}"
