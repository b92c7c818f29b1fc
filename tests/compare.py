"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("review_raw", "review_prepared", "review_lines")


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.01``) or the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and all(
            isinstance(i, tuple) and len(i) == 2 for i in items
        ):
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v), digits)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, digits: int = 12) -> list[tuple]:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype(object)
    return rows(pdf, digits)


def sql_rows(folder: str, sql: str, columns, digits: int = 12) -> list[tuple]:
    pdf = duck(folder).execute(sql).df()
    pdf = pdf[list(columns)]
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype(object)
    return rows(pdf, digits)


def assert_same(df, folder: str, sql: str, digits: int = 12, ordered: bool = False):
    """Assert that ``df`` and the SQL give the same rows (as a multiset unless ``ordered``)."""
    got = spark_rows(df, digits)
    want = sql_rows(folder, sql, df.columns, digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
