"""Helpers to compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

FEED_VIEWS = (
    "patient_records",
    "ipp_registry",
    "patient_addresses",
    "research_opposition",
    "review_pairs",
    "csv_drops",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duckdb(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    for name in FEED_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return Counter(tuple(_norm(x) for x in row) for row in cur.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> tuple[list, list]:
    """Rows only in ``a`` and rows only in ``b`` (first ``limit`` of each)."""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
