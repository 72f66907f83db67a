"""Helpers of the tests: DuckDB over the stored tables, and a row-multiset
comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pandas as pd

CREATED_UTC = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

TABLES = ("rooms", "children", "emergency_contacts", "authorised_pickups", "child_scheduled_days",
          "attendance", "room_moves", "checkin_events", "staff", "staff_availability", "rota_entries",
          "placement_requests", "child_records")


def duck(folder: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    cols = [pdf[c].tolist() for c in columns]
    return [tuple(_norm(v) for v in row) for row in zip(*cols)]


def assert_same_rows(got, expected: pd.DataFrame):
    """Spark DataFrame vs pandas frame: same columns, same rows as multisets."""
    columns = got.columns
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    g = Counter(rows_of(got.toPandas(), columns))
    e = Counter(rows_of(expected, columns))
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, \
        f"{sum(g.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}"
