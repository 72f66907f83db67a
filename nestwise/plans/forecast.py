"""Learned attendance and occupancy forecasts over a stored snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from nestwise.operators import forecast as fc
from nestwise.plans import AS_OF, REGISTER_START
from nestwise.sources.tables import load_tables


def absence_forecast(spark: SparkSession, path: str,
                     start: _dt.date = _dt.date(2026, 3, 16), end: _dt.date = AS_OF) -> DataFrame:
    """Chance that each active child attends each scheduled day of the forecast window,
    learned only from data dated before it."""
    db = load_tables(spark, path)
    return fc.absence_forecast(db["children"], db["child_scheduled_days"], db["attendance"],
                               REGISTER_START, start, end)


def occupancy_forecast(spark: SparkSession, path: str,
                       history_start: _dt.date = _dt.date(2026, 2, 16),
                       history_end: _dt.date = AS_OF,
                       start: _dt.date = _dt.date(2026, 4, 13),
                       end: _dt.date = _dt.date(2026, 5, 8)) -> DataFrame:
    """Daily headcount forecast per room: children the calendar expects, times the room's
    learned show-up ratio for that weekday (actual over expected in the history window,
    shrunk toward the overall ratio)."""
    db = load_tables(spark, path)
    return fc.occupancy_forecast(db["rooms"], db["children"], db["child_scheduled_days"],
                                 db["attendance"], history_start, history_end, start, end)


def calendar_accuracy(spark: SparkSession, path: str,
                      start: _dt.date = _dt.date(2026, 2, 16), end: _dt.date = AS_OF) -> DataFrame:
    """How well the calendar predicted past days: per room and weekday, the children it
    expected against those who checked in (placed in the calendar room for their age),
    and the difference."""
    db = load_tables(spark, path)
    return fc.calendar_accuracy(db["rooms"], db["children"], db["child_scheduled_days"],
                                db["attendance"], start, end)
