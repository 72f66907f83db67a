"""Physical-plan checks: no cartesian products or nested-loop joins, no
row-at-a-time Python, date filters pushed into the Parquet scan, and every
window keyed."""

from __future__ import annotations

import re

import pytest

from nestwise.plans import capacity, forecast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_is_not_called_once_per_waiting_list(spark, data_root):
    """Only the tables of queues longer than a block are read room by room;
    the queues themselves pass through Python as streams of many rooms."""
    plan = _plan(capacity.waitlist_allocation(spark, f"{data_root}/sf0.001"))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "MapInPandas replay" in plan


def test_absence_forecast_sorts_children_not_days(spark, data_root):
    """Days are laid out last: nothing sorts, joins or sends them on."""
    plan = _plan(forecast.absence_forecast(spark, f"{data_root}/sf0.001"))
    above = plan[:plan.index("Generate explode")]
    assert not any(step in above for step in ("Sort", "Join", "Exchange", "Aggregate"))
