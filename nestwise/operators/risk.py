"""The chance that a room will be overfull or short of staff.

Each expected child comes with a chance of its own, so the number who come is
a sum of unequal chances.  Its distribution follows from convolution, but only
up to the largest number that still fits: a room's work does not grow with the
number of children expected there.  Children with equal chances are counted
together first, and chances are shares of at most a period's days, so few
different ones occur.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import rules as r
from nestwise.operators import attendance as att
from nestwise.operators import calendar as cal
from nestwise.operators.rota import shift_counts

#: Chance of a child for whom no past scheduled day is known.
UNKNOWN_CHANCE = 0.9
#: Smaller chances are given as 0.
_LEAST = 1e-9


def count_distribution(chances: np.ndarray, children: np.ndarray, size: int) -> np.ndarray:
    """Probability that exactly 0, 1, ... ``size`` - 1 children come, where
    ``children[i]`` of them come with ``chances[i]`` each."""
    total = np.zeros(size)
    total[0] = 1.0
    for p, n in zip(chances.tolist(), children.tolist()):
        power = np.array([1.0 - p, p])[:size]
        while n:
            if n & 1:
                total = np.convolve(total, power)[:size]
            n >>= 1
            if n:
                power = np.convolve(power, power)[:size]
    return total


def _tail(distribution: np.ndarray, most: int, expected: int) -> float:
    """The chance that more than ``most`` children come."""
    if most >= expected:
        return 0.0
    chance = 1.0 - float(distribution[:most + 1].sum()) if most >= 0 else 1.0
    return min(chance, 1.0) if chance >= _LEAST else 0.0


def room_risk_forecast(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                       attendance: DataFrame, rota: DataFrame, span_start: _dt.date,
                       as_of: _dt.date, start: _dt.date, end: _dt.date) -> DataFrame:
    """Per room and weekday from start to end: how many children are likely to
    come, the chance that they are more than the room holds (``p_over``), and
    the chance that they need more staff than are rostered (``p_short``).

    A child's chance is its rate of attended scheduled days from ``span_start``
    to ``as_of``.  Chances are taken as independent.
    """
    rates = att.attendance_rate(children, schedule, attendance, span_start, as_of).select(
        "child_id", F.least(F.coalesce("rate", F.lit(UNKNOWN_CHANCE)), F.lit(1.0)).alias("chance"))
    likely = cal.room_roster(rooms, children, schedule, start, end).join(rates, "child_id") \
        .groupBy("room_id", "date", "chance").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("room_id", "date").agg(
            F.sum(F.col("chance") * F.col("n")).alias("expected_present"),
            F.sort_array(F.collect_list(F.struct("chance", "n"))).alias("who"))
    grid = rooms.select(F.col("id").alias("room_id"), "site_id", "max_capacity",
                        r.ratio("age_group").alias("ratio"),
                        F.explode(d.date_span(start, end)).alias("date"))
    n = {s: F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("long") for s in r.SHIFTS}
    rostered = n["fullday"] + F.least(n["morning"], n["afternoon"])
    cells = grid.join(likely, ["room_id", "date"], "left") \
        .join(shift_counts(rota, start, end), ["room_id", "date"], "left") \
        .withColumn("staffed", rostered * F.col("ratio"))

    @F.pandas_udf("p_over double, p_short double")
    def chances(chance: pd.Series, count: pd.Series, capacity: pd.Series,
                staffed: pd.Series) -> pd.DataFrame:
        out = []
        for p, n, room, cared in zip(chance, count, capacity, staffed):
            if p is None:
                out.append((0.0, 0.0))
                continue
            expected = int(n.sum())
            cared = expected if pd.isna(cared) else int(cared)
            size = min(max(int(room), cared, 0), expected) + 1
            distribution = count_distribution(p, n, size)
            out.append((_tail(distribution, int(room), expected),
                        _tail(distribution, cared, expected)))
        return pd.DataFrame(out, columns=["p_over", "p_short"])

    return cells.withColumn("p", chances("who.chance", "who.n", "max_capacity", "staffed")).select(
        "room_id", "date", "site_id",
        F.coalesce("expected_present", F.lit(0.0)).alias("expected_present"), "p.p_over",
        "p.p_short")
