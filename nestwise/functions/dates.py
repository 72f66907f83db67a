"""Date terms of the room rules, as Spark column expressions.

All arithmetic is on DateType, so results do not depend on the session time
zone.  ``roll`` adds months the way a calendar that lets a missing day spill
into the next month does (31 Oct + 4 months is 3 Mar), which differs from
``add_months`` (which clamps to the month end).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, (_dt.date, _dt.datetime)):
        return F.lit(x)
    return F.col(x)


def roll(d, n) -> Column:
    """Add n months to the first of d's month, then day(d) - 1 days."""
    d = _c(d)
    return F.date_add(F.add_months(F.trunc(d, "MM"), n), F.dayofmonth(d) - 1)


def turn(dob, years: int) -> Column:
    """The day a child born on dob turns ``years`` old."""
    return roll(dob, 12 * years)


def hard(dob, years: int) -> Column:
    """Hard move deadline: four months after turning ``years``."""
    return roll(turn(dob, years), 4)


def school(dob) -> Column:
    """1 September of year(dob) + 4 if the birthday is on or before 1 July, else NULL."""
    dob = _c(dob)
    on_time = (F.month(dob) < 7) | ((F.month(dob) == 7) & (F.dayofmonth(dob) == 1))
    return F.when(on_time, F.make_date(F.year(dob) + 4, F.lit(9), F.lit(1)))


def next_september(dob) -> Column:
    """1 September of year(dob) + 5: After School entry for a child who missed the cutoff."""
    dob = _c(dob)
    return F.make_date(F.year(dob) + 5, F.lit(9), F.lit(1))


def months(dob, d) -> Column:
    """Whole calendar months from dob to d, ignoring the day of the month."""
    dob, d = _c(dob), _c(d)
    return (F.year(d) - F.year(dob)) * 12 + F.month(d) - F.month(dob)


def weekday_mon1(d) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_c(d)) + 1


def weekday_sun0(d) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(_c(d)) - 1


def week_start(d) -> Column:
    """The Monday on or before d."""
    return F.date_trunc("week", _c(d)).cast("date")


def month_start(d) -> Column:
    return F.trunc(_c(d), "MM")


def day_number(d) -> Column:
    """Days since 1970-01-01, for range frames and bucketing."""
    return F.unix_date(_c(d))


def date_span(start: _dt.date, end: _dt.date, weekdays_only: bool = True) -> Column:
    """Array of the dates from start to end inclusive; empty when start > end.

    Used with ``explode`` to lay a bounded date spine under each key row
    instead of a cross join.
    """
    if end < start:
        return F.array().cast("array<date>")
    seq = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
    if weekdays_only:
        seq = F.filter(seq, lambda x: F.dayofweek(x).between(2, 6))
    return seq


def days_between(start: _dt.date, end: _dt.date, weekdays_only: bool = True) -> list[_dt.date]:
    """The same dates as ``date_span``, as a Python list (for small spines)."""
    out, d = [], start
    while d <= end:
        if not weekdays_only or d.weekday() < 5:
            out.append(d)
        d += _dt.timedelta(days=1)
    return out
