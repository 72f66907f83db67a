"""Timestamp helpers that read and print instants in UTC whatever the
session time zone is, via epoch arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def ts_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d) -> Column:
    """00:00 UTC of a date, as an instant."""
    d = d if isinstance(d, Column) else (F.lit(d) if isinstance(d, _dt.date) else F.col(d))
    return F.timestamp_micros(F.unix_date(d).cast("long") * MICROS_PER_DAY)


def utc_hhmm(ts) -> Column:
    """'HH:mm' of an instant on the 24-hour UTC clock; NULL stays NULL."""
    secs = F.unix_seconds(_c(ts))
    day_secs = F.pmod(secs, F.lit(86400))
    hh = F.lpad(F.floor(day_secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(day_secs, F.lit(3600)) / 60).cast("string"), 2, "0")
    return F.when(secs.isNotNull(), F.concat(hh, F.lit(":"), mm))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from earlier to later, floored."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1_000_000)


def minutes_between(later, earlier) -> Column:
    """Minutes from earlier to later as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 60_000_000.0


def current_shifts(now: _dt.datetime) -> list[str]:
    """Shifts on duty at an instant: before 13:00 UTC morning and fullday,
    otherwise afternoon and fullday."""
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc)
    return ["morning", "fullday"] if now.hour < 13 else ["afternoon", "fullday"]
