"""Who was in which room at which time.

The register's rows become stays: a child is in from its check-in to its
check-out, or to closing time where the check-out is missing or lies before
the check-in.  Questions about instants are answered by sweeps over the
changes (one row per room and distinct instant), and questions about pairs by
joining stays that fall into the same room and day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.functions import rules as r
from nestwise.functions.windows import running_totals
from nestwise.operators.room_history import room_on_day

_HOUR = 3_600_000_000


def stays(attendance: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """(child_id, date, arrived, left) in microseconds, ``left`` excluded, of
    every register row dated from start to end.  Rows without a check-in, or
    that end no later than they begin, are no stays.

    Where rows of one child overlap, only the first to begin keeps the common
    time, so that a child counts once at any instant.
    """
    closing = F.unix_micros(clock.utc_midnight("date")) + r.CLOSING_HOUR * _HOUR
    arrived, out = F.unix_micros("checked_in_at"), F.unix_micros("checked_out_at")
    rows = attendance.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "child_id", "date", arrived.alias("arrived"),
        F.when(out.isNull() | (out < arrived), closing).otherwise(out).alias("left")) \
        .where("arrived < left")
    earlier = Window.partitionBy("child_id").orderBy("arrived", "left", "date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("arrived", F.greatest("arrived", F.max("left").over(earlier))) \
        .where("arrived < left")


def _changes(begin: Column, end: Column, children: int, staff: int) -> Column:
    return F.explode(F.array(*[
        F.struct(at.alias("at"), F.lit(sign * children).alias("children"),
                 F.lit(sign * staff).alias("staff")) for at, sign in ((begin, 1), (end, -1))]))


def ratio_breach_periods(rooms: DataFrame, children: DataFrame, attendance: DataFrame,
                         rota: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every unbroken period in which a room had fewer rostered staff than the
    children present needed, with the most children present in it and the most
    staff missing at once.  Periods exclude their end and never touch.

    Arrivals, departures and shift borders are summed per room and instant;
    running totals give the children and staff from each instant on.  A period
    begins where a room becomes short and ends where it stops being short, so
    changes that leave it short do not cut it.
    """
    kids = children.where(F.col("is_active") & F.col("room_id").isNotNull()).select(
        F.col("id").alias("child_id"), "room_id")
    here = stays(attendance, start, end).join(kids, "child_id").select(
        "room_id", _changes(F.col("arrived"), F.col("left"), 1, 0).alias("c"))
    midnight = F.unix_micros(clock.utc_midnight("date"))
    begin = midnight + r.case_map(F.col("shift"), r.SHIFT_STARTS) * F.lit(_HOUR)
    length = r.case_map(F.col("shift"), r.SHIFT_HOURS) * F.lit(_HOUR)
    on_duty = rota.where(F.col("date").between(F.lit(start), F.lit(end)) &
                         F.col("shift").isin(*r.SHIFTS)).select(
        "room_id", _changes(begin, begin + length, 0, 1).alias("c"))
    instants = here.unionByName(on_duty).groupBy("room_id", F.col("c.at").alias("at")).agg(
        F.sum("c.children").alias("more_children"), F.sum("c.staff").alias("more_staff"))
    levels = running_totals(instants, ["room_id"], "at",
                            {"children": F.col("more_children"), "staff": F.col("more_staff")}, _HOUR)

    ratio = r.ratio("age_group")
    ruled = rooms.select(F.col("id").alias("room_id"), "site_id", ratio.alias("ratio")) \
        .where("ratio IS NOT NULL")
    missing = F.ceil(F.col("children") / F.col("ratio")) - F.col("staff")
    earlier = F.ceil((F.col("children") - F.col("more_children")) / F.col("ratio")) \
        - (F.col("staff") - F.col("more_staff"))
    marked = levels.join(ruled, "room_id").select(
        "room_id", "site_id", "at", missing.alias("missing"), (earlier > 0).alias("was_short"),
        F.when(missing > 0, F.col("children")).alias("children")).where("missing > 0 OR was_short")
    begins = (F.col("missing") > 0) & ~F.col("was_short")
    return running_totals(marked, ["room_id"], "at", {"period": begins}, _HOUR) \
        .groupBy("room_id", "site_id", "period").agg(
            F.timestamp_micros(F.min("at")).alias("starts_at"),
            F.timestamp_micros(F.max("at")).alias("ends_at"),
            F.max("children").alias("max_children"), F.max("missing").alias("max_missing")) \
        .select("room_id", "starts_at", "ends_at", "site_id", "max_children", "max_missing")


def contact_trace(cases: DataFrame, attendance: DataFrame, children: DataFrame, moves: DataFrame,
                  start: _dt.date, end: _dt.date) -> DataFrame:
    """For each child in ``cases`` (child_id), every other child that was in
    the same room at the same time on a register date from start to end: the
    shared time in whole minutes and the last date on which they met.

    A child's room is the one of the register's date (``room_history``).
    Stays are cut at midnight and meet by room and day, so a pair is found in
    every day that it shares and no time counts twice.
    """
    placed = room_on_day(stays(attendance, start, end), children, moves) \
        .where("room_id IS NOT NULL")
    days = F.sequence(F.floor(F.col("arrived") / clock.MICROS_PER_DAY),
                      F.floor((F.col("left") - 1) / clock.MICROS_PER_DAY))
    cut = placed.select("child_id", "date", "room_id", "arrived", "left",
                        F.explode(days).alias("day")).select(
        "child_id", "date", "room_id", "day",
        F.greatest("arrived", F.col("day") * clock.MICROS_PER_DAY).alias("arrived"),
        F.least("left", (F.col("day") + 1) * clock.MICROS_PER_DAY).alias("left"))
    sick = cut.join(cases.select("child_id").distinct(), "child_id", "left_semi").select(
        F.col("child_id").alias("case_id"), F.col("date").alias("case_date"), "room_id", "day",
        F.col("arrived").alias("case_arrived"), F.col("left").alias("case_left"))
    shared = F.least("left", "case_left") - F.greatest("arrived", "case_arrived")
    return sick.join(cut, ["room_id", "day"]).where(F.col("case_id") != F.col("child_id")) \
        .withColumn("shared", shared).where("shared > 0") \
        .groupBy("case_id", F.col("child_id").alias("contact_id")).agg(
            F.floor(F.sum("shared") / 60_000_000).alias("minutes"),
            F.max("case_date").alias("last_date"))
