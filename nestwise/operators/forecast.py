"""Learned forecasts from the register.

Both models are aggregate statistics computed by Spark (grouped counts and
shrunken rates), so training is one pass over the register whatever its
size, and scoring is a join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import rules as r
from nestwise.operators import calendar as cal
from nestwise.operators.capacity import shared

# Candidate blends of (child x weekday rate, recent child rate); the one with
# the lowest squared error on a held-out window before the forecast is used.
BLENDS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _bits(first: _dt.date, days: Iterable[_dt.date], words: int) -> list[int]:
    """The days as bits of 64-day words, counted from ``first``; each word is
    the signed number that Spark's long holds."""
    bits = sum(1 << (day - first).days for day in days)
    unsigned = [bits >> (64 * k) & (1 << 64) - 1 for k in range(words)]
    return [u - (1 << 64) if u >> 63 else u for u in unsigned]


def _day_sets(children: DataFrame, schedule: DataFrame, attendance: DataFrame,
              first: _dt.date, last: _dt.date) -> DataFrame:
    """(child_id, due, came) for each active child: the scheduled weekdays
    from first to last, on or after start_date and dob, and the days on which
    the child checked in, each as an array of 64-day words.

    A child is one short row however long the register is, so that joins sort
    children instead of days.
    """
    words = (last - first).days // 64 + 1
    span = d.days_between(first, last)

    def since(day: Column, k: int) -> Column:
        every, none = F.lit(-1).cast("long"), F.lit(0).cast("long")
        return F.when(day <= 64 * k, every).when(day >= 64 * (k + 1), none).otherwise(
            F.call_function("shiftleft", every, day - 64 * k))

    def planned(k: int) -> Column:
        word = F.lit(0).cast("long")
        for w in range(1, 6):
            on_w = _bits(first, [x for x in span if x.isoweekday() == w], words)[k]
            word = F.when(F.col("day_of_week") == w, F.lit(on_w).cast("long")).otherwise(word)
        return word

    day = F.datediff("date", F.lit(first))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    came = attendance.where(F.col("date").between(F.lit(first), F.lit(last)) &
                            F.col("checked_in_at").isNotNull()).groupBy("child_id").agg(
        *[F.bit_or(F.when(F.floor(day / 64) == k, one).otherwise(F.lit(0).cast("long")))
          .alias(f"_came{k}") for k in range(words)])
    plan = schedule.groupBy("child_id").agg(
        *[F.bit_or(planned(k)).alias(f"_plan{k}") for k in range(words)])
    kids = children.where(F.col("is_active") & F.col("dob").isNotNull()).select(
        F.col("id").alias("child_id"),
        F.datediff(F.greatest("dob", "start_date"), F.lit(first)).alias("_from"))
    return kids.join(plan, "child_id").join(came, "child_id", "left").select(
        "child_id",
        F.array(*[F.col(f"_plan{k}").bitwiseAND(since(F.col("_from"), k))
                  for k in range(words)]).alias("due"),
        F.array(*[F.coalesce(f"_came{k}", F.lit(0).cast("long"))
                  for k in range(words)]).alias("came"))


def _rates(sets: DataFrame, first: _dt.date, last: _dt.date, start: _dt.date, end: _dt.date,
           recent_from: _dt.date) -> DataFrame:
    """The day sets with each child's shrunken attendance rates from start to
    end: overall (c), recent (c_recent) and per weekday (c_w, from Monday)."""
    words = (last - first).days // 64 + 1
    span = d.days_between(start, end)

    def counts(days: list[_dt.date]) -> tuple[Column, Column]:
        due = came = F.lit(0)
        for k, bits in enumerate(_bits(first, days, words)):
            word = F.col("due")[k].bitwiseAND(F.lit(bits).cast("long"))
            due = due + F.bit_count(word)
            came = came + F.bit_count(word.bitwiseAND(F.col("came")[k]))
        return due, came

    n, a = counts(span)
    g = sets.agg((F.sum(a) / F.nullif(F.sum(n), F.lit(0))).alias("g"))
    gval = F.coalesce(g.select("g").scalar(), F.lit(0.9))
    # Records that share an id are one child.
    child = Window.partitionBy("child_id")
    n_r, a_r = counts([x for x in span if x >= recent_from])
    parts = {"_n": n, "_a": a, "_n_r": n_r, "_a_r": a_r}
    for w in range(1, 6):
        parts[f"_n{w}"], parts[f"_a{w}"] = counts([x for x in span if x.isoweekday() == w])
    known = sets.withColumns(parts).withColumns({x: F.sum(x).over(child) for x in parts})
    c = F.when(F.col("_n") > 0, (F.col("_a") + 2 * gval) / (F.col("_n") + 2)).otherwise(0.9)
    return known.withColumn("c", c).select(
        "child_id", "due", "came",
        ((F.col("_a_r") + 3 * F.col("c")) / (F.col("_n_r") + 3)).alias("c_recent"),
        F.array(*[(F.col(f"_a{w}") + 4 * F.col("c")) / (F.col(f"_n{w}") + 4)
                  for w in range(1, 6)]).alias("c_w"))


def _score(rates: DataFrame, first: _dt.date, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per child and scheduled day from start to end, with both rates
    and whether the child came."""
    def has(days: str, date: Column) -> Column:
        at = F.datediff(date, F.lit(first))
        return F.getbit(F.col(days)[F.floor(at / 64).cast("int")], at % 64) == 1

    due = F.filter(d.date_span(start, end), lambda x: has("due", x))
    return rates.withColumn("date", F.explode(due)).select(
        "child_id", "date", has("came", F.col("date")).alias("attended"),
        F.col("c_w")[F.weekday("date")].alias("_p_cw"), F.col("c_recent").alias("_p_r"))


def absence_forecast(children: DataFrame, schedule: DataFrame, attendance: DataFrame,
                     history_start: _dt.date, forecast_start: _dt.date,
                     forecast_end: _dt.date, recent_weeks: int = 6,
                     holdout_weeks: int = 4) -> DataFrame:
    """Chance that each active child attends each scheduled day of the
    forecast window, learned only from data dated before it."""
    cutoff = forecast_start - _dt.timedelta(days=1)
    hold = forecast_start - _dt.timedelta(days=7 * holdout_weeks)
    recent = _dt.timedelta(days=7 * recent_weeks)
    first = min(history_start, hold)
    sets = shared(_day_sets(children, schedule, attendance, first, forecast_end))
    # Pick the blend on a held-out window just before the forecast.
    fit = _rates(sets, first, forecast_end, history_start, hold - _dt.timedelta(1), hold - recent)
    scored = _score(fit, first, hold, cutoff)
    y = F.col("attended").cast("double")
    errs = scored.agg(*[F.avg(F.pow(F.lit(b) * F.col("_p_cw") + F.lit(1 - b) * F.col("_p_r") - y,
                                    2)).alias(f"e{i}") for i, b in enumerate(BLENDS)]).first()
    vals = [errs[f"e{i}"] for i in range(len(BLENDS))]
    best = BLENDS[min(range(len(BLENDS)), key=lambda i: (vals[i] is None, vals[i] or 0.0))]
    # Refit on everything before the forecast window and score it.
    train = _rates(sets, first, forecast_end, history_start, cutoff, forecast_start - recent)
    p = F.lit(best) * F.col("_p_cw") + F.lit(1 - best) * F.col("_p_r")
    return _score(train, first, forecast_start, forecast_end).select(
        "child_id", "date", F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)).alias("p_attend"),
        "attended")


def calendar_room_attendance(rooms: DataFrame, children: DataFrame, attendance: DataFrame,
                             start: _dt.date, end: _dt.date) -> DataFrame:
    """(room_id, date, present) with each checked-in active child placed in
    the calendar room for their age on that date."""
    came = attendance.where(F.col("date").between(F.lit(start), F.lit(end)) &
                            F.col("checked_in_at").isNotNull()).select("child_id", "date")
    kids = children.where(F.col("is_active")).select(F.col("id").alias("child_id"), "site_id",
                                                     "dob")
    j = came.join(kids, "child_id").withColumn("_name", cal.room_name_on("date"))
    lookup = r.room_lookup(rooms, "max").withColumnRenamed("name", "_name")
    return j.join(lookup, ["site_id", "_name"]).groupBy("room_id", "date").agg(
        F.count(F.lit(1)).alias("present"))


def occupancy_forecast(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                       attendance: DataFrame, history_start: _dt.date, history_end: _dt.date,
                       forecast_start: _dt.date, forecast_end: _dt.date) -> DataFrame:
    """Daily headcount forecast per room: children the calendar expects,
    times the room's learned show-up ratio for that weekday (actual over
    expected in the history window, shrunk toward the overall ratio)."""
    hist = cal.calendar_occupancy(rooms, children, schedule, history_start, history_end)
    came = calendar_room_attendance(rooms, children, attendance, history_start, history_end)
    h = hist.join(came, ["room_id", "date"], "left").withColumn("w", d.weekday_mon1("date")) \
        .withColumn("present", F.coalesce("present", F.lit(0)))
    overall = h.agg((F.sum("present") / F.greatest(F.sum("expected"), F.lit(1))).alias("q"))
    q = F.coalesce(overall.select("q").scalar(), F.lit(1.0))
    ratio = h.groupBy("room_id", "w").agg(F.sum("present").alias("_a"),
                                          F.sum("expected").alias("_e")) \
        .withColumn("ratio", (F.col("_a") + 5 * q) / (F.col("_e") + 5))
    fut = cal.calendar_occupancy(rooms, children, schedule, forecast_start, forecast_end) \
        .withColumn("w", d.weekday_mon1("date"))
    out = fut.join(ratio.select("room_id", "w", "ratio"), ["room_id", "w"], "left")
    return out.select("room_id", "site_id", "date", "expected",
                      (F.col("expected") * F.coalesce("ratio", q)).alias("forecast"))


def calendar_accuracy(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                      attendance: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """How well the calendar predicted past days: per room and weekday, the
    children it expected against those who checked in (placed in the
    calendar room for their age), and the difference."""
    exp = cal.calendar_occupancy(rooms, children, schedule, start, end)
    came = calendar_room_attendance(rooms, children, attendance, start, end)
    out = exp.join(came, ["room_id", "date"], "left")
    present = F.coalesce("present", F.lit(0)).cast("long")
    return out.select("room_id", "site_id", "date", "expected", present.alias("present"),
                      (present - F.col("expected")).alias("difference"))
