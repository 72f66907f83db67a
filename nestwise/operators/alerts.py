"""Alerts on children who begin to miss their days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d


def absence_alerts(children: DataFrame, schedule: DataFrame, attendance: DataFrame,
                   start: _dt.date, end: _dt.date, step: int = 2, alarm: int = 6) -> DataFrame:
    """Every stretch in which an active child missed its scheduled days
    unusually often: the day the alert was raised, the first missed day behind
    it, the day it was closed (NULL if still open) and the days missed.

    Each missed day adds ``step`` to a score, up to ``alarm``, and each attended
    one takes off 1, down to 0.  An alert opens when the score reaches
    ``alarm`` and closes when it is back at 0, so a change is noticed within
    ``alarm / step`` missed days and single days off never raise one.  Days
    count from the child's first check-in or later start date; dates on which
    nobody came to the site are closures and do not count.

    A child's due days in the period, at most one a date, are folded in order
    within one row.
    """
    visits = attendance.where(F.col("date").between(F.lit(start), F.lit(end)) &
                              F.col("checked_in_at").isNotNull())
    came = visits.groupBy("child_id").agg(F.min("date").alias("first"),
                                          F.collect_set("date").alias("came"))
    open_days = visits.groupBy("site_id").agg(F.collect_set("date").alias("open_days"))
    week = schedule.groupBy("child_id").agg(F.collect_set("day_of_week").alias("week"))
    kids = children.where(F.col("is_active")).select(
        F.col("id").alias("child_id"), "site_id", "start_date") \
        .join(week, "child_id").join(came, "child_id").join(open_days, "site_id")
    due = F.array_sort(F.filter("open_days", lambda x: (
        x >= F.greatest("first", "start_date")) & F.array_contains("week", d.weekday_mon1(x))))

    none = F.lit(None).cast("date")
    alert = "array<struct<raised_on:date,began_on:date,closed_on:date,missed:bigint>>"
    zero = F.struct(F.lit(0).alias("score"), none.alias("began"), none.alias("raised"),
                    F.lit(0).cast("long").alias("missed"), F.array().cast(alert).alias("alerts"))

    def fold(state: F.Column, day: F.Column) -> F.Column:
        missed = ~F.array_contains("came", day)
        score = F.when(missed, F.least(state["score"] + step, F.lit(alarm))).otherwise(
            F.greatest(state["score"] - 1, F.lit(0)))
        began = F.when(missed & (state["score"] == 0), day).otherwise(state["began"])
        count = F.when(missed & (state["score"] == 0), F.lit(1).cast("long")).otherwise(
            state["missed"] + missed.cast("long"))
        raised = F.coalesce(state["raised"], F.when(score == alarm, day))
        closed = (score == 0) & raised.isNotNull()
        done = F.array(F.struct(raised.alias("raised_on"), began.alias("began_on"),
                                day.alias("closed_on"), count.alias("missed")))
        return F.struct(
            score.alias("score"), began.alias("began"), F.when(~closed, raised).alias("raised"),
            count.alias("missed"),
            F.when(closed, F.concat(state["alerts"], done)).otherwise(state["alerts"]).alias("alerts"))

    def finish(state: F.Column) -> F.Column:
        still = F.array(F.struct(state["raised"].alias("raised_on"), state["began"].alias("began_on"),
                                 none.alias("closed_on"), state["missed"].alias("missed")))
        return F.when(state["raised"].isNotNull(), F.concat(state["alerts"], still)) \
            .otherwise(state["alerts"])

    alerts = kids.select("child_id", "site_id", F.explode(F.aggregate(due, zero, fold, finish))
                         .alias("a"))
    return alerts.select("child_id", "a.raised_on", "site_id", "a.began_on", "a.closed_on", "a.missed")
