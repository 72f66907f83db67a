"""The daily register, live room occupancy and attendance statistics.

The register is every active child on every requested date, so it is laid
out by exploding a bounded date list per child (no cross join) and left-
joining attendance on (child_id, date).  Per-room counts are grouped
aggregations (map-side combined) joined back onto the room list, so empty
rooms appear with 0.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.functions import dates as d
from nestwise.functions import rules as r

Dates = Sequence[_dt.date]


def _date_array(dates: Dates) -> F.Column:
    return F.array(*[F.lit(x) for x in sorted(set(dates))]).cast("array<date>")


def present(attendance: DataFrame) -> F.Column:
    """Checked in and not yet checked out."""
    return F.col("checked_in_at").isNotNull() & F.col("checked_out_at").isNull()


def attendance_register(children: DataFrame, rooms: DataFrame, attendance: DataFrame,
                        dates: Dates) -> DataFrame:
    """One row per active child and date: room, HH:mm times and status."""
    rooms_n = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    kids = children.where(F.col("is_active")).join(rooms_n, "room_id", "left").select(
        F.col("id").alias("child_id"), "site_id", "first_name", "last_name", "room_name",
        F.explode(_date_array(dates)).alias("date"))
    att = attendance.where(F.col("date").between(F.lit(min(dates)), F.lit(max(dates)))).select(
        "child_id", "date", "checked_in_at", "checked_out_at")
    reg = kids.join(att, ["child_id", "date"], "left")
    status = (F.when(F.col("checked_out_at").isNotNull(), F.lit("out"))
              .when(F.col("checked_in_at").isNotNull(), F.lit("in")).otherwise(F.lit("absent")))
    return reg.select("child_id", "date", "site_id", "first_name", "last_name", "room_name",
                      clock.utc_hhmm("checked_in_at").alias("time_in"),
                      clock.utc_hhmm("checked_out_at").alias("time_out"),
                      status.alias("status"))


def summarise_register(register: DataFrame) -> DataFrame:
    """Counts by status per site and date."""
    return register.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "in").alias("in_count"),
        F.count_if(F.col("status") == "out").alias("out_count"),
        F.count_if(F.col("status") == "absent").alias("absent_count"))


def attendance_summary(children: DataFrame, rooms: DataFrame, attendance: DataFrame,
                       dates: Dates) -> DataFrame:
    return summarise_register(attendance_register(children, rooms, attendance, dates))


def checked_in(attendance: DataFrame) -> F.Column:
    """Checked in at some time that day."""
    return F.col("checked_in_at").isNotNull()


def present_by_room(children: DataFrame, attendance: DataFrame, start: _dt.date,
                    end: _dt.date, test=present) -> DataFrame:
    """(room_id, date, n) of active children stored in a room who pass
    ``test`` on a date from start to end; today's room is used for past
    dates.  The date range reaches the Parquet scan as a pushed filter."""
    att = attendance.where(F.col("date").between(F.lit(start), F.lit(end))) \
        .where(test(attendance)).select("child_id", "date")
    kids = children.where(F.col("is_active") & F.col("room_id").isNotNull()).select(
        F.col("id").alias("child_id"), "room_id")
    return att.join(kids, "child_id").groupBy("room_id", "date").agg(
        F.count(F.lit(1)).alias("n"))


def room_day_counts(children: DataFrame, attendance: DataFrame, start: _dt.date,
                    end: _dt.date) -> DataFrame:
    """(room_id, date, present, came) per room and date from start to end in
    one pass: active children of the room in and not out, and those checked
    in at all."""
    att = attendance.where(F.col("date").between(F.lit(start), F.lit(end))) \
        .select("child_id", "date", "checked_in_at", "checked_out_at")
    kids = children.where(F.col("is_active") & F.col("room_id").isNotNull()).select(
        F.col("id").alias("child_id"), "room_id")
    return att.join(kids, "child_id").groupBy("room_id", "date").agg(
        F.count_if(present(att)).alias("present"), F.count_if(checked_in(att)).alias("came"))


def room_occupancy(rooms: DataFrame, children: DataFrame, attendance: DataFrame,
                   rota: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per room: children present now and rota rows on the current shifts."""
    today = now.astimezone(_dt.timezone.utc).date()
    kids = present_by_room(children, attendance, today, today).select(
        "room_id", F.col("n").alias("current_count"))
    staff = rota.where((F.col("date") == F.lit(today)) &
                       F.col("shift").isin(*clock.current_shifts(now))) \
        .groupBy("room_id").agg(F.count(F.lit(1)).alias("staff_count"))
    out = rooms.withColumnRenamed("id", "room_id").join(kids, "room_id", "left") \
        .join(staff, "room_id", "left")
    return out.select("room_id", "site_id", "name", "max_capacity", "age_group",
                      F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
                      F.coalesce("staff_count", F.lit(0)).cast("long").alias("staff_count"))


def status_of(occupancy: DataFrame) -> DataFrame:
    """Level, percent full, flags, places left and the staff-ratio check."""
    c, m = F.col("current_count"), F.col("max_capacity")
    frac = F.try_divide(c.cast("double"), m.cast("double"))
    percent = F.least(F.lit(100), F.floor(frac * 100 + 0.5)).cast("int")
    level = (F.when(c >= m, F.lit("over")).when(c.cast("double") >= F.lit(0.9) * m, F.lit("near"))
             .otherwise(F.lit("ok")))
    ratio = r.ratio("age_group")
    required = F.when(ratio.isNotNull() & (c > 0), F.ceil(c / ratio)).cast("int")
    return occupancy.select(
        "room_id", "site_id", "name", "max_capacity", "current_count", "staff_count",
        level.alias("level"), percent.alias("percent_full"), (c > m).alias("is_over"),
        (c == m).alias("at_capacity"), F.greatest(F.lit(0), m - c).cast("int").alias("places_left"),
        required.alias("required_staff"),
        (required.isNull() | (F.col("staff_count") >= required)).alias("ratio_ok"))


def room_status(rooms: DataFrame, children: DataFrame, attendance: DataFrame,
                rota: DataFrame, now: _dt.datetime) -> DataFrame:
    return status_of(room_occupancy(rooms, children, attendance, rota, now))


def register_anomalies(attendance: DataFrame, as_of: _dt.date) -> DataFrame:
    """Register rows with no check-in, a check-out before the check-in, or
    no check-out on a past day (in that precedence)."""
    issue = (F.when(F.col("checked_in_at").isNull(), F.lit("no_check_in"))
             .when(F.col("checked_out_at") < F.col("checked_in_at"), F.lit("out_before_in"))
             .when(F.col("checked_out_at").isNull() & (F.col("date") < F.lit(as_of)),
                   F.lit("no_check_out")))
    return attendance.select("id", "child_id", "date", issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


def _weekday_count(first: F.Column, last: F.Column, w: F.Column) -> F.Column:
    """Number of dates in [first, last] falling on weekday w (1 = Mon)."""
    gap = F.pmod(w - d.weekday_mon1(first), F.lit(7))
    n = F.floor((F.datediff(last, first) - gap) / 7) + 1
    return F.when(first > last, F.lit(0)).otherwise(F.greatest(n, F.lit(0)))


def attendance_rate(children: DataFrame, schedule: DataFrame, attendance: DataFrame,
                    span_start: _dt.date, as_of: _dt.date) -> DataFrame:
    """Scheduled days, attended scheduled days and unscheduled visits per
    active scheduled child over the register period."""
    days = schedule.select("child_id", "day_of_week").distinct()
    first = F.greatest(F.lit(span_start), F.col("dob"),
                       F.coalesce(F.col("start_date"), F.lit(span_start)))
    kids = children.where(F.col("is_active")).select(
        F.col("id").alias("child_id"), "site_id", first.alias("first"))
    per_day = kids.join(days, "child_id").withColumn(
        "_n", _weekday_count(F.col("first"), F.lit(as_of), F.col("day_of_week")))
    sched = per_day.groupBy("child_id", "site_id", "first").agg(
        F.sum("_n").cast("long").alias("scheduled"),
        F.collect_set("day_of_week").alias("_days"))
    visits = attendance.where(F.col("checked_in_at").isNotNull() &
                              F.col("date").between(F.lit(span_start), F.lit(as_of))) \
        .select("child_id", "date")
    j = sched.join(visits, "child_id", "left")
    on_sched = (F.col("date") >= F.col("first")) & \
        F.array_contains("_days", d.weekday_mon1("date"))
    out = j.groupBy("child_id", "site_id", "scheduled").agg(
        F.count_if(F.col("date").isNotNull() & on_sched).alias("attended"),
        F.count_if(F.col("date").isNotNull() & ~on_sched).alias("unscheduled"))
    return out.select("child_id", "site_id", "scheduled", "attended", "unscheduled",
                      F.when(F.col("scheduled") > 0, F.col("attended") / F.col("scheduled"))
                      .alias("rate"))


def room_utilisation_weekly(rooms: DataFrame, children: DataFrame, attendance: DataFrame,
                            first_week: _dt.date, last_week: _dt.date) -> DataFrame:
    """Average weekday headcount per room and week against capacity."""
    end = last_week + _dt.timedelta(days=4)
    per_day = present_by_room(children, attendance, first_week, end, checked_in) \
        .where(d.weekday_mon1("date") <= 5)
    per_week = per_day.groupBy("room_id", d.week_start("date").alias("week_start")).agg(
        F.sum("n").alias("n"))
    weeks = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))
    grid = rooms.select(F.col("id").alias("room_id"), "site_id", "max_capacity",
                        F.explode(weeks).alias("week_start"))
    out = grid.join(per_week, ["room_id", "week_start"], "left")
    avg = F.coalesce("n", F.lit(0)) / 5.0
    return out.select("room_id", "week_start", "site_id", avg.alias("avg_present"),
                      F.when(F.col("max_capacity") != 0, avg / F.col("max_capacity"))
                      .alias("utilisation"))


def stay_length_quantiles(attendance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: number of complete stays and approximate median and 90th
    percentile length in minutes (mergeable sketches, no sort of all stays)."""
    stays = attendance.where(F.col("checked_in_at").isNotNull() &
                             F.col("checked_out_at").isNotNull() &
                             (F.col("checked_out_at") >= F.col("checked_in_at"))) \
        .select("site_id", clock.minutes_between("checked_out_at", "checked_in_at").alias("m"))
    return stays.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("m", 0.5, accuracy).alias("median_minutes"),
        F.percentile_approx("m", 0.9, accuracy).alias("p90_minutes"))


def distinct_children_monthly(attendance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct children attending per site and month (HLL++)."""
    return attendance.where(F.col("checked_in_at").isNotNull()).groupBy(
        "site_id", d.month_start("date").alias("month")).agg(
        F.approx_count_distinct("child_id", rsd).cast("double").alias("approx_children"))
