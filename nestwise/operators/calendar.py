"""Expected room occupancy on future weekdays, from dob and schedule.

The calendar places each active, scheduled child by date of birth alone
(stored room, start date and grace are ignored; the unborn count as babies).
Each child gives at most four room intervals.  Rather than testing every
child on every date, each interval becomes a +1 at its start and a -1 at its
end per scheduled weekday; these are summed per (room, weekday, date) and a
running sum over the date spine gives the count.  Cost grows with schedule
rows plus output cells, and every window is keyed by (room, weekday) over at
most one row per distinct date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import labels
from nestwise.functions import rules as r
from nestwise.functions.windows import count_upto

Range = tuple[_dt.date, _dt.date]


def scheduled_children(children: DataFrame, schedule: DataFrame) -> DataFrame:
    """Active children with their distinct scheduled weekdays (1 = Mon)."""
    days = schedule.select("child_id", "day_of_week").distinct()
    kids = children.where(F.col("is_active")).select(
        F.col("id").alias("child_id"), "site_id", "first_name", "last_name", "dob",
        "start_date")
    return kids.join(days, "child_id")


def after_school_from(dob: str = "dob", next_september: bool = False):
    """First day in After School: school(dob); with ``next_september`` a
    child who missed the July cutoff moves on the following September."""
    start = d.school(dob)
    if next_september:
        start = F.coalesce(start, d.next_september(dob))
    return start


def room_name_on(t, dob: str = "dob", next_september: bool = False):
    """Calendar room name of a child on date t."""
    t = F.col(t) if isinstance(t, str) else t
    a_s = after_school_from(dob, next_september)
    return (F.when(t < d.turn(dob, 2), F.lit(r.BABIES))
            .when(t < d.turn(dob, 3), F.lit(r.TODDLERS))
            .when(a_s.isNotNull() & (t >= a_s), F.lit(r.AFTER_SCHOOL))
            .otherwise(F.lit(r.PRE_SCHOOL)))


def _intervals(next_september: bool):
    """[from, to) per room name; NULL from = open to the left, NULL to = open
    to the right."""
    t2, t3 = d.turn("dob", 2), d.turn("dob", 3)
    a_s = after_school_from("dob", next_september)
    return F.array(
        F.struct(F.lit(r.BABIES).alias("name"), F.lit(None).cast("date").alias("f"),
                 t2.alias("t")),
        F.struct(F.lit(r.TODDLERS).alias("name"), t2.alias("f"), t3.alias("t")),
        F.struct(F.lit(r.PRE_SCHOOL).alias("name"), t3.alias("f"), a_s.alias("t")),
        F.struct(F.lit(r.AFTER_SCHOOL).alias("name"), a_s.alias("f"),
                 F.lit(None).cast("date").alias("t")),
    )


def calendar_counts(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                    ranges: Sequence[Range], next_september: bool = False,
                    respect_start_date: bool = False) -> DataFrame:
    """(room_id, site_id, date, expected, spaces) for every room and weekday
    date in the given inclusive ranges.

    By default a child counts whatever their start date; with
    ``respect_start_date`` a child with a start date counts only from it.
    """
    first = min(s for s, _ in ranges)
    last = max(e for _, e in ranges)
    kids = scheduled_children(children, schedule)
    iv = kids.select("site_id", "day_of_week", "start_date",
                     F.explode(_intervals(next_september)).alias("iv"))
    if respect_start_date:
        # Cut each interval to [start_date, ...); intervals ending by then vanish.
        begin = F.when(F.col("start_date").isNull(), F.col("iv.f")).otherwise(
            F.greatest(F.coalesce(F.col("iv.f"), F.col("start_date")), F.col("start_date")))
        iv = iv.withColumn("iv", F.struct(F.col("iv.name").alias("name"), begin.alias("f"),
                                          F.col("iv.t").alias("t"))) \
            .where(F.col("iv.t").isNull() | F.col("iv.f").isNull() | (F.col("iv.f") < F.col("iv.t")))
    # An After School interval exists only with a known start.
    iv = iv.where(~((F.col("iv.name") == r.AFTER_SCHOOL) & F.col("iv.f").isNull()))
    # Intervals that end before they start (none by construction) or before
    # the spine collapse to nothing after clamping.
    lookup = r.room_lookup(rooms, "max").withColumnRenamed("name", "_name")
    iv = iv.join(lookup, (iv["site_id"] == lookup["site_id"]) &
                 (F.col("iv.name") == lookup["_name"])).select(
        "room_id", F.col("day_of_week").alias("w"), "iv.f", "iv.t")
    lo = F.lit(first)
    # Both deltas of an interval come from one pass: +1 at its start (open
    # starts and starts before the spine clamp to the first spine day) and
    # -1 at its end when it has one.
    edges = F.array(
        F.struct(F.greatest(F.coalesce("f", lo), lo).alias("at"), F.lit(1).alias("delta")),
        F.struct(F.when(F.col("t").isNotNull(), F.greatest("t", lo)).alias("at"),
                 F.lit(-1).alias("delta")))
    deltas = iv.select("room_id", "w", F.explode(edges).alias("e")).select(
        "room_id", "w", "e.at", "e.delta").where(F.col("at").isNotNull() & (F.col("at") <= F.lit(last)))

    span = F.array_distinct(F.flatten(F.array(*[d.date_span(s, e) for s, e in ranges])))
    spine = rooms.select(F.col("id").alias("room_id"), "site_id", "max_capacity",
                         F.explode(span).alias("date")) \
        .withColumn("w", d.weekday_mon1("date"))
    counts = count_upto(deltas, spine.select("room_id", "w", "date"), ["room_id", "w"],
                        "at", "date", "expected", weight=F.col("delta"))
    out = spine.join(counts, ["room_id", "w", "date"], "left")
    expected = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    return out.select("room_id", "site_id", "date", expected.alias("expected"),
                      (F.col("max_capacity") - expected).cast("long").alias("spaces"))


def calendar_occupancy(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                       start: _dt.date, end: _dt.date) -> DataFrame:
    """Expected children and spaces per room and weekday from start to end."""
    return calendar_counts(rooms, children, schedule, [(start, end)])


def _flag(spaces):
    return F.when(spaces <= 0, F.lit("full")).when(spaces <= 2, F.lit("tight"))


def calendar_outlook(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                     anchor: _dt.date, weeks_ahead: Sequence[int]) -> DataFrame:
    """Four-week windows of the calendar, each starting one of ``weeks_ahead``
    weeks after the anchor Monday, with week numbers 1-4 within the window and
    full/tight flags.  Windows that overlap each have their own rows."""
    if not all(0 <= w <= 104 for w in weeks_ahead):
        raise ValueError("weeks_ahead must be between 0 and 104")
    starts = [anchor + _dt.timedelta(days=7 * w) for w in sorted(set(weeks_ahead))]
    cal = calendar_counts(rooms, children, schedule,
                          [(s, s + _dt.timedelta(days=25)) for s in starts])
    weeks = F.transform(F.array(*[F.lit(s) for s in starts]),
                        lambda s: (F.floor(F.datediff("date", s) / 7) + 1).cast("int"))
    return cal.select("room_id", "site_id", "date",
                      F.explode(F.filter(weeks, lambda w: w.between(1, 4))).alias("week_number"),
                      "expected", "spaces", _flag(F.col("spaces")).alias("flag"))


def calendar_horizon(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                     anchor: _dt.date, windows: int = 27) -> DataFrame:
    """Every four-week window from the anchor Monday out to the furthest one
    a user can open (27 windows, 108 weeks), as one calendar."""
    end = anchor + _dt.timedelta(days=28 * windows - 3)
    cal = calendar_occupancy(rooms, children, schedule, anchor, end)
    week = (F.pmod(F.floor(F.datediff("date", F.lit(anchor)) / 7), F.lit(4)) + 1).cast("int")
    return cal.select("room_id", "site_id", "date", week.alias("week_number"), "expected",
                      "spaces", _flag(F.col("spaces")).alias("flag"))


def calendar_next_september(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                            ranges: Sequence[Range]) -> DataFrame:
    """The calendar with late-birthday children moving to After School the
    September after they miss the cutoff."""
    return calendar_counts(rooms, children, schedule, ranges, next_september=True)


def room_roster(rooms: DataFrame, children: DataFrame, schedule: DataFrame,
                start: _dt.date, end: _dt.date, respect_start_date: bool = False) -> DataFrame:
    """The children behind each calendar cell from start to end, with a
    roster age label.  Per cell the row count equals ``expected`` (with the
    same ``respect_start_date`` choice)."""
    kids = scheduled_children(children, schedule)
    per_day = kids.select("child_id", "site_id", "first_name", "last_name", "dob", "start_date",
                          "day_of_week", F.explode(d.date_span(start, end)).alias("date")) \
        .where(d.weekday_mon1("date") == F.col("day_of_week"))
    if respect_start_date:
        per_day = per_day.where(F.col("start_date").isNull() | (F.col("date") >= F.col("start_date")))
    per_day = per_day.withColumn("_name", room_name_on("date"))
    lookup = r.room_lookup(rooms, "max").withColumnRenamed("name", "_name")
    return per_day.join(lookup, ["site_id", "_name"]).select(
        "room_id", "date", "child_id", "first_name", "last_name", "dob",
        labels.roster_age(d.months("dob", "date")).alias("age_label"))


def room_age_mismatch(rooms: DataFrame, children: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active children stored in a room of another name than the one the calendar
    places them in today by age: (child_id, site_id, room_id, room_name,
    expected_room_id, expected_room_name).  Children the site has no room
    for by age get a NULL expected room."""
    names = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    kids = children.where(F.col("is_active") & F.col("room_id").isNotNull()).select(
        F.col("id").alias("child_id"), "site_id", "room_id", "dob").join(names, "room_id")
    kids = kids.withColumn("expected_room_name", room_name_on(F.lit(as_of)))
    lookup = r.room_lookup(rooms, "max").select(
        "site_id", F.col("name").alias("expected_room_name"),
        F.col("room_id").alias("expected_room_id"))
    out = kids.join(lookup, ["site_id", "expected_room_name"], "left")
    return out.where(F.col("expected_room_id").isNull() |
                     (F.col("expected_room_name") != F.col("room_name"))).select(
        "child_id", "site_id", "room_id", "room_name", "expected_room_id", "expected_room_name")
