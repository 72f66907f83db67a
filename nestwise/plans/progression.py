"""Room progression and calendar reports over a stored snapshot."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nestwise.operators import calendar as cal
from nestwise.operators import move_plan
from nestwise.operators import progression as prog
from nestwise.plans import ANCHOR, AS_OF
from nestwise.sources.tables import load_tables


def leave_dates(spark: SparkSession, path: str) -> DataFrame:
    """One row per active child stored in a room: (child_id, room_id, room_name,
    leave_date)."""
    db = load_tables(spark, path)
    return prog.leave_dates(db["children"], db["rooms"])


def assign_rooms(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Room for each request by age at ``coalesce(start_date, as_of)``."""
    db = load_tables(spark, path)
    return prog.assign_rooms(db["placement_requests"], db["rooms"], as_of).select(
        "request_id", "site_id", "room_name", "room_id", "ineligible", "reason")


def grace_eligible(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Children past their room's age-out birthday but before the hard deadline, with the
    deadline and the site's next room (smallest id)."""
    db = load_tables(spark, path)
    return prog.grace_eligible(db["children"], db["rooms"], as_of)


def hard_movers(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per destination room, the feeder-room children of its site who must move in within
    the horizon: (room_id, child_id, move_date, ...)."""
    db = load_tables(spark, path)
    return prog.hard_movers(db["children"], db["rooms"], as_of).select(
        "room_id", "child_id", "move_date")


def hard_moves_by_month(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Count of hard movers per site, destination room and month."""
    db = load_tables(spark, path)
    return prog.hard_moves_by_month(db["children"], db["rooms"], as_of)


def calendar_occupancy(spark: SparkSession, path: str, start: _dt.date = ANCHOR,
                       end: _dt.date = _dt.date(2026, 5, 1)) -> DataFrame:
    """Expected children and spaces per room and weekday from start to end."""
    db = load_tables(spark, path)
    return cal.calendar_occupancy(db["rooms"], db["children"], db["child_scheduled_days"],
                                  start, end)


def calendar_outlook(spark: SparkSession, path: str, anchor: _dt.date = ANCHOR,
                     weeks_ahead: Sequence[int] = (0, 52)) -> DataFrame:
    """Four-week windows of the calendar, by default the coming weeks and those a year
    later, with week numbers 1-4 within each window and full/tight flags."""
    db = load_tables(spark, path)
    return cal.calendar_outlook(db["rooms"], db["children"], db["child_scheduled_days"],
                                anchor, weeks_ahead)


def room_roster(spark: SparkSession, path: str, start: _dt.date = ANCHOR,
                end: _dt.date = _dt.date(2026, 4, 10)) -> DataFrame:
    """The children behind each calendar cell from start to end, with a roster age label.
    Per cell the row count equals ``expected`` (with the same ``respect_start_date``
    choice)."""
    db = load_tables(spark, path)
    return cal.room_roster(db["rooms"], db["children"], db["child_scheduled_days"], start, end)


def calendar_next_september(spark: SparkSession, path: str,
                            ranges=((ANCHOR, _dt.date(2026, 5, 1)),
                                    (_dt.date(2026, 8, 31), _dt.date(2026, 9, 25)))) -> DataFrame:
    """The calendar with late-birthday children moving to After School the September after
    they miss the cutoff."""
    db = load_tables(spark, path)
    return cal.calendar_next_september(db["rooms"], db["children"], db["child_scheduled_days"],
                                       list(ranges))


def room_age_mismatch(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Active children stored in a room other than the one the calendar places them in today
    by age: (child_id, site_id, room_id, room_name, expected_room_id,
    expected_room_name). Children the site has no room for by age get a NULL expected
    room."""
    db = load_tables(spark, path)
    return cal.room_age_mismatch(db["rooms"], db["children"], as_of)


def room_move_plan(spark: SparkSession, path: str, start: _dt.date = AS_OF,
                   end: _dt.date = _dt.date(2028, 4, 10)) -> DataFrame:
    """All room moves of the next two years, each freeing a place for the next child, and who
    is left waiting."""
    db = load_tables(spark, path)
    return move_plan.room_move_plan(db["rooms"], db["children"], start, end)
