"""Room progression: which room a child belongs in, and when they must move.

Four rules from the nursery's practice are kept apart because they
disagree, mostly about Pre-School:
  * intake (``assign_rooms``): whole months of age at the start date;
  * grace window (``grace_eligible``): past the birthday but before the hard
    deadline four months later;
  * leave date (``leave_dates``): hard deadline, or 1 September for Pre-School;
  * movers (``hard_movers``): the leave date of each feeder-room child.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import rules as r

NOT_BORN_REASON = "The child has not yet been born by the chosen start date."


def stored_rooms(children: DataFrame, rooms: DataFrame) -> DataFrame:
    """Active children joined to the room they are stored in (rows whose
    room_id names no room are dropped)."""
    kids = children.where(F.col("is_active")).select(
        F.col("id").alias("child_id"), "site_id", "first_name", "last_name", "dob",
        "start_date", "room_id")
    room = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"),
                        "max_capacity", "age_group")
    return kids.join(room, "room_id")


def leave_date_of(room_name: str = "room_name", dob: str = "dob"):
    """Date an occupant must leave a room of that name: hard(2) from Babies,
    hard(3) from Toddlers, school(dob) from Pre-School, NULL otherwise."""
    name = F.col(room_name)
    return (F.when(name == r.BABIES, d.hard(dob, 2))
            .when(name == r.TODDLERS, d.hard(dob, 3))
            .when(name == r.PRE_SCHOOL, d.school(dob)))


def leave_dates(children: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per active child stored in a room: (child_id, room_id, room_name, leave_date)."""
    return stored_rooms(children, rooms).select(
        "child_id", "room_id", "room_name", leave_date_of().alias("leave_date"))


def intake_room_name(dob, ref):
    """Room name for a child of this dob starting on ref (intake rule)."""
    m = d.months(dob, ref)
    sch = d.school(dob)
    ref = ref if not isinstance(ref, str) else F.col(ref)
    return (F.when(m < 24, F.lit(r.BABIES)).when(m < 36, F.lit(r.TODDLERS))
            .when(m < 48, F.lit(r.PRE_SCHOOL))
            .when(sch.isNotNull() & (ref >= sch), F.lit(r.AFTER_SCHOOL))
            .otherwise(F.lit(r.PRE_SCHOOL)))


def assign_rooms(requests: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Room for each request by age at ``coalesce(start_date, as_of)``.

    Unborn by then: ineligible with a reason.  A room name the site lacks:
    ineligible without a reason.  Otherwise the site's room of that name with
    the smallest id.  Extra request columns are kept.
    """
    ref = F.coalesce(F.col("start_date"), F.lit(as_of))
    unborn = F.col("dob") > ref
    named = requests.withColumn("_unborn", unborn).withColumn(
        "room_name", F.when(~F.col("_unborn"), intake_room_name(F.col("dob"), ref)))
    lookup = r.room_lookup(rooms, "min").withColumnRenamed("name", "room_name")
    out = named.join(lookup, ["site_id", "room_name"], "left")
    return out.withColumn("ineligible", F.col("_unborn") | F.col("room_id").isNull()) \
        .withColumn("reason", F.when(F.col("_unborn"), F.lit(NOT_BORN_REASON))) \
        .drop("_unborn")


def grace_eligible(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Children past their room's age-out birthday but before the hard
    deadline, with the deadline and the site's next room (smallest id)."""
    occ = stored_rooms(children, rooms).where(F.col("room_name").isin(*r.AGE_OUT_YEARS))
    years = r.case_map(F.col("room_name"), r.AGE_OUT_YEARS)
    turn_at = F.when(years == 2, d.turn("dob", 2)).when(years == 3, d.turn("dob", 3)) \
        .otherwise(d.turn("dob", 4))
    deadline = F.when(years == 2, d.hard("dob", 2)).when(years == 3, d.hard("dob", 3)) \
        .otherwise(d.hard("dob", 4))
    in_grace = occ.withColumn("deadline", deadline).where(
        (turn_at <= F.lit(as_of)) & (F.lit(as_of) < F.col("deadline"))) \
        .withColumn("next_room_name", r.case_map(F.col("room_name"), r.NEXT_ROOM))
    nxt = r.room_lookup(rooms, "min").select(
        "site_id", F.col("name").alias("next_room_name"), F.col("room_id").alias("next_room_id"))
    return in_grace.join(nxt, ["site_id", "next_room_name"], "left").select(
        "child_id", "site_id", "first_name", "last_name", "room_id", "room_name", "deadline",
        "next_room_id", "next_room_name")


def move_date_of(feeder_name: str = "room_name", dob: str = "dob"):
    """Date a child in a feeder room must move on: hard(2) from Babies,
    hard(3) from Toddlers, school(dob) from Pre-School."""
    name = F.col(feeder_name)
    return (F.when(name == r.BABIES, d.hard(dob, 2))
            .when(name == r.TODDLERS, d.hard(dob, 3))
            .when(name == r.PRE_SCHOOL, d.school(dob)))


def destination_rooms(rooms: DataFrame) -> DataFrame:
    """Rooms that take children from a feeder room, with the feeder name."""
    return rooms.where(F.col("name").isin(*r.FEEDER_OF)).select(
        F.col("id").alias("room_id"), "site_id", F.col("name").alias("room_name"),
        "max_capacity", r.case_map(F.col("name"), r.FEEDER_OF).alias("feeder_name"))


def feeder_movers(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active children in any feeder room whose move date falls in
    (as_of, turn(as_of, 2)]: (site_id, feeder_name, child_id, move_date, names)."""
    horizon = d.turn(F.lit(as_of), r.HORIZON_YEARS)
    occ = stored_rooms(children, rooms).where(F.col("room_name").isin(*r.NEXT_ROOM))
    return occ.withColumn("move_date", move_date_of()).where(
        (F.col("move_date") > F.lit(as_of)) & (F.col("move_date") <= horizon)).select(
        "site_id", F.col("room_name").alias("feeder_name"), "child_id", "move_date",
        "first_name", "last_name")


def hard_movers(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per destination room, the feeder-room children of its site who must
    move in within the horizon: (room_id, child_id, move_date, ...)."""
    dest = destination_rooms(rooms).select("room_id", "site_id", "feeder_name")
    return dest.join(feeder_movers(children, rooms, as_of), ["site_id", "feeder_name"])


def hard_moves_by_month(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Count of hard movers per site, destination room and month."""
    return hard_movers(children, rooms, as_of).groupBy(
        "site_id", "room_id", d.month_start("move_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movers"))
