"""The room each child was in on a past day, from the log of room moves.

The children's table keeps only today's room.  The log names the room that
each move left, so the room of a day is the one left by the first move after
it; without such a move it is today's.  Gaps and contradictions in the log are
not repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions import clock


def past_rooms(moves: DataFrame) -> DataFrame:
    """(child_id, since, until, past_room_id): the rooms children had before
    their logged moves, each from ``since`` (NULL: always) up to the day before
    ``until``.  Of several moves on one day the first tells the room before."""
    first = moves.groupBy("child_id", clock.utc_date("moved_at").alias("until")).agg(
        F.min_by("from_room_id", F.struct("moved_at", "id")).alias("past_room_id"))
    earlier = Window.partitionBy("child_id").orderBy("until")
    return first.withColumn("since", F.lag("until").over(earlier))


def room_on_day(rows: DataFrame, children: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` (child_id, date, ...) with ``room_id``, the child's room on that
    date, and ``stored_room_id``, its room today."""
    past = past_rooms(moves).withColumnRenamed("child_id", "_child_id")
    held = (F.col("child_id") == F.col("_child_id")) & (F.col("date") < F.col("until")) & \
        (F.col("since").isNull() | (F.col("date") >= F.col("since")))
    today = children.select(F.col("id").alias("child_id"), F.col("room_id").alias("stored_room_id"))
    room = F.when(F.col("until").isNotNull(), F.col("past_room_id")).otherwise(
        F.col("stored_room_id"))
    return rows.join(past, held, "left").join(today, "child_id", "left") \
        .withColumn("room_id", room).drop("_child_id", "since", "until", "past_room_id")


def room_of_day_register(attendance: DataFrame, children: DataFrame, rooms: DataFrame,
                         moves: DataFrame) -> DataFrame:
    """Every register row with the room its child was in on that date, and
    whether that is another room than today's."""
    names = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    rows = attendance.select(F.col("id").alias("attendance_id"), "child_id", "date", "site_id")
    return room_on_day(rows, children, moves).join(names, "room_id", "left").select(
        "attendance_id", "child_id", "date", "site_id", "room_id", "room_name",
        (~F.col("room_id").eqNullSafe(F.col("stored_room_id"))).alias("moved_since"))
