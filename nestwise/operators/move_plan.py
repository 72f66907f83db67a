"""A plan of all room moves, in which each move frees a place for the next.

A room can take no more children than it has free places plus the places that
later moves out of it free.  So the moves at a site number at most the free
places of all its rooms, however many children wait.  Only so many children
from the front of each queue are played through, site by site; everyone behind
them is still waiting at the end.
"""

from __future__ import annotations

import datetime as _dt
import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import rules as r
from nestwise.functions.windows import row_number_within
from nestwise.operators import progression as prog

_NEVER = 1 << 30
_NO_ROOM = -1

#: Rooms that take children from a younger one, youngest first.
_DESTINATIONS = r.ROOM_CHAIN[1:]


def _due_days() -> list[F.Column]:
    """Day number on which a child becomes due for each destination."""
    dates = (d.turn("dob", 2), d.turn("dob", 3), d.school("dob"))
    return [F.coalesce(d.day_number(x), F.lit(_NEVER)).cast("long") for x in dates]


def _deadlines() -> list[F.Column]:
    """Day number by which a child must have left for each destination."""
    dates = (d.hard("dob", 2), d.hard("dob", 3), d.school("dob"))
    return [F.coalesce(d.day_number(x), F.lit(_NEVER)).cast("long") for x in dates]


def destinations(children: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per site, for each destination name in order, its room (smallest id) and
    free places, which are negative in an overfull room."""
    heads = children.where("is_active").groupBy("room_id").agg(F.count(F.lit(1)).alias("heads"))
    room = r.room_lookup(rooms, "min").join(
        rooms.select(F.col("id").alias("room_id"), "max_capacity"), "room_id") \
        .join(heads, "room_id", "left")
    free = (F.col("max_capacity") - F.coalesce("heads", F.lit(0))).cast("long")

    def of(name: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("name") == name, value))

    return room.where(F.col("name").isin(*_DESTINATIONS)).groupBy("site_id").agg(
        F.array(*[F.coalesce(of(n, F.col("room_id")), F.lit(_NO_ROOM)) for n in _DESTINATIONS])
        .alias("to_rooms"),
        F.array(*[F.coalesce(of(n, free), F.lit(0)) for n in _DESTINATIONS]).alias("free"))


def room_move_plan(rooms: DataFrame, children: DataFrame, start: _dt.date,
                   end: _dt.date) -> DataFrame:
    """One row per child and destination it is due to move to by ``end``, with
    the date of the move, NULL if the child is still waiting then.

    From ``start`` on, every child that is due moves as soon as its destination
    has a place; a place freed on a date can be used on the same date.  The
    earliest due goes first, then the smallest child id.  Nobody moves twice on
    one date, and nobody else comes or goes.
    """
    names = list(r.NEXT_ROOM)
    level = r.case_map(F.col("room_name"), {name: k for k, name in enumerate(names)})
    queue = prog.stored_rooms(children, rooms).where(F.col("room_name").isin(*names)) \
        .join(destinations(children, rooms), "site_id") \
        .select("child_id", "site_id", F.col("room_id").alias("from_room_id"), "to_rooms", "free",
                level.cast("long").alias("level"), F.array(*_due_days()).alias("due"),
                F.array(*_deadlines()).alias("deadline")) \
        .withColumn("to_room_id", F.col("to_rooms")[F.col("level").cast("int")]) \
        .withColumn("due_on", F.col("due")[F.col("level").cast("int")]) \
        .where((F.col("to_room_id") != _NO_ROOM) & (F.col("due_on") <= d.day_number(F.lit(end))))
    places = F.aggregate(F.transform("free", lambda x: F.greatest(x, F.lit(0))),
                         F.lit(0).cast("long"), lambda a, x: a + x)
    queue = row_number_within(queue, ["to_room_id"], "due_on", "_turn", bucket_width=32,
                              ties=["child_id"]).withColumn("_front", F.col("_turn") <= places)

    first, last = (start - _dt.date(1970, 1, 1)).days, (end - _dt.date(1970, 1, 1)).days

    def play(front: pd.DataFrame) -> pd.DataFrame:
        to_rooms, free = list(front["to_rooms"].iloc[0]), list(front["free"].iloc[0])
        due, deadline = list(front["due"]), list(front["deadline"])
        moves, coming = [], []

        def enter(child, k, level, room, day):
            """Queue a child for its next move, from the day it can go."""
            at = len(moves)
            moves.append([child, to_rooms[level], room, due[k][level], deadline[k][level], None])
            heapq.heappush(coming, (max(day, int(due[k][level])), at, k, level))

        for k, row in enumerate(front[["child_id", "level", "from_room_id"]].itertuples(index=False)):
            enter(row.child_id, k, int(row.level), row.from_room_id, first)
        waiting = [[] for _ in to_rooms]
        while coming and coming[0][0] <= last:
            today = coming[0][0]
            while coming and coming[0][0] == today:
                _, at, k, level = heapq.heappop(coming)
                heapq.heappush(waiting[level], (moves[at][3], moves[at][0], at, k))
            # The oldest room first: its newcomers free places in the younger ones.
            for level in reversed(range(len(to_rooms))):
                while waiting[level] and free[level] > 0:
                    _, child, at, k = heapq.heappop(waiting[level])
                    moves[at][5] = today
                    free[level] -= 1
                    if moves[at][2] in to_rooms:
                        free[to_rooms.index(moves[at][2])] += 1
                    if level + 1 < len(to_rooms) and to_rooms[level + 1] != _NO_ROOM \
                            and due[k][level + 1] <= last:
                        enter(child, k, level + 1, to_rooms[level], today + 1)
        out = pd.DataFrame(moves, columns=["child_id", "to_room_id", "from_room_id", "due_on",
                                           "deadline", "moved_on"])
        out.insert(2, "site_id", front["site_id"].iloc[0])
        return out.astype({"moved_on": "Int64"})

    schema = ("child_id long, to_room_id long, site_id long, from_room_id long, due_on long, "
              "deadline long, moved_on long")
    played = queue.where("_front").groupBy("site_id").applyInPandas(play, schema)
    left = queue.where("NOT _front").select(
        "child_id", "to_room_id", "site_id", "from_room_id", "due_on",
        F.col("deadline")[F.col("level").cast("int")].alias("deadline"),
        F.lit(None).cast("long").alias("moved_on"))
    as_date = {c: F.date_from_unix_date(F.col(c).cast("int"))
               for c in ("due_on", "deadline", "moved_on")}
    return played.unionByName(left).withColumns(as_date)
