"""Placement capacity checks over batches of requests.

Each request is judged alone against the snapshot: requests do not take
places from each other (``waitlist_allocation`` is the variant where they
do).  The plan never pairs every request with every occupant:

* per-room counts are one grouped aggregation shared by all requests;
* "occupants leaving by date X" is an as-of count over one row per room and
  distinct leave date (``count_upto``);
* future conflicts are found per request *class* - requests of one room that
  share ``after`` and their own child's projection date - against one row per
  room and distinct mover date; only conflicting (request, mover) pairs are
  ever produced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import rules as r
from nestwise.functions.windows import count_upto, first_after, row_number_within
from nestwise.operators import progression as prog
from nestwise.session import checkpoint_root

_NO_DATE = -10_000_000  # stands for "no projection date" in class keys


def shared(df: DataFrame) -> DataFrame:
    """Materialise a result that several later steps read, once, into the
    session's checkpoint folder (a shared file system on a cluster), so the
    steps read it instead of each re-running its scans and joins."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_HOUR_MICROS = 3_600_000_000


def placements(assigned: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assigned requests whose intake room exists, with the room's capacity."""
    room = rooms.select(F.col("id").alias("room_id"), "max_capacity")
    return assigned.where(F.col("room_id").isNotNull()).join(room, "room_id")


def occupants(children: DataFrame, rooms: DataFrame) -> DataFrame:
    """Active occupants per room with the dates the capacity check needs:
    leave date (also their move date out of a feeder room) and projection
    date (when a Toddlers or Pre-School occupant no longer counts)."""
    occ = prog.stored_rooms(children, rooms)
    proj = (F.when(F.col("room_name") == r.TODDLERS, d.hard("dob", 3))
            .when(F.col("room_name") == r.PRE_SCHOOL, d.hard("dob", 4)))
    return occ.select("child_id", "site_id", "room_id", "room_name", "first_name", "last_name",
                      prog.leave_date_of().alias("leave_date"), proj.alias("proj_date"))


def _with_self(pl: DataFrame, occ: DataFrame) -> DataFrame:
    """Mark whether the request's own child is an occupant of the chosen
    room, with that child's projection date."""
    own = occ.select(F.col("child_id").alias("_own_child"), F.col("room_id").alias("_own_room"),
                     F.col("proj_date").alias("own_proj_date"))
    # Most requests name no child; only the others are joined, so that NULL
    # does not become one huge key.
    named = pl.where(F.col("child_id").isNotNull())
    j = named.join(own, named["child_id"] == own["_own_child"], "left").unionByName(
        pl.where(F.col("child_id").isNull()), allowMissingColumns=True)
    is_self = F.coalesce(F.col("_own_room") == F.col("room_id"), F.lit(False))
    return j.withColumn("self_occupant", is_self) \
        .withColumn("own_proj_date", F.when(is_self, F.col("own_proj_date"))) \
        .drop("_own_child", "_own_room")


def capacity_from(assigned: DataFrame, occ: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per placement: after (occupants other than the child, plus one),
    leavers by the start date, effective and blocked."""
    pl = placements(assigned, rooms)
    heads = occ.groupBy("room_id").agg(F.count(F.lit(1)).alias("occupants"))
    pl = _with_self(pl, occ).join(heads, "room_id", "left")
    leavers = count_upto(occ, pl.select("room_id", "start_date"), ["room_id"], "leave_date",
                         "start_date", "leavers")
    pl = pl.join(leavers, ["room_id", "start_date"], "left")
    after = (F.coalesce(F.col("occupants"), F.lit(0))
             - F.col("self_occupant").cast("long") + 1).cast("long")
    lv = F.coalesce(F.col("leavers"), F.lit(0)).cast("long")
    return pl.withColumn("after", after).withColumn("leavers", lv) \
        .withColumn("effective", F.col("after") - F.col("leavers")) \
        .withColumn("blocked", F.col("effective") > F.col("max_capacity")) \
        .drop("occupants")


def capacity_at_start(requests: DataFrame, rooms: DataFrame, children: DataFrame,
                      as_of: _dt.date) -> DataFrame:
    """capacity_from for raw requests (extra columns kept for later steps)."""
    return capacity_from(prog.assign_rooms(requests, rooms, as_of), occupants(children, rooms),
                         rooms)


def next_available_from(cap: DataFrame, occ: DataFrame, as_of: _dt.date) -> DataFrame:
    """For blocked placements: the first occupant leave date after
    ``coalesce(start_date, as_of)`` (the request's own child included)."""
    blocked = cap.where("blocked").withColumn("_ref", F.coalesce("start_date", F.lit(as_of)))
    nxt = first_after(occ, blocked.select("room_id", "_ref"), ["room_id"], "leave_date",
                      "_ref", "next_available")
    return blocked.join(nxt, ["room_id", "_ref"], "left").select(
        "request_id", "room_id", "next_available")


def next_available(cap: DataFrame, children: DataFrame, rooms: DataFrame,
                   as_of: _dt.date) -> DataFrame:
    return next_available_from(cap, occupants(children, rooms), as_of)


def movers_from(occ: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Hard movers per destination room: feeder-room occupants of the same
    site whose leave date falls in (as_of, turn(as_of, 2)]."""
    horizon = d.turn(F.lit(as_of), r.HORIZON_YEARS)
    feeders = occ.where(F.col("room_name").isin(*r.NEXT_ROOM) &
                        (F.col("leave_date") > F.lit(as_of)) & (F.col("leave_date") <= horizon)) \
        .select("site_id", F.col("room_name").alias("feeder_name"), "child_id",
                F.col("leave_date").alias("move_date"), "first_name", "last_name")
    dest = prog.destination_rooms(rooms).select("room_id", "site_id", "feeder_name")
    return dest.join(feeders, ["site_id", "feeder_name"])


def _mover_days(movers: DataFrame, occ: DataFrame) -> DataFrame:
    """One row per (room, move date): occupants whose projection date is on
    or before it (``gone``, self not yet excluded), movers that day and
    movers up to that day."""
    per_day = movers.groupBy("room_id", "move_date").agg(F.count(F.lit(1)).alias("n_movers"))
    gone = count_upto(occ, per_day, ["room_id"], "proj_date", "move_date", "gone")
    upto = Window.partitionBy("room_id").orderBy("move_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_day.join(gone, ["room_id", "move_date"], "left") \
        .withColumn("gone", F.coalesce("gone", F.lit(0)).cast("long")) \
        .withColumn("movers_upto", F.sum("n_movers").over(upto).cast("long"))


def _open_placements(cap: DataFrame, rooms: DataFrame) -> DataFrame:
    """Placements that fit now, in a room that takes hard movers, with
    their class key."""
    dest = prog.destination_rooms(rooms).select("room_id")
    pk = F.coalesce(d.day_number("own_proj_date"), F.lit(_NO_DATE))
    return cap.where(~F.col("blocked")).join(dest, "room_id", "left_semi") \
        .withColumn("_pk", pk)


def _conflict_hits(open_pl: DataFrame, days: DataFrame, cumulative: bool) -> DataFrame:
    """(class, move_date) pairs that conflict.  ``gone`` excludes the
    request's own child once its projection date has passed."""
    classes = open_pl.select("room_id", "after", "max_capacity", "_pk", "own_proj_date").distinct()
    j = classes.join(days, "room_id")
    own_gone = F.coalesce(F.col("own_proj_date") <= F.col("move_date"), F.lit(False)).cast("long")
    gone = F.col("gone") - own_gone
    if cumulative:
        projected = F.col("after") - gone + F.col("movers_upto")
    else:
        projected = F.col("after") - gone + 1
    return j.withColumn("projected", projected.cast("long")) \
        .where(F.col("projected") > F.col("max_capacity")) \
        .select("room_id", "after", "_pk", "move_date", "n_movers", "projected")


def conflict_rows(cap: DataFrame, occ: DataFrame, rooms: DataFrame, as_of: _dt.date,
                  cumulative: bool = False) -> DataFrame:
    """Every conflicting (placement, mover) pair, with mover names."""
    movers = movers_from(occ, rooms, as_of)
    open_pl = _open_placements(cap, rooms)
    hits = _conflict_hits(open_pl, _mover_days(movers, occ), cumulative)
    per_req = open_pl.select("request_id", "room_id", "after", "_pk").join(
        hits, ["room_id", "after", "_pk"])
    mv = movers.select("room_id", "move_date", F.col("child_id").alias("mover_child_id"),
                       "first_name", "last_name")
    return per_req.join(mv, ["room_id", "move_date"])


def future_conflicts(cap: DataFrame, children: DataFrame, rooms: DataFrame,
                     as_of: _dt.date) -> DataFrame:
    """One row per (open placement, hard mover) that would overfill the room;
    movers do not accumulate."""
    rows = conflict_rows(cap, occupants(children, rooms), rooms, as_of)
    reason = F.format_string("Room will be full when %s %s must move in (%s)", "first_name",
                             "last_name", F.date_format("move_date", "yyyy-MM-dd"))
    return rows.select("request_id", "room_id", "mover_child_id", "move_date",
                       reason.alias("reason"))


def cumulative_conflicts(cap: DataFrame, children: DataFrame, rooms: DataFrame,
                         as_of: _dt.date) -> DataFrame:
    """As future_conflicts, but every mover up to the move date stays in the
    projection: projected = after - gone + movers so far."""
    rows = conflict_rows(cap, occupants(children, rooms), rooms, as_of, cumulative=True)
    return rows.select("request_id", "room_id", "mover_child_id", "move_date", "projected")


def conflict_summary(cap: DataFrame, occ: DataFrame, rooms: DataFrame,
                     as_of: _dt.date) -> DataFrame:
    """Per open placement with conflicts: their number and the earliest
    move date, computed from conflicting days without listing movers."""
    open_pl = _open_placements(cap, rooms)
    hits = _conflict_hits(open_pl, _mover_days(movers_from(occ, rooms, as_of), occ), False)
    per_class = hits.groupBy("room_id", "after", "_pk").agg(
        F.sum("n_movers").cast("long").alias("conflicts"),
        F.min("move_date").alias("first_conflict"))
    return open_pl.select("request_id", "room_id", "after", "_pk").join(
        per_class, ["room_id", "after", "_pk"]).select("request_id", "conflicts", "first_conflict")


def placement_verdicts(requests: DataFrame, rooms: DataFrame, children: DataFrame,
                       as_of: _dt.date) -> DataFrame:
    """ineligible, blocked, warning or ok per request, with the next
    available date (blocked) and the earliest conflict (warning)."""
    assigned = prog.assign_rooms(requests, rooms, as_of)
    occ = shared(occupants(children, rooms))
    cap = shared(capacity_from(assigned, occ, rooms))
    nxt = next_available_from(cap, occ, as_of).select("request_id", "next_available")
    summ = conflict_summary(cap, occ, rooms, as_of)
    out = assigned.select("request_id", "site_id", "room_id", "ineligible") \
        .join(cap.select("request_id", "blocked"), "request_id", "left") \
        .join(nxt, "request_id", "left").join(summ, "request_id", "left")
    conflicts = F.coalesce("conflicts", F.lit(0)).cast("long")
    verdict = (F.when(F.col("ineligible"), F.lit("ineligible"))
               .when(F.col("blocked"), F.lit("blocked"))
               .when(conflicts > 0, F.lit("warning")).otherwise(F.lit("ok")))
    return out.select(
        "request_id", "site_id", verdict.alias("verdict"), "room_id",
        F.when(verdict == "blocked", F.col("next_available")).alias("next_available"),
        F.when(verdict == "warning", F.col("first_conflict")).alias("first_conflict"),
        F.when(verdict == "warning", conflicts).otherwise(F.lit(0).cast("long")).alias("conflicts"))


def _stretches(as_of: _dt.date):
    """A request's candidate dates up to the horizon, cut where the intake room
    changes: the room's name, the first date and the first one too late."""
    first = F.greatest("dob", "start_date", F.lit(as_of))
    last = F.date_add(d.turn(F.lit(as_of), r.HORIZON_YEARS), 1)
    month = F.trunc("dob", "MM")
    borders = [first, F.add_months(month, 24), F.add_months(month, 36), d.school("dob"), last]
    rooms = F.array(*[F.struct(
        F.lit(name).alias("room_name"),
        (first if name == r.BABIES else F.greatest(first, borders[k])).alias("from"),
        F.least(borders[k + 1], last).alias("until"))
        for k, name in enumerate(r.ROOM_CHAIN)])
    known = F.filter(rooms, lambda x: (x["room_name"] != r.AFTER_SCHOOL) |
                     d.school("dob").isNotNull())
    return F.filter(known, lambda x: x["from"] < x["until"])


def start_date_offers(requests: DataFrame, rooms: DataFrame, children: DataFrame,
                      as_of: _dt.date) -> DataFrame:
    """Per request, the earliest date within two years on which the child could
    start, and the earliest that also stands in no later room move's way, each
    with its room; NULL where there is none.

    No date is tried out.  The room follows the child's age, so a request has
    at most four stretches of dates with one room each.  Within a stretch the
    verdict can change only once: a room that holds n children too many opens
    when the n-th of its occupants has left, and later moves conflict either
    on every date of the stretch or on none.
    """
    occ = shared(occupants(children, rooms))
    lookup = r.room_lookup(rooms, "min").withColumnRenamed("name", "room_name")
    tried = requests.select("request_id", "site_id", "child_id",
                            F.explode(_stretches(as_of)).alias("s")) \
        .select("request_id", "site_id", "child_id", "s.*").join(lookup, ["site_id", "room_name"])
    heads = occ.groupBy("room_id").agg(F.count(F.lit(1)).alias("occupants"))
    pl = _with_self(placements(tried, rooms), occ).join(heads, "room_id", "left").withColumn(
        "after", F.coalesce("occupants", F.lit(0)) - F.col("self_occupant").cast("long") + 1)

    leavers = row_number_within(
        occ.where("leave_date IS NOT NULL").withColumn("_day", d.day_number("leave_date")),
        ["room_id"], "_day", "too_many", bucket_width=32, ties=["child_id"]) \
        .select("room_id", "too_many", "leave_date")
    pl = pl.withColumn("too_many", F.greatest(F.col("after") - F.col("max_capacity"), F.lit(0))) \
        .join(leavers, ["room_id", "too_many"], "left")
    opens = F.when(F.col("too_many") == 0, F.col("from")).when(
        F.col("leave_date").isNotNull(), F.greatest("from", "leave_date"))
    pl = shared(pl.withColumn("opens", opens)
                .withColumn("blocked", ~F.coalesce(F.col("opens") < F.col("until"), F.lit(False))))

    open_pl = _open_placements(pl, rooms)
    hits = _conflict_hits(open_pl, _mover_days(movers_from(occ, rooms, as_of), occ), False)
    in_the_way = open_pl.join(hits, ["room_id", "after", "_pk"], "left_semi").select(
        "request_id", "room_id", F.lit(True).alias("in_the_way"))
    offer = F.struct("opens", "room_id")
    found = pl.where("NOT blocked").join(in_the_way, ["request_id", "room_id"], "left") \
        .groupBy("request_id").agg(
            F.min(offer).alias("first"),
            F.min(F.when(F.col("in_the_way").isNull(), offer)).alias("clear"))
    return requests.select("request_id", "site_id").join(found, "request_id", "left").select(
        "request_id", "site_id", F.col("first.opens").alias("first_open"),
        F.col("first.room_id").alias("open_room_id"), F.col("clear.opens").alias("first_clear"),
        F.col("clear.room_id").alias("clear_room_id"))


def repeat_of(requests: DataFrame) -> DataFrame:
    """(request_id, repeat_of): the smallest other request with equal site,
    dob, start date and child (NULLs equal), if smaller than this one."""
    keys = ["site_id", "dob", "start_date", "child_id"]
    first = requests.groupBy(*keys).agg(F.min("request_id").alias("_first"))
    cond = [requests[k].eqNullSafe(first[k]) for k in keys]
    j = requests.join(first, cond)
    return j.select(requests["request_id"],
                    F.when(F.col("_first") < requests["request_id"], F.col("_first"))
                    .alias("repeat_of"))


def waitlist_allocation(requests: DataFrame, rooms: DataFrame, children: DataFrame,
                        as_of: _dt.date, block_size: int = 4096) -> DataFrame:
    """Requests of each room compete in arrival order: one is accepted when
    its effective occupancy plus the places already taken fits.

    Acceptance depends on every earlier decision in the room, which no
    built-in aggregate expresses, so this is a distributed scan.  The count
    of places taken never exceeds the room's capacity + 1, so a block of
    ``block_size`` consecutive requests acts as a function on that small
    range of counts.  (1) The function of each full block is tabulated in
    parallel; (2) per room the small tables are composed in block order,
    giving the count with which each later block begins; (3) each block
    replays its requests from that count.

    Most rooms have a short queue, which is one block that begins at 0.  So
    (1) and (3) read many blocks in one stream of sorted rows instead of
    calling Python once per room, and only queues longer than a block have
    tables to compose.
    """
    cap = capacity_at_start(requests, rooms, children, as_of)
    # A room of unknown capacity accepts nobody.
    slack = F.coalesce(F.col("max_capacity") - F.col("effective"), F.lit(-1))
    queue = cap.select("request_id", "room_id", F.unix_micros("requested_at").alias("_t"),
                       slack.cast("long").alias("slack"),
                       F.greatest("max_capacity", F.lit(0)).alias("places"))
    ranked = row_number_within(queue, ["room_id"], "_t", "position", bucket_width=_HOUR_MICROS,
                               ties=["request_id"]).drop("_t")
    ranked = shared(ranked.withColumn("block", F.floor((F.col("position") - 1) / block_size)))

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("room_id", "block").sortWithinPartitions("room_id", "position")

    # Each function is defined inside so that it is shipped to the Python
    # workers by value.
    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = start = count = None
        for pdf in batches:
            for room, block, position, slack, places in zip(
                    *(pdf[c].tolist() for c in ("room_id", "block", "position", "slack", "places"))):
                if (room, block) != current:
                    current, start = (room, block), np.arange(places + 2, dtype=np.int64)
                    count = start.copy()
                count += count <= slack
                if position % block_size == 0:
                    yield pd.DataFrame({"room_id": room, "block": block, "x_in": start,
                                        "x_out": count})

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(b, x): y for b, x, y in zip(pdf["block"], pdf["x_in"], pdf["x_out"])}
        blocks = sorted(set(pdf["block"]))
        count, starts = 0, []
        for b in blocks:
            count = int(table[(b, count)])
            starts.append(count)
        return pd.DataFrame({"room_id": pdf["room_id"].iloc[0],
                             "block": np.array(blocks, dtype=np.int64) + 1,
                             "start": np.array(starts, dtype=np.int64)})

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, count = None, 0
        for pdf in batches:
            accepted, taken = [], []
            for room, block, slack, start in zip(
                    *(pdf[c].tolist() for c in ("room_id", "block", "slack", "start"))):
                if (room, block) != current:
                    current, count = (room, block), start
                taken.append(count)
                accepted.append(count <= slack)
                count += count <= slack
            yield pdf[["request_id", "room_id", "position"]].assign(
                accepted=np.array(accepted, dtype=bool),
                places_taken_before=np.array(taken, dtype=np.int64))

    full = ranked.where(F.col("position") % block_size == 0).select("room_id", "block")
    tables = in_order(ranked.join(full, ["room_id", "block"], "left_semi")).mapInPandas(
        tabulate, "room_id long, block long, x_in long, x_out long")
    starts = tables.groupBy("room_id").applyInPandas(
        compose, "room_id long, block long, start long")
    begun = ranked.join(starts, ["room_id", "block"], "left").withColumns({
        "start": F.coalesce("start", F.lit(0)), "position": F.col("position").cast("int")})
    schema = ("request_id long, room_id long, position int, accepted boolean, "
              "places_taken_before long")
    return in_order(begun).mapInPandas(replay, schema)
