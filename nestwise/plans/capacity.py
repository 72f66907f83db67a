"""Placement capacity reports over a stored snapshot and its enquiries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from nestwise.operators import capacity as cap
from nestwise.operators import progression as prog
from nestwise.plans import AS_OF
from nestwise.sources.tables import load_tables


def _inputs(spark, path):
    db = load_tables(spark, path)
    return db["placement_requests"], db["rooms"], db["children"]


def capacity_at_start(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per placement request: occupants after admitting the child, leavers by the
    start date, the effective count and whether the room blocks it."""
    req, rooms, children = _inputs(spark, path)
    return cap.capacity_at_start(req, rooms, children, as_of).select(
        "request_id", "room_id", "after", "leavers", "effective", "blocked")


def _shared_capacity(spark, path, as_of):
    req, rooms, children = _inputs(spark, path)
    occ = cap.shared(cap.occupants(children, rooms))
    c = cap.shared(cap.capacity_from(prog.assign_rooms(req, rooms, as_of), occ, rooms))
    return c, occ, rooms


def next_available(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """For blocked placements: the first occupant leave date after ``coalesce(start_date,
    as_of)`` (the request's own child included)."""
    c, occ, _ = _shared_capacity(spark, path, as_of)
    return cap.next_available_from(c, occ, as_of)


def _reason(rows: DataFrame) -> DataFrame:
    reason = F.format_string("Room will be full when %s %s must move in (%s)", "first_name",
                             "last_name", F.date_format("move_date", "yyyy-MM-dd"))
    return rows.select("request_id", "room_id", "mover_child_id", "move_date",
                       reason.alias("reason"))


def future_conflicts(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every conflicting (placement, mover) pair, with mover names."""
    c, occ, rooms = _shared_capacity(spark, path, as_of)
    return _reason(cap.conflict_rows(c, occ, rooms, as_of))


def cumulative_conflicts(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every conflicting (placement, mover) pair, with mover names."""
    c, occ, rooms = _shared_capacity(spark, path, as_of)
    return cap.conflict_rows(c, occ, rooms, as_of, cumulative=True).select(
        "request_id", "room_id", "mover_child_id", "move_date", "projected")


def placement_verdicts(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """ineligible, blocked, warning or ok per request, with the next available date
    (blocked) and the earliest conflict (warning)."""
    req, rooms, children = _inputs(spark, path)
    return cap.placement_verdicts(req, rooms, children, as_of)


def waitlist_allocation(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Requests of each room compete in arrival order: one is accepted when its effective
    occupancy plus the places already taken fits."""
    req, rooms, children = _inputs(spark, path)
    return cap.waitlist_allocation(req, rooms, children, as_of)


def start_date_offers(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """For every enquiry, the earliest date the child could start within two years, and the
    earliest that stands in no later room move's way."""
    req, rooms, children = _inputs(spark, path)
    return cap.start_date_offers(req, rooms, children, as_of)
