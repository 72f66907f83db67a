"""A small nursery built in the tests: four rooms and 49 children whose
dates of birth exercise every room rule, as of Friday 2026-04-10.  The
names and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import Snapshot

AS_OF = dt.date(2026, 4, 10)
CREATED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
D = dt.date


def _children():
    rows = []
    baby_dobs = [D(2025, 1, 5), D(2025, 2, 10), D(2025, 3, 15), D(2025, 4, 20), D(2025, 5, 25),
                 D(2025, 6, 30), D(2025, 7, 4), D(2025, 8, 8), D(2025, 9, 12), D(2025, 10, 16),
                 D(2025, 11, 20), D(2025, 12, 24)]
    for i, dob in enumerate(baby_dobs, start=1):
        rows.append((i, f"Baby{i:02d}", "Test", dob, None, 1))
    rows.append((13, "Grace", "Child", D(2024, 2, 1), None, 1))
    months = [(2023, m) for m in range(5, 13)] + [(2024, 1)]
    for k, (y, m) in enumerate(months):
        rows.append((14 + k, f"Tod{k + 1:02d}", "Test", D(y, m, 1), None, 2))
    for k, (y, m) in enumerate(months):
        rows.append((23 + k, f"Tod{k + 10:02d}", "Test", D(y, m, 15), None, 2))
    rows.append((32, "Tod19", "Leaver", D(2023, 4, 10), None, 2))
    rows.append((33, "FutureMove", "Baby", D(2024, 4, 10), D(2026, 5, 1), 1))
    rows.append((34, "AfterSchool", "Eligible", D(2022, 5, 15), None, 3))
    rows.append((35, "AfterSchool", "Ineligible", D(2022, 8, 20), None, 3))
    ps = [(2021, m) for m in range(9, 13)] + [(2022, m) for m in range(1, 11)]
    for k, (y, m) in enumerate(ps):
        rows.append((36 + k, f"PS{k + 1:02d}", "Test", D(y, m, 1), None, 3))
    return [(i, 0, f, l, dob, start, room, None, None, True, CREATED)
            for i, f, l, dob, start, room in rows]


def scenario(spark: SparkSession, drop_ids=()) -> Snapshot:
    rooms = [(1, 0, "Babies", 12, "under_2s"), (2, 0, "Toddlers", 20, "two_to_three"),
             (3, 0, "Pre-School", 16, "three_plus"), (4, 0, "After School", 20, "four_plus")]
    kids = [r for r in _children() if r[0] not in drop_ids]
    days = []
    for r in kids:
        for d in (1, 3, 5):
            days.append((len(days) + 1, 0, r[0], d))
    contacts = [(r[0], 0, r[0], f"{r[2]} Parent", "Parent", "07700000000", 1) for r in kids]
    pickups = [(r[0], 0, r[0], f"{r[2]} Parent") for r in kids]
    staff = [(i, 0, f"Staff{i}", "Test", None, None, None, None, None, None, None, None, "clear",
              True, CREATED) for i in (1, 2, 3)]
    avail = [(i * 10 + d, 0, i, d) for i in (1, 2, 3) for d in range(1, 6)]
    empty = {name: [] for name in ("attendance", "rota_entries", "checkin_events",
                                   "placement_requests", "child_records")}
    data = {"rooms": rooms, "children": kids, "child_scheduled_days": days,
            "emergency_contacts": contacts, "authorised_pickups": pickups, "staff": staff,
            "staff_availability": avail, **empty}
    return Snapshot(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in data.items()})


def requests(spark: SparkSession, rows):
    """Placement requests (request_id, dob, start_date, child_id) on site 0."""
    full = [(rid, 0, dob, start, child, CREATED) for rid, dob, start, child in rows]
    return spark.createDataFrame(full, SCHEMAS["placement_requests"])
