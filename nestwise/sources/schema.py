"""Declared schemas of the stored tables and of the batch inputs.

Tables are always read with these schemas; nothing is inferred.  ``NOT_NULL``
lists the columns the source schema declares NOT NULL (the primary key ``id``
included), which the constraint audit and the snapshot ingest enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, B, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CONTACT = _struct(("name", S), ("relationship", S), ("phone", S), ("priority", I))
PICKUP = _struct(("name", S))

SCHEMAS: dict[str, T.StructType] = {
    "rooms": _struct(("id", L), ("site_id", L), ("name", S), ("max_capacity", I),
                     ("age_group", S)),
    "children": _struct(("id", L), ("site_id", L), ("first_name", S), ("last_name", S),
                        ("dob", D), ("start_date", D), ("room_id", L), ("allergies", S),
                        ("medical_notes", S), ("is_active", B), ("created_at", TS)),
    "emergency_contacts": _struct(("id", L), ("site_id", L), ("child_id", L), ("name", S),
                                  ("relationship", S), ("phone", S), ("priority", I)),
    "authorised_pickups": _struct(("id", L), ("site_id", L), ("child_id", L), ("name", S)),
    "child_scheduled_days": _struct(("id", L), ("site_id", L), ("child_id", L),
                                    ("day_of_week", I)),
    "attendance": _struct(("id", L), ("site_id", L), ("child_id", L), ("date", D),
                          ("checked_in_at", TS), ("checked_out_at", TS)),
    "staff": _struct(("id", L), ("site_id", L), ("first_name", S), ("last_name", S),
                     ("dob", D), ("phone", S), ("email", S), ("job_title", S),
                     ("qualifications", S), ("access_ni_number", S),
                     ("access_ni_issue_date", D), ("access_ni_expiry_date", D),
                     ("access_ni_status", S), ("is_active", B), ("created_at", TS)),
    "staff_availability": _struct(("id", L), ("site_id", L), ("staff_id", L),
                                  ("day_of_week", I)),
    "rota_entries": _struct(("id", L), ("site_id", L), ("staff_id", L), ("room_id", L),
                            ("date", D), ("shift", S)),
    # Inputs that are not part of the stored snapshot.
    "room_moves": _struct(("id", L), ("site_id", L), ("child_id", L), ("from_room_id", L),
                          ("to_room_id", L), ("moved_at", TS)),
    "checkin_events": _struct(("seq", L), ("site_id", L), ("child_id", L), ("kind", S),
                              ("ts", TS), ("received_at", TS)),
    "placement_requests": _struct(("request_id", L), ("site_id", L), ("dob", D),
                                  ("start_date", D), ("child_id", L), ("requested_at", TS)),
    "child_records": _struct(("seq", L), ("action", S), ("id", L), ("site_id", L),
                             ("first_name", S), ("last_name", S), ("dob", D),
                             ("start_date", D), ("room_id", L), ("allergies", S),
                             ("medical_notes", S),
                             ("emergency_contacts", T.ArrayType(CONTACT, True)),
                             ("authorised_pickups", T.ArrayType(PICKUP, True)),
                             ("scheduled_days", T.ArrayType(I, True)),
                             ("override_name", S), ("submitted_at", TS)),
}

# The nine stored tables of a snapshot, in dependency order.
SNAPSHOT_TABLES = ("rooms", "children", "emergency_contacts", "authorised_pickups",
                   "child_scheduled_days", "attendance", "staff", "staff_availability",
                   "rota_entries")

# Columns the source schema declares NOT NULL, per stored table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "rooms": ("id", "name", "max_capacity"),
    "children": ("id", "first_name", "last_name", "dob", "is_active", "created_at"),
    "emergency_contacts": ("id", "child_id", "name", "relationship", "phone", "priority"),
    "authorised_pickups": ("id", "child_id", "name"),
    "child_scheduled_days": ("id", "child_id", "day_of_week"),
    "attendance": ("id", "child_id", "date"),
    "staff": ("id", "first_name", "last_name", "access_ni_status", "is_active", "created_at"),
    "staff_availability": ("id", "staff_id", "day_of_week"),
    "rota_entries": ("id", "staff_id", "room_id", "date", "shift"),
}

# Daily fact tables, stored partitioned by date.
DATE_PARTITIONED = ("attendance", "rota_entries")

# Staff staff-form fields a staff update overwrites, in form order.
STAFF_EDITABLE = ("first_name", "last_name", "dob", "phone", "email", "job_title",
                  "qualifications", "access_ni_number", "access_ni_issue_date",
                  "access_ni_expiry_date", "access_ni_status")
# Child-form fields a child update overwrites.
CHILD_EDITABLE = ("first_name", "last_name", "dob", "start_date", "room_id", "allergies",
                  "medical_notes")

STAFF_RECORD = _struct(("seq", L), ("id", L), ("site_id", L),
                       *[(c, SCHEMAS["staff"][c].dataType) for c in STAFF_EDITABLE],
                       ("availability", T.ArrayType(I, True)))
