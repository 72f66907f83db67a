"""Who is still in the building, for a roll call outside."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.operators import attendance as att
from nestwise.operators import records as rec
from nestwise.streaming.events import attendance_from_events


def evacuation_list(db, day: _dt.date) -> DataFrame:
    """Every child that the register or the check-in events of ``day`` show as
    in and not out again, with room, health notes, contacts and pickups.

    Either source is enough, so that nobody is missed, and an id without a
    child record stays on the list (``found`` false) at the site that saw it.
    """
    register = db["attendance"].where(F.col("date") == F.lit(day)).groupBy("child_id").agg(
        F.min("site_id").alias("site_a"), F.max(att.present(db["attendance"])).alias("in_register"))
    today = db["checkin_events"].where(clock.utc_date("ts") == F.lit(day))
    # Which delivery of an event counts depends on all of them, not on today's alone.
    events = db["checkin_events"].join(today.select("seq").distinct(), "seq", "left_semi")
    still_in = attendance_from_events(events).where((F.col("date") == F.lit(day)) & (F.col("status") == "in")) \
        .select("child_id", F.lit(True).alias("in_events"))
    seen = today.groupBy("child_id").agg(F.min("site_id").alias("site_e"))
    inside = register.join(seen, "child_id", "full_outer").join(still_in, "child_id", "left").select(
        "child_id", F.least("site_a", "site_e").alias("seen_at"),
        F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("in_events", F.lit(False)).alias("in_events")).where("in_register OR in_events")

    ids = inside.select("child_id")
    profiles = rec.child_profiles(
        db["children"], db["rooms"], db["emergency_contacts"].join(ids, "child_id", "left_semi"),
        db["authorised_pickups"].join(ids, "child_id", "left_semi"),
        db["child_scheduled_days"].join(ids, "child_id", "left_semi"), day,
        ids.withColumnRenamed("child_id", "id"))
    found = F.col("id").isNotNull()
    return inside.join(profiles, inside["child_id"] == profiles["id"], "left").select(
        "child_id", F.when(found, F.col("site_id")).otherwise(F.col("seen_at")).alias("site_id"),
        found.alias("found"), "in_register", "in_events", "first_name", "last_name", "room_name",
        "allergies", "medical_notes",
        F.coalesce("contacts", F.array().cast(f"array<{rec.CONTACT_TYPE}>")).alias("contacts"),
        F.coalesce("pickups", F.array().cast("array<string>")).alias("pickups"))
