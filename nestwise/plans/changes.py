"""Change-batch jobs over a stored snapshot.

Each job applies a batch to the snapshot, writes the changed tables as a new
version under ``out`` (default: a fresh folder under the session's
checkpoint root) and returns the batch's result rows.  Refused records are
written beside the version with the rule or reason they broke.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.operators import changes as ch
from nestwise.operators.records import staff_profiles
from nestwise.plans import AS_OF
from nestwise.session import scratch_dir
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import load_tables, write_snapshot


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def write_change(spark: SparkSession, change: ch.Change, path: str, out: str | None,
                 job: str) -> dict[str, str]:
    """Write a change's tables as a new version and its rejects beside it."""
    out = out or scratch_dir(spark, job)
    manifest = write_snapshot(spark, change.tables, out, base=path)
    if change.rejects is not None:
        # One folder per batch: an earlier batch's rejects stay.
        change.rejects.write.parquet(f"{out}/_rejects/{job}/{uuid.uuid4().hex}")
    return manifest


def add_children(spark: SparkSession, path: str, out: str | None = None,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Insert children from saved 'add' forms whose id is new (highest seq per id), split
    into child, contact, pickup and schedule rows."""
    db = load_tables(spark, path)
    change = ch.add_children(db, db["child_records"], now or _now())
    write_change(spark, change, path, out, "add_children")
    return change.result


def update_children(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply saved 'update' forms of existing children (highest seq per id)."""
    db = load_tables(spark, path)
    change = ch.update_children(db, db["child_records"])
    write_change(spark, change, path, out, "update_children")
    return change.result


def screen_admissions(spark: SparkSession, path: str, as_of: _dt.date = AS_OF,
                      out: str | None = None) -> DataFrame:
    """Screen saved forms; accepted and rejected records are written apart."""
    db = load_tables(spark, path)
    screened = ch.screen_admissions(db["child_records"], db["rooms"], db["children"], as_of)
    out = out or scratch_dir(spark, "screen_admissions")
    screened.write.mode("overwrite").parquet(f"{out}/screened")
    forms = db["child_records"].join(screened.select("seq", "accepted", "reason"), "seq")
    forms.where("accepted").drop("accepted", "reason").write.mode("overwrite") \
        .parquet(f"{out}/accepted")
    forms.where(~F.col("accepted")).drop("accepted").write.mode("overwrite") \
        .parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/screened").select(
        "seq", "id", "verdict", "accepted", "reason")


def admissions_intake(spark: SparkSession, path: str, as_of: _dt.date = AS_OF,
                      out: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Screen every form against the input snapshot, then apply accepted adds and updates as
    if one by one in seq order."""
    db = load_tables(spark, path)
    change = ch.admissions_intake(db, db["child_records"], as_of, now or _now())
    write_change(spark, change, path, out, "admissions_intake")
    return change.result


def check_in(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Upsert check-ins on (child_id, date): the in-time becomes the latest (highest seq)
    check-in; an existing row keeps its id and out-time."""
    db = load_tables(spark, path)
    change = ch.check_in(db["attendance"], db["checkin_events"], db["children"])
    write_change(spark, change, path, out, "check_in")
    return change.result


def check_out(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Set the out-time of existing rows to the latest (highest seq) check-out of that
    child-day; days without a row change nothing."""
    db = load_tables(spark, path)
    change = ch.check_out(db["attendance"], db["checkin_events"])
    write_change(spark, change, path, out, "check_out")
    return change.result


def add_staff(spark: SparkSession, path: str, forms: DataFrame, out: str | None = None,
              now: _dt.datetime | None = None) -> DataFrame:
    """Insert staff members from staff forms, with their available weekdays."""
    change = ch.add_staff(load_tables(spark, path), forms, now or _now())
    write_change(spark, change, path, out, "add_staff")
    return change.result


def update_staff(spark: SparkSession, path: str, forms: DataFrame,
                 out: str | None = None) -> DataFrame:
    """Overwrite the editable fields of existing staff from staff forms."""
    change = ch.update_staff(load_tables(spark, path), forms)
    write_change(spark, change, path, out, "update_staff")
    return change.result


def staff_intake(spark: SparkSession, path: str, forms: DataFrame, out: str | None = None,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Apply new staff, edits and leavers in one batch; returns the outcome of each form and
    the person as stored after the batch (NULL if there is none)."""
    out = out or scratch_dir(spark, "staff_intake")
    change = ch.staff_intake(load_tables(spark, path), forms, now or _now())
    write_change(spark, change, path, out, "staff_intake")
    after = load_tables(spark, out)
    people = staff_profiles(after["staff"], after["staff_availability"]).select(
        F.col("id").alias("staff_id"), "site_id", "phone", "access_ni_status", "is_active",
        "available_days")
    return change.result.join(people, "staff_id", "left").select(
        "staff_id", "action", "outcome", "reason", "site_id", "phone", "access_ni_status",
        "is_active", "available_days")


def _replace(spark: SparkSession, path: str, out: str | None, job: str, name: str,
             table: DataFrame) -> DataFrame:
    """Save one changed table as a new version and read it back."""
    manifest = write_change(spark, ch.Change({name: table}, None, table), path, out, job)
    return spark.read.schema(SCHEMAS[name]).parquet(manifest[name])


def deactivate(spark: SparkSession, path: str, name: str, ids: DataFrame,
               out: str | None = None) -> DataFrame:
    """Mark children or staff (``name`` is the table) with the given ids as
    left; returns the changed table."""
    table = ch.deactivate(load_tables(spark, path)[name], ids)
    return _replace(spark, path, out, f"deactivate_{name}", name, table)


def move_to_room(spark: SparkSession, path: str, moves: DataFrame,
                 out: str | None = None) -> DataFrame:
    """Move children to other rooms; returns the changed children table."""
    table = ch.move_to_room(load_tables(spark, path)["children"], moves)
    return _replace(spark, path, out, "move_to_room", "children", table)


def change_rota(spark: SparkSession, path: str, assignments: DataFrame | None = None,
                removals: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Apply assignments as upserts, then removals by id; returns the changed
    rota table."""
    db = load_tables(spark, path)
    rota = db["rota_entries"]
    if assignments is not None:
        rota = ch.assign_rota(rota, db["rooms"], assignments)
    if removals is not None:
        rota = ch.unassign_rota(rota, removals)
    return _replace(spark, path, out, "change_rota", "rota_entries", rota)
