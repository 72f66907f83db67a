"""Change batches: (snapshot, batch of changes) -> new tables.

Plain Parquet tables have no UPDATE or MERGE, so every change is a join of
the old table with the batch followed by writing a new version.  Within a
batch the highest ``seq`` per key wins, which equals applying the changes
one by one in ``seq`` order.  New surrogate ids are the table's current
maximum (a lazy scalar subquery) plus a running count over the new rows,
computed without a global window.

A record that could not be stored (a NOT NULL, CHECK, UNIQUE or foreign
key rule of the source schema would fail) goes whole to a rejects
DataFrame with the rule it broke, and none of its rows are written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.functions import text
from nestwise.functions.windows import prefix_sum_within
from nestwise.session import checkpoint_root
from nestwise.sources.schema import CHILD_EDITABLE, SCHEMAS, STAFF_EDITABLE
from nestwise.streaming.events import distinct_events

CONTACT_FIELDS = ("name", "relationship", "phone", "priority")
STAFF_OPTIONAL_TEXT = ("phone", "email", "job_title", "qualifications", "access_ni_number")


@dataclass
class Change:
    """New versions of the changed tables, the records that were refused,
    and the batch's own result rows."""
    tables: dict[str, DataFrame]
    rejects: DataFrame | None
    result: DataFrame


def latest(df: DataFrame, keys, seq: str = "seq") -> DataFrame:
    """The row with the highest seq per key (map-side combined, so a key
    repeated many times is reduced before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def next_id_base(table: DataFrame) -> Column:
    """Current maximum id of a table (0 when empty), as a scalar subquery."""
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0))


def with_new_ids(rows: DataFrame, table: DataFrame, order_col: str, pos_col: str | None,
                 count_col: str | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Give each new row an id above the table's maximum.

    Without ``pos_col`` every row takes the next id in the order of
    ``order_col`` and then ``ties``.
    With it, rows are items of a parent keyed by ``order_col``: the parent's
    ``count_col`` items are numbered after those of earlier parents, item
    ``pos_col`` (0-based) taking the ``pos``-th of them.
    """
    base = next_id_base(table)
    if pos_col is None:
        numbered = prefix_sum_within(rows, [], order_col, F.lit(1), "_k", inclusive=True, ties=ties)
        return numbered.withColumn("id", base + F.col("_k")).drop("_k")
    parents = rows.select(order_col, count_col).distinct()
    offs = prefix_sum_within(parents, [], order_col, F.col(count_col), "_start", inclusive=False)
    out = rows.join(offs.select(order_col, "_start"), order_col)
    return out.withColumn("id", base + F.col("_start") + F.col(pos_col) + 1).drop("_start")


# ---------------------------------------------------------------- children


def normalise_child_records(records: DataFrame) -> DataFrame:
    """Saved child forms in stored shape: '' becomes NULL in optional fields
    (white space alone is kept), blank contacts and pickups are dropped
    (kept ones untrimmed) and days are sorted."""
    keep_contact = F.filter("emergency_contacts", lambda c: text.has_text(c["name"]))
    keep_pickup = F.filter("authorised_pickups", lambda p: text.has_text(p["name"]))
    return records.select(
        "seq", "action", "id", "site_id", "first_name", "last_name", "dob", "start_date",
        "room_id",
        text.empty_to_null("allergies").alias("allergies"),
        text.empty_to_null("medical_notes").alias("medical_notes"),
        F.coalesce(keep_contact, F.array()).alias("contacts"),
        F.coalesce(F.transform(keep_pickup, lambda p: p["name"]), F.array())
        .cast("array<string>").alias("pickups"),
        F.coalesce(F.array_sort("scheduled_days"), F.array()).cast("array<int>").alias("days"),
        "override_name")


def child_storage_rule(rec: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``rule``: the first schema rule a normalised record would break
    when stored, or NULL."""
    known = rooms.select(F.col("id").alias("_room")).distinct()
    j = rec.join(known, rec["room_id"] == known["_room"], "left")
    bad_contact = F.exists("contacts", lambda c: c["relationship"].isNull() |
                           c["phone"].isNull() | c["priority"].isNull())
    rule = (F.when(F.col("first_name").isNull() | F.col("last_name").isNull() |
                   F.col("dob").isNull() | F.col("site_id").isNull() | bad_contact,
                   F.lit("not_null"))
            .when(F.exists("days", lambda x: x.isNull() | ~x.between(1, 5)), F.lit("check"))
            .when(F.size(F.array_distinct("days")) != F.size("days"), F.lit("unique"))
            .when(F.col("room_id").isNotNull() & F.col("_room").isNull(), F.lit("foreign_key")))
    return j.withColumn("rule", rule).drop("_room")


def _child_lists(rec: DataFrame, db) -> dict[str, DataFrame]:
    """Contact, pickup and schedule rows of normalised records, with new ids."""
    contacts = rec.select(F.col("id").alias("child_id"), "site_id",
                          F.size("contacts").alias("_n"),
                          F.posexplode("contacts").alias("_pos", "c"))
    contacts = with_new_ids(contacts, db["emergency_contacts"], "child_id", "_pos", "_n").select(
        "id", "site_id", "child_id", *[F.col(f"c.{f}").alias(f) for f in CONTACT_FIELDS])
    pickups = rec.select(F.col("id").alias("child_id"), "site_id",
                         F.size("pickups").alias("_n"),
                         F.posexplode("pickups").alias("_pos", "name"))
    pickups = with_new_ids(pickups, db["authorised_pickups"], "child_id", "_pos", "_n").select(
        "id", "site_id", "child_id", "name")
    days = rec.select(F.col("id").alias("child_id"), "site_id", F.size("days").alias("_n"),
                      F.posexplode("days").alias("_pos", "day_of_week"))
    days = with_new_ids(days, db["child_scheduled_days"], "child_id", "_pos", "_n").select(
        "id", "site_id", "child_id", "day_of_week")
    return {"emergency_contacts": contacts, "authorised_pickups": pickups,
            "child_scheduled_days": days}


NESTED_CHILD = ("id", "site_id", *CHILD_EDITABLE, "contacts", "pickups", "days")


def apply_child_forms(db, rec: DataFrame, now: _dt.datetime) -> dict[str, DataFrame]:
    """Store normalised, storable forms: rows with ``_stored`` true overwrite
    the seven editable fields of that child (NULL included; site, active
    flag and creation time kept), the others become new active children.
    Either way the child's contacts, pickups and days are replaced."""
    stored = F.col("_stored")
    upd = rec.where(stored).select("id", *[F.col(c).alias(f"_new_{c}") for c in CHILD_EDITABLE],
                                   F.lit(True).alias("_hit"))
    kids = db["children"].join(upd, "id", "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in CHILD_EDITABLE else F.col(c) for c in SCHEMAS["children"].fieldNames()])
    new = rec.where(~stored).select(
        "id", "site_id", "first_name", "last_name", "dob", "start_date", "room_id", "allergies",
        "medical_notes", F.lit(True).alias("is_active"), clock.ts_literal(now).alias("created_at"))
    # Lists of an updated child are written with the child's stored site.
    sites = db["children"].select("id", F.col("site_id").alias("_site"))
    sited = rec.join(sites, "id", "left").withColumn(
        "site_id", F.when(stored, F.col("_site")).otherwise(F.col("site_id"))).drop("_site")
    lists = _child_lists(sited, db)
    replaced = rec.where(stored).select(F.col("id").alias("child_id"))
    out = {"children": kids.unionByName(new)}
    for name, rows in lists.items():
        out[name] = db[name].join(replaced, "child_id", "left_anti").unionByName(rows)
    return out


def _nested_after(rec: DataFrame, site_from: DataFrame | None = None) -> DataFrame:
    if site_from is not None:
        rec = rec.drop("site_id").join(site_from, "id")
    return rec.select(*NESTED_CHILD)


def add_children(db, records: DataFrame, now: _dt.datetime) -> Change:
    """Insert children from saved 'add' forms whose id is new (highest seq
    per id), split into child, contact, pickup and schedule rows."""
    adds = latest(records.where(F.col("action") == "add"), "id")
    adds = adds.join(db["children"].select("id"), "id", "left_anti")
    rec = child_storage_rule(normalise_child_records(adds), db["rooms"]) \
        .withColumn("_stored", F.lit(False))
    good = rec.where(F.col("rule").isNull())
    return Change(apply_child_forms(db, good, now), rec.where(F.col("rule").isNotNull()),
                  _nested_after(good))


def update_children(db, records: DataFrame) -> Change:
    """Apply saved 'update' forms of existing children (highest seq per id)."""
    ups = latest(records.where(F.col("action") == "update"), "id")
    ups = ups.join(db["children"].select("id"), "id", "left_semi")
    rec = child_storage_rule(normalise_child_records(ups), db["rooms"]) \
        .withColumn("_stored", F.lit(True))
    good = rec.where(F.col("rule").isNull())
    sites = db["children"].select("id", "site_id")
    return Change(apply_child_forms(db, good, _dt.datetime.now(_dt.timezone.utc)),
                  rec.where(F.col("rule").isNotNull()), _nested_after(good, sites))


def override_matches(override: Column, first: Column, last: Column) -> Column:
    """The override names the child: trimmed, any case, inner spaces exact."""
    def clean(x):
        return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(clean(override) == clean(F.concat(first, F.lit(" "), last)), F.lit(False))


def screen_admissions(records: DataFrame, rooms: DataFrame, children: DataFrame,
                      as_of: _dt.date) -> DataFrame:
    """Accept or reject every saved form: blocked or ineligible unless the
    override names the child, else no scheduled days.  Warnings pass."""
    from nestwise.operators.capacity import placement_verdicts
    requests = records.select(
        F.col("seq").alias("request_id"), "site_id", "dob", "start_date",
        F.when(F.col("action") == "update", F.col("id")).alias("child_id"))
    verdicts = placement_verdicts(requests, rooms, children, as_of).select(
        F.col("request_id").alias("seq"), "verdict")
    j = records.select("seq", "id", "first_name", "last_name", "override_name",
                       "scheduled_days").join(verdicts, "seq")
    hard = F.col("verdict").isin("blocked", "ineligible")
    waived = override_matches(F.col("override_name"), F.col("first_name"), F.col("last_name"))
    reason = (F.when(hard & ~waived, F.col("verdict"))
              .when(F.coalesce(F.size("scheduled_days"), F.lit(0)) <= 0,
                    F.lit("no_scheduled_days")))
    return j.select("seq", "id", "verdict", reason.isNull().alias("accepted"),
                    reason.alias("reason"))


def admissions_intake(db, records: DataFrame, as_of: _dt.date, now: _dt.datetime) -> Change:
    """Screen every form against the input snapshot, then apply accepted
    adds and updates as if one by one in seq order.

    Per id the outcome needs only the first applicable add: an add is
    applied if the id is neither stored nor added by an earlier applied
    add; an update is applied once the id exists.  The last applied form of
    an id gives its final fields and lists.
    """
    screened = screen_admissions(records, db["rooms"], db["children"], as_of)
    rec = child_storage_rule(normalise_child_records(records), db["rooms"])
    stored = db["children"].select("id", F.lit(True).alias("_stored"))
    j = rec.join(screened.select("seq", "reason"), "seq").join(stored, "id", "left") \
        .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    ok = F.col("reason").isNull() & F.col("rule").isNull()
    first_add = j.where(ok & (F.col("action") == "add") & ~F.col("_stored")) \
        .groupBy("id").agg(F.min("seq").alias("_first_add"))
    j = j.join(first_add, "id", "left")
    exists_before = F.col("_stored") | F.coalesce(F.col("_first_add") < F.col("seq"), F.lit(False))
    id_reason = (F.when((F.col("action") == "add") & exists_before, F.lit("id_exists"))
                 .when((F.col("action") == "update") & ~exists_before, F.lit("unknown_id")))
    # The outcome of every form is fixed here; cut the lineage so that the
    # writes below do not re-plan the capacity screen.
    checkpoint_root(records.sparkSession)
    outcome = j.withColumn("_why", F.coalesce(F.col("reason"), F.col("rule"), id_reason)) \
        .checkpoint()
    report = outcome.select("seq", "id", "action",
                            F.when(F.col("_why").isNull(), F.lit("applied"))
                            .otherwise(F.lit("rejected")).alias("outcome"),
                            F.col("_why").alias("reason"))
    applied = outcome.where(F.col("_why").isNull())
    final = latest(applied.drop("_why", "reason", "rule", "_first_add"), "id")
    first_site = applied.where(F.col("action") == "add").groupBy("id").agg(
        F.min_by("site_id", "seq").alias("_add_site"))
    final = final.join(first_site, "id", "left").withColumn(
        "site_id", F.when(F.col("_stored"), F.col("site_id"))
        .otherwise(F.coalesce("_add_site", "site_id"))).drop("_add_site")
    tables = apply_child_forms(db, final, now)
    rejects = records.join(report.where(F.col("outcome") == "rejected")
                           .select("seq", "reason"), "seq")
    return Change(tables, rejects, report)


def deactivate(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Soft-delete: is_active false for the given ids; nothing else changes.
    Idempotent, and unknown or repeated ids change nothing more."""
    hit = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    out = table.join(hit, "id", "left")
    return out.withColumn("is_active", F.when(F.col("_hit"), F.lit(False))
                          .otherwise(F.col("is_active"))).select(*table.columns)


def move_to_room(children: DataFrame, moves: DataFrame) -> DataFrame:
    """Set room_id for the moved children (no capacity check).  ``moves``
    holds (child_id, room_id); with a ``seq`` column the highest wins."""
    if "seq" in moves.columns:
        moves = latest(moves, "child_id")
    mv = moves.groupBy("child_id").agg(F.max("room_id").alias("_to")) \
        .withColumnRenamed("child_id", "id").withColumn("_hit", F.lit(True))
    out = children.join(mv, "id", "left")
    return out.withColumn("room_id", F.when(F.col("_hit"), F.col("_to"))
                          .otherwise(F.col("room_id"))).select(*children.columns)


# ------------------------------------------------------------------- staff


def normalise_staff_records(records: DataFrame, *keep: str) -> DataFrame:
    """Staff forms in stored shape: '' becomes NULL in optional text fields.
    ``keep`` names further columns to carry along."""
    cols = [text.empty_to_null(c).alias(c) if c in STAFF_OPTIONAL_TEXT else F.col(c)
            for c in STAFF_EDITABLE]
    return records.select("seq", "id", "site_id", *keep, *cols,
                          F.coalesce("availability", F.array()).cast("array<int>")
                          .alias("availability"))


def staff_storage_rule(rec: DataFrame) -> DataFrame:
    rule = (F.when(F.col("first_name").isNull() | F.col("last_name").isNull() |
                   F.col("access_ni_status").isNull() | F.col("site_id").isNull(),
                   F.lit("not_null"))
            .when(F.exists("availability", lambda x: x.isNull() | ~x.between(0, 6)),
                  F.lit("check"))
            .when(F.size(F.array_distinct("availability")) != F.size("availability"),
                  F.lit("unique")))
    return rec.withColumn("rule", rule)


def _availability_rows(rec: DataFrame, table: DataFrame) -> DataFrame:
    rows = rec.select(F.col("id").alias("staff_id"), "site_id",
                      F.size("availability").alias("_n"),
                      F.posexplode("availability").alias("_pos", "day_of_week"))
    return with_new_ids(rows, table, "staff_id", "_pos", "_n").select(
        "id", "site_id", "staff_id", "day_of_week")


def _staff_view(rec: DataFrame, staff: DataFrame) -> DataFrame:
    from nestwise.operators.records import STAFF_COLUMNS
    days = rec.select("id", F.array_sort("availability").alias("available_days"))
    return staff.join(days, "id").select(*STAFF_COLUMNS, "available_days")


def add_staff(db, records: DataFrame, now: _dt.datetime) -> Change:
    """Insert staff members from staff forms (highest seq per id, new ids
    only) with one availability row per listed day."""
    rec = staff_storage_rule(normalise_staff_records(latest(records, "id")))
    stored = db["staff"].select("id", F.lit("primary_key").alias("_pk"))
    rec = rec.join(stored, "id", "left").withColumn("rule", F.coalesce("rule", "_pk")).drop("_pk")
    good = rec.where(F.col("rule").isNull())
    rows = good.select("id", "site_id", *STAFF_EDITABLE, F.lit(True).alias("is_active"),
                       clock.ts_literal(now).alias("created_at"))
    staff = db["staff"].unionByName(rows)
    avail = db["staff_availability"].unionByName(
        _availability_rows(good, db["staff_availability"]))
    return Change({"staff": staff, "staff_availability": avail},
                  rec.where(F.col("rule").isNotNull()), _staff_view(good, rows))


def update_staff(db, records: DataFrame) -> Change:
    """Overwrite the eleven editable fields of existing staff and replace
    their availability (highest seq per id)."""
    rec = latest(records, "id").join(db["staff"].select("id"), "id", "left_semi")
    rec = staff_storage_rule(normalise_staff_records(rec))
    good = rec.where(F.col("rule").isNull())
    upd = good.select("id", *[F.col(c).alias(f"_new_{c}") for c in STAFF_EDITABLE],
                      F.lit(True).alias("_hit"))
    staff = db["staff"].join(upd, "id", "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in STAFF_EDITABLE else F.col(c) for c in SCHEMAS["staff"].fieldNames()])
    sites = db["staff"].select("id", F.col("site_id").alias("_site"))
    good_sited = good.join(sites, "id").withColumn("site_id", F.col("_site")).drop("_site")
    avail = db["staff_availability"].join(good.select(F.col("id").alias("staff_id")),
                                          "staff_id", "left_anti") \
        .unionByName(_availability_rows(good_sited, db["staff_availability"]))
    return Change({"staff": staff, "staff_availability": avail},
                  rec.where(F.col("rule").isNotNull()), _staff_view(good, staff))


STAFF_STATUSES = ("pending", "clear", "expired")


def staff_intake(db, forms: DataFrame, now: _dt.datetime) -> Change:
    """Apply saved staff forms as if one by one in ``seq`` order: ``action``
    'add', 'update' or 'deactivate', with the columns of a staff form.

    A form is rejected whole if it breaks a storage rule, adds an id that
    exists by then, or changes one that does not.  The result tells the
    outcome of every form; the rejects are the forms themselves, with the
    reason.
    """
    rec = staff_storage_rule(normalise_staff_records(forms, "action"))
    known_status = F.col("access_ni_status").isin(*STAFF_STATUSES)
    rule = F.when(F.col("rule") == "not_null", F.col("rule")).when(~known_status, F.lit("check")) \
        .otherwise(F.col("rule"))
    rec = rec.withColumn("rule", F.when(F.col("action").isin("add", "update"), rule)
                         .when(F.col("action") != "deactivate", F.lit("check"))
                         .when(F.col("action").isNull(), F.lit("not_null")))
    rec = rec.join(db["staff"].select("id", F.lit(True).alias("_stored")), "id", "left")
    is_add = F.col("action") == "add"
    first_add = rec.where(is_add & F.col("rule").isNull() & F.col("_stored").isNull()) \
        .groupBy("id").agg(F.min("seq").alias("_added"), F.min_by("site_id", "seq").alias("_add_site"))
    exists = F.col("_stored").isNotNull() | F.coalesce(F.col("_added") < F.col("seq"), F.lit(False))
    why = F.coalesce("rule", F.when(is_add & exists, F.lit("id_exists"))
                     .when(~is_add & ~exists, F.lit("unknown_id")))
    # The tables below and the report all start from these outcomes.
    checkpoint_root(forms.sparkSession)
    judged = rec.join(first_add, "id", "left").withColumn("reason", why).checkpoint()

    applied = judged.where(F.col("reason").isNull())
    saved = latest(applied.where(F.col("action") != "deactivate"), "id") \
        .withColumn("site_id", F.coalesce("_add_site", "site_id"))
    added = add_staff(db, saved.where(F.col("_stored").isNull()), now).tables
    tables = update_staff(db.with_tables(**added), saved.where(F.col("_stored"))).tables
    left = applied.where(F.col("action") == "deactivate")
    tables["staff"] = deactivate(tables["staff"], left)
    report = judged.select("seq", F.col("id").alias("staff_id"), "action",
                           F.when(F.col("reason").isNull(), F.lit("applied"))
                           .otherwise(F.lit("rejected")).alias("outcome"), "reason")
    rejects = forms.join(judged.where(F.col("reason").isNotNull()).select("seq", "reason"), "seq")
    return Change(tables, rejects, report)


# -------------------------------------------------------------------- rota

ROTA_KEY = ["staff_id", "date", "shift"]


def assign_rota(rota: DataFrame, rooms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Upsert (seq, staff_id, room_id, date, shift) on (staff_id, date,
    shift), highest seq per key: an existing row keeps its id and takes the
    new room; a new key becomes a new row with a new id."""
    room_site = rooms.select(F.col("id").alias("_room"), F.col("site_id").alias("_site"))
    new = latest(assignments, ROTA_KEY).select(*ROTA_KEY, F.col("room_id").alias("_room"), "seq") \
        .join(room_site, "_room", "left")
    j = rota.join(new, ROTA_KEY, "full_outer")
    updated = j.where(F.col("id").isNotNull()).select(
        "id", "site_id", "staff_id", F.coalesce("_room", "room_id").alias("room_id"), "date",
        "shift")
    added = j.where(F.col("id").isNull()).select(
        F.col("_site").alias("site_id"), "staff_id", F.col("_room").alias("room_id"), "date",
        "shift", "seq")
    added = with_new_ids(added, rota, "seq", None).drop("seq")
    return updated.unionByName(added.select(*updated.columns))


def unassign_rota(rota: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete rota rows by id; unknown or repeated ids change nothing more."""
    return rota.join(ids.select("id").distinct(), "id", "left_anti")


def apply_rota_changes(rota: DataFrame, rooms: DataFrame, assignments: DataFrame,
                       removals: DataFrame) -> DataFrame:
    """Assignments as upserts, then removals by id."""
    return unassign_rota(assign_rota(rota, rooms, assignments), removals)


# -------------------------------------------------------------- attendance


def _last_by_key(events: DataFrame, kind: str) -> DataFrame:
    """(child_id, date, ts) of the highest-seq event of a kind per child-day."""
    ev = distinct_events(events).where(F.col("kind") == kind)
    return ev.groupBy("child_id", clock.utc_date("ts").alias("date")).agg(
        F.max_by("ts", "seq").alias("ts"))


def check_in(attendance: DataFrame, events: DataFrame, children: DataFrame) -> Change:
    """Upsert check-ins on (child_id, date): the in-time becomes the latest
    (highest seq) check-in; an existing row keeps its id and out-time."""
    ins = _last_by_key(events, "in").join(
        children.select(F.col("id").alias("child_id"), F.col("site_id").alias("_site")),
        "child_id")
    j = attendance.join(ins.select("child_id", "date", F.col("ts").alias("_in"), "_site"),
                        ["child_id", "date"], "full_outer")
    kept = j.where(F.col("id").isNotNull()).select(
        "id", "site_id", "child_id", "date",
        F.coalesce("_in", "checked_in_at").alias("checked_in_at"), "checked_out_at",
        F.col("_in").isNotNull().alias("_touched"))
    new = j.where(F.col("id").isNull()).select(
        F.col("_site").alias("site_id"), "child_id", "date", F.col("_in").alias("checked_in_at"),
        F.lit(None).cast("timestamp").alias("checked_out_at"))
    new = with_new_ids(new, attendance, "child_id", None, ties=["date"]) \
        .withColumn("_touched", F.lit(True))
    table = kept.unionByName(new.select(*kept.columns))
    result = table.where("_touched").select("child_id", "date", "checked_in_at", "checked_out_at")
    return Change({"attendance": table.drop("_touched")}, None, result)


def check_out(attendance: DataFrame, events: DataFrame) -> Change:
    """Set the out-time of existing rows to the latest (highest seq)
    check-out of that child-day; days without a row change nothing."""
    outs = _last_by_key(events, "out").select("child_id", "date", F.col("ts").alias("_out"))
    j = attendance.join(outs, ["child_id", "date"], "left")
    table = j.select("id", "site_id", "child_id", "date", "checked_in_at",
                     F.coalesce("_out", "checked_out_at").alias("checked_out_at"),
                     F.col("_out").isNotNull().alias("_touched"))
    result = table.where("_touched").select("child_id", "date", "checked_in_at", "checked_out_at")
    return Change({"attendance": table.drop("_touched")}, None, result)
