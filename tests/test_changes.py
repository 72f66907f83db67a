"""Change batches on hand-made snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nestwise.operators import changes as ch
from nestwise.sources.schema import SCHEMAS
from scenario import AS_OF, scenario

D = dt.date
NOW = dt.datetime(2026, 4, 10, 10, 0, tzinfo=dt.timezone.utc)
T = dt.datetime(2026, 4, 9, 9, 0, tzinfo=dt.timezone.utc)


def _form(seq, action, id_, first="Ada", last="Lane", dob=D(2025, 6, 1), room=1,
          allergies="", contacts=(("Mum", "Mother", "0771", 1),), pickups=("Mum",),
          days=(3, 1), override=None):
    # Made-up child forms for the test.
    return (seq, action, id_, 0, first, last, dob, None, room, allergies, None,
            [dict(name=n, relationship=r, phone=p, priority=pr) for n, r, p, pr in contacts],
            [dict(name=n) for n in pickups], list(days), override, T)


def _records(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["child_records"])


def test_add_children_splits_and_cleans(spark):
    db = scenario(spark)
    recs = _records(spark, [
        _form(1, "add", 100, contacts=(("  \t ", "Aunt", "1", 2), (" Mum ", "Mother", "0771", 1)),
              pickups=("", " Gran "), allergies="  "),
        _form(2, "add", 101, room=999),
        _form(3, "add", 102, first="Old"), _form(4, "add", 102, first="New")])
    change = ch.add_children(db, recs, NOW)
    got = {r["id"]: r for r in change.result.collect()}
    assert sorted(got) == [100, 102]
    assert [c["name"] for c in got[100]["contacts"]] == [" Mum "]
    assert got[100]["pickups"] == [" Gran "] and got[100]["days"] == [1, 3]
    assert got[100]["allergies"] == "  " and got[102]["allergies"] is None
    assert got[102]["first_name"] == "New"
    assert [(r["id"], r["rule"]) for r in change.rejects.collect()] == [(101, "foreign_key")]
    contacts = change.tables["emergency_contacts"]
    assert contacts.count() == 49 + 2
    assert contacts.select("id").distinct().count() == contacts.count()
    assert change.tables["children"].where("id = 100").first()["is_active"] is True


def test_update_children_overwrites_and_replaces_lists(spark):
    db = scenario(spark)
    recs = _records(spark, [_form(1, "update", 5, first="Eve", room=None, days=(2,), pickups=())])
    change = ch.update_children(db, recs)
    kid = change.tables["children"].where("id = 5").first()
    assert (kid["first_name"], kid["room_id"], kid["is_active"]) == ("Eve", None, True)
    assert change.tables["authorised_pickups"].where("child_id = 5").count() == 0
    days = [r["day_of_week"] for r in change.tables["child_scheduled_days"].where("child_id = 5")
            .collect()]
    assert days == [2]
    assert change.tables["child_scheduled_days"].where("child_id = 6").count() == 3


def test_screen_and_intake(spark):
    db = scenario(spark)
    recs = _records(spark, [
        _form(1, "add", 200, first="Zed", last="Ray", override="  zed ray "),   # Babies full, waived
        _form(2, "add", 201, first="Zed", last="Ray", override="zed  ray"),     # not waived
        _form(3, "add", 202, dob=D(2023, 9, 1), days=()),                      # no days
        _form(4, "update", 200, first="Zed", last="Ray", override="Zed Ray"),  # after its add
        _form(5, "add", 200, first="Zed", last="Ray", override="Zed Ray"),     # id now exists
        _form(6, "update", 999, override="Ada Lane")])                         # unknown child
    screen = {r["seq"]: (r["verdict"], r["accepted"], r["reason"])
              for r in ch.screen_admissions(recs, db["rooms"], db["children"], AS_OF).collect()}
    assert screen[1] == ("blocked", True, None)
    assert screen[2] == ("blocked", False, "blocked")
    assert screen[3][1:] == (False, "no_scheduled_days")
    change = ch.admissions_intake(db, recs, AS_OF, NOW)
    out = {r["seq"]: (r["outcome"], r["reason"]) for r in change.result.collect()}
    assert out == {1: ("applied", None), 2: ("rejected", "blocked"),
                   3: ("rejected", "no_scheduled_days"), 4: ("applied", None),
                   5: ("rejected", "id_exists"), 6: ("rejected", "unknown_id")}
    assert change.tables["children"].where("id = 200").count() == 1


def test_rota_upsert_keeps_id_and_is_idempotent(spark):
    rota = spark.createDataFrame([(10, 0, 1, 1, D(2026, 4, 13), "morning")], SCHEMAS["rota_entries"])
    rooms = spark.createDataFrame([(1, 0, "Babies", 12, None), (2, 0, "Toddlers", 20, None)],
                                  SCHEMAS["rooms"])
    batch = spark.createDataFrame([(1, 1, 2, D(2026, 4, 13), "morning"),
                                   (2, 1, 1, D(2026, 4, 14), "fullday")],
                                  "seq long, staff_id long, room_id long, date date, shift string")
    once = ch.assign_rota(rota, rooms, batch)
    twice = ch.assign_rota(once, rooms, batch)
    rows = sorted((r["id"], r["room_id"], r["date"]) for r in once.collect())
    assert rows == [(10, 2, D(2026, 4, 13)), (11, 1, D(2026, 4, 14))]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert ch.unassign_rota(once, spark.createDataFrame([(11,), (11,), (99,)], "id long")).count() == 1


def test_deactivate_is_idempotent(spark):
    kids = scenario(spark)["children"]
    ids = spark.createDataFrame([(3,), (3,), (1000,)], "id long")
    once = ch.deactivate(kids, ids)
    assert once.where(~F.col("is_active")).count() == 1
    assert ch.deactivate(once, ids).where(~F.col("is_active")).count() == 1


def test_check_in_and_out(spark):
    db = scenario(spark)
    def ts(h, m=0):
        return dt.datetime(2026, 4, 10, h, m, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(1, 0, 1, D(2026, 4, 10), ts(8), ts(12))], SCHEMAS["attendance"])
    events = spark.createDataFrame([
        (1, 0, 1, "in", ts(13), ts(13)), (2, 0, 2, "in", ts(9), ts(9)),
        (2, 0, 2, "in", ts(9), ts(10)), (3, 0, 3, "out", ts(15), ts(15)),
        (4, 0, 777, "in", ts(9), ts(9))], SCHEMAS["checkin_events"])
    ins = ch.check_in(stored, events, db["children"])
    got = {r["child_id"]: (r["checked_in_at"], r["checked_out_at"]) for r in ins.result.collect()}
    assert set(got) == {1, 2}
    assert ins.tables["attendance"].where("child_id = 1").first()["id"] == 1
    outs = ch.check_out(ins.tables["attendance"], events)
    assert [r["child_id"] for r in outs.result.collect()] == []


def test_resolve_room_ids(spark):
    from nestwise.operators import upkeep
    rooms = spark.createDataFrame([(1, 0, "Toddlers", 20, None), (2, 0, "Toddlers", 20, None),
                                   (3, 0, "Babies", 12, None), (4, 1, "Babies", 12, None)],
                                  SCHEMAS["rooms"])
    rows = spark.createDataFrame([(10, 0, "Toddlers"), (11, 0, "Babies"), (12, 0, "babies"),
                                  (13, 1, "Babies"), (14, 2, "Babies")],
                                 "child_id long, site_id long, room_name string")
    got = {r["child_id"]: (r["room_id"], r["ambiguous"])
           for r in upkeep.resolve_room_ids(rows, rooms).collect()}
    assert got == {10: (None, True), 11: (3, False), 12: (None, False), 13: (4, False),
                   14: (None, False)}
