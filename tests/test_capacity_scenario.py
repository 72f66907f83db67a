"""Hand-traced results for the small nursery in ``scenario``."""

from __future__ import annotations

import datetime as dt

from nestwise.operators import calendar as cal
from nestwise.operators import capacity as cap
from nestwise.operators import progression as prog
from scenario import AS_OF, requests, scenario

D = dt.date
CASES = [  # request_id, dob, start_date, verdict, room_id, next_available, first_conflict
    (1, D(2025, 6, 1), None, "blocked", 1, D(2026, 6, 1), None),
    (3, D(2023, 8, 1), D(2026, 4, 10), "warning", 2, None, D(2026, 6, 1)),
    (5, D(2023, 9, 1), D(2026, 4, 10), "warning", 2, None, D(2026, 6, 1)),
    (6, D(2026, 6, 1), D(2026, 5, 1), "ineligible", None, None, None),
    (7, D(2026, 6, 1), D(2026, 7, 1), "blocked", 1, D(2026, 8, 10), None),
    (8, D(2022, 12, 1), None, "blocked", 3, D(2026, 9, 1), None),
    (9, D(2022, 12, 1), D(2026, 9, 1), "ok", 3, None, None),
]


def _verdicts(spark, db, cases):
    req = requests(spark, [(c[0], c[1], c[2], None) for c in cases])
    out = cap.placement_verdicts(req, db["rooms"], db["children"], AS_OF)
    return {r["request_id"]: r for r in out.collect()}


def test_stored_headcounts(spark):
    db = scenario(spark)
    counts = {r["room_id"]: r["count"] for r in db["children"].groupBy("room_id").count().collect()}
    assert counts == {1: 14, 2: 19, 3: 16}


def test_placement_verdicts(spark):
    got = _verdicts(spark, scenario(spark), CASES)
    for rid, _, _, verdict, room, nxt, first in CASES:
        row = got[rid]
        assert (row["verdict"], row["room_id"], row["next_available"], row["first_conflict"]) \
            == (verdict, room, nxt, first), rid
    assert got[3]["conflicts"] == 1 and got[5]["conflicts"] == 1


def test_conflict_names_the_mover(spark):
    db = scenario(spark)
    req = requests(spark, [(3, D(2023, 8, 1), D(2026, 4, 10), None)])
    c = cap.capacity_at_start(req, db["rooms"], db["children"], AS_OF)
    rows = cap.future_conflicts(c, db["children"], db["rooms"], AS_OF).collect()
    assert [(r["mover_child_id"], r["reason"]) for r in rows] == [
        (13, "Room will be full when Grace Child must move in (2026-06-01)")]
    after = c.collect()[0]
    assert (after["after"], after["leavers"], after["blocked"]) == (20, 0, False)


def test_leaver_offsets_mover_once_grace_child_left(spark):
    got = _verdicts(spark, scenario(spark, drop_ids={13}),
                    [(5, D(2023, 9, 1), D(2026, 4, 10), "ok", 2, None, None)])
    assert got[5]["verdict"] == "ok"


def test_editing_a_stored_child_excludes_them_from_the_count(spark):
    db = scenario(spark)
    req = requests(spark, [(1, D(2025, 6, 1), None, 5), (2, D(2025, 6, 1), None, None)])
    c = {r["request_id"]: r for r in cap.capacity_at_start(req, db["rooms"], db["children"],
                                                           AS_OF).collect()}
    assert c[1]["after"] == 14 and c[2]["after"] == 15


def test_grace_list(spark):
    db = scenario(spark)
    got = {r["child_id"]: (r["deadline"], r["next_room_name"], r["next_room_id"])
           for r in prog.grace_eligible(db["children"], db["rooms"], AS_OF).collect()}
    assert got == {
        13: (D(2026, 6, 1), "Toddlers", 2), 33: (D(2026, 8, 10), "Toddlers", 2),
        32: (D(2026, 8, 10), "Pre-School", 3), 40: (D(2026, 5, 1), "After School", 4),
        41: (D(2026, 6, 1), "After School", 4), 42: (D(2026, 7, 1), "After School", 4),
        43: (D(2026, 8, 1), "After School", 4)}


def test_calendar_counts(spark):
    db = scenario(spark)
    expected = {D(2026, 4, 10): (12, 20, 17, 0), D(2026, 8, 31): (12, 12, 25, 0),
                D(2026, 9, 1): (0, 0, 0, 0), D(2026, 9, 2): (12, 11, 18, 8)}
    out = cal.calendar_counts(db["rooms"], db["children"], db["child_scheduled_days"],
                              [(D(2026, 4, 10), D(2026, 4, 10)), (D(2026, 8, 31), D(2026, 9, 2))])
    got = {}
    for r in out.collect():
        got.setdefault(r["date"], [0] * 4)[r["room_id"] - 1] = r["expected"]
    assert {k: tuple(v) for k, v in got.items()} == expected


def test_roster_matches_calendar_and_labels(spark):
    db = scenario(spark)
    day = D(2026, 9, 2)
    roster = cal.room_roster(db["rooms"], db["children"], db["child_scheduled_days"], day, day)
    after_school = {r["child_id"]: r["age_label"] for r in roster.where("room_id = 4").collect()}
    assert sorted(after_school) == [34, 40, 41, 42, 43, 44, 45, 46]
    assert after_school[34] == "4y 4mo"
    counts = {r["room_id"]: r["count"] for r in roster.groupBy("room_id").count().collect()}
    assert counts == {1: 12, 2: 11, 3: 18, 4: 8}


def test_calendar_can_respect_start_dates(spark):
    db = scenario(spark)
    day = D(2026, 4, 10)
    args = (db["rooms"], db["children"], db["child_scheduled_days"])
    plain = {r["room_id"]: r["expected"] for r in cal.calendar_counts(*args, [(day, day)]).collect()}
    later = {r["room_id"]: r["expected"]
             for r in cal.calendar_counts(*args, [(day, day)], respect_start_date=True).collect()}
    assert plain[2] == 20 and later[2] == 19
    roster = cal.room_roster(*args, day, day, respect_start_date=True)
    assert roster.where("room_id = 2").count() == 19
    may = D(2026, 5, 1)
    after = {r["room_id"]: r["expected"]
             for r in cal.calendar_counts(*args, [(may, may)], respect_start_date=True).collect()}
    assert after == {r["room_id"]: r["expected"]
                     for r in cal.calendar_counts(*args, [(may, may)]).collect()}
