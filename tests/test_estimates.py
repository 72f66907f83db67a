"""Queries checked by tolerance, brute force or property rather than by
exact reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest

from support import CREATED_UTC, assert_same_rows, duck
from nestwise.operators import attendance as att
from nestwise.operators import capacity as cap
from nestwise.operators import forecast as forecast_models
from nestwise.operators import quality
from nestwise.plans import events, forecast, jobs, progression
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import load_tables
from nestwise.streaming import events as ev


def test_absence_forecast_beats_own_share(spark, data_root):
    path = f"{data_root}/sf0.01"
    pred = forecast.absence_forecast(spark, path).toPandas()
    base = duck(path, """
        WITH days AS (SELECT CAST(x AS DATE) d FROM range(DATE '2025-10-13', DATE '2026-03-14', INTERVAL 1 DAY) t(x)),
        s AS (SELECT c.id, d.d FROM children c JOIN child_scheduled_days s ON s.child_id = c.id
              JOIN days d ON isodow(d.d) = s.day_of_week
              WHERE c.is_active AND d.d >= c.dob AND (c.start_date IS NULL OR d.d >= c.start_date))
        SELECT s.id AS child_id, avg(CASE WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.child_id = s.id
               AND a.date = s.d AND a.checked_in_at IS NOT NULL) THEN 1.0 ELSE 0.0 END) AS share
        FROM s GROUP BY s.id""")
    m = pred.merge(base, on="child_id", how="left")
    m["share"] = m["share"].fillna(0.9)
    y = m["attended"].astype(float)
    assert m["p_attend"].between(0, 1).all()
    assert ((m["p_attend"] - y) ** 2).mean() <= ((m["share"] - y) ** 2).mean() + 0.005


def test_absence_forecast_of_one_child_over_a_long_register(spark):
    """Made-up child 1 comes on Mondays only, from its start date on; child 2
    starts within the forecast and has no past."""
    first, start, end = dt.date(2025, 1, 6), dt.date(2026, 3, 16), dt.date(2026, 3, 27)
    begins = {1: dt.date(2025, 3, 5), 2: dt.date(2026, 3, 25)}
    kids = spark.createDataFrame(
        [(i, 0, "Made", "Up", dt.date(2024, 1, 1), day, None, None, None, True, CREATED_UTC)
         for i, day in begins.items()], SCHEMAS["children"])
    plan = spark.createDataFrame([(i, w) for i in begins for w in (1, 3)],
                                 "child_id long, day_of_week int")
    days = [first + dt.timedelta(n) for n in range((end - first).days + 1)]
    mondays = [x for x in days if x.weekday() == 0]
    came = spark.createDataFrame([(1, x, CREATED_UTC) for x in mondays * 2],
                                 "child_id long, date date, checked_in_at timestamp")
    got = {(r["child_id"], r["date"]): r for r in
           forecast_models.absence_forecast(kids, plan, came, first, start, end).collect()}
    due = {(i, x) for i, day in begins.items() for x in days
           if x >= max(day, start) and x.weekday() in (0, 2)}
    assert set(got) == due
    assert all(r["attended"] == (i == 1 and x.weekday() == 0) for (i, x), r in got.items())
    past = [x for x in days if begins[1] <= x < start and x.weekday() in (0, 2)]
    n, a = len(past), sum(x.weekday() == 0 for x in past)
    c = (a + 2 * a / n) / (n + 2)
    # The held-out weeks follow the weekdays, so only the weekday's rate counts.
    assert got[1, dt.date(2026, 3, 16)]["p_attend"] == pytest.approx((a + 4 * c) / (a + 4))
    assert got[1, dt.date(2026, 3, 18)]["p_attend"] == pytest.approx(4 * c / (n - a + 4))
    assert got[2, dt.date(2026, 3, 25)]["p_attend"] == pytest.approx(0.9)


@pytest.mark.parametrize("block_size", [4096, 3])
def test_waitlist_against_sequential_scan(spark, data_root, block_size):
    path = f"{data_root}/sf0.1"
    db = load_tables(spark, path)
    got = {r["request_id"]: r for r in cap.waitlist_allocation(
        db["placement_requests"], db["rooms"], db["children"], dt.date(2026, 4, 10),
        block_size=block_size).collect()}
    base = cap.capacity_at_start(db["placement_requests"], db["rooms"], db["children"],
                                 dt.date(2026, 4, 10)).toPandas()
    for _, grp in base.groupby("room_id"):
        taken = 0
        for pos, (_, r) in enumerate(grp.sort_values(["requested_at", "request_id"]).iterrows(), 1):
            row = got[r["request_id"]]
            ok = r["effective"] + taken <= r["max_capacity"]
            assert (row["position"], row["accepted"], row["places_taken_before"]) == (pos, ok, taken)
            taken += ok


def test_duplicate_children_ignore_case_and_spacing(spark):
    # Made-up children for the test.
    rows = [(1, 0, "Ana", "Lee", dt.date(2024, 1, 1)), (2, 0, " ana ", "LEE", dt.date(2024, 1, 1)),
            (3, 0, "Ana", "  Lee", dt.date(2024, 1, 1)), (4, 0, "Ána", "Lee", dt.date(2024, 1, 1)),
            (5, 1, "Ana", "Lee", dt.date(2024, 1, 1)), (6, 0, "Ana", "Lee", dt.date(2024, 1, 2))]
    kids = spark.createDataFrame(
        [(i, s, f, l, d, None, None, None, None, True, CREATED_UTC) for i, s, f, l, d in rows],
        SCHEMAS["children"])
    got = sorted((r["id_a"], r["id_b"]) for r in quality.duplicate_children(kids).collect())
    assert got == [(1, 2), (1, 3), (2, 3)]


def test_live_status_equals_status_over_merged_register(spark, data_root):
    path = f"{data_root}/sf0.001"
    db = load_tables(spark, path)
    streamed = events.live_room_status_stream(spark, path, out=tempfile.mkdtemp(prefix="live-"))
    e = db["checkin_events"]
    latest = e.agg({"ts": "max"}).first()[0].replace(tzinfo=dt.timezone.utc)
    merged = ev.merge_into_attendance(db["attendance"], ev.fold_days(ev.distinct_events(e)),
                                      db["children"])
    expected = att.room_status(db["rooms"], db["children"], merged, db["rota_entries"], latest)
    assert_same_rows(streamed, expected.toPandas())


def test_calendar_publish_is_the_whole_horizon(spark, data_root):
    path = f"{data_root}/sf0.001"
    pub = jobs.calendar_publish(spark, path, out=tempfile.mkdtemp(prefix="pub-"))
    span = progression.calendar_occupancy(spark, path, dt.date(2026, 4, 6), dt.date(2028, 4, 28))
    assert pub.count() == span.count()
    assert pub.agg({"date": "max"}).first()[0] == dt.date(2028, 4, 28)
    first = progression.calendar_outlook(spark, path, weeks_ahead=[52])
    assert_same_rows(first, pub.where("date between '2027-04-05' and '2027-04-30'").toPandas())


def test_calendar_accuracy_counts_checked_in_children(spark, data_root):
    path = f"{data_root}/sf0.01"
    acc = forecast.calendar_accuracy(spark, path).toPandas()
    cal = progression.calendar_occupancy(spark, path, dt.date(2026, 2, 16), dt.date(2026, 4, 10))
    assert len(acc) == cal.count()
    assert (acc["difference"] == acc["present"] - acc["expected"]).all()
    total = duck(path, """SELECT count(*) AS n FROM attendance a JOIN children c ON c.id = a.child_id
                          WHERE c.is_active AND a.checked_in_at IS NOT NULL AND isodow(a.date) <= 5
                            AND a.date BETWEEN DATE '2026-02-16' AND DATE '2026-04-10'""")["n"][0]
    assert 0 < acc["present"].sum() <= total
