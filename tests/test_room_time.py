"""Questions about rooms over time, each against a plain version that looks at
every minute, day, date or pair."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestwise.operators import capacity, stays
from nestwise.operators.risk import count_distribution
from nestwise.plans import progression
from nestwise.plans import capacity as capacity_plans
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import load_tables

DAY = dt.date(2026, 3, 2)
RATIO = {"under_2s": 3, "two_to_three": 4, "three_plus": 8}
HOURS = {"morning": (8, 13), "afternoon": (13, 18), "fullday": (8, 18)}


def at(minutes, day=DAY):
    return dt.datetime.combine(day, dt.time(0), dt.timezone.utc) + dt.timedelta(minutes=minutes)


def table(spark, name, rows):
    columns = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def small(spark):
    """Two rooms and two days of invented visits, some of them odd."""
    rng = random.Random(11)
    kids = [dict(id=k, site_id=1, first_name="A", last_name="B", dob=dt.date(2024, 1, 1),
                 room_id=1 + k % 2, is_active=k != 5, created_at=at(0)) for k in range(24)]
    visits = []
    for k in range(60):
        day = DAY + dt.timedelta(days=rng.randrange(2))
        arrived = rng.choice([None, *[rng.randrange(450, 1100) for _ in range(9)]])
        left = rng.choice([None, rng.randrange(430, 1150), rng.randrange(600, 1700)])
        visits.append(dict(id=k, site_id=1, child_id=rng.randrange(26), date=day,
                           checked_in_at=None if arrived is None else at(arrived, day),
                           checked_out_at=None if left is None else at(left, day)))
    duties = [dict(id=k, site_id=1, staff_id=k, room_id=1 + rng.randrange(2),
                   date=DAY + dt.timedelta(days=rng.randrange(2)), shift=rng.choice(list(HOURS)))
              for k in range(7)]
    rooms = [dict(id=1, site_id=1, name="Babies", max_capacity=9, age_group="under_2s"),
             dict(id=2, site_id=1, name="Toddlers", max_capacity=9, age_group="two_to_three")]
    moves = [dict(id=k, site_id=1, child_id=rng.randrange(24), from_room_id=rng.choice([1, 2, None]),
                  to_room_id=1, moved_at=at(700, DAY + dt.timedelta(days=rng.randrange(4))))
             for k in range(12)]
    return dict(kids=kids, visits=visits, duties=duties, rooms=rooms, moves=moves)


def minutes_in(visit):
    """The minutes of the first day and after in which a visit lasts."""
    if visit["checked_in_at"] is None:
        return range(0)
    out = visit["checked_out_at"]
    if out is None or out < visit["checked_in_at"]:
        out = at(18 * 60, visit["date"])
    return range(*(int((t - at(0)).total_seconds()) // 60 for t in (visit["checked_in_at"], out)))


def test_breach_periods_equal_a_check_of_every_minute(spark, small):
    found = stays.ratio_breach_periods(
        table(spark, "rooms", small["rooms"]), table(spark, "children", small["kids"]),
        table(spark, "attendance", small["visits"]), table(spark, "rota_entries", small["duties"]),
        DAY, DAY + dt.timedelta(days=1)).collect()
    room_of = {k["id"]: k["room_id"] for k in small["kids"] if k["is_active"]}
    here, staff = defaultdict(set), Counter()
    for v in small["visits"]:
        for m in minutes_in(v):
            if v["child_id"] in room_of:
                here[room_of[v["child_id"]], m].add(v["child_id"])
    for e in small["duties"]:
        begin, end = HOURS[e["shift"]]
        for m in range(begin * 60, end * 60):
            staff[e["room_id"], m + 1440 * (e["date"] - DAY).days] += 1
    expected = []
    for room in small["rooms"]:
        missing = [-(-len(here[room["id"], m]) // RATIO[room["age_group"]]) - staff[room["id"], m]
                   for m in range(3 * 1440)]
        for short, run in itertools.groupby(range(len(missing)), lambda m: missing[m] > 0):
            run = list(run)
            if short:
                expected.append((room["id"], run[0], run[-1] + 1,
                                 max(len(here[room["id"], m]) for m in run),
                                 max(missing[m] for m in run)))
    got = [(r.room_id, *[int((t.astimezone(dt.timezone.utc) - at(0)).total_seconds()) // 60
                         for t in (r.starts_at, r.ends_at)], r.max_children, r.max_missing)
           for r in found]
    assert len(expected) > 3 and sorted(got) == sorted(expected)


def test_contacts_equal_a_check_of_every_minute(spark, small):
    last = DAY + dt.timedelta(days=1)
    cases = spark.createDataFrame([(k,) for k in (1, 2, 3, 3, 5, 99)], "child_id long")
    found = stays.contact_trace(cases, table(spark, "attendance", small["visits"]),
                                table(spark, "children", small["kids"]),
                                table(spark, "room_moves", small["moves"]), DAY, last).collect()

    def room_on(child, day):
        later = sorted(((m["moved_at"], m["id"]), m["from_room_id"] or 0) for m in small["moves"]
                       if m["child_id"] == child and m["moved_at"].date() > day)
        if later:
            return later[0][1]
        return next((k["room_id"] for k in small["kids"] if k["id"] == child), 0)

    where = {}
    for v in sorted((v for v in small["visits"] if len(minutes_in(v))),
                    key=lambda v: (v["checked_in_at"], minutes_in(v)[-1], v["date"])):
        for m in minutes_in(v):
            where.setdefault((v["child_id"], m), (room_on(v["child_id"], v["date"]), v["date"]))
    expected = defaultdict(list)
    for (child, m), (room, day) in where.items():
        for other in range(26):
            if child in (1, 2, 3, 5) and other != child and room and \
                    where.get((other, m), (0,))[0] == room:
                expected[child, other].append(day)
    assert expected and {(r.case_id, r.contact_id): (r.minutes, r.last_date) for r in found} == \
        {pair: (len(days), max(days)) for pair, days in expected.items()}


def test_offers_equal_a_verdict_for_every_date(spark, data_root):
    path, as_of, end = f"{data_root}/sf0.01", dt.date(2026, 4, 10), dt.date(2028, 4, 10)
    db = load_tables(spark, path)
    dates = F.sequence(F.greatest("start_date", F.lit(as_of)), F.lit(end), F.expr("interval 1 day"))
    tried = db["placement_requests"].where(F.coalesce("start_date", F.lit(as_of)) <= F.lit(end)) \
        .withColumn("start_date", F.explode(dates)) \
        .withColumn("request", F.col("request_id")) \
        .withColumn("request_id", F.col("request") * 1000 + F.datediff("start_date", F.lit(as_of)))
    verdicts = capacity.placement_verdicts(tried, db["rooms"], db["children"], as_of) \
        .join(tried.select("request_id", "request", "start_date"), "request_id")
    day = F.struct("start_date", "room_id")
    plain = {r.request: (r.open, r.clear) for r in verdicts.groupBy("request").agg(
        F.min(F.when(F.col("verdict").isin("ok", "warning"), day)).alias("open"),
        F.min(F.when(F.col("verdict") == "ok", day)).alias("clear")).collect()}
    found = capacity_plans.start_date_offers(spark, path).collect()
    assert len(found) == db["placement_requests"].count()
    for r in found:
        first, clear = plain.get(r.request_id, (None, None))
        assert (r.first_open, r.open_room_id) == (tuple(first) if first else (None, None))
        assert (r.first_clear, r.clear_room_id) == (tuple(clear) if clear else (None, None))


def roll(day, months):
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1) + dt.timedelta(days=day.day - 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_move_plan_equals_playing_every_day(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    db = load_tables(spark, path)
    chain = ["Babies", "Toddlers", "Pre-School", "After School"]
    rooms = {r.id: r for r in db["rooms"].collect()}
    kids = {k.id: k for k in db["children"].where("is_active").collect() if k.room_id in rooms}
    room_of = {k: kid.room_id for k, kid in kids.items()}
    heads = Counter(room_of.values())
    target = {}
    for r in rooms.values():
        target[r.site_id, r.name] = min(r.id, target.get((r.site_id, r.name), r.id))

    def due(dob, name):
        if name == "Pre-School":
            return dt.date(dob.year + 4, 9, 1) if (dob.month, dob.day) <= (7, 1) else None
        return roll(dob, {"Babies": 24, "Toddlers": 36}[name])

    first, last = dt.date(2026, 4, 10), dt.date(2028, 4, 10)
    plan = {}

    def next_move(child):
        name = rooms[room_of[child]].name
        if name not in chain[:3]:
            return None
        to = target.get((kids[child].site_id, chain[chain.index(name) + 1]))
        day = due(kids[child].dob, name)
        if to is None or day is None or day > last:
            return None
        deadline = day if name == "Pre-School" else roll(day, 4)
        plan.setdefault((child, to), [kids[child].site_id, room_of[child], day, deadline, None])
        return day, child, to

    changed = True
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        moved = set()
        # Nothing can happen on a day on which nobody is due or moved before.
        while changed or any(p[2] == day for p in plan.values()):
            ready = [m for m in (next_move(c) for c in kids if c not in moved)
                     if m and m[0] <= day and heads[m[2]] < rooms[m[2]].max_capacity]
            if not ready:
                break
            _, child, to = min(ready)
            heads[room_of[child]] -= 1
            heads[to] += 1
            plan[child, to][4] = day
            room_of[child] = to
            moved.add(child)
        changed = bool(moved)
        for child in moved:
            next_move(child)
    found = progression.room_move_plan(spark, path).collect()
    assert {(r.child_id, r.to_room_id): [r.site_id, r.from_room_id, r.due_on, r.deadline, r.moved_on]
            for r in found} == plan
    assert len(found) == len(plan) and any(p[4] for p in plan.values())


def test_distribution_equals_all_outcomes():
    chances = np.array([0.0, 0.25, 0.5, 0.9, 1.0])
    children = np.array([2, 3, 1, 4, 2])
    each = np.repeat(chances, children)
    expected = np.zeros(13)
    for outcome in itertools.product((0, 1), repeat=12):
        expected[sum(outcome)] += np.prod(np.where(outcome, each, 1 - each))
    assert np.allclose(count_distribution(chances, children, 13), expected, atol=1e-15)
    assert np.allclose(count_distribution(chances, children, 5), expected[:5], atol=1e-15)
