"""Staff form batches against the same forms applied one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from nestwise.operators import changes as ch
from nestwise.plans import changes as plans
from nestwise.sources.schema import SCHEMAS, STAFF_EDITABLE, STAFF_RECORD

NOW = dt.datetime(2026, 4, 10, 10, 0, tzinfo=dt.timezone.utc)
FORM = T.StructType([*STAFF_RECORD.fields, T.StructField("action", T.StringType())])
OPTIONAL = {"phone", "email", "job_title", "qualifications", "access_ni_number"}


def form(seq, action, id_, days=(1, 2), site=1, **fields):
    # Made-up staff forms for the test.
    values = {"first_name": "Ada", "last_name": "Lane", "access_ni_status": "clear", "phone": "", **fields}
    return (seq, id_, site, *(values.get(c) for c in STAFF_EDITABLE), list(days), action)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A small snapshot with staff 1 to 4, each available on Mondays."""
    folder = str(tmp_path_factory.mktemp("staff"))
    staff = [dict(id=k, site_id=9, first_name=f"F{k}", last_name="L", phone="1", email="e@x",
                  access_ni_status="clear", is_active=True, created_at=NOW) for k in range(1, 5)]
    columns = SCHEMAS["staff"].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in staff], SCHEMAS["staff"]) \
        .write.parquet(f"{folder}/staff.parquet")
    spark.createDataFrame([(k, 9, k, 1) for k in range(1, 5)], SCHEMAS["staff_availability"]) \
        .write.parquet(f"{folder}/staff_availability.parquet")
    return folder


def people(db):
    days: dict[int, list] = {}
    for r in db["staff_availability"].collect():
        days.setdefault(r["staff_id"], []).append(r["day_of_week"])
    return {r["id"]: (r["site_id"], *(r[c] for c in STAFF_EDITABLE), r["is_active"], sorted(days.get(r["id"], [])))
            for r in db["staff"].collect()}


def one_by_one(state, forms):
    state, outcomes = dict(state), {}
    for seq, id_, site, *fields, days, action in sorted(forms):
        values = dict(zip(STAFF_EDITABLE, fields))
        why = None
        if action != "deactivate":
            if values["first_name"] is None:
                why = "not_null"
            elif values["access_ni_status"] not in ("pending", "clear", "expired") or not set(days) <= set(range(7)):
                why = "check"
            elif len(set(days)) < len(days):
                why = "unique"
        if why is None and (action == "add") == (id_ in state):
            why = "id_exists" if action == "add" else "unknown_id"
        outcomes[seq] = why
        if why is None:
            old = state.get(id_)
            if action == "deactivate":
                state[id_] = (*old[:-2], False, old[-1])
            else:
                kept = [None if c in OPTIONAL and v == "" else v for c, v in values.items()]
                state[id_] = (old[0] if old else site, *kept, old[-2] if old else True, sorted(days))
    return state, outcomes


def test_intake_equals_forms_applied_one_by_one(spark, stored, tmp_path):
    rng = random.Random(8)
    forms = [form(seq, rng.choice(("add", "update", "update", "deactivate")), rng.randrange(1, 12),
                  rng.choice(((1, 2), (), (6, 0), (7,), (3, 3))), rng.randrange(3),
                  first_name=rng.choice(("Bo", "Cy", "Di", None)), email=rng.choice(("", "b@x", None)),
                  access_ni_status=rng.choice(("clear", "pending", "expired", "expiring")))
             for seq in range(90)]
    before = people(plans.load_tables(spark, stored))
    want, outcomes = one_by_one(before, forms)
    out = str(tmp_path / "out")
    got = plans.staff_intake(spark, stored, spark.createDataFrame(forms, FORM), out=out, now=NOW).collect()
    after = plans.load_tables(spark, out)
    assert people(after) == want and len(want) > len(before)
    assert sorted(map(str, (r["reason"] for r in got))) == sorted(map(str, outcomes.values()))
    assert after["staff_availability"].select("id").distinct().count() == after["staff_availability"].count()
    for r in got:
        person = want.get(r["staff_id"])
        assert (r["site_id"], r["is_active"], r["available_days"]) == \
            ((person[0], *person[-2:]) if person else (None, None, None))
    # A second batch leaves the rejects of the first in place.
    plans.staff_intake(spark, out, spark.createDataFrame([form(1, "update", 999)], FORM), out=out, now=NOW)
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/_rejects/staff_intake")
    assert rejects.count() == sum(why is not None for why in outcomes.values()) + 1


def test_add_and_update_staff_store_the_form_values(spark, stored):
    db = plans.load_tables(spark, stored)
    forms = spark.createDataFrame([
        form(1, "", 7, (5, 3), first_name="Old"), form(2, "", 7, (5, 3), first_name="New", job_title=""),
        form(3, "", 2, (4,), email="", job_title="Cook"), form(4, "", 8, (9,))], FORM).drop("action")
    added = ch.add_staff(db, forms, NOW)
    new = people(added.tables)[7]
    assert new[:3] == (1, "New", "Lane") and new[-2:] == (True, [3, 5])
    assert {(r["id"], r["rule"]) for r in added.rejects.collect()} == {(2, "primary_key"), (8, "check")}
    updated = ch.update_staff(db, forms)
    names = dict(zip(("site_id", *STAFF_EDITABLE, "is_active", "days"), people(updated.tables)[2]))
    assert (names["site_id"], names["email"], names["job_title"], names["days"]) == (9, None, "Cook", [4])
    assert people(updated.tables).keys() == {1, 2, 3, 4}
