"""Date terms, labels and the single-room rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import labels
from nestwise.operators import attendance as att
from nestwise.operators import records as rec
from nestwise.sources.schema import SCHEMAS

D = dt.date
NOW = dt.datetime(2026, 4, 10, 10, 0, tzinfo=dt.timezone.utc)
CREATED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _dates(spark, values):
    return spark.createDataFrame([(v,) for v in values], "d date")


def test_hard_deadline_spills_missing_days(spark):
    cases = {D(2024, 2, 29): D(2026, 7, 1), D(2023, 10, 31): D(2026, 3, 3),
             D(2024, 5, 31): D(2026, 10, 1), D(2024, 12, 31): D(2027, 5, 1)}
    rows = _dates(spark, list(cases)).select("d", d.hard("d", 2).alias("h")).collect()
    assert {r["d"]: r["h"] for r in rows} == cases


def test_school_cutoff_is_first_of_july(spark):
    rows = _dates(spark, [D(2022, 7, 1), D(2022, 7, 2), D(2022, 1, 31)]) \
        .select("d", d.school("d").alias("s")).collect()
    assert {r["d"]: r["s"] for r in rows} == {D(2022, 7, 1): D(2026, 9, 1), D(2022, 7, 2): None,
                                               D(2022, 1, 31): D(2026, 9, 1)}


def test_months_ignore_the_day(spark):
    row = _dates(spark, [D(2024, 4, 30)]).select(d.months("d", F.lit(D(2026, 4, 10))).alias("m")) \
        .first()
    assert row["m"] == 24


@pytest.mark.parametrize("m,short,long,roster", [
    (-3, "-3mo", "-3 months old", "-3mo"), (0, "0mo", "0 months old", "0mo"),
    (11, "11mo", "11 months old", "11mo"), (12, "1y", "1 year old", "1y"),
    (13, "1y", "1y 1mo", "1y 1mo"), (24, "2y", "2 years old", "2y"), (52, "4y", "4y 4mo", "4y 4mo")])
def test_age_labels(spark, m, short, long, roster):
    row = spark.createDataFrame([(m,)], "m int").select(
        labels.short_age(F.col("m")).alias("s"), labels.long_age(F.col("m")).alias("l"),
        labels.roster_age(F.col("m")).alias("r")).first()
    assert (row["s"], row["l"], row["r"]) == (short, long, roster)


def _room_db(spark, present: int, capacity: int = 20, group: str = "two_to_three"):
    rooms = spark.createDataFrame([(1, 0, "Toddlers", capacity, group)], SCHEMAS["rooms"])
    kids = spark.createDataFrame(
        [(i, 0, "A", "B", D(2023, 1, 1), None, 1, None, None, True, CREATED)
         for i in range(1, present + 1)], SCHEMAS["children"])
    att_rows = spark.createDataFrame(
        [(i, 0, i, D(2026, 4, 10), dt.datetime(2026, 4, 10, 8, 0, tzinfo=dt.timezone.utc), None)
         for i in range(1, present + 1)], SCHEMAS["attendance"])
    rota_rows = spark.createDataFrame([], SCHEMAS["rota_entries"])
    return rooms, kids, att_rows, rota_rows


@pytest.mark.parametrize("present,level,is_over,at_cap", [
    (17, "ok", False, False), (18, "near", False, False), (20, "over", False, True),
    (21, "over", True, False)])
def test_room_levels(spark, present, level, is_over, at_cap):
    row = att.room_status(*_room_db(spark, present), NOW).first()
    assert (row["level"], row["is_over"], row["at_capacity"]) == (level, is_over, at_cap)
    assert row["required_staff"] == -(-present // 4) and row["ratio_ok"] is False


def test_percent_rounds_in_doubles(spark):
    row = att.room_status(*_room_db(spark, 23, capacity=40), NOW).first()
    assert row["percent_full"] == 57


def test_empty_room_needs_nobody(spark):
    row = att.room_status(*_room_db(spark, 0), NOW).first()
    assert (row["current_count"], row["required_staff"], row["ratio_ok"]) == (0, None, True)


def test_vetting_alert_boundaries(spark):
    expiries = [D(2026, 4, 10), D(2026, 4, 11), D(2026, 5, 11), D(2026, 5, 12), None]
    staff = spark.createDataFrame(
        [(i, 0, "A", "B", None, None, None, None, None, None, None, e, "clear", True, CREATED)
         for i, e in enumerate(expiries, start=1)], SCHEMAS["staff"])
    got = {r["id"]: r["alert"] for r in rec.vetting_alerts(staff, NOW).collect()}
    assert got == {1: "expired", 2: "expiring", 3: "expiring", 4: None, 5: None}


def test_name_search_is_literal_and_either_order(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ana", "O'Neil"), ("Bo", "50%_off"), ("Ri", "Oak")],
                               "first_name string, last_name string")
    assert rec.search_by_name(df, "%_").count() == 1
    assert rec.search_by_name(df, "oak ri", either_order=True).count() == 1
    assert rec.search_by_name(df, "oak ri").count() == 0
    assert rec.search_by_name(df, "   ", either_order=True).count() == 3
