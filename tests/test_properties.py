"""Laws that hold whatever the data: summary parts add up, and adding a
site changes no other site's results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import assert_same_rows
from nestwise.operators import attendance as att
from nestwise.operators import calendar as cal
from nestwise.operators import capacity as cap
from nestwise.sources.tables import load_tables

AS_OF = dt.date(2026, 4, 10)
OFFSET = 10_000_000  # added to every id of the copied site
ID_COLUMNS = ("id", "child_id", "room_id", "staff_id", "request_id")


def _with_copied_site(db, site: int, new_site: int):
    """The snapshot plus a copy of one site under a new site id and new ids."""
    tables = {}
    for name in ("rooms", "children", "child_scheduled_days", "attendance", "placement_requests"):
        df = db[name]
        copy = df.where(F.col("site_id") == site).withColumn("site_id", F.lit(new_site).cast("long"))
        for c in ID_COLUMNS:
            if c in df.columns:
                copy = copy.withColumn(c, F.col(c) + OFFSET)
        tables[name] = df.unionByName(copy)
    return db.with_tables(**tables)


def test_summary_parts_add_up(spark, data_root):
    db = load_tables(spark, f"{data_root}/odd")
    days = [dt.date(2026, 4, 6) + dt.timedelta(i) for i in range(5)]
    summ = att.attendance_summary(db["children"], db["rooms"], db["attendance"], days)
    assert summ.where(F.col("in_count") + F.col("out_count") + F.col("absent_count")
                      != F.col("total")).count() == 0


def test_adding_a_site_changes_no_other_site(spark, data_root):
    db = load_tables(spark, f"{data_root}/sf0.001")
    site = db["rooms"].agg(F.min("site_id")).first()[0]
    big = _with_copied_site(db, site, 999_999)
    start, end = dt.date(2026, 4, 6), dt.date(2026, 5, 1)

    def calendar(d):
        return cal.calendar_occupancy(d["rooms"], d["children"], d["child_scheduled_days"],
                                      start, end)

    def verdicts(d):
        return cap.placement_verdicts(d["placement_requests"], d["rooms"], d["children"], AS_OF)

    for job in (calendar, verdicts):
        before = job(db)
        after = job(big)
        assert_same_rows(after.where(F.col("site_id") != 999_999), before.toPandas())
        copied = after.where(F.col("site_id") == 999_999).drop("site_id")
        original = before.where(F.col("site_id") == site).drop("site_id")
        for c in ID_COLUMNS:
            if c in copied.columns:
                copied = copied.withColumn(c, F.col(c) - OFFSET)
        assert_same_rows(copied, original.toPandas())
