"""Versioned snapshot writes and the quarantining ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from nestwise.operators import upkeep
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import current_manifest, load_tables, write_snapshot

CREATED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_new_version_writes_only_changed_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="snap-")
    db = load_tables(spark, base)
    kids = db["children"].withColumn("is_active", F.lit(False))
    first = write_snapshot(spark, {"children": kids}, root, base=base)
    assert first["attendance"].startswith(base)
    assert not first["children"].startswith(base)
    again = load_tables(spark, root)
    assert again["children"].where("is_active").count() == 0
    assert again["attendance"].count() == db["attendance"].count()
    rooms = db["rooms"].withColumn("max_capacity", F.lit(1))
    second = write_snapshot(spark, {"rooms": rooms}, root)
    assert second["children"] == first["children"]
    assert load_tables(spark, root)["rooms"].agg(F.max("max_capacity")).first()[0] == 1


def test_incomplete_version_stays_invisible(spark, data_root):
    base = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="snap-")
    done = write_snapshot(spark, {"rooms": load_tables(spark, base)["rooms"]}, root, base=base)
    # A later manifest whose write never committed (no _SUCCESS marker).
    os.makedirs(f"{root}/_manifests/v-99999999T000000000000-deadbeef")
    with open(f"{root}/_manifests/v-99999999T000000000000-deadbeef/part-0.json", "w") as fh:
        fh.write('{"table": "rooms", "location": "/nowhere"}\n')
    assert current_manifest(spark, root) == done


def test_ingest_quarantines_nulls_and_repeated_ids(spark):
    # Made-up rows for the test: a NULL first name and an id stored twice.
    kids = spark.createDataFrame([
        (1, 0, "A", "B", dt.date(2024, 1, 1), None, None, None, None, True, CREATED),
        (2, 0, None, "B", dt.date(2024, 1, 1), None, None, None, None, True, CREATED),
        (3, 0, "C", "D", dt.date(2024, 1, 1), None, None, None, None, True, CREATED),
        (3, 0, "C", "D", dt.date(2024, 1, 1), None, None, None, None, True, CREATED)],
        SCHEMAS["children"])
    rules = sorted((r["id"], r["_rule"]) for r in upkeep.quarantine(kids, "children").collect())
    assert rules == [(1, None), (2, "not_null"), (3, "primary_key"), (3, "primary_key")]
