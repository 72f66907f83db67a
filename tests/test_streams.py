"""Event folds on hand-made events, and the streaming jobs against the
batch folds across file splits and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from support import assert_same_rows
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import load_tables
from nestwise.streaming import events as ev
from nestwise.streaming import jobs


def _ts(h, m=0):
    return dt.datetime(2026, 4, 10, h, m, tzinfo=dt.timezone.utc)


def _utc(v):
    """Collected timestamps are naive in the session zone (UTC in tests)."""
    return None if v is None else v.replace(tzinfo=dt.timezone.utc)


def test_fold_edge_cases(spark):
    events = spark.createDataFrame([
        (1, 0, 1, "in", _ts(8), _ts(8)), (2, 0, 1, "out", _ts(12), _ts(12)),
        (3, 0, 1, "in", _ts(13), _ts(13)),
        (4, 0, 2, "out", _ts(7), _ts(7)), (5, 0, 2, "in", _ts(8), _ts(8)),
        (6, 0, 3, "out", _ts(9), _ts(9)),
        # seq 7 resent: the copy received first counts, wherever it lands.
        (7, 0, 4, "in", _ts(9), _ts(11)), (7, 0, 5, "in", _ts(10), _ts(10))],
        SCHEMAS["checkin_events"])
    got = {r["child_id"]: (_utc(r["checked_in_at"]), _utc(r["checked_out_at"]), r["status"])
           for r in ev.attendance_from_events(events).collect()}
    assert got == {1: (_ts(13), _ts(12), "out"), 2: (_ts(8), None, "in"),
                   5: (_ts(10), None, "in")}


def _split_events(spark, source: str, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="events-")
    df = spark.read.schema(SCHEMAS["checkin_events"]).parquet(source)
    df.withColumn("_p", F.floor(F.rand(11) * parts)).repartition(parts, "_p").drop("_p") \
        .write.mode("overwrite").parquet(folder)
    return folder


def test_stream_equals_batch_across_batches_and_restart(spark, data_root):
    path = f"{data_root}/odd"
    db = load_tables(spark, path)
    events = db["checkin_events"]
    folder = _split_events(spark, f"{path}/checkin_events.parquet", 6)
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.run_stream(spark, folder, out, files_per_batch=2)
    assert_same_rows(jobs.attendance_from_events_result(spark, out),
                     ev.attendance_from_events(events).toPandas())
    assert_same_rows(jobs.event_dedup_result(spark, out), ev.distinct_events(events).toPandas())
    # A restart on the same checkpoint adds nothing.
    jobs.run_stream(spark, folder, out, files_per_batch=2)
    arrivals = jobs.arrivals_stream(spark, folder, tempfile.mkdtemp(prefix="stream-"),
                                    files_per_batch=2)
    assert_same_rows(arrivals, ev.arrivals_per_window(events).toPandas())


def test_register_stream_equals_batch_merge(spark, data_root):
    path = f"{data_root}/sf0.001"
    db = load_tables(spark, path)
    folder = _split_events(spark, f"{path}/checkin_events.parquet", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = jobs.checkin_stream_to_attendance(spark, folder, db, out, files_per_batch=1)
    days = ev.fold_days(ev.distinct_events(db["checkin_events"]))
    batch = ev.merge_into_attendance(db["attendance"], days, db["children"])
    assert_same_rows(streamed, batch.toPandas())


def test_restart_picks_up_only_new_files(spark, data_root):
    path = f"{data_root}/odd"
    events = load_tables(spark, path)["checkin_events"]
    cut = events.approxQuantile("seq", [0.5], 0.0)[0]
    folder = tempfile.mkdtemp(prefix="events-")
    events.where(f"seq <= {cut}").repartition(3).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.run_stream(spark, folder, out, files_per_batch=1)
    half = jobs.event_dedup_result(spark, out).count()
    events.where(f"seq > {cut}").repartition(3).write.mode("append").parquet(folder)
    jobs.run_stream(spark, folder, out, files_per_batch=1)
    assert half < events.select("seq").distinct().count()
    assert_same_rows(jobs.event_dedup_result(spark, out), ev.distinct_events(events).toPandas())
    assert_same_rows(jobs.attendance_from_events_result(spark, out),
                     ev.attendance_from_events(events).toPandas())
