"""Check-in event reports and streaming jobs over a stored snapshot.

The streaming jobs read ``checkin_events`` of the snapshot folder as a file
stream and keep their checkpoint and outputs under ``out`` (default: a fresh
folder under the session's checkpoint root).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from nestwise.plans import AS_OF
from nestwise.plans.rota import ROTA_START
from nestwise.session import scratch_dir
from nestwise.sources.tables import load_tables
from nestwise.streaming import events as ev
from nestwise.streaming import jobs


def _source(spark: SparkSession, path: str) -> str:
    return load_tables(spark, path).location("checkin_events")


def attendance_from_events(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Register rows rebuilt from the event stream alone: per child and UTC day with a
    check-in, the last check-in and the last check-out not before the first check-in."""
    out = out or scratch_dir(spark, "attendance_from_events")
    jobs.run_stream(spark, _source(spark, path), out)
    return jobs.attendance_from_events_result(spark, out)


def event_dedup(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The event stream without repeated deliveries: one row per seq, its first-received
    copy and the number of copies, written as a table."""
    out = out or scratch_dir(spark, "event_dedup")
    jobs.run_stream(spark, _source(spark, path), out)
    result = jobs.event_dedup_result(spark, out)
    result.write.mode("overwrite").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def arrivals_per_window(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Check-ins per site in fifteen-minute windows of event time, counted from the
    stream."""
    out = out or scratch_dir(spark, "arrivals_per_window")
    return jobs.arrivals_stream(spark, _source(spark, path), out)


def checkin_stream_to_attendance(spark: SparkSession, path: str,
                                 out: str | None = None) -> DataFrame:
    """Keep the register current from the event stream; returns the whole resulting
    register."""
    out = out or scratch_dir(spark, "checkin_stream_to_attendance")
    db = load_tables(spark, path)
    return jobs.checkin_stream_to_attendance(spark, _source(spark, path), db, out)


def live_room_status_stream(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep room status current from the event stream."""
    out = out or scratch_dir(spark, "live_room_status_stream")
    db = load_tables(spark, path)
    return jobs.live_room_status_stream(spark, _source(spark, path), db, out)


def late_event_report(spark: SparkSession, path: str) -> DataFrame:
    """Per site and UTC day of ts: distinct events, those received more than
    ``late_seconds`` after they happened, and the worst delay in seconds."""
    return ev.late_event_report(load_tables(spark, path)["checkin_events"])


def register_event_reconciliation(spark: SparkSession, path: str,
                                  start: _dt.date = ROTA_START,
                                  end: _dt.date = AS_OF) -> DataFrame:
    """Per (child, date) where the stored register and the register rebuilt from events
    disagree: which side is missing, or which time differs."""
    db = load_tables(spark, path)
    return ev.register_event_reconciliation(db["attendance"], db["checkin_events"], start, end)
