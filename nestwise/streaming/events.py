"""Check-in events folded into register rows, as batch DataFrame jobs.

Events may be delivered twice or resent: a ``seq`` seen more than once is one
event, and its copy received first (then the earliest ts) counts.  Every
fold below uses only min and max per key after that, so arrival order and
batch boundaries do not matter; the streaming jobs reuse these functions on
their accumulated, deduplicated events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import clock

FIRST_COPY = ("received_at", "ts", "site_id", "child_id", "kind")


def first_copies(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per seq (and ``extra`` keys): the first-received copy as ``_e``, the
    number of copies and the latest ts among them."""
    return events.groupBy("seq", *extra).agg(
        F.min(F.struct(*FIRST_COPY)).alias("_e"), F.count(F.lit(1)).alias("copies"),
        F.max("ts").alias("max_ts"))


def flatten_first(per_seq: DataFrame) -> DataFrame:
    return per_seq.select("seq", F.col("_e.site_id").alias("site_id"),
                          F.col("_e.child_id").alias("child_id"), F.col("_e.kind").alias("kind"),
                          F.col("_e.ts").alias("ts"),
                          F.col("_e.received_at").alias("first_received_at"), "copies")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per seq: site, child, kind and ts of its first-received copy,
    the first receipt time and the number of copies."""
    return flatten_first(first_copies(events))


def fold_days(events: DataFrame) -> DataFrame:
    """(child_id, date, first_in, last_in, last_out) per child and UTC day of
    deduplicated events."""
    is_in = F.col("kind") == "in"
    return events.groupBy("child_id", clock.utc_date("ts").alias("date")).agg(
        F.min(F.when(is_in, F.col("ts"))).alias("first_in"),
        F.max(F.when(is_in, F.col("ts"))).alias("last_in"),
        F.max(F.when(F.col("kind") == "out", F.col("ts"))).alias("last_out"))


def attendance_from_events(events: DataFrame) -> DataFrame:
    """Register rows rebuilt from events alone: a child-day with a check-in
    gives a row; the in-time is the last check-in and the out-time the last
    check-out unless that is before the first check-in."""
    days = fold_days(distinct_events(events)).where(F.col("first_in").isNotNull())
    out = F.when(F.col("last_out") >= F.col("first_in"), F.col("last_out"))
    return days.select("child_id", "date", F.col("last_in").alias("checked_in_at"),
                       out.alias("checked_out_at"),
                       F.when(out.isNotNull(), F.lit("out")).otherwise(F.lit("in")).alias("status"))


def merge_into_attendance(attendance: DataFrame, days: DataFrame, children: DataFrame) -> DataFrame:
    """Apply folded event days to register rows, as check-ins and check-outs
    applied in ts order would (a check-in first on equal times).

    A check-in sets the in-time and creates a missing row; a check-out sets
    the out-time only once the row exists, that is always for a stored row,
    and from the first check-in on for a new one.  Events of unknown
    children are ignored; new rows take the child's site.
    """
    kids = children.select(F.col("id").alias("child_id"), F.col("site_id").alias("_site"))
    ev = days.join(kids, "child_id")
    base = attendance.select("child_id", "date", "site_id", "checked_in_at", "checked_out_at",
                             F.lit(True).alias("_stored"))
    j = base.join(ev, ["child_id", "date"], "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    new_out = F.when(stored, F.col("last_out")).when(
        F.col("last_out") >= F.col("first_in"), F.col("last_out"))
    out = j.where(stored | F.col("first_in").isNotNull()).select(
        "child_id", "date", F.coalesce("site_id", "_site").alias("site_id"),
        F.coalesce("last_in", "checked_in_at").alias("checked_in_at"),
        F.coalesce(new_out, F.when(stored, F.col("checked_out_at"))).alias("checked_out_at"))
    return out


def late_event_report(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per site and UTC day of ts: distinct events, those received more than
    ``late_seconds`` after they happened, and the worst delay in seconds."""
    ev = distinct_events(events).withColumn(
        "_delay", clock.seconds_between("first_received_at", "ts"))
    return ev.groupBy("site_id", clock.utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((F.unix_micros("first_received_at") - F.unix_micros("ts"))
                   > late_seconds * 1_000_000).alias("late"),
        F.max("_delay").cast("long").alias("max_delay_seconds"))


def arrival_keys(events: DataFrame, minutes: int = 15) -> DataFrame:
    """The distinct (site_id, window, seq, child_id) of check-ins, in fixed
    windows of event time aligned to UTC midnight."""
    return events.where(F.col("kind") == "in").select(
        "site_id", F.window("ts", f"{minutes} minutes").alias("w"), "seq", "child_id").distinct()


def count_arrivals(keys: DataFrame) -> DataFrame:
    return keys.groupBy("site_id", "w").agg(
        F.count_distinct("seq").alias("arrivals"),
        F.count_distinct("child_id").alias("children")).select(
        "site_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "arrivals", "children")


def arrivals_per_window(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Check-ins per site and window: distinct events and distinct children."""
    return count_arrivals(arrival_keys(events, minutes))


def register_event_reconciliation(attendance: DataFrame, events: DataFrame, start: _dt.date,
                                  end: _dt.date) -> DataFrame:
    """Per (child, date) where the stored register and the register rebuilt
    from events disagree: which side is missing, or which time differs."""
    a = attendance.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "child_id", "date", F.col("checked_in_at").alias("a_in"),
        F.col("checked_out_at").alias("a_out"), F.lit(True).alias("_a"))
    e = attendance_from_events(events).where(F.col("date").between(F.lit(start), F.lit(end))) \
        .select("child_id", "date", F.col("checked_in_at").alias("e_in"),
                F.col("checked_out_at").alias("e_out"), F.lit(True).alias("_e"))
    j = a.join(e, ["child_id", "date"], "full_outer")
    issue = (F.when(F.col("_a").isNull(), F.lit("missing_in_register"))
             .when(F.col("_e").isNull(), F.lit("missing_in_events"))
             .when(~F.col("a_in").eqNullSafe(F.col("e_in")), F.lit("in_differs"))
             .when(~F.col("a_out").eqNullSafe(F.col("e_out")), F.lit("out_differs")))
    return j.select("child_id", "date", issue.alias("issue")).where(F.col("issue").isNotNull())
