"""End-to-end jobs that read a snapshot, compute and write their results.

Outputs go under ``out`` (default: a fresh folder under the session's
checkpoint root); each job returns its result rows read back from what it
wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.operators import attendance as att
from nestwise.operators import capacity as cap
from nestwise.operators import calendar as cal
from nestwise.operators import changes as ch
from nestwise.operators import progression as prog
from nestwise.operators import rota
from nestwise.operators import upkeep
from nestwise.plans import ANCHOR, AS_OF
from nestwise.plans.rota import ROTA_START
from nestwise.session import scratch_dir
from nestwise.sources.schema import SNAPSHOT_TABLES
from nestwise.sources.tables import load_tables, publish_version, write_snapshot, write_table


def snapshot_ingest(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the nine tables with their declared schemas, quarantine rows
    that cannot be stored (NULL in a NOT NULL column, or a repeated id) and
    write the rest, unchanged, as a new complete snapshot version."""
    out = out or scratch_dir(spark, "snapshot_ingest")
    db = load_tables(spark, path)
    version = f"{out}/versions/{uuid.uuid4().hex}"
    counts = []
    for name in SNAPSHOT_TABLES:
        flagged = upkeep.quarantine(db[name], name)
        bad = F.col("_rule").isNotNull()
        write_table(flagged.where(~bad).drop("_rule"), f"{version}/{name}", name)
        flagged.where(bad).write.parquet(f"{version}/_quarantine/{name}")
        # Parquet keeps row counts in its footers, so counting reads no rows.
        rows_in = db[name].count()
        rows_bad = spark.read.schema(flagged.schema).parquet(f"{version}/_quarantine/{name}").count()
        counts.append((name, rows_in, rows_bad, rows_in - rows_bad))
    publish_version(spark, f"{out}/snapshot",
                    {name: f"{version}/{name}" for name in SNAPSHOT_TABLES})
    report = spark.createDataFrame(
        counts, "table_name string, rows_in long, rows_bad long, rows_out long")
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def enquiry_batch(spark: SparkSession, path: str, as_of: _dt.date = AS_OF,
                  out: str | None = None) -> DataFrame:
    """Verdicts for every enquiry, with the earlier copy an enquiry repeats."""
    out = out or scratch_dir(spark, "enquiry_batch")
    db = load_tables(spark, path)
    req = db["placement_requests"]
    verdicts = cap.placement_verdicts(req, db["rooms"], db["children"], as_of)
    result = verdicts.join(cap.repeat_of(req), "request_id").select(
        "request_id", "verdict", "room_id", "next_available", "first_conflict", "repeat_of")
    result.write.mode("overwrite").parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts")


def grace_moves_apply(spark: SparkSession, path: str, as_of: _dt.date = AS_OF,
                      out: str | None = None) -> DataFrame:
    """Move every child in their grace period to their next room and write
    the changed children table."""
    out = out or scratch_dir(spark, "grace_moves_apply")
    db = load_tables(spark, path)
    grace = prog.grace_eligible(db["children"], db["rooms"], as_of) \
        .where(F.col("next_room_id").isNotNull())
    moves = grace.select("child_id", F.col("next_room_id").alias("room_id"))
    children = ch.move_to_room(db["children"], moves)
    write_snapshot(spark, {"children": children}, out, base=path)
    grace.select("child_id", F.col("room_id").alias("from_room_id"),
                 F.col("next_room_id").alias("to_room_id"), "deadline") \
        .write.mode("overwrite").parquet(f"{out}/moves")
    return spark.read.parquet(f"{out}/moves")


def daily_site_report(spark: SparkSession, path: str, start: _dt.date = ROTA_START,
                      end: _dt.date = AS_OF) -> DataFrame:
    """Per site with active children and weekday: register counts, rooms
    short of staff on any shift and rooms over capacity."""
    db = load_tables(spark, path)
    children, rooms, attendance = db["children"], db["rooms"], db["attendance"]
    days = d.days_between(start, end)
    summary = att.attendance_summary(children, rooms, attendance, days)
    # One pass over the register gives both per-room counts of each day.
    per_room = att.room_day_counts(children, attendance, start, end)
    load = rota.load_from_counts(rooms, per_room.select("room_id", "date",
                                                        F.col("present").alias("n")), start, end)
    short = rota.ratio_from_load(load, db["rota_entries"], start, end) \
        .where("room_short").select("site_id", "date", "room_id").distinct() \
        .groupBy("site_id", "date").agg(F.count(F.lit(1)).alias("rooms_short"))
    over = per_room.join(rooms.select(F.col("id").alias("room_id"), "site_id", "max_capacity"),
                         "room_id").where(F.col("came") > F.col("max_capacity")) \
        .groupBy("site_id", "date").agg(F.count(F.lit(1)).alias("rooms_over"))
    out = summary.join(short, ["site_id", "date"], "left").join(over, ["site_id", "date"], "left")
    return out.select("site_id", "date", F.col("total").alias("children_total"),
                      F.col("in_count").alias("checked_in"), F.col("out_count").alias("checked_out"),
                      F.col("absent_count").alias("absent"),
                      F.coalesce("rooms_short", F.lit(0)).cast("long").alias("rooms_short"),
                      F.coalesce("rooms_over", F.lit(0)).cast("long").alias("rooms_over"))


def calendar_publish(spark: SparkSession, path: str, anchor: _dt.date = ANCHOR,
                     out: str | None = None) -> DataFrame:
    """The calendar of every room over the whole two-year horizon, written
    partitioned by site."""
    out = out or scratch_dir(spark, "calendar_publish")
    db = load_tables(spark, path)
    horizon = cal.calendar_horizon(db["rooms"], db["children"], db["child_scheduled_days"], anchor)
    order = ["site_id", "room_id", "date"]
    horizon.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
        .partitionBy("site_id").parquet(f"{out}/calendar")
    return spark.read.schema(horizon.schema).parquet(f"{out}/calendar").select(
        "room_id", "site_id", "date", "week_number", "expected", "spaces", "flag")
