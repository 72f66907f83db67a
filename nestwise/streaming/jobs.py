"""Structured Streaming jobs over the check-in event log.

Every job reads the events as a file stream with the declared schema and
writes, per micro-batch, the batch's first copy of each seq into a partial
table under ``<out>/partials/batch_id=<n>/date=<d>``.  Writing a batch id's folder in
overwrite mode makes a replayed batch (after a crash between the write and
the checkpoint commit) change nothing, and the checkpoint makes a restart
neither lose nor repeat input.  Because results are re-aggregated from the
partials with min / max / distinct, they are the same however the stream is
split into batches, whatever the arrival order and however late an event
is.

``checkin_stream_to_attendance`` and ``live_room_status_stream`` also keep
their outputs current batch by batch: the days a batch touches are
recomputed from the partials and written with dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.operators import attendance as att
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import exists, is_folder
from nestwise.streaming import events as ev

SEQ_BUCKET = 1 << 16  # seqs per bucket of the seq index
SEQ_INDEX_SCHEMA = "seq long, date date, batch_id long, bucket long"
PARTIAL_SCHEMA = ("seq long, site_id long, child_id long, kind string, ts timestamp, "
                  "received_at timestamp, copies long, max_ts timestamp, date date, batch_id long")


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                      ) -> DataFrame:
    """The event log as a stream (a folder of Parquet files, or one file)."""
    reader = spark.readStream.schema(SCHEMAS["checkin_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    """First copy per seq within one micro-batch."""
    per = ev.first_copies(batch)
    return per.select("seq", F.col("_e.site_id").alias("site_id"),
                      F.col("_e.child_id").alias("child_id"), F.col("_e.kind").alias("kind"),
                      F.col("_e.ts").alias("ts"), F.col("_e.received_at").alias("received_at"),
                      "copies", "max_ts", clock.utc_date(F.col("_e.ts")).alias("date"),
                      F.lit(batch_id).cast("long").alias("batch_id"))


def read_partials(spark: SparkSession, out: str) -> DataFrame:
    """All partials; ``batch_id`` and ``date`` are partition folders, so a
    filter or a join on date prunes the files read."""
    return spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out}/partials")


def winners(partials: DataFrame) -> DataFrame:
    """The first-received copy of every seq over all batches, with the total
    number of copies."""
    per = partials.groupBy("seq").agg(
        F.min(F.struct("received_at", "ts", "site_id", "child_id", "kind")).alias("_e"),
        F.sum("copies").alias("copies"), F.max("max_ts").alias("max_ts"))
    return per.select("seq", F.col("_e.site_id").alias("site_id"),
                      F.col("_e.child_id").alias("child_id"), F.col("_e.kind").alias("kind"),
                      F.col("_e.ts").alias("ts"),
                      F.col("_e.received_at").alias("received_at"), "copies", "max_ts")


def _process(spark: SparkSession, source: str, out: str,
             handle: Callable[[DataFrame, int], None], files_per_batch: int | None) -> None:
    query = (read_event_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream(spark: SparkSession, source: str, out: str,
               after_batch: Callable[[SparkSession, DataFrame, int], None] | None = None,
               files_per_batch: int | None = None) -> None:
    """Process all available events (trigger availableNow) and stop."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch_partials(batch, batch_id)
        # Each date's rows meet in few files, and a large date is split.
        part.drop("batch_id").hint("rebalance", "date").write.mode("overwrite").partitionBy("date") \
            .parquet(f"{out}/partials/batch_id={batch_id}")
        # Where each seq's copies landed, by seq bucket, so a later batch finds
        # earlier copies of its seqs by reading only the buckets it touches.
        written = read_partials(spark, out).where(F.col("batch_id") == batch_id)
        written.select("seq", "date", (F.floor(F.col("seq") / SEQ_BUCKET)).alias("bucket")) \
            .repartition("bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(f"{out}/seqs/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(spark, read_partials(spark, out).where(F.col("batch_id") == batch_id),
                        batch_id)

    _process(spark, source, out, handle, files_per_batch)


def _as_events(w: DataFrame) -> DataFrame:
    return w.select("seq", "site_id", "child_id", "kind", "ts",
                    F.col("received_at").alias("received_at"))


# ------------------------------------------------------------ result views


def event_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    w = winners(read_partials(spark, out))
    return w.select("seq", "site_id", "child_id", "kind", "ts",
                    F.col("received_at").alias("first_received_at"), "copies")


def attendance_from_events_result(spark: SparkSession, out: str) -> DataFrame:
    return ev.attendance_from_events(_as_events(winners(read_partials(spark, out))))


def arrivals_stream(spark: SparkSession, source: str, out: str, minutes: int = 15,
                    files_per_batch: int | None = None) -> DataFrame:
    """Arrivals per site and window over all events, however they are split
    into batches.  Every delivered copy counts towards its own window, and
    a seq or a child counts once per window."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ev.arrival_keys(batch, minutes).write.mode("overwrite") \
            .parquet(f"{out}/arrivals/batch_id={batch_id}")

    _process(spark, source, out, handle, files_per_batch)
    return ev.count_arrivals(spark.read.parquet(f"{out}/arrivals"))


# ----------------------------------------------------- attendance upkeep


def _on(days: list[_dt.date]) -> Column:
    """Rows of the given dates; known dates prune the folders that are read."""
    return F.col("date").isin(days)


def _days_touched(spark: SparkSession, out: str, batch: DataFrame) -> list[_dt.date]:
    """Dates whose winning events may change with this batch: the dates of
    its copies and of every earlier copy of the same seqs (looked up in the
    seq index; the join on the bucket partition column prunes the folders
    read to the buckets of this batch)."""
    seqs = batch.select("seq", F.floor(F.col("seq") / SEQ_BUCKET).alias("bucket")).distinct()
    index = spark.read.schema(SEQ_INDEX_SCHEMA).parquet(f"{out}/seqs")
    found = index.join(seqs, ["bucket", "seq"], "left_semi").select("date").distinct()
    return [row["date"] for row in found.collect()]


def refresh_attendance(spark: SparkSession, base: DataFrame, children: DataFrame, out: str,
                       batch: DataFrame) -> None:
    """Recompute the register for the days a batch touches and overwrite
    those date partitions of ``<out>/attendance``."""
    partials = read_partials(spark, out)
    days = _days_touched(spark, out, batch)
    on_days = partials.where(_on(days)).select("seq").distinct()
    # Other copies of those seqs may lie on other dates; only these are read.
    held = _days_touched(spark, out, on_days)
    w = winners(partials.where(_on(held)).join(on_days, "seq", "left_semi"))
    w = w.withColumn("date", clock.utc_date("ts")).where(_on(days))
    folded = ev.fold_days(_as_events(w))
    stored = base.where(_on(days))
    merged = ev.merge_into_attendance(stored, folded, children)
    (merged.repartitionByRange("date", "site_id", "child_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .parquet(f"{out}/attendance"))


def current_attendance(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """The whole register: refreshed days from ``<out>/attendance``, stored
    rows for the other days."""
    schema = "child_id long, site_id long, checked_in_at timestamp, checked_out_at timestamp, date date"
    if exists(spark, f"{out}/attendance"):
        fresh = spark.read.schema(schema).parquet(f"{out}/attendance")
    else:
        fresh = spark.createDataFrame([], schema)
    untouched = base.join(fresh.select("date").distinct(), "date", "left_anti")
    cols = ["child_id", "date", "site_id", "checked_in_at", "checked_out_at"]
    return fresh.select(*cols).unionByName(untouched.select(*cols))


def checkin_stream_to_attendance(spark: SparkSession, source: str, db, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep the register current from the event stream; returns the whole
    resulting register."""
    base, children = db["attendance"], db["children"]

    def after(spark_, batch, batch_id):
        refresh_attendance(spark_, base, children, out, batch)

    run_stream(spark, source, out, after, files_per_batch)
    return current_attendance(spark, base, out)


def live_room_status_stream(spark: SparkSession, source: str, db, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep room status current from the event stream.

    After each batch the register is refreshed and room status recomputed for
    the sites the batch touched, "now" being the latest event time seen, and
    written to ``<out>/status/batch_id=<n>`` (overwrite, so a replay changes
    nothing).  Returns room status over the final register at the latest
    event time.
    """
    base, children = db["attendance"], db["children"]
    rooms, rota = db["rooms"], db["rota_entries"]

    def after(spark_, batch, batch_id):
        refresh_attendance(spark_, base, children, out, batch)
        latest = latest_event_time(spark_, out)
        if latest is None:
            return
        sites = batch.select("site_id").distinct()
        register = current_attendance(spark_, base, out)
        status = att.room_status(rooms.join(sites, "site_id", "left_semi"), children,
                                 register, rota, latest)
        status.write.mode("overwrite").parquet(f"{out}/status/batch_id={batch_id}")

    run_stream(spark, source, out, after, files_per_batch)
    now = latest_event_time(spark, out)
    return att.room_status(rooms, children, current_attendance(spark, base, out), rota, now)


def latest_event_time(spark: SparkSession, out: str) -> _dt.datetime | None:
    """Greatest event time seen so far, as an aware UTC datetime (one value
    brought to the driver)."""
    micros = read_partials(spark, out).agg(F.max(F.unix_micros("max_ts"))).first()[0]
    if micros is None:
        return None
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)
