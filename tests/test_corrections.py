"""Small hand-made cases for rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from support import assert_same_rows
from nestwise.functions import text
from nestwise.operators import calendar, changes, upkeep
from nestwise.plans import changes as change_jobs
from nestwise.sources.schema import SCHEMAS
from nestwise.sources.tables import load_tables
from nestwise.streaming import events as ev
from nestwise.streaming import jobs


def _ts(h, m=0):
    return dt.datetime(2026, 4, 10, h, m, tzinfo=dt.timezone.utc)


def test_case_folding_keeps_dotless_i(spark):
    names = spark.createDataFrame([("ISI",), ("ısı",), ("Straße",)], "n string")
    assert [r[0] for r in names.select(text.fold_case("n")).collect()] == ["isi", "ısı", "strasse"]


def test_long_numbers_stay_whole(spark):
    numbers = spark.createDataFrame([(7,), (123456789,)], "r long")
    assert [r[0] for r in numbers.select(upkeep._padded("r", 8)).collect()] == \
        ["00000007", "123456789"]


def test_second_room_of_the_same_name_is_right(spark):
    rooms = spark.createDataFrame([(1, 0, "Toddlers", 9, None), (2, 0, "Toddlers", 9, None),
                                   (3, 0, "Babies", 9, None)], SCHEMAS["rooms"])
    kids = spark.createDataFrame([(k, 0, "A", "B", dt.date(2023, 10, 1), None, k, None, None, True,
                                   None) for k in (1, 2, 3)], SCHEMAS["children"])
    got = calendar.room_age_mismatch(rooms, kids, dt.date(2026, 4, 10)).collect()
    assert [r["child_id"] for r in got] == [3]


def test_every_copy_of_an_arrival_counts_in_its_window(spark):
    events = spark.createDataFrame([
        (1, 0, 1, "in", _ts(8), _ts(8)), (1, 0, 1, "in", _ts(9), _ts(10)),
        (1, 0, 1, "in", _ts(9), _ts(11))], SCHEMAS["checkin_events"])
    got = ev.arrivals_per_window(events).collect()
    assert [(r["arrivals"], r["children"]) for r in got] == [(1, 1), (1, 1)]


def test_streams_read_a_folder_named_like_a_file(spark, data_root):
    source = f"{data_root}/odd/checkin_events.parquet"
    folder = tempfile.mkdtemp(prefix="events-") + "/checkin_events.parquet"
    spark.read.schema(SCHEMAS["checkin_events"]).parquet(source).repartition(3) \
        .write.parquet(folder)
    results = []
    for place in (source, folder):
        out = tempfile.mkdtemp(prefix="stream-")
        jobs.run_stream(spark, place, out)
        results.append(jobs.event_dedup_result(spark, out))
    assert results[0].count() > 0
    assert_same_rows(results[1], results[0].toPandas())


def test_moves_and_rota_changes_are_saved(spark, data_root):
    path = f"{data_root}/odd"
    child = load_tables(spark, path)["children"].where("room_id IS NOT NULL").first()
    moves = spark.createDataFrame([(child["id"], 987654)], "child_id long, room_id long")
    out = tempfile.mkdtemp(prefix="moves-")
    change_jobs.move_to_room(spark, path, moves, out)
    saved = load_tables(spark, out)["children"]
    assert {r["room_id"] for r in saved.where(F.col("id") == child["id"]).collect()} == {987654}

    shift = load_tables(spark, path)["rota_entries"].first()
    change_jobs.change_rota(spark, path, removals=spark.createDataFrame([(shift["id"],)], "id long"),
                            out=out)
    after = load_tables(spark, out)
    assert after["rota_entries"].where(F.col("id") == shift["id"]).isEmpty()
    assert not after["children"].where("room_id = 987654").isEmpty()


def test_new_check_ins_are_numbered_by_child_and_date(spark):
    register = spark.createDataFrame([(10, 0, 5, dt.date(2026, 4, 9), _ts(8), None)],
                                     SCHEMAS["attendance"])
    children = spark.createDataFrame([(k, 0, "A", "B", dt.date(2023, 10, 1), None, 1, None, None,
                                       True, None) for k in (1, 2)], SCHEMAS["children"])
    day = dt.timedelta(days=1)
    events = spark.createDataFrame([
        (1, 0, 2, "in", _ts(8), _ts(8)), (2, 0, 1, "in", _ts(8), _ts(8)),
        (3, 0, 1, "in", _ts(8) - day, _ts(8))], SCHEMAS["checkin_events"])
    table = changes.check_in(register, events, children).tables["attendance"]
    assert sorted((r["id"], r["child_id"], r["date"].day) for r in table.collect()) == \
        [(10, 5, 9), (11, 1, 9), (12, 1, 10), (13, 2, 10)]
