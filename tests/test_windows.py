"""The bounded-window helpers against brute force on random small inputs."""

from __future__ import annotations

import datetime as dt
import random

from nestwise.functions.windows import count_upto, first_after, row_number_within


def test_count_upto_and_first_after(spark):
    rng = random.Random(7)
    base = dt.date(2026, 1, 1)
    items = [(rng.randint(1, 3), base + dt.timedelta(rng.randint(0, 40))) for _ in range(120)]
    items += [(1, None)]
    probes = [(rng.randint(1, 4), base + dt.timedelta(rng.randint(-5, 45))) for _ in range(40)]
    it = spark.createDataFrame(items, "k int, d date")
    pr = spark.createDataFrame(probes, "k int, p date")
    le = {(r["k"], r["p"]): r["n"] for r in count_upto(it, pr, ["k"], "d", "p", "n").collect()}
    lt = {(r["k"], r["p"]): r["n"] for r in
          count_upto(it, pr, ["k"], "d", "p", "n", strict=True).collect()}
    nx = {(r["k"], r["p"]): r["x"] for r in first_after(it, pr, ["k"], "d", "p", "x").collect()}
    for k, p in set(probes):
        same = [d for kk, d in items if kk == k and d is not None]
        assert le[(k, p)] == sum(d <= p for d in same)
        assert lt[(k, p)] == sum(d < p for d in same)
        later = [d for d in same if d > p]
        assert nx[(k, p)] == (min(later) if later else None)


def test_row_number_within_spans_buckets(spark):
    rng = random.Random(3)
    ids = rng.sample(range(1, 5000), 300)
    rows = [(i, rng.choice([1, 2])) for i in ids]
    df = spark.createDataFrame(rows, "id long, g int")
    got = {r["id"]: r["rn"] for r in row_number_within(df, ["g"], "id", "rn", bucket_width=64)
           .collect()}
    for g in (1, 2):
        ordered = sorted(i for i, gg in rows if gg == g)
        assert [got[i] for i in ordered] == list(range(1, len(ordered) + 1))


def test_prefix_sum_without_groups(spark):
    from pyspark.sql import functions as F

    from nestwise.functions.windows import prefix_sum_within
    rng = random.Random(5)
    rows = [(k, rng.randint(0, 4)) for k in rng.sample(range(1, 100000), 200)]
    df = spark.createDataFrame(rows, "k long, n int")
    got = {r["k"]: r["s"] for r in prefix_sum_within(df, [], "k", F.col("n"), "s",
                                                     inclusive=False, bucket_width=128).collect()}
    total = 0
    for k, n in sorted(rows):
        assert got[k] == total
        total += n
