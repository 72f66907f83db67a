"""Distributed building blocks for ordered questions.

Spark has no range or as-of join, and a window partitioned by a hot key
(one site can hold a third of all rows) puts that whole key in one task.
These helpers first aggregate to a bounded number of rows per key (one per
distinct date, or one per id bucket) and only then run a window, so the
window work per key grows with the number of distinct dates, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_upto(items: DataFrame, probes: DataFrame, keys: Sequence[str], item_date: str,
               probe_date: str, out: str, weight: Column | None = None,
               strict: bool = False) -> DataFrame:
    """For each distinct (keys, probe_date) of ``probes``: the summed weight
    (default 1 per row) of ``items`` with the same keys and
    ``item_date <= probe_date`` (``<`` when strict).

    Returns (keys..., probe_date, out); probes with no match get 0.  Rows
    with a NULL date never count and NULL probes are not returned.
    """
    keys = list(keys)
    w = weight if weight is not None else F.lit(1)
    it = items.where(F.col(item_date).isNotNull()).select(
        *keys, F.col(item_date).alias("_d"), w.cast("long").alias("_w"),
        F.lit(False).alias("_p"))
    pr = probes.where(F.col(probe_date).isNotNull()).select(
        *keys, F.col(probe_date).alias("_d"), F.lit(0).cast("long").alias("_w"),
        F.lit(True).alias("_p"))
    per_day = it.unionByName(pr).groupBy(*keys, "_d").agg(
        F.sum("_w").alias("_w"), F.max("_p").alias("_p"))
    frame = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("_w").over(frame)
    if strict:
        running = running - F.col("_w")
    return per_day.withColumn(out, running).where("_p").select(
        *keys, F.col("_d").alias(probe_date), F.col(out).cast("long").alias(out))


def first_after(items: DataFrame, probes: DataFrame, keys: Sequence[str], item_date: str,
                probe_date: str, out: str) -> DataFrame:
    """For each distinct (keys, probe_date): the smallest item date strictly
    after the probe date with the same keys, NULL if none."""
    keys = list(keys)
    it = items.where(F.col(item_date).isNotNull()).select(
        *keys, F.col(item_date).alias("_d"), F.lit(False).alias("_p"))
    pr = probes.where(F.col(probe_date).isNotNull()).select(
        *keys, F.col(probe_date).alias("_d"), F.lit(True).alias("_p"))
    per_day = it.unionByName(pr).groupBy(*keys, "_d").agg(
        F.min(F.when(~F.col("_p"), F.col("_d"))).alias("_item"), F.max("_p").alias("_p"))
    frame = Window.partitionBy(*keys).orderBy("_d").rowsBetween(1, Window.unboundedFollowing)
    return per_day.withColumn(out, F.min("_item").over(frame)).where("_p").select(
        *keys, F.col("_d").alias(probe_date), out)


def running_totals(df: DataFrame, group: Sequence[str], order_col: str,
                   values: Mapping[str, Column], bucket_width: int = 1 << 16,
                   ties: Sequence[str] = ()) -> DataFrame:
    """Running totals of whole numbers within each group, each row's own value
    included, in the order of a unique integer ``order_col``, without a window
    over a whole group.  ``values`` maps the new columns to what they add up.

    Rows are cut into buckets of ``bucket_width`` consecutive order values.
    A window sums inside each (group, bucket); bucket totals of earlier
    buckets give the offset.  The offset window runs over one row per
    non-empty bucket, so a hot group never lands whole in one task.
    """
    group, names = list(group), list(values)
    bucketed = df.withColumn("_b", F.floor(F.col(order_col) / bucket_width)).withColumns(
        {f"_v_{name}": value.cast("long") for name, value in values.items()})
    sizes = bucketed.groupBy(*group, "_b").agg(*[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in names])
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_b", *[
        F.coalesce(F.sum(f"_v_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names])
    local = Window.partitionBy(*group, "_b").orderBy(order_col, *ties) \
        .rowsBetween(Window.unboundedPreceding, 0)
    summed = bucketed.withColumns({f"_run_{n}": F.sum(f"_v_{n}").over(local) for n in names})
    return summed.join(offsets, [*group, "_b"]).withColumns(
        {n: (F.col(f"_off_{n}") + F.col(f"_run_{n}")).cast("long") for n in names}).drop(
        "_b", *[f"_{part}_{n}" for part in ("v", "run", "off") for n in names])


def prefix_sum_within(df: DataFrame, group: Sequence[str], order_col: str, value: Column,
                      out: str, inclusive: bool = True,
                      bucket_width: int = 1 << 16, ties: Sequence[str] = ()) -> DataFrame:
    """One running total (see ``running_totals``), with or without the row's
    own value."""
    total = running_totals(df.withColumn("_own", value.cast("long")), group, order_col,
                           {out: F.col("_own")}, bucket_width, ties)
    if not inclusive:
        total = total.withColumn(out, F.col(out) - F.col("_own"))
    return total.drop("_own")


def row_number_within(df: DataFrame, group: Sequence[str], order_col: str, out: str = "rn",
                      bucket_width: int = 1 << 16, ties: Sequence[str] = ()) -> DataFrame:
    """1-based row number within each group, ordered by an integer
    ``order_col`` and then ``ties`` (which must make the order unique; rows
    with equal ``order_col`` share a bucket).  See ``prefix_sum_within``."""
    return prefix_sum_within(df, group, order_col, F.lit(1), out, True, bucket_width, ties)
