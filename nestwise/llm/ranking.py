"""One ranking over a whole table, without a window over all its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.llm.storage import written

_ROW_BITS = 33


def ranked(df: DataFrame, *order: Column, out: str = "rank") -> DataFrame:
    """``df`` with each row's place (from 1) in the given order.

    The rows are parted by ranges of the order, sorted within each part and
    written once.  A row's rank is its place in its part plus the rows of all
    earlier parts; only those few counts, one per part, are added up in one
    place.  Rows that the order does not tell apart get different ranks.
    """
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_place", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright("_place", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn("_part", part).join(before, "_part").withColumn(
        out, F.col("_before") + within + 1).drop("_part", "_before", "_place")
