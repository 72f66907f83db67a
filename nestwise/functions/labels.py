"""Age labels shown next to children, from whole months of age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(m: Column):
    return F.floor(m / 12).cast("int"), F.pmod(m, F.lit(12))


def short_age(m: Column) -> Column:
    """'{m}mo' under a year, else '{years}y'."""
    y, _ = _parts(m)
    return F.when(m < 12, F.concat(m.cast("string"), F.lit("mo"))) \
        .otherwise(F.concat(y.cast("string"), F.lit("y")))


def long_age(m: Column) -> Column:
    """'{m} months old', '{y}y {r}mo', '1 year old' or '{y} years old'."""
    y, r = _parts(m)
    return (F.when(m < 12, F.concat(m.cast("string"), F.lit(" months old")))
            .when(r > 0, F.concat(y.cast("string"), F.lit("y "), r.cast("string"), F.lit("mo")))
            .when(y == 1, F.lit("1 year old"))
            .otherwise(F.concat(y.cast("string"), F.lit(" years old"))))


def roster_age(m: Column) -> Column:
    """'{y}y {r}mo', '{y}y', or '{m}mo' under a year (negative for the unborn)."""
    y, r = _parts(m)
    return (F.when((m >= 12) & (r > 0),
                   F.concat(y.cast("string"), F.lit("y "), r.cast("string"), F.lit("mo")))
            .when(m >= 12, F.concat(y.cast("string"), F.lit("y")))
            .otherwise(F.concat(m.cast("string"), F.lit("mo"))))
