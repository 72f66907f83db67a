"""Child records that probably describe one child despite typing errors.

Candidates agree in a birth date and a name, or in both names and most of the
birth date.  What is left to compare may agree, look like a typing error, or
differ.  How often each of these happens between unrelated children is learned
from pairs that are drawn by hash.  A finding that is seen more often among the
candidates than chance explains is a sign of one child, and the share that
chance leaves open is its probability.  Twins and common names count as chance:
they are measured in the same data.

Defined results: names are compared without regard to case and extra white
space.  A record without a birth date, or with an empty name, matches nothing.
Repeated rows count once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.functions import text
from nestwise.session import checkpoint_root

#: About so many unrelated pairs are drawn per child.
PAIRS_PER_CHILD = 4


def _name_level(a: Column, b: Column) -> Column:
    """Equal, one letter missing, added or wrong, two exchanged, or other."""
    def letters(x):
        return F.array_sort(F.split(x, ""))
    edits = F.levenshtein(a, b)
    return F.when(a == b, "same").when(
        (edits == 1) | ((edits == 2) & (letters(a) == letters(b))), "typed").otherwise("other")


def _date_level(a: Column, b: Column) -> Column:
    equal = sum((part(a) == part(b)).cast("int") for part in (F.year, F.month, F.day))
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.day(b)) & (F.day(a) == F.month(b))
    return (F.when(a == b, "same").when(swapped, "swapped")
            .when(F.abs(F.datediff(a, b)) == 1, "next day")
            .when(F.levenshtein(a.cast("string"), b.cast("string")) == 1, "digit")
            .when(equal == 2, "part").otherwise("other"))


def _levels() -> dict[str, Column]:
    """What is left to compare, by what agrees already, for rows ``a`` and ``b``."""
    first_a, last_a, first_b, last_b = map(F.col, ("a.first", "a.last", "b.first", "b.last"))
    return {"last name": _name_level(first_a, first_b), "first name": _name_level(last_a, last_b),
            "other name": F.when(first_a == last_b, _name_level(last_a, first_b))
            .otherwise(_name_level(first_a, last_b)),
            "both names": _date_level(F.col("a.dob"), F.col("b.dob"))}


def _keys() -> Column:
    """Hashes of which two candidates share at least one."""
    dob, year, month, day = F.col("dob"), F.year("dob"), F.month("dob"), F.day("dob")
    days = F.datediff(dob, F.lit("1970-01-01").cast("date"))
    names = [F.col("first"), F.col("last")]
    # Dates a day apart share one of the two ways to pair up the days.
    near = {"year, month": (year, month), "year, day": (year, day), "month, day": (month, day),
            "swapped": (year, F.least(month, day), F.greatest(month, day)),
            "even days": (F.floor(days / 2),), "odd days": (F.floor((days + 1) / 2),)}
    return F.array_distinct(F.array(
        *(F.xxhash64(dob, name) for name in names),
        *(F.xxhash64(F.lit(kind), *names, *parts) for kind, parts in near.items())))


def _probabilities(seen: Counter, namesakes: Counter, chance: dict[str, Counter]) -> list[tuple]:
    """(size, agrees, level, probability) from the number of candidates per
    finding, of pairs with equal names per size, and of unrelated pairs."""
    out = []
    for (size, agrees, level), found in seen.items():
        if level == "other":
            continue
        if agrees == "both names":
            near = sum(seen[size, "both names", x] for x in ("swapped", "next day", "digit", "part"))
            others = namesakes[size] - near - seen[size, "last name", "same"]
        else:
            others = seen[size, agrees, "other"]
        drawn = chance[agrees]
        expected = (max(others, 0) + 0.5) * (drawn[level] + 0.5) / (drawn["other"] + 0.5)
        out.append((size, agrees, level, max(0.0, 1 - expected / found)))
    return out


def likely_same_child(children: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs (id_a < id_b) of records at one site that are one child with a
    ``match_probability`` above ``least``."""
    spark = children.sparkSession
    kids = children.select("id", "site_id", "dob",
                           text.fold_case(text.squash_spaces("first_name")).alias("first"),
                           text.fold_case(text.squash_spaces("last_name")).alias("last")) \
        .where("dob IS NOT NULL AND first <> '' AND last <> ''").distinct()
    # Chance meets more often at large sites, so each order of size counts apart.
    sizes = kids.groupBy("site_id").agg(F.floor(F.log10(F.count("*"))).cast("int").alias("size"))
    keyed = kids.withColumn("keys", _keys()).withColumn("key", F.explode("keys"))
    levels = _levels()
    birthday = F.col("a.dob") == F.col("b.dob")
    first, last = F.col("a.first") == F.col("b.first"), F.col("a.last") == F.col("b.last")
    crossed = (F.col("a.first") == F.col("b.last")) | (F.col("a.last") == F.col("b.first"))
    agrees = (F.when(birthday & last, "last name").when(birthday & first, "first name")
              .when(birthday & crossed, "other name").when(first & last, "both names"))
    level = F.coalesce(*(F.when(agrees == kind, value) for kind, value in levels.items()))
    # A pair that shares several keys is met at the smallest of them only.
    met = keyed.alias("a").join(keyed.alias("b"), (F.col("a.site_id") == F.col("b.site_id")) &
                                (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) &
                                (F.col("a.key") == F.array_min(F.array_intersect("a.keys", "b.keys"))))
    checkpoint_root(spark)
    pairs = met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                       F.col("a.site_id").alias("site_id"), agrees.alias("agrees"), level.alias("level")) \
        .where("agrees IS NOT NULL").join(sizes, "site_id").checkpoint()

    # These counts have a few dozen rows, whatever the number of children.
    seen = Counter({(r["size"], r["agrees"], r["level"]): r["count"]
                    for r in pairs.groupBy("size", "agrees", "level").count().collect()})
    equal = kids.groupBy("site_id", "first", "last").agg(F.count("*").alias("n")).where("n > 1") \
        .join(sizes, "site_id").groupBy("size").agg(F.sum(F.expr("n * (n - 1) div 2")).alias("n"))
    namesakes = Counter({r["size"]: r["n"] for r in equal.collect()})
    groups = max(kids.count() // (2 * PAIRS_PER_CHILD), 1)
    drawn = kids.withColumn("group", F.pmod(F.xxhash64("id", F.lit("drawn")), F.lit(groups)))
    random = drawn.alias("a").join(drawn.alias("b"), (F.col("a.group") == F.col("b.group")) &
                                   (F.col("a.id") < F.col("b.id")))
    rates = random.select(F.explode(F.create_map(*(
        c for kind, value in levels.items() for c in (F.lit(kind), value)))).alias("agrees", "level"))
    chance: dict[str, Counter] = {kind: Counter() for kind in levels}
    for r in rates.groupBy("agrees", "level").count().collect():
        chance[r["agrees"]][r["level"]] = r["count"]

    learned = spark.createDataFrame(_probabilities(seen, namesakes, chance),
                                    "size int, agrees string, level string, match_probability double")
    return pairs.join(learned, ["size", "agrees", "level"]) \
        .where(F.col("match_probability") > least) \
        .groupBy("id_a", "id_b", "site_id").agg(F.max("match_probability").alias("match_probability"))
