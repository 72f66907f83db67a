"""Table upkeep: schema upgrade, room-name resolution, seed backfills, the
constraint audit and the quarantining snapshot ingest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.functions import rules as r
from nestwise.functions import text
from nestwise.functions.windows import row_number_within
from nestwise.sources.schema import NOT_NULL, SNAPSHOT_TABLES

# Weekly patterns rotated over children in id order: every day, Mon/Wed/Fri,
# Tue-Thu, and all but Wednesday.
SCHEDULE_PATTERNS = ([1, 2, 3, 4, 5], [1, 3, 5], [2, 3, 4], [1, 2, 4, 5])

# Combinations that the source schema declares UNIQUE.
UNIQUE_KEYS = {
    "child_scheduled_days": ("child_id", "day_of_week"),
    "attendance": ("child_id", "date"),
    "staff_availability": ("staff_id", "day_of_week"),
    "rota_entries": ("staff_id", "date", "shift"),
}

# Foreign keys: (table, column) -> referenced table.
FOREIGN_KEYS = {
    ("children", "room_id"): "rooms",
    ("emergency_contacts", "child_id"): "children",
    ("authorised_pickups", "child_id"): "children",
    ("child_scheduled_days", "child_id"): "children",
    ("attendance", "child_id"): "children",
    ("staff_availability", "staff_id"): "staff",
    ("rota_entries", "staff_id"): "staff",
    ("rota_entries", "room_id"): "rooms",
}


def _check_rules() -> dict[str, list[tuple[str, F.Column]]]:
    """CHECK rules per table: (column, condition that holds for a good row)."""
    age = F.col("age_group")
    return {
        "child_scheduled_days": [("day_of_week", F.col("day_of_week").between(1, 5))],
        "staff_availability": [("day_of_week", F.col("day_of_week").between(0, 6))],
        "rota_entries": [("shift", F.col("shift").isin(*r.SHIFTS))],
        "staff": [("access_ni_status", F.col("access_ni_status").isin(*r.VETTING_STATUSES))],
        "rooms": [("age_group", age.isNull() | age.isin(*r.AGE_GROUPS))],
    }


def upgrade_rooms(rooms: DataFrame) -> DataFrame:
    """Add a missing age_group column and fill NULLs from the exact room name."""
    if "age_group" not in rooms.columns:
        rooms = rooms.withColumn("age_group", F.lit(None).cast("string"))
    fill = r.case_map(F.col("name"), r.AGE_GROUP_OF_ROOM)
    return rooms.select("id", "site_id", "name", "max_capacity",
                        F.coalesce("age_group", fill).alias("age_group"))


def resolve_room_ids(rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """Room id for (site_id, room_name) rows: the only room of the site with
    exactly that name; NULL if none or several (then ambiguous)."""
    per = rooms.groupBy("site_id", F.col("name").alias("room_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
    j = rows.join(per, ["site_id", "room_name"], "left")
    return j.select(*rows.columns, F.when(F.col("_n") == 1, F.col("_id")).alias("room_id"),
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("ambiguous"))


def backfill_availability(staff: DataFrame, saturday_surnames: Sequence[str]) -> DataFrame:
    """Monday to Friday for every staff member, plus Saturday for the listed
    surnames (exact match)."""
    days = F.when(F.col("last_name").isin(*saturday_surnames), F.array(*map(F.lit, range(1, 7)))) \
        .otherwise(F.array(*map(F.lit, range(1, 6))))
    return staff.select(F.col("id").alias("staff_id"), F.explode(days).alias("day_of_week"))


def backfill_schedules(children: DataFrame) -> DataFrame:
    """Rotate the four weekly patterns over each site's children in id order."""
    numbered = row_number_within(children.select("id", "site_id"), ["site_id"], "id", "rn")
    pattern = F.pmod(F.col("rn") - 1, F.lit(4))
    days = F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in SCHEDULE_PATTERNS]),
                        (pattern + 1).cast("int"))
    return numbered.select(F.col("id").alias("child_id"), F.explode(days).alias("day_of_week"))


def _padded(number: str, width: int) -> Column:
    """At least ``width`` digits; longer numbers stay whole."""
    digits = F.col(number).cast("string")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def backfill_contacts(children: DataFrame) -> DataFrame:
    """Placeholder parent contact and pickup per child and a grandparent
    contact for even ids, with phones numbered per site."""
    kids = children.select("id", "site_id", "first_name", "last_name")
    r_all = row_number_within(kids, ["site_id"], "id", "r")
    r_even = row_number_within(kids.where(F.col("id") % 2 == 0).select("id", "site_id"),
                               ["site_id"], "id", "e").select("id", "e")
    kids = r_all.join(r_even, "id", "left")
    parent = F.concat(text.full_name(), F.lit(" (Parent)"))
    rows = F.array(
        F.struct(F.lit("contact").alias("kind"), parent.alias("name"),
                 F.lit("Parent").alias("relationship"),
                 F.concat(F.lit("077"), _padded("r", 8)).alias("phone"),
                 F.lit(1).alias("priority")),
        F.struct(F.lit("contact").alias("kind"),
                 F.concat(F.lit("Grandparent "), F.col("last_name")).alias("name"),
                 F.lit("Grandparent").alias("relationship"),
                 F.concat(F.lit("028 9"), _padded("e", 7)).alias("phone"),
                 F.lit(2).alias("priority")),
        F.struct(F.lit("pickup").alias("kind"), parent.alias("name"),
                 F.lit(None).cast("string").alias("relationship"),
                 F.lit(None).cast("string").alias("phone"),
                 F.lit(None).cast("int").alias("priority")))
    out = kids.select(F.col("id").alias("child_id"), "e", F.explode(rows).alias("x"))
    out = out.where((F.col("x.relationship") != "Grandparent") | F.col("x.relationship").isNull()
                    | F.col("e").isNotNull())
    return out.select("child_id", "x.kind", "x.name", "x.relationship", "x.phone", "x.priority")


def _repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (counted by a grouped
    aggregation, so one huge repeated key is combined before the shuffle)."""
    keys = list(keys)
    rep = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return df.join(rep, keys, "left_semi")


def constraint_audit(db: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, id) for every stored row that breaks a
    NOT NULL, primary key, UNIQUE, CHECK or foreign key rule.

    Row rules (NOT NULL, CHECK, foreign key) are evaluated in one pass per
    table: foreign keys become left joins to the distinct referenced ids,
    and each row yields the array of rules it breaks.  Key rules are one
    grouped count per key (combined before the shuffle).
    """
    parts = []
    for table in SNAPSHOT_TABLES:
        df = db[table]
        broken = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                      F.lit(c).alias("column_name")))
                  for c in NOT_NULL[table]]
        for col, good in _check_rules().get(table, []):
            broken.append(F.when(F.col(col).isNotNull() & ~good,
                                 F.struct(F.lit("check").alias("rule"),
                                          F.lit(col).alias("column_name"))))
        for (t, col), target in FOREIGN_KEYS.items():
            if t != table:
                continue
            flag = f"_known_{col}"
            ids = db[target].where(F.col("id").isNotNull()).select(F.col("id").alias(col)) \
                .distinct().withColumn(flag, F.lit(True))
            df = df.join(ids, col, "left")
            broken.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(),
                                 F.struct(F.lit("foreign_key").alias("rule"),
                                          F.lit(col).alias("column_name"))))
        rows = df.select("id", F.explode(F.filter(F.array(*broken), lambda x: x.isNotNull()))
                         .alias("b"))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col("b.rule").alias("rule"),
                                 F.col("b.column_name").alias("column_name"), "id"))
        keyed = [("primary_key", ["id"])]
        if table in UNIQUE_KEYS:
            keyed.append(("unique", list(UNIQUE_KEYS[table])))
        for rule, keys in keyed:
            full = db[table]
            for k in keys:
                full = full.where(F.col(k).isNotNull())
            parts.append(_repeated(full.select("id", *[k for k in keys if k != "id"]), keys)
                         .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.lit(",".join(keys)).alias("column_name"), "id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def quarantine(df: DataFrame, table: str) -> DataFrame:
    """Add ``_rule``: 'not_null' if a declared NOT NULL column is NULL,
    'primary_key' if the id occurs more than once (every copy), else NULL."""
    nulls = None
    for col in NOT_NULL[table]:
        cond = F.col(col).isNull()
        nulls = cond if nulls is None else nulls | cond
    dup = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select("id", F.lit(True).alias("_dup"))
    j = df.join(dup, "id", "left")
    rule = F.when(nulls, F.lit("not_null")).when(F.col("_dup"), F.lit("primary_key"))
    return j.withColumn("_rule", rule).drop("_dup").select(*df.columns, "_rule")
