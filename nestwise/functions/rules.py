"""Room rules: names, age groups, staffing ratios, the room chain, shifts.

These values fix the business rules and must match the nursery's own rules
exactly, so they are stated once here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Room names, in the order a child moves through them.
BABIES, TODDLERS, PRE_SCHOOL, AFTER_SCHOOL = "Babies", "Toddlers", "Pre-School", "After School"
ROOM_CHAIN = (BABIES, TODDLERS, PRE_SCHOOL, AFTER_SCHOOL)

# Age group stored for each room name.
AGE_GROUP_OF_ROOM = {BABIES: "under_2s", TODDLERS: "two_to_three",
                     PRE_SCHOOL: "three_plus", AFTER_SCHOOL: "four_plus"}
# Allowed age_group values (NULL is also allowed).
AGE_GROUPS = ("under_2s", "two_to_three", "three_plus", "four_plus")

# Children per member of staff, by age group; four_plus has no ratio.
CHILDREN_PER_STAFF = {"under_2s": 3, "two_to_three": 4, "three_plus": 8}

# Feeder room of each destination room.
FEEDER_OF = {TODDLERS: BABIES, PRE_SCHOOL: TODDLERS, AFTER_SCHOOL: PRE_SCHOOL}
# Next room of each room, and the age in years at which a child ages out of it.
NEXT_ROOM = {BABIES: TODDLERS, TODDLERS: PRE_SCHOOL, PRE_SCHOOL: AFTER_SCHOOL}
AGE_OUT_YEARS = {BABIES: 2, TODDLERS: 3, PRE_SCHOOL: 4}

# Shifts and their hours: morning 08:00-13:00, afternoon 13:00-18:00, fullday 08:00-18:00.
SHIFTS = ("morning", "afternoon", "fullday")
SHIFT_HOURS = {"morning": 5, "afternoon": 5, "fullday": 10}
SHIFT_STARTS = {"morning": 8, "afternoon": 13, "fullday": 8}
# The hour at which everyone has left, whatever the register says.
CLOSING_HOUR = 18

# Background-check statuses the schema allows.
VETTING_STATUSES = ("pending", "clear", "expired")

# The capacity check looks this many years ahead.
HORIZON_YEARS = 2


def ratio(age_group) -> Column:
    """Children per staff for an age group column; NULL when there is no ratio."""
    col = F.col(age_group) if isinstance(age_group, str) else age_group
    expr = None
    for group, n in CHILDREN_PER_STAFF.items():
        expr = (F.when(col == group, F.lit(n)) if expr is None
                else expr.when(col == group, F.lit(n)))
    return expr


def case_map(col: Column, mapping: dict, default=None) -> Column:
    """CASE col WHEN k THEN v ... as a JVM expression (no join needed)."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def room_lookup(rooms: DataFrame, pick: str = "min") -> DataFrame:
    """One room id per (site_id, name): the smallest (or largest) id.

    The result has one row per distinct site and room name, so it is small
    next to the child-keyed tables it is joined to.
    """
    agg = F.min("id") if pick == "min" else F.max("id")
    return rooms.groupBy("site_id", "name").agg(agg.alias("room_id"))
