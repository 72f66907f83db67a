"""Lists, profiles and searches over children and staff.

Nested lists (contacts, pickups, days) are aggregated per child or staff
member first and then left-joined, so each list costs one grouped pass and
a missing list becomes an empty array rather than NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import clock
from nestwise.functions import dates as d
from nestwise.functions import labels
from nestwise.functions import text
from nestwise.operators import progression as prog

STAFF_COLUMNS = ("id", "site_id", "first_name", "last_name", "dob", "phone", "email",
                 "job_title", "qualifications", "access_ni_number", "access_ni_issue_date",
                 "access_ni_expiry_date", "access_ni_status", "is_active")


def list_rooms(rooms: DataFrame) -> DataFrame:
    return rooms.select("id", "site_id", "name", "max_capacity")


def _room_names(rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))


def list_children(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active children with their room name (NULL if none) and short age label."""
    kids = children.where(F.col("is_active"))
    out = kids.join(_room_names(rooms), "room_id", "left")
    return out.select("id", "site_id", "first_name", "last_name", "room_name",
                      labels.short_age(d.months("dob", F.lit(as_of))).alias("age_label"))


def _empty(col: str, element: str) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{element}>"))


CONTACT_TYPE = "struct<name:string,relationship:string,phone:string,priority:int>"


def contact_lists(contacts: DataFrame) -> DataFrame:
    """(child_id, contacts) ordered by priority then id."""
    per = contacts.groupBy("child_id").agg(F.array_sort(F.collect_list(
        F.struct("priority", "id", "name", "relationship", "phone"))).alias("_c"))
    return per.select("child_id", F.transform("_c", lambda x: F.struct(
        x["name"].alias("name"), x["relationship"].alias("relationship"),
        x["phone"].alias("phone"), x["priority"].alias("priority"))).alias("contacts"))


def pickup_lists(pickups: DataFrame) -> DataFrame:
    """(child_id, pickups) names ordered by id."""
    per = pickups.groupBy("child_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "name"))).alias("_p"))
    return per.select("child_id", F.transform("_p", lambda x: x["name"]).alias("pickups"))


def day_lists(days: DataFrame, key: str, out: str) -> DataFrame:
    """(key, out) day_of_week values ascending, repeats kept."""
    return days.groupBy(key).agg(F.array_sort(F.collect_list("day_of_week")).alias(out))


def child_profiles(children: DataFrame, rooms: DataFrame, contacts: DataFrame,
                   pickups: DataFrame, schedule: DataFrame, as_of: _dt.date,
                   ids: DataFrame | None = None) -> DataFrame:
    """Every child (or those whose ``id`` is in ``ids``), active or not, with
    room, long age label and lists."""
    if ids is not None:
        children = children.join(ids.select("id").distinct(), "id", "left_semi")
    base = children.join(_room_names(rooms), "room_id", "left")
    c = contact_lists(contacts).withColumnRenamed("child_id", "id")
    p = pickup_lists(pickups).withColumnRenamed("child_id", "id")
    s = day_lists(schedule, "child_id", "days").withColumnRenamed("child_id", "id")
    out = base.join(c, "id", "left").join(p, "id", "left").join(s, "id", "left")
    return out.select(
        "id", "site_id", "first_name", "last_name", "dob", "start_date", "room_id", "room_name",
        "allergies", "medical_notes", "is_active",
        labels.long_age(d.months("dob", F.lit(as_of))).alias("age_label"),
        _empty("contacts", CONTACT_TYPE).alias("contacts"),
        _empty("pickups", "string").alias("pickups"),
        _empty("days", "int").alias("days"))


def list_staff(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("is_active")).select(
        "id", "site_id", "first_name", "last_name", "job_title", "access_ni_status",
        "access_ni_expiry_date")


def staff_profiles(staff: DataFrame, availability: DataFrame,
                   ids: DataFrame | None = None) -> DataFrame:
    """Every staff member (or those whose ``id`` is in ``ids``) with their
    available weekdays ascending."""
    if ids is not None:
        staff = staff.join(ids.select("id").distinct(), "id", "left_semi")
    days = day_lists(availability, "staff_id", "available_days").withColumnRenamed("staff_id", "id")
    return staff.join(days, "id", "left").select(
        *STAFF_COLUMNS, _empty("available_days", "int").alias("available_days"))


def search_by_name(df: DataFrame, term: str, either_order: bool = False) -> DataFrame:
    """Rows whose "first last" (or, with either_order, "last first") holds
    the term, ignoring case.  The term is matched literally, untrimmed; with
    either_order a blank term matches everything, as does an empty one."""
    if term == "" or (either_order and term.strip() == ""):
        return df
    cond = text.contains_ci(text.full_name(), term)
    if either_order:
        cond = cond | text.contains_ci(text.full_name("last_name", "first_name"), term)
    return df.where(cond)


def search_children(children: DataFrame, rooms: DataFrame, term: str,
                    as_of: _dt.date) -> DataFrame:
    return search_by_name(list_children(children, rooms, as_of), term)


def search_staff(staff: DataFrame, term: str) -> DataFrame:
    return search_by_name(list_staff(staff), term)


def _grams(name: F.Column, size: int) -> F.Column:
    """The different runs of ``size`` characters of a name."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name) - size + 1, F.lit(1))),
        lambda at: F.substring(name, at, F.lit(size))))


def names_containing(children: DataFrame, terms: DataFrame, size: int = 3) -> DataFrame:
    """Per term and active child whose full name contains it, ignoring case:
    (term, child_id, site_id).  An empty term matches everyone.

    Gives what ``search_by_name`` gives for each term, but looks all of them up
    at once.  Different names are indexed by their runs of ``size`` characters
    (a shorter term by as many as it has); each term meets only the names that
    hold its rarest run, and is then compared in full.
    """
    kids = children.where(F.col("is_active")).select(
        F.col("id").alias("child_id"), "site_id", F.lower(text.full_name()).alias("name"))
    names = kids.select("name").distinct()
    asked = terms.select("term").where("term IS NOT NULL").distinct() \
        .withColumn("wanted", F.lower("term"))
    index = names.select("name", F.explode(F.concat(
        F.array(F.lit("")), *[_grams(F.col("name"), n) for n in range(1, size + 1)])).alias("gram"))
    own = asked.select("term", "wanted", F.explode(
        F.when(F.length("wanted") == 0, F.array(F.lit("")))
        .when(F.length("wanted") < size, F.array("wanted"))
        .otherwise(_grams(F.col("wanted"), size))).alias("gram"))
    holders = index.join(own.select("gram").distinct(), "gram", "left_semi") \
        .groupBy("gram").agg(F.count(F.lit(1)).alias("holders"))
    # A term with a run that no name holds matches nobody.
    rarest = own.join(holders, "gram", "left").groupBy("term", "wanted").agg(
        F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "gram")).alias("rarest")) \
        .where("rarest.holders > 0").select("term", "wanted", F.col("rarest.gram").alias("gram"))
    found = index.join(rarest, "gram").where(F.contains("name", "wanted")).select("term", "name")
    return found.join(kids, "name").select("term", "child_id", "site_id")


def children_with_grace(children: DataFrame, rooms: DataFrame, as_of: _dt.date) -> DataFrame:
    """list_children with the grace flag, deadline and next room name."""
    grace = prog.grace_eligible(children, rooms, as_of).select(
        F.col("child_id").alias("id"), "deadline", "next_room_name")
    out = list_children(children, rooms, as_of).join(grace, "id", "left")
    return out.select("id", "site_id", "first_name", "last_name", "room_name", "age_label",
                      F.col("deadline").isNotNull().alias("in_grace"), "deadline",
                      "next_room_name")


def primary_contacts(contacts: DataFrame) -> DataFrame:
    """First priority-1 and first priority-2 contact (smallest id) per child."""
    def first(priority):
        return F.min(F.when(F.col("priority") == priority, F.struct("id", "name", "phone")))
    per = contacts.groupBy("child_id").agg(first(1).alias("_p"), first(2).alias("_s"))
    return per.select("child_id", F.col("_p.name").alias("primary_name"),
                      F.col("_p.phone").alias("primary_phone"),
                      F.col("_s.name").alias("secondary_name"),
                      F.col("_s.phone").alias("secondary_phone"))


def _four(arr: F.Column, field: str | None) -> F.Column:
    items = []
    for i in range(1, 5):
        x = F.try_element_at(arr, F.lit(i))
        if field:
            x = x[field]
        items.append(F.coalesce(x, F.lit("")))
    return F.array(*items)


def application_extract(children: DataFrame, contacts: DataFrame,
                        pickups: DataFrame) -> DataFrame:
    """Form prefill per child: name, long-form dob, notes and four contacts
    and four pickups padded with ''."""
    c = contact_lists(contacts).withColumnRenamed("child_id", "id")
    p = pickup_lists(pickups).withColumnRenamed("child_id", "id")
    out = children.join(c, "id", "left").join(p, "id", "left")
    return out.select(
        "id", text.full_name().alias("child_name"),
        F.date_format("dob", "d MMMM yyyy").alias("dob_text"),
        F.coalesce("medical_notes", F.lit("")).alias("medical_notes"),
        F.coalesce("allergies", F.lit("")).alias("allergies"),
        _four(F.col("contacts"), "name").alias("contact_names"),
        _four(F.col("contacts"), "phone").alias("contact_phones"),
        _four(F.col("pickups"), None).alias("pickup_names"))


def vetting_alerts(staff: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per active staff member: whole days left on the background check and
    an 'expired' / 'expiring' alert (within 30 days)."""
    expiry = F.col("access_ni_expiry_date")
    left_us = F.unix_micros(clock.utc_midnight(expiry)) - F.unix_micros(clock.ts_literal(now))
    days_left = F.floor(left_us / clock.MICROS_PER_DAY).cast("int")
    alert = (F.when(F.col("access_ni_status") == "expired", F.lit("expired"))
             .when(expiry.isNull(), F.lit(None))
             .when(days_left < 0, F.lit("expired"))
             .when(days_left <= 30, F.lit("expiring")))
    return staff.where(F.col("is_active")).select("id", "site_id", days_left.alias("days_left"),
                                                  alert.alias("alert"))


WEEKDAY_FLAGS = (("mon", 1), ("tue", 2), ("wed", 3), ("thu", 4), ("fri", 5), ("sat", 6),
                 ("sun", 0))


def availability_matrix(staff: DataFrame, availability: DataFrame) -> DataFrame:
    """Seven weekday flags per staff member, Monday first."""
    per = availability.groupBy("staff_id").agg(*[
        F.max(F.col("day_of_week") == n).alias(name) for name, n in WEEKDAY_FLAGS])
    out = staff.select("id").join(per.withColumnRenamed("staff_id", "id"), "id", "left")
    return out.select("id", *[F.coalesce(F.col(name), F.lit(False)).alias(name)
                              for name, _ in WEEKDAY_FLAGS])
