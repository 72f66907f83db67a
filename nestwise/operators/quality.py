"""Data-quality and planning summaries: duplicate children, contact
coverage, background-check expiries and capacity roll-ups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.functions import dates as d
from nestwise.functions import text


def duplicate_children(children: DataFrame) -> DataFrame:
    """Pairs (id_a < id_b) of children at one site with the same dob and the
    same name up to case and spacing.

    Every pair is part of the answer, so the self-join on (site, dob, name
    key) emits only answer rows (the id order test runs in the join).
    """
    keyed = children.select("id", "site_id", "dob", text.name_key().alias("_k"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cond = ((F.col("a.site_id") == F.col("b.site_id")) & (F.col("a.dob") == F.col("b.dob")) &
            (F.col("a._k") == F.col("b._k")) & (F.col("a.id") < F.col("b.id")))
    return a.join(b, cond).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                                  F.col("a.site_id").alias("site_id"))


def contact_coverage(children: DataFrame, contacts: DataFrame, pickups: DataFrame) -> DataFrame:
    """Active children missing a usable contact, a usable primary contact or
    a usable pickup, with the counts of usable ones."""
    c = contacts.where(text.has_text("name")).groupBy("child_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.max(F.col("priority") == 1).alias("_primary"))
    p = pickups.where(text.has_text("name")).groupBy("child_id").agg(
        F.count(F.lit(1)).alias("pickups"))
    kids = children.where(F.col("is_active")).select(F.col("id").alias("child_id"), "site_id")
    j = kids.join(c, "child_id", "left").join(p, "child_id", "left")
    n_c = F.coalesce("contacts", F.lit(0)).cast("long")
    n_p = F.coalesce("pickups", F.lit(0)).cast("long")
    issues = F.filter(F.array(
        F.when(n_c == 0, F.lit("no_contact")),
        F.when(~F.coalesce("_primary", F.lit(False)), F.lit("no_primary")),
        F.when(n_p == 0, F.lit("no_pickup"))), lambda x: x.isNotNull())
    out = j.select("child_id", "site_id", n_c.alias("contacts"), n_p.alias("pickups"),
                   issues.alias("issues"))
    return out.where(F.size("issues") > 0)


def vetting_expiry_by_month(staff: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active staff whose check expires within the coming year, per site and month."""
    end = d.turn(F.lit(as_of), 1)
    exp = F.col("access_ni_expiry_date")
    return staff.where(F.col("is_active") & (exp >= F.lit(as_of)) & (exp < end)).groupBy(
        "site_id", d.month_start(exp).alias("month")).agg(F.count(F.lit(1)).alias("expiring"))


def site_capacity_rollup(rooms: DataFrame, children: DataFrame) -> DataFrame:
    """Places and stored headcount per site and room name, and per site."""
    heads = children.where(F.col("is_active") & F.col("room_id").isNotNull()) \
        .groupBy("room_id").agg(F.count(F.lit(1)).alias("_h"))
    rm = rooms.join(heads, rooms["id"] == heads["room_id"], "left") \
        .select("site_id", "name", "max_capacity", F.coalesce("_h", F.lit(0)).alias("_h"))
    agg = rm.rollup("site_id", "name").agg(
        F.sum("max_capacity").cast("long").alias("places"), F.sum("_h").cast("long").alias("headcount"),
        F.grouping_id().alias("_g"))
    out = agg.where(F.col("_g") < 3)
    return out.select("site_id", F.when(F.col("_g") == 0, F.lit("room")).otherwise(F.lit("site"))
                      .alias("level"), F.when(F.col("_g") == 0, F.col("name")).alias("room_name"),
                      "places", "headcount", (F.col("places") - F.col("headcount")).alias("free"))
