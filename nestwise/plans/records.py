"""Lists, profiles and searches over a stored snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.operators import records as rec
from nestwise.plans import AS_OF, NOW
from nestwise.sources.tables import load_tables


def list_rooms(spark: SparkSession, path: str) -> DataFrame:
    """Every room with its site, name and capacity, as stored."""
    return rec.list_rooms(load_tables(spark, path)["rooms"])


def list_children(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Active children with their room name (NULL if none) and short age label."""
    db = load_tables(spark, path)
    return rec.list_children(db["children"], db["rooms"], as_of)


def child_profiles(spark: SparkSession, path: str, as_of: _dt.date = AS_OF,
                   ids: DataFrame | None = None) -> DataFrame:
    """Every child (or those whose ``id`` is in ``ids``), active or not, with room, long age
    label and lists."""
    db = load_tables(spark, path)
    return rec.child_profiles(db["children"], db["rooms"], db["emergency_contacts"],
                              db["authorised_pickups"], db["child_scheduled_days"], as_of, ids)


def list_staff(spark: SparkSession, path: str) -> DataFrame:
    """Active staff with job title and background-check status and expiry."""
    return rec.list_staff(load_tables(spark, path)["staff"])


def staff_profiles(spark: SparkSession, path: str, ids: DataFrame | None = None) -> DataFrame:
    """Every staff member (or those whose ``id`` is in ``ids``) with their available
    weekdays ascending."""
    db = load_tables(spark, path)
    return rec.staff_profiles(db["staff"], db["staff_availability"], ids)


def search_children(spark: SparkSession, path: str, term: str = "an",
                    as_of: _dt.date = AS_OF) -> DataFrame:
    """Active children whose "first last" name holds the term, ignoring case."""
    db = load_tables(spark, path)
    return rec.search_children(db["children"], db["rooms"], term, as_of)


def search_staff(spark: SparkSession, path: str, term: str = "ma") -> DataFrame:
    """Active staff whose "first last" name holds the term, ignoring case."""
    return rec.search_staff(load_tables(spark, path)["staff"], term)


def children_with_grace(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """list_children with the grace flag, deadline and next room name."""
    db = load_tables(spark, path)
    return rec.children_with_grace(db["children"], db["rooms"], as_of)


def primary_contacts(spark: SparkSession, path: str) -> DataFrame:
    """First priority-1 and first priority-2 contact (smallest id) per child."""
    return rec.primary_contacts(load_tables(spark, path)["emergency_contacts"])


def application_extract(spark: SparkSession, path: str) -> DataFrame:
    """Form prefill per child: name, long-form dob, notes and four contacts and four pickups
    padded with ''."""
    db = load_tables(spark, path)
    return rec.application_extract(db["children"], db["emergency_contacts"],
                                   db["authorised_pickups"])


def vetting_alerts(spark: SparkSession, path: str, now: _dt.datetime = NOW) -> DataFrame:
    """Per active staff member: whole days left on the background check and an 'expired' /
    'expiring' alert (within 30 days)."""
    return rec.vetting_alerts(load_tables(spark, path)["staff"], now)


def availability_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Seven weekday flags per staff member, Monday first."""
    db = load_tables(spark, path)
    return rec.availability_matrix(db["staff"], db["staff_availability"])


def family_name_search(spark: SparkSession, path: str) -> DataFrame:
    """The surnames of all saved forms looked up among the active children of every site, to
    spot families that are known already."""
    db = load_tables(spark, path)
    terms = db["child_records"].select(F.col("last_name").alias("term"))
    return rec.names_containing(db["children"], terms)
