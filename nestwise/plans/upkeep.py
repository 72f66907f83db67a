"""Table upkeep and data-quality reports over a stored snapshot."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nestwise.operators import linkage, quality, upkeep
from nestwise.plans import AS_OF
from nestwise.sources.tables import load_tables

# Staff who also work Saturdays in the seed data, by surname.
SATURDAY_SURNAMES = ("Kennan", "Rathwell")


def upgrade_rooms(spark: SparkSession, path: str) -> DataFrame:
    """Add a missing age_group column and fill NULLs from the exact room name."""
    return upkeep.upgrade_rooms(load_tables(spark, path)["rooms"])


def backfill_availability(spark: SparkSession, path: str,
                          surnames: Sequence[str] = SATURDAY_SURNAMES) -> DataFrame:
    """Monday to Friday for every staff member, plus Saturday for the listed surnames (exact
    match)."""
    return upkeep.backfill_availability(load_tables(spark, path)["staff"], surnames)


def backfill_schedules(spark: SparkSession, path: str) -> DataFrame:
    """Rotate the four weekly patterns over each site's children in id order."""
    return upkeep.backfill_schedules(load_tables(spark, path)["children"])


def backfill_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Placeholder parent contact and pickup per child and a grandparent contact for even
    ids, with phones numbered per site."""
    return upkeep.backfill_contacts(load_tables(spark, path)["children"])


def constraint_audit(spark: SparkSession, path: str) -> DataFrame:
    """(table_name, rule, column_name, id) for every stored row that breaks a NOT NULL,
    primary key, UNIQUE, CHECK or foreign key rule."""
    return upkeep.constraint_audit(load_tables(spark, path))


def duplicate_children(spark: SparkSession, path: str) -> DataFrame:
    """Pairs (id_a < id_b) of children at one site with the same dob and the same name up to
    case and spacing."""
    return quality.duplicate_children(load_tables(spark, path)["children"])


def likely_same_child(spark: SparkSession, path: str,
                      children: DataFrame | None = None) -> DataFrame:
    """Pairs of records at one site that are probably one child despite typing errors, with
    the probability of each.  ``children`` defaults to the stored table."""
    return linkage.likely_same_child(load_tables(spark, path)["children"] if children is None
                                     else children)


def contact_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Active children missing a usable contact, a usable primary contact or a usable
    pickup, with the counts of usable ones."""
    db = load_tables(spark, path)
    return quality.contact_coverage(db["children"], db["emergency_contacts"],
                                    db["authorised_pickups"])


def vetting_expiry_by_month(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Active staff whose check expires within the coming year, per site and month."""
    return quality.vetting_expiry_by_month(load_tables(spark, path)["staff"], as_of)


def site_capacity_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Places and stored headcount per site and room name, and per site."""
    db = load_tables(spark, path)
    return quality.site_capacity_rollup(db["rooms"], db["children"])
