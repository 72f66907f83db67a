"""Reading and writing snapshots of the childcare tables.

A snapshot is either a plain folder holding one Parquet dataset per table
(``<name>.parquet`` or ``<name>``), or a versioned root written by
``write_snapshot``.  A versioned root keeps, under ``_manifests/``, one small
manifest per version naming the folder that holds each table.  A new version
writes only the tables that changed and points at the previous folders for
the rest, so changing one table never copies the others.  A manifest counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so readers
switch to a new version only when it is complete.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nestwise.sources.schema import DATE_PARTITIONED, SCHEMAS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


class Snapshot(Mapping):
    """Lazily read tables of one snapshot, by table name.

    ``locations`` maps a table to its dataset folder; other tables are looked
    up in ``path``.  ``with_tables`` describes a changed snapshot without
    writing it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None,
                 locations: Mapping[str, str] | None = None):
        self.spark = spark
        self.path = path
        self.locations = dict(locations or {})
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        if self.path is None:
            raise KeyError(name)
        for candidate in (f"{self.path}/{name}.parquet", f"{self.path}/{name}"):
            if exists(self.spark, candidate):
                return candidate
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self):
        return len(self._tables)

    def with_tables(self, **tables: DataFrame) -> "Snapshot":
        return Snapshot(self.spark, self.path, {**self._tables, **tables}, self.locations)


def load_tables(spark: SparkSession, path: str) -> Snapshot:
    """The snapshot at ``path``: its latest complete version if it is a
    versioned root, else the plain folder (tables read lazily, typed)."""
    manifest = current_manifest(spark, path)
    if manifest is None:
        return Snapshot(spark, path)
    return Snapshot(spark, path, locations=manifest)


def write_table(df: DataFrame, location: str, name: str) -> None:
    """Write one table.  Daily facts are partitioned by date; rows are
    sorted by site within files so row groups of one site can be skipped.

    Range partitioning on (date, site, id) gives each task a contiguous
    slice, so one day (or one very large site) is split over many tasks and
    files instead of landing in one.
    """
    if name in DATE_PARTITIONED and "date" in df.columns:
        order = ["date", "site_id", "id"]
        df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
            .partitionBy("date").parquet(location)
    else:
        sort = [c for c in ("site_id", "id") if c in df.columns]
        (df.sortWithinPartitions(*sort) if sort else df).write.mode("overwrite") \
            .parquet(location)


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   base: str | None = None) -> dict[str, str]:
    """Write ``tables`` as a new version under ``root``.

    Tables not given keep the location they have in the current version of
    ``root``, or else in ``base``.  Returns the new manifest.
    """
    version = f"v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    manifest = dict(current_manifest(spark, root) or {})
    if not manifest and base is not None:
        previous = load_tables(spark, base)
        manifest = {name: previous.location(name) for name in SCHEMAS
                    if exists(spark, previous.location(name))}
    for name, df in tables.items():
        location = f"{root}/{version}/{name}"
        write_table(df, location, name)
        manifest[name] = location
    return publish_version(spark, root, manifest, version)


def publish_version(spark: SparkSession, root: str, locations: Mapping[str, str],
                    version: str | None = None) -> dict[str, str]:
    """Make ``locations`` (table -> written dataset folder) the current
    version of ``root``: tables not named keep their current location.  The
    manifest is one small JSON dataset; it counts once its job commit has
    written ``_SUCCESS``."""
    version = version or \
        f"v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    manifest = {**(current_manifest(spark, root) or {}), **locations}
    rows = sorted(manifest.items())
    spark.createDataFrame(rows, "table string, location string").coalesce(1) \
        .write.mode("errorifexists").json(f"{root}/_manifests/{version}")
    return manifest


def current_manifest(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Table locations of the latest complete version under ``root``."""
    folder = f"{root}/_manifests"
    if not exists(spark, folder):
        return None
    fs, p = _fs(spark, folder)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
    for name in reversed(names):
        if exists(spark, f"{folder}/{name}/_SUCCESS"):
            rows = spark.read.schema("table string, location string") \
                .json(f"{folder}/{name}").collect()
            return {row["table"]: row["location"] for row in rows}
    return None
