"""Reading the stored tables straight from a live relational database.

Each table is read in parallel as ``num_partitions`` ranges of its integer
``id`` (Spark's partitioned JDBC scan), then cast to the declared schema.
A single-site database has no ``site_id`` column; it reads as site 0.
The JDBC driver jar for the database must be on Spark's class path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.sources.schema import SCHEMAS, SNAPSHOT_TABLES
from nestwise.sources.tables import Snapshot


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: Mapping[str, str],
                    num_partitions: int = 64) -> DataFrame:
    """One table, split into id ranges, with the declared column types."""
    props = dict(properties)
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, name, properties=props)
    else:
        raw = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]),
                              upperBound=int(bounds["hi"]) + 1,
                              numPartitions=num_partitions, properties=props)
    present = {c.lower() for c in raw.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "site_id":
            cols.append(F.lit(0).cast(field.dataType).alias("site_id"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_tables_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                     num_partitions: int = 64,
                     tables: Iterable[str] = SNAPSHOT_TABLES) -> Snapshot:
    """The stored tables of a live database as a snapshot of DataFrames
    (write it with ``write_snapshot`` to work from Parquet afterwards)."""
    return Snapshot(spark, None, {name: read_table_jdbc(spark, url, name, properties,
                                                        num_partitions) for name in tables})
