"""Table readers.

A table lives at ``<root>/<name>.parquet``: a file, or a folder of part files to which ingest adds
a folder for each batch (see :mod:`svcpulse.sources.facts`). The registry is replaced as a whole; once it has been, its newest version
under ``<root>/services`` is the table. Tables are read with their declared schema, so nothing is
inferred and only the columns a query uses are scanned.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from svcpulse import schemas
from svcpulse.sources import storage
from svcpulse.sources.facts import read_facts, read_totals


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, since: date | None = None,
               until: date | None = None) -> DataFrame:
    """Scan a table under ``root`` with its declared schema.

    For the fact tables, ``since`` and ``until`` limit the days of ``timestamp``; in tables that
    ingest wrote, only those days' files are opened.
    """
    schema, path = schemas.TABLES[name], table_path(root, name)
    if name in schemas.REPLACED_TABLES:
        newest = storage.read_latest(spark, os.path.join(root, name), schema)
        if newest is not None:
            return newest
    if name in schemas.FACT_TABLES:
        return read_facts(spark, path, schema, since, until)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def expired_totals(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Sums of the metrics and incidents that were archived, for reports over all time."""
    return tuple(read_totals(spark, table_path(root, t)) for t in ("service_metrics", "incidents"))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    num_partitions: int = 64) -> DataFrame:
    """Scan a table kept in a relational database, split into ranges of ``id``.

    The id bounds come from one ``min``/``max`` query so every range is read by its own task.
    """
    query = f'(select min("id") as "lo", max("id") as "hi" from {name}) b'
    bounds = spark.read.jdbc(url, query, properties=properties).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, name, properties=properties)
    return spark.read.jdbc(url, name, column="id", lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                           properties=properties)


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over the cluster when it arrives in too few splits.

    JSON parsing and rule checks cost far more per row than reading, so an input stored as
    a few large files (one Parquet row group is one split) is redistributed round-robin to
    the default parallelism. Inputs that already have enough splits, as any large table
    does, are returned unchanged and get no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def replace_jdbc_table(df: DataFrame, url: str, name: str, properties: dict) -> None:
    """Replace the rows of a relational table with ``df`` (truncate, then insert).

    The table definition (types, keys, grants) is kept. Unlike a versioned Parquet table,
    the database sees a window between truncate and the last insert, so readers may observe
    a partial table; use the Parquet summary where readers must never see that.
    """
    df.write.jdbc(url, name, mode="overwrite", properties={**properties, "truncate": "true"})
