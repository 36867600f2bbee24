"""Processed-zone snapshot export of the health summary.

The snapshot document is ``{"dataset": ..., "calculated_at": ..., "records": [...]}`` with
one record per summary row in score order. It is written as an ordered set of part files:
a header line, one record per line (each but the first preceded by a comma), and a footer.
The rows are range-partitioned by score for the sort, so no task ever holds the whole
array, and the part files concatenated in name order are the JSON document.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from svcpulse.schemas import HEALTH_COLUMNS, SERVICE_HEALTH

DATASET = "service_health_summary"
_DECIMALS = ["avg_cpu_usage", "avg_memory_usage", "avg_response_time_ms", "avg_error_rate",
             "health_score"]


def snapshot_key(calculated_at: datetime) -> str:
    """``service_health_summary/YYYY/MM/DD/YYYYMMDDTHHMMSSZ.json`` for a UTC time."""
    return f"{DATASET}/{calculated_at:%Y/%m/%d}/{calculated_at:%Y%m%dT%H%M%SZ}.json"


def iso_text(calculated_at: datetime) -> str:
    return calculated_at.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def snapshot_lines(spark: SparkSession, summary: DataFrame, calculated_at: datetime) -> DataFrame:
    """The document's lines with sort keys ``(section, health_score, service_name)``."""
    first = summary.agg(F.min(F.struct("health_score", "service_name")).alias("m")).first()["m"]
    record = F.to_json(F.struct(*[
        F.col(c).cast("double").alias(c) if c in _DECIMALS else F.col(c)
        for c in HEALTH_COLUMNS]))
    if first is None:
        lead = F.lit("")
    else:
        is_first = ((F.col("health_score") == F.lit(first["health_score"]))
                    & (F.col("service_name") == F.lit(first["service_name"])))
        lead = F.when(is_first, F.lit("")).otherwise(F.lit(","))
    records = summary.select(F.lit(1).alias("section"), "health_score", "service_name",
                             F.concat(F.lit("  "), lead, record).alias("value"))
    header = ('{"dataset": "%s", "calculated_at": "%s", "records": ['
              % (DATASET, iso_text(calculated_at)))
    ends = spark.createDataFrame(
        [(0, None, None, header), (2, None, None, "]}")],
        "section int, health_score decimal(10,2), service_name string, value string")
    return ends.unionByName(records)


def export_snapshot(spark: SparkSession, summary: DataFrame, zone_root: str,
                    calculated_at: datetime) -> str:
    """Write the snapshot under ``zone_root`` and return its object key."""
    key = snapshot_key(calculated_at)
    lines = snapshot_lines(spark, summary, calculated_at)
    (lines.orderBy("section", "health_score", "service_name").select("value")
     .write.mode("overwrite").text(f"{zone_root.rstrip('/')}/{key}"))
    return key


def read_snapshot(spark: SparkSession, path: str) -> tuple[datetime, DataFrame]:
    """A published document's time, and its records with their 1-based ``position``.

    ``path`` is the document's folder of part files, read line by line in parallel. A document
    without its header or footer, or with a record that doesn't parse, is an error.
    """
    meta = F.col("_metadata")
    lines = spark.read.text(path).select(
        "value", meta.getField("file_path").alias("part"),
        F.monotonically_increasing_id().alias("line"))
    parts = lines.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    # One row for each part file: few enough for one task.
    offsets = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
                           .alias("offset"))
    ends = lines.where("value like '{%' or value = ']}'").orderBy("part", "line").take(3)
    if len(ends) != 2 or ends[1]["value"] != "]}":
        raise ValueError(f"not a whole snapshot document: {path}")
    header = json.loads(ends[0]["value"] + "]}")
    record = F.from_json(F.regexp_replace("value", "^ *,?", ""), SERVICE_HEALTH,
                         {"mode": "FAILFAST"})
    number = F.row_number().over(Window.partitionBy("part").orderBy("line"))
    records = (lines.withColumn("number", number).join(offsets, "part")
               .where("value like ' %'")
               .select((F.col("number") + F.col("offset") - 1).cast("int").alias("position"),
                       record.alias("record")).select("position", "record.*"))
    return datetime.fromisoformat(header["calculated_at"]).replace(tzinfo=None), records


def compare_snapshot(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Per service, its place and score in the document, its stored score, and whether all agree.

    They agree if the service occurs once on each side with equal values in every column.
    """
    values = F.struct(*[c for c in HEALTH_COLUMNS if c != "service_name"])

    def side(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        return rows.groupBy("service_name").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.min(values).alias(name), *more)

    both = side(published, "published", F.min("position").alias("position")).join(
        side(stored, "stored"), "service_name", "full")
    same = ((F.col("published_rows") == 1) & (F.col("stored_rows") == 1)
            & F.col("published").eqNullSafe(F.col("stored")))
    return both.select("service_name", "position",
                       F.col("published.health_score").alias("published_score"),
                       F.col("stored.health_score").alias("stored_score"),
                       F.coalesce(same, F.lit(False)).alias("matches"))
