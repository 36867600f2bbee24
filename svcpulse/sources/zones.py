"""Readers that turn zone folders into zone-object rows ``(object_key, last_modified,
size_bytes, body)``, the shape every zone job reads.

Two layouts are read:

* one JSON document per object file, as an object store holds them (nested date folders,
  indented bodies): each file is read whole, with ``recursiveFileLookup`` so the nested
  date folders are found;
* the JSON Lines envelopes this library's ingest writes (``raw/<event_type>/batch=…/
  ingest_date=…/``), where each line is one envelope and carries its own object key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_ENVELOPE = StructType([
    StructField("object_key", StringType()),
    StructField("event_type", StringType()),
    StructField("ingested_at", StringType()),
])


def read_object_files(spark: SparkSession, zone_root: str) -> DataFrame:
    """Every file under ``zone_root`` as one zone object, keyed by its path below the root."""
    files = spark.read.option("recursiveFileLookup", "true").text(zone_root, wholetext=True)
    meta = F.col("_metadata")
    root_path = zone_root.rstrip("/").split(":", 1)[-1] + "/"
    return files.select(
        F.substring_index(meta.getField("file_path"), root_path, -1).alias("object_key"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("last_modified"),
        meta.getField("file_size").alias("size_bytes"),
        F.col("value").alias("body"))


def read_ingest_envelopes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Envelopes written by ingest under ``raw_root`` as zone objects, one per line.

    The body is the envelope as compact JSON text; ``last_modified`` is the file's time.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(raw_root)
             .where(F.length("value") > 0))
    meta = F.col("_metadata")
    key = F.get_json_object("value", "$.object_key")
    body = F.to_json(F.struct(
        F.get_json_object("value", "$.event_type").alias("event_type"),
        F.get_json_object("value", "$.ingested_at").alias("ingested_at"),
        F.parse_json(F.get_json_object("value", "$.payload")).alias("payload")))
    return lines.select(
        key.alias("object_key"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("last_modified"),
        F.length(F.encode(body, "UTF-8")).cast("long").alias("size_bytes"),
        body.alias("body"))
