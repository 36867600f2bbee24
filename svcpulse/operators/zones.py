"""Raw- and processed-zone objects: listings, readability, envelopes and snapshot records.

Zone objects arrive as rows ``(object_key, last_modified, size_bytes, body)``. A raw-zone
body is an envelope ``{event_type, ingested_at, payload}``; a processed-zone body is a
snapshot ``{dataset, calculated_at, records: [...]}``. Bodies are parsed once into a
VARIANT with the same strict parser as ingest requests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions import zone_keys
from svcpulse.functions.json_rules import (
    drop_fields,
    is_object,
    iso_parts,
    iso_to_timestamp,
    with_fields,
    with_single_json,
)
from svcpulse.operators import validation

SNAPSHOT_DATASET = "service_health_summary"


def _barrier(df: DataFrame, name: str) -> DataFrame:
    """Observed object counts; also keeps later filters above the parsing stages."""
    return df.observe(f"{name}_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("objects"))


def list_raw_zone(objects: DataFrame) -> DataFrame:
    """Every raw-zone object with its event type and date partition, by key."""
    return objects.select(
        "object_key", zone_keys.key_prefix(F.col("object_key")).alias("event_type"),
        zone_keys.key_partition_date(F.col("object_key")).alias("partition_date"),
        "size_bytes", "last_modified").orderBy("object_key")


def list_processed_zone(objects: DataFrame) -> DataFrame:
    """Every processed-zone snapshot with its dataset, date partition and stamp, by key."""
    return objects.select(
        "object_key", zone_keys.key_prefix(F.col("object_key")).alias("dataset"),
        zone_keys.key_partition_date(F.col("object_key")).alias("partition_date"),
        zone_keys.key_stamp(F.col("object_key")).alias("stamp"),
        "size_bytes", "last_modified").orderBy("object_key")


def envelopes(objects: DataFrame) -> DataFrame:
    """Raw-zone objects with ``event_type`` (key prefix), ``readable`` and the parsed body.

    Readable: one JSON object with a string ``event_type`` equal to the key's first path
    segment, a string ``ingested_at`` and an object ``payload``. Adds ``_json`` (VARIANT),
    ``ingested_text`` and ``payload_service_name`` (null unless a JSON string).
    """
    df = with_single_json(objects, "body")
    df = df.withColumn("_is_object", is_object(F.col("_json"), F.col("body")))
    df, f = with_fields(df, "_json", ["event_type", "ingested_at", "payload"],
                        raw=("payload",))
    prefix = zone_keys.key_prefix(F.col("object_key"))
    readable = (F.col("_is_object") & (f["event_type"].kind == "string")
                & (f["event_type"].text == prefix) & (f["ingested_at"].kind == "string")
                & F.coalesce(F.col("_f_payload_t").startswith("OBJECT<"), F.lit(False)))
    name_v = F.try_variant_get(F.col("_f_payload_v"), "$.service_name", "variant")
    df = df.select(
        "*", prefix.alias("event_type"), F.coalesce(readable, F.lit(False)).alias("readable"),
        f["ingested_at"].text.alias("ingested_text"),
        F.col("_f_payload_v").alias("_payload"),
        F.when(F.schema_of_variant(name_v) == "STRING",
               F.try_variant_get(name_v, "$", "string")).alias("payload_service_name"))
    return _barrier(drop_fields(df).drop("_is_object", "_json"), "raw_envelopes")


def raw_zone_daily_volume(env: DataFrame) -> DataFrame:
    """Objects, bytes and unreadable objects per event type and key date."""
    return (env.groupBy("event_type",
                        zone_keys.key_partition_date(F.col("object_key")).alias("partition_date"))
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
                 F.count(F.when(~F.col("readable"), 1)).alias("unreadable")))


def corrupt_raw_objects(env: DataFrame) -> DataFrame:
    """Objects that are not readable envelopes (empty, truncated or otherwise malformed)."""
    return env.where(~F.col("readable")).select(
        "object_key", "size_bytes", "last_modified",
        (F.length("body") == 0).alias("empty"))


def raw_zone_reconcile(env: DataFrame, metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Stored rows against archived envelopes per event type and exact service name.

    Both sides are aggregated to one row per (type, service) before the full outer join.
    """
    archived = (env.where(F.col("readable") & F.col("event_type").isin("metrics", "incidents")
                          & F.col("payload_service_name").isNotNull())
                .groupBy("event_type", F.col("payload_service_name").alias("service_name"))
                .agg(F.count(F.lit(1)).alias("archived_objects")))
    stored = (metrics.groupBy("service_name").agg(F.count(F.lit(1)).alias("table_rows"))
              .withColumn("event_type", F.lit("metrics"))
              .unionByName(incidents.groupBy("service_name")
                           .agg(F.count(F.lit(1)).alias("table_rows"))
                           .withColumn("event_type", F.lit("incidents"))))
    j = stored.join(archived, ["event_type", "service_name"], "full")
    return j.select(
        "event_type", "service_name",
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        F.coalesce("archived_objects", F.lit(0)).alias("archived_objects"),
        (F.coalesce("table_rows", F.lit(0)) - F.coalesce("archived_objects", F.lit(0)))
        .alias("difference"))


def archived_envelopes(env: DataFrame) -> DataFrame:
    """Readable envelopes with their ingest time and service name, beside the envelope's text."""
    return env.where("readable").select(
        "object_key", "event_type",
        iso_to_timestamp(iso_parts(F.col("ingested_text"))).alias("ingested_at"),
        F.col("payload_service_name").alias("service_name"), "size_bytes", "body")


def lost_facts(archived: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Facts with more archived than stored copies, and how many of each there are."""
    both = archived.select(*columns, F.lit(1).alias("a"), F.lit(0).alias("s")).unionByName(
        stored.select(*columns, F.lit(0).alias("a"), F.lit(1).alias("s")))
    return (both.groupBy(*columns).agg(F.sum("a").alias("archived"), F.sum("s").alias("stored"))
            .where("archived > stored")
            .withColumn("restored", F.col("archived") - F.col("stored")))


def replay_envelopes(env: DataFrame, event_type: str) -> DataFrame:
    """Rebuild fact rows from envelopes of one type, checked with the ingest rules.

    Returns every object under the type prefix with ``object_key``, ``ingested_at``, the
    stored values, ``errors`` and ``accepted``; rejected objects keep their reasons.
    """
    objs = env.where(F.col("object_key").startswith(f"{event_type}/"))
    objs = objs.withColumn("ingested_at", iso_to_timestamp(iso_parts(F.col("ingested_text"))))
    check = (validation.check_metric_requests if event_type == "metrics"
             else validation.check_incident_requests)
    checked = check(objs.select("object_key", "ingested_at", "readable", "_payload", "body"),
                    body="body", parsed="_payload")
    envelope_errors = F.array_compact(F.array(
        F.when(~F.col("readable"), F.lit("envelope: not readable")),
        F.when(F.col("ingested_at").isNull(), F.lit("ingested_at: not ISO-8601 text"))))
    errors = F.array_union(envelope_errors, F.col("errors"))
    return checked.withColumn("errors", F.when(F.col("readable"), errors).otherwise(
        envelope_errors)).withColumn("accepted", F.size("errors") == 0).drop("_payload")


def snapshot_documents(objects: DataFrame) -> DataFrame:
    """Processed-zone objects with ``readable``, ``calculated_at`` and the parsed body.

    Readable: one JSON object with dataset 'service_health_summary', an ISO-8601
    ``calculated_at`` text and a ``records`` array.
    """
    df = with_single_json(objects, "body")
    df = df.withColumn("_is_object", is_object(F.col("_json"), F.col("body")))
    df, f = with_fields(df, "_json", ["dataset", "calculated_at", "records"],
                        raw=("records",))
    df = df.withColumn("calculated_at", F.when(
        f["calculated_at"].kind == "string",
        iso_to_timestamp(iso_parts(f["calculated_at"].text))))
    readable = (F.col("_is_object") & (f["dataset"].kind == "string")
                & (f["dataset"].text == SNAPSHOT_DATASET) & F.col("calculated_at").isNotNull()
                & F.coalesce(F.col("_f_records_t").startswith("ARRAY<"), F.lit(False)))
    df = df.select("object_key", "calculated_at",
                   F.coalesce(readable, F.lit(False)).alias("readable"),
                   F.col("_f_records_v").alias("_records"))
    return _barrier(df, "snapshot_documents")


def snapshot_records(docs: DataFrame) -> DataFrame:
    """One row per record of every readable snapshot, with its 1-based position."""
    rows = docs.where("readable").select(
        "object_key", "calculated_at",
        F.posexplode(F.try_variant_get(F.col("_records"), "$", "array<variant>"))
        .alias("pos", "rec"))

    def get(name: str, t: str):
        return F.try_variant_get(F.col("rec"), f"$.{name}", t).alias(name)

    name_v = F.try_variant_get(F.col("rec"), "$.service_name", "variant")
    return rows.select(
        "object_key", "calculated_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.when(F.schema_of_variant(name_v) == "STRING",
               F.try_variant_get(name_v, "$", "string")).alias("service_name"),
        get("avg_cpu_usage", "decimal(10,2)"), get("avg_memory_usage", "decimal(10,2)"),
        get("avg_response_time_ms", "decimal(10,2)"), get("avg_error_rate", "decimal(10,2)"),
        get("total_requests", "bigint"), get("incident_count", "int"),
        get("health_score", "decimal(10,2)"))


RECORD_VALUES = ["avg_cpu_usage", "avg_memory_usage", "avg_response_time_ms",
                 "avg_error_rate", "total_requests", "incident_count", "health_score"]


def latest_published_health(docs: DataFrame, records: DataFrame) -> DataFrame:
    """Records of the newest readable snapshot (ties: greatest key), first listing per service.

    The newest document is found with a global ``max_by`` (one row), so the join below has
    a one-row side.
    """
    latest = (docs.where("readable")
              .agg(F.max_by("object_key", F.struct("calculated_at", "object_key"))
                   .alias("object_key"))
              .where(F.col("object_key").isNotNull()))
    recs = records.join(F.broadcast(latest), "object_key")
    first = (recs.groupBy("service_name")
             .agg(F.min_by(F.struct("position", "calculated_at", *RECORD_VALUES), "position")
                  .alias("r")))
    return first.select(
        F.col("r.calculated_at").alias("calculated_at"), "service_name",
        *[F.col(f"r.{c}").alias(c) for c in RECORD_VALUES],
        F.col("r.position").alias("_position")).orderBy("_position").drop("_position")


def score_history(records: DataFrame) -> DataFrame:
    """Per service and snapshot time: score, the previous snapshot's score and the change.

    A service's window holds one row per snapshot listing it, so it is bounded by the
    number of published snapshots, not by fact volume.
    """
    from pyspark.sql.window import Window

    per = (records.groupBy("service_name", "calculated_at")
           .agg(F.max_by("health_score", F.struct("object_key", -F.col("position")))
                .alias("health_score")))
    w = Window.partitionBy("service_name").orderBy("calculated_at")
    prev = F.lag("health_score").over(w)
    return per.select("service_name", "calculated_at", "health_score",
                      prev.alias("previous_score")).withColumn(
        "change", (F.col("health_score") - F.col("previous_score")).cast("decimal(11,2)"))


def published_vs_current(published: DataFrame, current: DataFrame) -> DataFrame:
    """Latest published score and incident count against a fresh recompute, per service."""
    p = published.select("service_name", F.col("health_score").alias("published_score"),
                         F.col("incident_count").alias("published_incidents"))
    c = current.select("service_name", F.col("health_score").alias("current_score"),
                       F.col("incident_count").alias("current_incidents"))
    j = p.join(c, "service_name", "full")
    return j.select("service_name", "published_score", "current_score", "published_incidents",
                    "current_incidents",
                    (F.col("current_score") - F.col("published_score")).cast("decimal(11,2)")
                    .alias("score_change"))
