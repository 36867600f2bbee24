"""Jobs over the raw zone (archived envelopes) and the processed zone (health snapshots)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.functions.clock import ntz_literal
from svcpulse.operators import health, snapshot, zones
from svcpulse.operators.numbering import numbered
from svcpulse.plans import pipelines
from svcpulse.session import run_dir, utc_now
from svcpulse.sources import storage
from svcpulse.sources.facts import read_archived
from svcpulse.sources.ids import reserve
from svcpulse.sources.tables import read_table, spread, table_path
from svcpulse.sources.zones import read_ingest_envelopes


def _envelopes(spark: SparkSession, root: str, event_type: str | None = None) -> DataFrame:
    """Parsed envelopes; of one event type, the scan reads only objects under its prefix."""
    objects = read_table(spark, root, "raw_objects")
    if event_type:
        objects = objects.where(F.col("object_key").startswith(f"{event_type}/"))
    return zones.envelopes(spread(objects))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return zones.snapshot_documents(spread(read_table(spark, root, "summary_snapshots")))


def list_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    return zones.list_raw_zone(read_table(spark, root, "raw_objects").drop("body"))


def list_processed_zone(spark: SparkSession, root: str) -> DataFrame:
    return zones.list_processed_zone(read_table(spark, root, "summary_snapshots").drop("body"))


def raw_zone_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return zones.raw_zone_daily_volume(_envelopes(spark, root))


def corrupt_raw_objects(spark: SparkSession, root: str) -> DataFrame:
    return zones.corrupt_raw_objects(_envelopes(spark, root))


def raw_zone_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return zones.raw_zone_reconcile(_envelopes(spark, root),
                                    read_table(spark, root, "service_metrics"),
                                    read_table(spark, root, "incidents"))


def snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    return zones.snapshot_records(_documents(spark, root))


def latest_published_health(spark: SparkSession, root: str) -> DataFrame:
    docs = _documents(spark, root)
    return zones.latest_published_health(docs, zones.snapshot_records(docs))


def score_history_by_service(spark: SparkSession, root: str) -> DataFrame:
    return zones.score_history(snapshot_records(spark, root))


def published_vs_current_health(spark: SparkSession, root: str) -> DataFrame:
    current = health.service_health(read_table(spark, root, "service_metrics"),
                                    read_table(spark, root, "incidents"))
    return zones.published_vs_current(latest_published_health(spark, root), current)


REPLAY_COLUMNS = {
    "metrics": ["object_key", "ingested_at", *schemas.METRIC_VALUE_COLUMNS],
    "incidents": ["object_key", "ingested_at", *schemas.INCIDENT_VALUE_COLUMNS],
}


def replay_raw(spark: SparkSession, root: str, event_type: str, out: str) -> DataFrame:
    """Rebuild fact rows of one event type from the raw zone into ``out``.

    Writes ``out/rows`` (partitioned by event date) and ``out/rejects`` (object key and
    reasons) from one persisted pass, and returns the rows as written.
    """
    checked = zones.replay_envelopes(_envelopes(spark, root, event_type), event_type)
    cols = REPLAY_COLUMNS[event_type]

    def write_rows(df: DataFrame) -> None:
        (df.where("accepted").select(*cols, F.to_date("timestamp").alias("event_date"))
         .hint("rebalance", "event_date")
         .write.mode("overwrite").partitionBy("event_date").parquet(os.path.join(out, "rows")))

    def write_rejects(df: DataFrame) -> None:
        (df.where(~F.col("accepted")).select("object_key", "errors")
         .write.mode("overwrite").parquet(os.path.join(out, "rejects")))

    storage.write_all(checked, [write_rows, write_rejects])
    schema = checked.select(*cols, F.to_date("timestamp").alias("event_date")).schema
    return spark.read.schema(schema).parquet(os.path.join(out, "rows")).select(*cols)


def replay_raw_metrics(spark: SparkSession, root: str) -> DataFrame:
    return replay_raw(spark, root, "metrics", run_dir(spark, "replay_raw_metrics"))


def replay_raw_incidents(spark: SparkSession, root: str) -> DataFrame:
    return replay_raw(spark, root, "incidents", run_dir(spark, "replay_raw_incidents"))


def verify_platform_data(spark: SparkSession, root: str) -> DataFrame:
    """The platform's data checks as one report: fact, summary and zone object counts.

    The summary holds one row per distinct metric service name, so ``service_health_rows``
    and ``distinct_services`` come from the same per-name aggregate.
    """
    names = (read_table(spark, root, "service_metrics").groupBy("service_name")
             .agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                  F.count(F.lit(1)).alias("names")))
    inc = read_table(spark, root, "incidents").agg(F.count(F.lit(1)).alias("rows"))
    raw = (read_table(spark, root, "raw_objects").select("object_key")
           .agg(F.count(F.when(F.col("object_key").startswith("metrics/"), 1)).alias("m"),
                F.count(F.when(F.col("object_key").startswith("incidents/"), 1)).alias("i")))
    processed = read_table(spark, root, "summary_snapshots").select("object_key").agg(
        F.count(F.lit(1)).alias("n"))

    def check(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.select(F.lit(name).alias("check"), F.col(col).cast("long").alias("value"))

    parts = [check(names, "service_metrics_rows", "rows"), check(inc, "incidents_rows", "rows"),
             check(names, "service_health_rows", "names"),
             check(raw, "raw_metrics_objects", "m"), check(raw, "raw_incidents_objects", "i"),
             check(processed, "processed_objects", "n"),
             check(names, "distinct_services", "names")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_zone_written_by_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the metric and incident logs, then list the envelopes they left in the raw zone."""
    out = run_dir(spark, "raw_zone_written_by_ingest")
    for kind, log, table in (("metric", "metric_payloads", "service_metrics"),
                             ("incident", "incident_payloads", "incidents")):
        pipelines.ingest_requests(spark, read_table(spark, root, log),
                                  read_table(spark, root, table), kind, out)
    objects = read_ingest_envelopes(spark, os.path.join(out, "raw"))
    return zones.archived_envelopes(zones.envelopes(objects))


def published_snapshot_check(spark: SparkSession, root: str) -> DataFrame:
    """Refresh health, then compare the published document with the summary table."""
    out = run_dir(spark, "published_snapshot_check")
    now = utc_now()
    pipelines.refresh(spark, read_table(spark, root, "service_metrics"),
                      read_table(spark, root, "incidents"), out, now)
    at, published = snapshot.read_snapshot(
        spark, os.path.join(out, "processed", snapshot.snapshot_key(now)))
    stored = storage.read_latest(spark, os.path.join(out, "service_health_summary"),
                                 schemas.HEALTH_SUMMARY)
    checked = snapshot.compare_snapshot(
        published, stored.where(F.col("calculated_at") == ntz_literal(at)))
    return checked.select("service_name", ntz_literal(at).alias("calculated_at"), "position",
                          "published_score", "stored_score", "matches")


def restore_facts(spark: SparkSession, root: str, event_type: str, store: str) -> DataFrame:
    """Put archived facts of one event type that the stored table lacks back, and return them.

    They are appended to the table under ``store``, which may be ``root``, with ids above all
    others. Invalid archived objects are listed in ``store/restored/<run>/rejects``.
    """
    table, columns = {"metrics": ("service_metrics", schemas.METRIC_VALUE_COLUMNS),
                      "incidents": ("incidents", schemas.INCIDENT_VALUE_COLUMNS)}[event_type]
    run = f"restored-{utc_now():%Y%m%dT%H%M%S%f}"
    folder = os.path.join(store, "restored", f"{run}-{event_type}")
    current = read_table(spark, root, table).unionByName(
        read_archived(spark, table_path(root, table), schemas.TABLES[table]))
    lost = zones.lost_facts(replay_raw(spark, root, event_type, folder), current, columns)
    lost.write.parquet(os.path.join(folder, "lost"))
    # Ids come from the written rows, which no retry deals out anew.
    lost = spark.read.schema(lost.schema).parquet(os.path.join(folder, "lost"))
    copies = lost.select(*columns, F.explode(F.sequence(F.lit(1), F.col("restored"))).alias("copy"))
    count = lost.agg(F.sum("restored")).first()[0] or 0
    after_id = reserve(spark, store, table, run, count, pipelines.max_id(current))
    (numbered(copies, "number").select(
        (F.col("number") + after_id).alias("id"), *columns,
        F.to_date("timestamp").alias("event_date"))
     .hint("rebalance", "event_date").write.partitionBy("event_date")
     .parquet(os.path.join(table_path(store, table), f"batch={run}")))
    return lost


def restore_lost_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts that only the raw zone still holds, restored into a fresh folder's tables."""
    store = run_dir(spark, "restore_lost_facts")
    metrics, incidents = (restore_facts(spark, root, kind, store).withColumn("kind", F.lit(kind))
                          for kind in ("metrics", "incidents"))
    columns = dict.fromkeys(schemas.METRIC_VALUE_COLUMNS + schemas.INCIDENT_VALUE_COLUMNS)
    return metrics.unionByName(incidents, allowMissingColumns=True).select(
        "kind", *columns, "archived", "stored", "restored")
