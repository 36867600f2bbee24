"""Streaming jobs over the tables under a root, run until every available row is processed.

Each job streams the tables (``availableNow``), waits for the query to finish and returns
the final published state. Run on a schedule or with a processing-time trigger, the same
queries keep the state current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.plans import pipelines, zones
from svcpulse.session import run_dir
from svcpulse.sources import storage
from svcpulse.sources.facts import read_facts
from svcpulse.sources.payloads import stream_request_lines
from svcpulse.sources.tables import read_table, table_path
from svcpulse.streaming import alerts, ingest, summaries
from svcpulse.streaming.sources import stream_table

AVAILABLE_NOW = {"availableNow": True}


def health_stream(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "health_stream")
    out, ckpt = summaries.folder(base, "service_health")
    q = summaries.start_health_stream(stream_table(spark, root, "service_metrics"),
                                      stream_table(spark, root, "incidents"), out, ckpt,
                                      AVAILABLE_NOW)
    summaries.run_to_end(q)
    return summaries.published(spark, out, summaries.HEALTH_OUTPUT).orderBy(
        "health_score", "service_name")


def metrics_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "metrics_summary_stream")
    out, ckpt = summaries.folder(base, "metrics_summary")
    q = summaries.start_metrics_summary_stream(stream_table(spark, root, "service_metrics"),
                                               out, ckpt, AVAILABLE_NOW)
    summaries.run_to_end(q)
    schema = summaries.metric_summary_view(
        summaries.metric_summary_partials(spark.createDataFrame([], schemas.SERVICE_METRICS))
    ).schema
    return summaries.published(spark, out, schema).orderBy(F.col("avg_error_rate").desc(),
                                                           "service_name")


def incidents_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "incidents_summary_stream")
    out, ckpt = summaries.folder(base, "incidents_summary")
    q = summaries.start_incidents_summary_stream(stream_table(spark, root, "incidents"),
                                                 out, ckpt, AVAILABLE_NOW)
    summaries.run_to_end(q)
    schema = summaries.incident_summary_view(
        summaries.incident_summary_partials(spark.createDataFrame([], schemas.INCIDENTS))
    ).schema
    return summaries.published(spark, out, schema).orderBy(
        F.col("incident_count").desc(), "service_name", "severity")


def silence_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Services that sent no metrics for more than a day, with the silences that have ended."""
    base = run_dir(spark, "silence_alerts_stream")
    out, ckpt = summaries.folder(base, "silences")
    summaries.run_to_end(alerts.start_silence_alerts(stream_table(spark, root, "service_metrics"),
                                                     out, ckpt, trigger=AVAILABLE_NOW))
    return summaries.published(spark, os.path.join(out, "alerts"), alerts.ALERTS)


def _ingest(spark: SparkSession, root: str, kind: str) -> DataFrame:
    log, table = {"metric": ("metric_payloads", "service_metrics"),
                  "incident": ("incident_payloads", "incidents")}[kind]
    base = run_dir(spark, f"ingest_{kind}s_stream")
    q = ingest.start_ingest_stream(spark, stream_table(spark, root, log),
                                   read_table(spark, root, table), kind, base,
                                   os.path.join(base, "_checkpoint"), AVAILABLE_NOW)
    summaries.run_to_end(q)
    return ingest.stored_rows(spark, base, kind)


def ingest_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "metric")


def ingest_incidents_stream(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "incident")


def _added_facts(spark: SparkSession, store: str) -> DataFrame:
    """Facts of both kinds in the tables that ingest fills under ``store``, with their line ids."""
    out = []
    for _, (kind, table, _, _) in pipelines.INGEST_KINDS.items():
        path, schema = table_path(store, table), schemas.stored_facts(table)
        rows = (read_facts(spark, path, schema) if storage.exists(spark, path)
                else spark.createDataFrame([], schema))
        out.append(rows.select(F.lit(kind).alias("kind"), "*"))
    columns = dict.fromkeys(schemas.METRIC_VALUE_COLUMNS + schemas.INCIDENT_VALUE_COLUMNS)
    return out[0].unionByName(out[1], allowMissingColumns=True).select(
        "kind", "line_id", "id", *columns)


def ingest_request_files(spark: SparkSession, files: str, root: str, store: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Store the requests of all new files under ``files/metrics`` and ``files/incidents``, then stop.

    Run it again whenever more files have arrived; it goes on where it stopped. Facts go to the
    tables under ``store``, with ids above those in the tables under ``root``, which may be the
    same. Returns all facts in ``store``.
    """
    running = [ingest.start_ingest_stream(
        spark, stream_request_lines(spark, os.path.join(files, kind), files_per_batch),
        read_table(spark, root, table), name, store,
        os.path.join(store, "_checkpoints", f"request-files-{kind}"), AVAILABLE_NOW)
        for name, (kind, table, _, _) in pipelines.INGEST_KINDS.items()]
    for query in running:
        summaries.run_to_end(query)
    return _added_facts(spark, store).drop("line_id")


def mixed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request logs by every kind of writer in turn, all into the same tables.

    A batch load takes the first quarter of each log, a stream the second, recovery adds facts that
    only the raw zone still holds, and then the stream's successor and another load take the rest.
    An incremental refresh before and after shows that no added row escapes it. Returns the added
    facts with their origin.
    """
    store = run_dir(spark, "mixed_ingest")
    state = os.path.join(store, "health_state")
    held = {table: read_table(spark, root, table) for table in schemas.FACT_TABLES}
    pipelines.incremental_refresh(spark, *held.values(), state)
    for name, (kind, table, _, _) in pipelines.INGEST_KINDS.items():
        log = f"{name}_payloads"
        lines = read_table(spark, root, log)
        low, high = lines.agg(F.min("line_id"), F.max("line_id")).first()
        cuts = [(low or 0) + ((high or 0) - (low or 0)) * part // 4 for part in (1, 2, 3)]

        def load(name=name, table=table, rows=lines, batch="") -> None:
            pipelines.ingest_requests(spark, rows, held[table], name, store, batch)

        def follow(low: int, high: int, stream: str, name=name, table=table, log=log) -> None:
            rows = stream_table(spark, root, log).where(
                (F.col("line_id") > low) & (F.col("line_id") <= high))
            summaries.run_to_end(ingest.start_ingest_stream(
                spark, rows, held[table], name, store,
                os.path.join(store, "_checkpoints", f"{stream}-{kind}"), AVAILABLE_NOW))

        load(rows=lines.where(F.col("line_id") <= cuts[0]), batch="first")
        follow(cuts[0], cuts[1], "second")
        zones.restore_facts(spark, root, kind, store)
        follow(cuts[0], cuts[1], "second")  # restarted with nothing new to do
        follow(cuts[1], cuts[2], "third")
        load(rows=lines.where(F.col("line_id") > cuts[2]), batch="last")
    pipelines.incremental_refresh(spark, *(held[table].unionByName(read_table(spark, store, table))
                                           for table in schemas.FACT_TABLES), state)
    added = _added_facts(spark, store)
    origin = F.when(F.col("line_id").isNull(), "raw zone").otherwise("log").alias("origin")
    return added.select("kind", origin, *added.columns[1:])


def register_services_stream(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "register_services_stream")
    q = ingest.start_register_stream(spark, stream_table(spark, root, "service_payloads"),
                                     read_table(spark, root, "services"), base,
                                     os.path.join(base, "_checkpoint"), AVAILABLE_NOW)
    summaries.run_to_end(q)
    return summaries.published(spark, os.path.join(base, "services"), schemas.SERVICES)
