"""Continuously maintained summaries: metric summary, incident summary and service health.

Each stream keeps exact partial sums per group in the state store (one row per group, no
watermark, so late rows count fully) and runs in complete mode. On every trigger the whole
result is computed from the partial sums and published as a new version of a snapshot
table named by the batch id, so a replayed trigger overwrites its own version. Progress
and state live in the checkpoint, so a stopped query resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from svcpulse import schemas
from svcpulse.functions.exact import exact_mean, hundredths
from svcpulse.operators import aggregates, health
from svcpulse.sources import storage

DEFAULT_TRIGGER = {"processingTime": "5 minutes"}


def health_partials(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per-service partial sums over both streams: one union and one aggregation.

    Two streaming aggregates cannot be joined, so each row is tagged with its contribution
    (a metric row adds to the metric sums, an incident row adds one incident) and a single
    aggregation keeps one state row per service.
    """
    m = metrics.select(
        "service_name", F.lit(1).cast("long").alias("metric_rows"),
        hundredths("cpu_usage").alias("cpu_h"), hundredths("memory_usage").alias("memory_h"),
        F.col("response_time_ms").cast("long").alias("response_time_sum"),
        hundredths("error_rate").alias("error_h"),
        F.col("request_count").cast("long").alias("total_requests"),
        F.lit(0).cast("long").alias("incident_count"))
    i = incidents.select(
        "service_name", *[F.lit(0).cast("long").alias(c) for c in aggregates.METRIC_PARTIALS],
        F.lit(1).cast("long").alias("incident_count"))
    cols = aggregates.METRIC_PARTIALS + ["incident_count"]
    return m.unionByName(i).groupBy("service_name").agg(*[F.sum(c).alias(c) for c in cols])


def health_view(partials: DataFrame) -> DataFrame:
    """Service health from the streamed partial sums (services with metric rows only)."""
    return health.health_from_partials(partials)


def metric_summary_partials(metrics: DataFrame) -> DataFrame:
    return aggregates.metric_partials(metrics, "service_name")


def metric_summary_view(partials: DataFrame) -> DataFrame:
    return partials.select("service_name", *aggregates.mean_columns(12), "total_requests",
                           F.col("metric_rows").alias("metric_count"))


def incident_summary_partials(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("service_name", "severity").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(F.col("duration_minutes").cast("long")).alias("duration_sum"))


def incident_summary_view(partials: DataFrame) -> DataFrame:
    return partials.select(
        "service_name", "severity", "incident_count",
        exact_mean("(cast(duration_sum as decimal(38,0)) * 100)", "incident_count", 12)
        .alias("avg_duration_minutes"))


def publish_complete(partials: DataFrame, view: Callable[[DataFrame], DataFrame], out: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a complete-mode query that republishes ``view(partials)`` on every trigger.

    Each trigger writes ``out/version=<batch id>``; readers take the newest committed one.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(view(batch), out, storage.version_name(batch_id))

    return (partials.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published(spark: SparkSession, out: str, schema) -> DataFrame:
    """The newest published result, or an empty one if no trigger has published yet."""
    latest = storage.read_latest(spark, out, schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


HEALTH_OUTPUT = schemas.SERVICE_HEALTH


def start_health_stream(metrics: DataFrame, incidents: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time service health current as metrics and incidents stream in."""
    return publish_complete(health_partials(metrics, incidents), health_view, out, checkpoint,
                            trigger)


def start_metrics_summary_stream(metrics: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    return publish_complete(metric_summary_partials(metrics), metric_summary_view, out,
                            checkpoint, trigger)


def start_incidents_summary_stream(incidents: DataFrame, out: str, checkpoint: str,
                                   trigger: dict | None = None) -> StreamingQuery:
    return publish_complete(incident_summary_partials(incidents), incident_summary_view, out,
                            checkpoint, trigger)


def folder(base: str, name: str) -> tuple[str, str]:
    """Output table and checkpoint folders of a stream under ``base``."""
    return os.path.join(base, name), os.path.join(base, "_checkpoints", name)
