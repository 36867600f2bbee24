"""Read-only reports over the stored facts and the registry.

Each job takes ``(spark, root)``, reads the tables it needs under ``root`` and returns a
lazy DataFrame. Nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import aggregates, health, outages, registry, timelines
from svcpulse.session import utc_now
from svcpulse.sources.tables import expired_totals, read_table


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_metrics")


def _incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")


def service_health(spark: SparkSession, root: str) -> DataFrame:
    """All-time health per service, worst first."""
    return health.service_health(_metrics(spark, root), _incidents(spark, root),
                                 *expired_totals(spark, root))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.metrics_summary(_metrics(spark, root), expired_totals(spark, root)[0])


def incidents_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.incidents_summary(_incidents(spark, root), expired_totals(spark, root)[1])


def metric_counts_by_service(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.metric_counts_by_service(_metrics(spark, root))


def incident_counts_by_service_severity(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.incident_counts_by_service_severity(_incidents(spark, root))


def avg_response_time_by_service(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.avg_response_time_by_service(_metrics(spark, root))


def avg_error_rate_by_service(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.avg_error_rate_by_service(_metrics(spark, root))


def incidents_by_severity(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.incidents_by_severity(_incidents(spark, root))


def health_score_by_service(spark: SparkSession, root: str) -> DataFrame:
    return health.health_score_by_service(service_health(spark, root))


def health_report(spark: SparkSession, root: str,
                  calculated_at: datetime | None = None) -> DataFrame:
    """The summary listing after a refresh, stamped with one refresh time."""
    return health.health_report(service_health(spark, root), calculated_at or utc_now())


def health_with_registry(spark: SparkSession, root: str) -> DataFrame:
    return health.health_with_registry(service_health(spark, root),
                                       read_table(spark, root, "services"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the metric and incident tables and of the summary a refresh would store.

    The summary has one row per distinct metric service name (services without metric rows
    are left out of it), so its count comes from the same per-name aggregate as the table
    count: one scan of the metric table.
    """
    per_name = _metrics(spark, root).groupBy("service_name").agg(F.count(F.lit(1)).alias("n"))
    m = per_name.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                     F.count(F.lit(1)).alias("names"))
    metric_rows = m.select(F.lit("service_metrics").alias("table_name"),
                           F.col("rows").alias("row_count"))
    summary_rows = m.select(F.lit("service_health_summary").alias("table_name"),
                            F.col("names").alias("row_count"))
    incident_rows = _incidents(spark, root).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("incidents").alias("table_name"), "row_count")
    return metric_rows.unionByName(incident_rows).unionByName(summary_rows)


def list_services(spark: SparkSession, root: str) -> DataFrame:
    return registry.list_services(read_table(spark, root, "services"))


def unregistered_services(spark: SparkSession, root: str) -> DataFrame:
    return registry.unregistered_services(_metrics(spark, root), _incidents(spark, root),
                                          read_table(spark, root, "services"))


def incident_only_services(spark: SparkSession, root: str) -> DataFrame:
    return registry.incident_only_services(_metrics(spark, root), _incidents(spark, root))


def services_without_metrics(spark: SparkSession, root: str) -> DataFrame:
    return registry.services_without_metrics(read_table(spark, root, "services"),
                                             _metrics(spark, root), _incidents(spark, root))


def near_duplicate_service_names(spark: SparkSession, root: str) -> DataFrame:
    return registry.near_duplicate_service_names(read_table(spark, root, "services"),
                                                 _metrics(spark, root), _incidents(spark, root))


def duplicate_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored metric rows repeated in every column but id (retried submissions)."""
    return aggregates.duplicate_rows(_metrics(spark, root), schemas.METRIC_VALUE_COLUMNS)


def duplicate_incident_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored incident rows repeated in every column but id (retried submissions)."""
    return aggregates.duplicate_rows(_incidents(spark, root), schemas.INCIDENT_VALUE_COLUMNS)


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than a day in which a service sent no metrics."""
    return timelines.reporting_gaps(_metrics(spark, root))


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """Response time and error rate during each incident and before it."""
    return timelines.incident_impact(read_table(spark, root, "incidents"), _metrics(spark, root))


def service_availability(spark: SparkSession, root: str) -> DataFrame:
    """How long each service was down per month; overlapping incidents count once."""
    return outages.service_availability(_incidents(spark, root), _metrics(spark, root))


def metric_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Samples far above their service's past four weeks, and whether an incident covers them."""
    return outages.metric_anomalies(_metrics(spark, root), _incidents(spark, root))
