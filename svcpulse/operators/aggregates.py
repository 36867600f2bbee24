"""Per-service aggregates of the metric and incident facts.

Every mean is kept as a sum of hundredths plus a row count (see ``functions.exact``), so
aggregates pre-aggregate map-side and a hot service costs one partial row per task, not a
hot shuffle partition. Group keys are exact text: no trimming, case folding or
normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.exact import exact_mean, hundredths

# Partial-sum columns of metric rows: row count and the sums behind the four means.
METRIC_PARTIALS = ["metric_rows", "cpu_h", "memory_h", "response_time_sum", "error_h",
                   "total_requests"]
MEAN_COLUMNS = ["avg_cpu_usage", "avg_memory_usage", "avg_response_time_ms", "avg_error_rate"]


def metric_partial_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("metric_rows"),
        F.sum(hundredths("cpu_usage")).alias("cpu_h"),
        F.sum(hundredths("memory_usage")).alias("memory_h"),
        F.sum(F.col("response_time_ms").cast("long")).alias("response_time_sum"),
        F.sum(hundredths("error_rate")).alias("error_h"),
        F.sum(F.col("request_count").cast("long")).alias("total_requests"),
    ]


def metric_partials(metrics: DataFrame, *keys: str | Column) -> DataFrame:
    """Row count and exact sums per group of ``keys``."""
    return metrics.groupBy(*keys).agg(*metric_partial_aggs())


def with_earlier(sums: DataFrame, earlier: DataFrame | None, *keys: str) -> DataFrame:
    """Sums per group with those saved for rows that are no longer stored, if there are any."""
    if earlier is None:
        return sums
    columns = [c for c in sums.columns if c not in keys]
    return sums.unionByName(earlier.select(sums.columns)).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in columns])


def merge_metric_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Fold several partial rows of one group into one (sums are associative)."""
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in METRIC_PARTIALS])


def mean_columns(precision: int = 12) -> list[Column]:
    """The four exact two-place means from the partial-sum columns."""
    return [
        exact_mean("cpu_h", "metric_rows", precision).alias("avg_cpu_usage"),
        exact_mean("memory_h", "metric_rows", precision).alias("avg_memory_usage"),
        exact_mean("(cast(response_time_sum as decimal(38,0)) * 100)", "metric_rows",
                   precision).alias("avg_response_time_ms"),
        exact_mean("error_h", "metric_rows", precision).alias("avg_error_rate"),
    ]


def metrics_summary(metrics: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per service: four exact means, request total and sample count; worst error rate first."""
    p = with_earlier(metric_partials(metrics, "service_name"), earlier, "service_name")
    return (p.select("service_name", *mean_columns(12), "total_requests",
                     F.col("metric_rows").alias("metric_count"))
            .orderBy(F.col("avg_error_rate").desc(), "service_name"))


def avg_response_time_by_service(metrics: DataFrame) -> DataFrame:
    """Dashboard dataset: exact mean response time per service, by name."""
    p = metrics.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("response_time_ms").cast("long")).alias("s"))
    return (p.select("service_name", exact_mean("(cast(s as decimal(38,0)) * 100)", "n", 12)
                     .alias("avg_response_time_ms"))
            .orderBy("service_name"))


def avg_error_rate_by_service(metrics: DataFrame) -> DataFrame:
    """Dashboard dataset: exact mean error rate per service, worst first."""
    p = metrics.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(hundredths("error_rate")).alias("s"))
    return (p.select("service_name", exact_mean("s", "n", 12).alias("avg_error_rate"))
            .orderBy(F.col("avg_error_rate").desc(), "service_name"))


def metric_counts_by_service(metrics: DataFrame) -> DataFrame:
    """Stored samples per service, by name."""
    return (metrics.groupBy("service_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("service_name"))


def incident_partials(incidents: DataFrame) -> DataFrame:
    """Incidents and minutes per service and severity."""
    return incidents.groupBy("service_name", "severity").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(F.col("duration_minutes").cast("long")).alias("s"))


def incidents_summary(incidents: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per service and severity: count and exact mean duration; largest count first."""
    p = with_earlier(incident_partials(incidents), earlier, "service_name", "severity")
    return (p.select("service_name", "severity", "incident_count",
                     exact_mean("(cast(s as decimal(38,0)) * 100)", "incident_count", 12)
                     .alias("avg_duration_minutes"))
            .orderBy(F.col("incident_count").desc(), "service_name", "severity"))


def incident_counts_by_service_severity(incidents: DataFrame) -> DataFrame:
    """Incidents per service and severity, by name."""
    return (incidents.groupBy("service_name", "severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("service_name", "severity"))


def incidents_by_severity(incidents: DataFrame) -> DataFrame:
    """Dashboard dataset: incidents per severity label, most frequent first."""
    return (incidents.groupBy("severity").agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.col("incident_count").desc(), "severity"))


def incident_counts(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Incident rows per group, any severity or status."""
    return incidents.groupBy(*keys).agg(F.count(F.lit(1)).alias("incident_count"))


def duplicate_rows(facts: DataFrame, value_columns: list[str]) -> DataFrame:
    """Groups of two or more rows equal in every value column, with their id range."""
    return (facts.groupBy(*value_columns)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"))
            .where(F.col("copies") >= 2))


def daily_service_rollup(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per service and UTC event date: samples, exact means, request total, incidents.

    Both sides are aggregated by (service, day) before the full outer join, so the join
    sees one row per group and no fact rows.
    """
    m = metric_partials(metrics.withColumn("day", F.to_date("timestamp")), "service_name", "day")
    i = incident_counts(incidents.withColumn("day", F.to_date("timestamp")), "service_name", "day")
    j = m.join(i, ["service_name", "day"], "full")
    return j.select(
        "service_name", "day",
        F.coalesce("metric_rows", F.lit(0)).alias("samples"),
        *mean_columns(12),
        F.coalesce("total_requests", F.lit(0)).alias("total_requests"),
        F.coalesce("incident_count", F.lit(0)).alias("incident_count"),
    )
