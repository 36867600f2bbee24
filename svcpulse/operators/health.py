"""Service health: exact means, request total, incident count and a linear penalty score.

``health_score = 100 - 5*avg_error_rate - avg_response_time_ms/20 - avg_cpu_usage/10
- 0.5*incident_count``, computed exactly from the means already rounded to two places and
rounded once more, half away from zero. Services appear only if they have metric rows;
memory, request volume, severity, duration, ``resolved`` and the registry play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.clock import ntz_literal
from svcpulse.functions.exact import (
    from_hundredths,
    health_score_hundredths,
    rounded_hundredths,
)
from svcpulse.operators.aggregates import incident_counts, metric_partials, with_earlier
from svcpulse.schemas import HEALTH_COLUMNS


def health_from_partials(partials: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Health rows from per-service partial sums and incident counts.

    ``partials`` has ``service_name``, the metric partial columns and ``incident_count``
    (null or 0 when none). Rows without metric rows are dropped. Unordered. Columns named
    in ``keep`` (such as a date key) are passed through in front.
    """
    h = (partials.where(F.col("metric_rows") > 0)
         .select(
             *keep, "service_name", "total_requests",
             F.coalesce(F.col("incident_count"), F.lit(0)).alias("incidents"),
             rounded_hundredths("cpu_h", "metric_rows").alias("cpu_m"),
             rounded_hundredths("memory_h", "metric_rows").alias("memory_m"),
             rounded_hundredths("(cast(response_time_sum as decimal(38,0)) * 100)",
                                "metric_rows").alias("rt_m"),
             rounded_hundredths("error_h", "metric_rows").alias("error_m")))
    return h.select(
        *keep, "service_name",
        from_hundredths("cpu_m", 10).alias("avg_cpu_usage"),
        from_hundredths("memory_m", 10).alias("avg_memory_usage"),
        from_hundredths("rt_m", 10).alias("avg_response_time_ms"),
        from_hundredths("error_m", 10).alias("avg_error_rate"),
        F.col("total_requests").cast("long").alias("total_requests"),
        F.col("incidents").cast("int").alias("incident_count"),
        from_hundredths(health_score_hundredths("error_m", "rt_m", "cpu_m", "incidents"), 10)
        .alias("health_score"),
    )


def service_partials(metrics: DataFrame, incidents: DataFrame,
                     earlier_metrics: DataFrame | None = None,
                     earlier_incidents: DataFrame | None = None) -> DataFrame:
    """Per-service metric partial sums with the service's incident count attached.

    Rows that have expired from the tables count by the sums saved of them.

    Each side is aggregated first (map-side partial aggregation), so the left join sees one
    row per service on each side and never multiplies metric rows by incidents.
    """
    m = with_earlier(metric_partials(metrics, "service_name"), earlier_metrics, "service_name")
    i = with_earlier(incident_counts(incidents, "service_name"), earlier_incidents, "service_name")
    return m.join(i, "service_name", "left")


def order_worst_first(df: DataFrame) -> DataFrame:
    return df.orderBy("health_score", "service_name")


def service_health(metrics: DataFrame, incidents: DataFrame,
                   earlier_metrics: DataFrame | None = None,
                   earlier_incidents: DataFrame | None = None) -> DataFrame:
    """All-time health per service with metric rows, worst score first."""
    return order_worst_first(health_from_partials(
        service_partials(metrics, incidents, earlier_metrics, earlier_incidents)))


def health_report(health: DataFrame, calculated_at) -> DataFrame:
    """The operators' listing after a refresh: error rate, incidents, score and refresh time."""
    return order_worst_first(health.select(
        "service_name", "avg_error_rate", "incident_count", "health_score",
        ntz_literal(calculated_at).alias("calculated_at")))


def health_score_by_service(health: DataFrame) -> DataFrame:
    """Dashboard dataset: score per service, worst first."""
    return order_worst_first(health.select("service_name", "health_score"))


def health_with_registry(health: DataFrame, services: DataFrame) -> DataFrame:
    """Health rows with the registry's attributes; unregistered services keep null attributes.

    The registry holds one row per exact name, so the left join never adds rows.
    """
    reg = services.select("service_name", "team", "environment", "criticality",
                          F.lit(True).alias("registered"))
    j = health.select(*HEALTH_COLUMNS).join(reg, "service_name", "left")
    return order_worst_first(j.select(
        *HEALTH_COLUMNS, "team", "environment", "criticality",
        F.coalesce("registered", F.lit(False)).alias("registered")))
