"""Dry-run validation and data-quality reports over the ingest request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.operators import quality, registry, validation
from svcpulse.sources.tables import read_table, spread

# Request log and line checker of each ingest endpoint kind.
KINDS = {
    "service": ("service_payloads", validation.check_service_requests),
    "metric": ("metric_payloads", validation.check_metric_requests),
    "incident": ("incident_payloads", validation.check_incident_requests),
}


def checked(spark: SparkSession, root: str, kind: str) -> DataFrame:
    table, check = KINDS[kind]
    return check(spread(read_table(spark, root, table)))


def validate_metric_payloads(spark: SparkSession, root: str) -> DataFrame:
    return validation.verdicts(checked(spark, root, "metric"))


def validate_incident_payloads(spark: SparkSession, root: str) -> DataFrame:
    return validation.verdicts(checked(spark, root, "incident"))


def validate_service_payloads(spark: SparkSession, root: str) -> DataFrame:
    return validation.verdicts(checked(spark, root, "service"))


def conform_metrics(spark: SparkSession, root: str) -> DataFrame:
    return validation.conformed_metrics(checked(spark, root, "metric"))


def conform_incidents(spark: SparkSession, root: str) -> DataFrame:
    return validation.conformed_incidents(checked(spark, root, "incident"))


def _all_verdicts(spark: SparkSession, root: str) -> DataFrame:
    parts = [checked(spark, root, k).select(F.lit(k).alias("kind"), "received_at", "sender",
                                            "accepted")
             for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_rejects_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejects_by_day(_all_verdicts(spark, root))


def payload_rejects_by_sender(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejects_by_sender(_all_verdicts(spark, root))


def repeated_payload_bodies(spark: SparkSession, root: str) -> DataFrame:
    logs = (read_table(spark, root, "metric_payloads").withColumn("kind", F.lit("metric"))
            .unionByName(read_table(spark, root, "incident_payloads")
                         .withColumn("kind", F.lit("incident"))))
    return quality.repeated_bodies(logs)


def late_metric_arrivals(spark: SparkSession, root: str, lag_seconds: int = 3600) -> DataFrame:
    return quality.late_arrivals(conform_metrics(spark, root), lag_seconds)


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which registration line changed which attribute of a service, from what to what."""
    return registry.registry_changes(read_table(spark, root, "services"),
                                     checked(spark, root, "service").where("accepted"))


def incident_owners(spark: SparkSession, root: str) -> DataFrame:
    """Who owned a service when each of its incidents happened."""
    return registry.incident_owners(read_table(spark, root, "incidents"),
                                    read_table(spark, root, "services"),
                                    checked(spark, root, "service").where("accepted"))
