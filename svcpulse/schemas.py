"""Table, request-log and zone-listing schemas.

Every reader is given one of these schemas, so nothing is inferred at read time.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERCENT = DecimalType(5, 2)
STORED_MEAN = DecimalType(10, 2)
REPORT_MEAN = DecimalType(12, 2)

SERVICES = StructType([
    StructField("id", LongType()),
    StructField("service_name", StringType()),
    StructField("team", StringType()),
    StructField("environment", StringType()),
    StructField("criticality", StringType()),
    StructField("created_at", TimestampNTZType()),
])

SERVICE_METRICS = StructType([
    StructField("id", LongType()),
    StructField("service_name", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("cpu_usage", PERCENT),
    StructField("memory_usage", PERCENT),
    StructField("response_time_ms", IntegerType()),
    StructField("request_count", IntegerType()),
    StructField("error_rate", PERCENT),
])

INCIDENTS = StructType([
    StructField("id", LongType()),
    StructField("service_name", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("severity", StringType()),
    StructField("incident_type", StringType()),
    StructField("duration_minutes", IntegerType()),
    StructField("resolved", BooleanType()),
])

# One request per line, as received by an ingest endpoint.
REQUEST_LOG = StructType([
    StructField("line_id", LongType()),
    StructField("received_at", TimestampNTZType()),
    StructField("sender", StringType()),
    StructField("body", StringType()),
])

# A listed object of the raw or processed zone with its contents.
ZONE_OBJECTS = StructType([
    StructField("object_key", StringType()),
    StructField("last_modified", TimestampNTZType()),
    StructField("size_bytes", LongType()),
    StructField("body", StringType()),
])

SERVICE_HEALTH = StructType([
    StructField("service_name", StringType()),
    StructField("avg_cpu_usage", STORED_MEAN),
    StructField("avg_memory_usage", STORED_MEAN),
    StructField("avg_response_time_ms", STORED_MEAN),
    StructField("avg_error_rate", STORED_MEAN),
    StructField("total_requests", LongType()),
    StructField("incident_count", IntegerType()),
    StructField("health_score", STORED_MEAN),
])

TABLES = {
    "services": SERVICES,
    "service_metrics": SERVICE_METRICS,
    "incidents": INCIDENTS,
    "service_payloads": REQUEST_LOG,
    "metric_payloads": REQUEST_LOG,
    "incident_payloads": REQUEST_LOG,
    "raw_objects": ZONE_OBJECTS,
    "summary_snapshots": ZONE_OBJECTS,
}

#: Tables that a run replaces as a whole, by a new version.
REPLACED_TABLES = ("services",)
#: Tables that only grow, by batches laid out by event date.
FACT_TABLES = ("service_metrics", "incidents")

METRIC_VALUE_COLUMNS = [
    "service_name", "timestamp", "cpu_usage", "memory_usage",
    "response_time_ms", "request_count", "error_rate",
]
INCIDENT_VALUE_COLUMNS = [
    "service_name", "timestamp", "severity", "incident_type",
    "duration_minutes", "resolved",
]
HEALTH_COLUMNS = [f.name for f in SERVICE_HEALTH.fields]

# The stored health summary: the health columns stamped with the refresh time.
HEALTH_SUMMARY = StructType(SERVICE_HEALTH.fields + [StructField("calculated_at",
                                                                 TimestampNTZType())])


def select_fields(schema: StructType, names: list[str]) -> list[StructField]:
    by = {f.name: f for f in schema.fields}
    return [by[n] for n in names]


def stored_facts(table: str) -> StructType:
    """Rows written by ingest: line id, receipt time, new id, stored columns and event date."""
    base = SERVICE_METRICS if table == "service_metrics" else INCIDENTS
    cols = METRIC_VALUE_COLUMNS if table == "service_metrics" else INCIDENT_VALUE_COLUMNS
    return StructType([StructField("line_id", LongType()),
                       StructField("received_at", TimestampNTZType()),
                       StructField("id", LongType()),
                       *select_fields(base, cols), StructField("event_date", DateType())])
