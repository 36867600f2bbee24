"""Physical plans: work stays distributed and on the JVM."""

import pytest

from jobs import job

# Jobs whose plans must not funnel rows through one partition.
DISTRIBUTED = [
    "service_health", "metrics_summary", "incidents_summary", "avg_response_time_by_service",
    "avg_error_rate_by_service", "metric_counts_by_service", "incidents_by_severity",
    "incident_counts_by_service_severity", "duplicate_metric_rows", "duplicate_incident_rows",
    "unregistered_services", "incident_only_services", "services_without_metrics",
    "health_with_registry", "health_score_by_service", "validate_metric_payloads",
    "conform_incidents", "payload_rejects_by_day", "payload_rejects_by_sender",
    "repeated_payload_bodies", "late_metric_arrivals", "raw_zone_daily_volume",
    "corrupt_raw_objects", "raw_zone_reconcile", "snapshot_records",
    "score_history_by_service", "list_raw_zone", "list_services",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DISTRIBUTED)
def test_no_single_partition_exchange_or_python(spark, sf0001, name):
    plan = _plan(job(name)(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_python_only_on_distinct_names(spark, sf0001):
    plan = _plan(job("near_duplicate_service_names")(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(job("metric_counts_by_service")(spark, sf0001))
    assert "ReadSchema: struct<service_name:string>" in plan
