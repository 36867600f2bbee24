import os
from decimal import Decimal

import pytest

import brute_rules as B
from svcpulse.operators import validation
from svcpulse.sources.tables import read_table

LOG = "line_id long, received_at timestamp_ntz, sender string, body string"


def _run(spark, bodies, check):
    df = spark.createDataFrame([(i, None, None, b) for i, b in enumerate(bodies)], LOG)
    return {r["line_id"]: r for r in check(df).collect()}


def test_metric_edge_cases(spark):
    bodies = {
        "rounding": '{"service_name": "a", "timestamp": "2026-01-01T01:30:00+02:00", '
                    '"cpu_usage": 99.995, "memory_usage": "12.5", "response_time_ms": 12.0, '
                    '"request_count": "12", "error_rate": 2.675}',
        "bounds": '{"service_name": "a", "timestamp": 1767225600, "cpu_usage": 100.004, '
                  '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                  '"error_rate": 1}',
        "nan": '{"service_name": "a", "timestamp": 1767225600, "cpu_usage": "NaN", '
               '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, "error_rate": 1}',
        "big": '{"service_name": "a", "timestamp": 1767225600, "cpu_usage": 1, '
               '"memory_usage": 0, "response_time_ms": 1, "request_count": 2147483648, '
               '"error_rate": 1}',
        "number_name": '{"service_name": 5, "timestamp": 1767225600, "cpu_usage": 1, '
                       '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                       '"error_rate": 1}',
        "repeated": '{"service_name": "a", "service_name": "b", "timestamp": 1767225600, '
                    '"cpu_usage": 1, "memory_usage": 0, "response_time_ms": 1, '
                    '"request_count": 1, "error_rate": 1}',
        "trailing": '{"service_name": "a", "timestamp": 1767225600, "cpu_usage": 1, '
                    '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                    '"error_rate": 1} x',
        "extra": '{"service_name": "", "timestamp": "2026-01-01", "cpu_usage": 1, '
                 '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                 '"error_rate": 1, "unknown": {"deep": [1, 2]}}',
        "month13": '{"service_name": "a", "timestamp": "2026-13-01", "cpu_usage": 1, '
                   '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                   '"error_rate": 1}',
        "now": '{"service_name": "a", "timestamp": "now", "cpu_usage": 1, '
               '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, "error_rate": 1}',
        "huge_epoch": '{"service_name": "a", "timestamp": 1e27, "cpu_usage": 1, '
                      '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                      '"error_rate": 1}',
        "null_field": '{"service_name": "a", "timestamp": 1767225600, "cpu_usage": null, '
                      '"memory_usage": 0, "response_time_ms": 1, "request_count": 1, '
                      '"error_rate": 1}',
    }
    names = list(bodies)
    out = _run(spark, [bodies[n] for n in names] + [None, "", "null", "[]", "{}"],
               validation.check_metric_requests)
    by = {n: out[i] for i, n in enumerate(names)}
    r = by["rounding"]
    assert r["accepted"] and r["errors"] == []
    assert r["cpu_usage"] == Decimal("100.00") and r["error_rate"] == Decimal("2.68")
    assert r["memory_usage"] == Decimal("12.50") and r["raw_cpu_usage"] == 99.995
    assert r["response_time_ms"] == 12 and r["request_count"] == 12
    assert str(r["timestamp"]) == "2025-12-31 23:30:00"
    assert by["extra"]["accepted"]
    for bad in ["bounds", "nan", "big", "number_name", "repeated", "trailing", "month13", "now",
                "null_field", "huge_epoch"]:
        assert not by[bad]["accepted"], bad
        assert len(by[bad]["errors"]) >= 1
    for i in range(len(names), len(names) + 5):
        assert not out[i]["accepted"]


def test_incident_boolean_words(spark):
    base = ('{{"service_name": "a", "timestamp": "2026-01-01T00:00:00Z", "severity": "sev0", '
            '"incident_type": "x", "duration_minutes": "15", "resolved": {}}}')
    vals = ['"yes"', '"ON"', "1", "1.0", "false", '"n"', "2", '"maybe"']
    out = _run(spark, [base.format(v) for v in vals], validation.check_incident_requests)
    got = [out[i]["resolved"] if out[i]["accepted"] else "rej" for i in range(len(vals))]
    assert got == [True, True, True, True, False, False, "rej", "rej"]
    assert out[0]["duration_minutes"] == 15


@pytest.mark.parametrize("kind,table,rules,cols", [
    ("metric", "metric_payloads", B.METRIC,
     ["service_name", "timestamp", "cpu_usage", "memory_usage", "response_time_ms",
      "request_count", "error_rate"]),
    ("incident", "incident_payloads", B.INCIDENT,
     ["service_name", "timestamp", "severity", "incident_type", "duration_minutes",
      "resolved"]),
    ("service", "service_payloads", B.SERVICE,
     ["service_name", "team", "environment", "criticality"]),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python_rules(spark, data_dir, kind, table, rules, cols, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(root, f"{table}.parquet")):
        pytest.skip("table absent")
    check = {"metric": validation.check_metric_requests,
             "incident": validation.check_incident_requests,
             "service": validation.check_service_requests}[kind]
    got = {r["line_id"]: (tuple(r[c] for c in cols) if r["accepted"] else None)
           for r in check(read_table(spark, root, table)).collect()}
    lines = read_table(spark, root, table).select("line_id", "body").collect()
    expected = {r["line_id"]: B.check(r["body"], rules) for r in lines}
    assert got.keys() == expected.keys()
    diff = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not diff, diff[:5]
