"""Generated request bodies: the Spark validators agree with the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_rules as B
from svcpulse.operators import validation

LOG = "line_id long, received_at timestamp_ntz, sender string, body string"

numbers = st.one_of(
    st.integers(-5, 2 ** 33), st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from([0, 100, 99.995, 100.004, -0.01, 2.675, 12.0, 12.5, 1e309, 2147483647,
                     2147483648, 1767225600, 1767225600000, 0.0, 1.0]))
texts = st.one_of(
    st.text(max_size=12),
    st.sampled_from(["12", "12.5", "NaN", "1e309", " 12", "12.0", "-1", "yes", "ON", "maybe",
                     "2026-01-01T01:30:00+02:00", "2026-01-01", "2026-01-01 10:00",
                     "2026-13-01", "2026-02-30T00:00:00Z", "now", "2026",
                     "2026-01-01T00:00:00.1234567-0530", "1767225600", "x" * 101]))
values = st.one_of(numbers, texts, st.booleans(), st.none(), st.just([1]), st.just({"a": 1}))


def bodies(fields):
    return st.dictionaries(st.sampled_from(fields + ["extra"]), values, max_size=len(fields) + 1)


def _agree(spark, objs, check, rules, cols):
    texts_ = [json.dumps(o) for o in objs]
    df = spark.createDataFrame([(i, None, None, t) for i, t in enumerate(texts_)], LOG)
    got = {r["line_id"]: (tuple(r[c] for c in cols) if r["accepted"] else None)
           for r in check(df).collect()}
    for i, t in enumerate(texts_):
        assert got[i] == B.check(t, rules), t


METRIC_COLS = ["service_name", "timestamp", "cpu_usage", "memory_usage", "response_time_ms",
               "request_count", "error_rate"]
INCIDENT_COLS = ["service_name", "timestamp", "severity", "incident_type", "duration_minutes",
                 "resolved"]


def _complete(fields, base):
    """Mostly-complete bodies, so that field rules (not missing fields) decide."""
    return st.fixed_dictionaries({f: (values if f in fields else st.just(v))
                                  for f, v in base.items()})


METRIC_BASE = {"service_name": "svc", "timestamp": "2026-01-01T00:00:00Z", "cpu_usage": 1.5,
               "memory_usage": 2, "response_time_ms": 3, "request_count": 4, "error_rate": 0.5}
INCIDENT_BASE = {"service_name": "svc", "timestamp": 1767225600, "severity": "low",
                 "incident_type": "x", "duration_minutes": 5, "resolved": True}

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(_complete(["cpu_usage", "timestamp"], METRIC_BASE),
                          _complete(["response_time_ms", "error_rate"], METRIC_BASE),
                          bodies(METRIC_COLS)), min_size=20, max_size=60))
def test_metric_rules_agree(spark, objs):
    _agree(spark, objs, validation.check_metric_requests, B.METRIC, METRIC_COLS)


@SETTINGS
@given(st.lists(st.one_of(_complete(["resolved", "duration_minutes"], INCIDENT_BASE),
                          _complete(["timestamp", "severity"], INCIDENT_BASE),
                          bodies(INCIDENT_COLS)), min_size=20, max_size=60))
def test_incident_rules_agree(spark, objs):
    _agree(spark, objs, validation.check_incident_requests, B.INCIDENT, INCIDENT_COLS)
