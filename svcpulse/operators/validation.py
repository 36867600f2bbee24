"""Validation of ingest request lines and the typed values ingest would store.

``check_*`` adds to every request line the typed values (null where invalid), the raw
values the raw zone archives, ``errors`` (reasons, empty iff accepted) and ``accepted``.
All of it is row-local: no shuffle, and every rule is a built-in expression.

Rules, shared by batch, stream and raw-zone replay:

* the body is one JSON object, without repeated keys or trailing text;
* text fields are JSON strings (a number is not a string) of bounded length in characters;
* percentages are finite JSON numbers or numeric text within [0, 100] before rounding,
  stored rounded half away from zero to two places;
* counts are JSON integers, whole-valued numbers or integer text within [0, 2^31 - 1];
* timestamps are ISO-8601 text (offsets converted to UTC, naive text taken as UTC) or Unix
  seconds as a number or numeric text (milliseconds above 2e10);
* ``resolved`` is a JSON boolean, 0 or 1, or a boolean word in any case;
* unknown fields are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.json_rules import (
    FieldCols,
    Rule,
    bool_rule,
    errors_array,
    int32_rule,
    is_object,
    percent_rule,
    percent_value,
    string_rule,
    timestamp_rule,
    with_fields,
    with_single_json,
)

SERVICE_FIELDS = {"service_name": 100, "team": 100, "environment": 50, "criticality": 50}
METRIC_FIELDS = ["service_name", "timestamp", "cpu_usage", "memory_usage",
                 "response_time_ms", "request_count", "error_rate"]
INCIDENT_FIELDS = ["service_name", "timestamp", "severity", "incident_type",
                   "duration_minutes", "resolved"]
PERCENT_FIELDS = ["cpu_usage", "memory_usage", "error_rate"]


def _check(requests: DataFrame, names: list[str],
           rules: Callable[[dict[str, FieldCols]], dict[str, Rule]],
           body: str, parsed: str | None = None) -> DataFrame:
    """Parse, project fields, apply ``rules`` and attach ``errors`` and ``accepted``.

    Every stage is its own projection, so each costly expression (parse, field lookup,
    regex) is evaluated once per row. The values of rejected lines are null. With
    ``parsed``, the named VARIANT column is checked instead of parsing ``body`` (used for
    payloads nested inside archived envelopes).
    """
    keep = requests.columns
    if parsed is None:
        df = with_single_json(requests, body)
        is_obj = is_object(F.col("_json"), F.col(body))
        body_error = (F.when(F.col(body).isNull(), F.lit("body: missing"))
                      .when(F.col("_json").isNull(), F.lit(
                          "body: not one well-formed JSON value (malformed, repeated key, "
                          "trailing text or empty)"))
                      .when(~is_obj, F.lit("body: not a JSON object")))
    else:
        df = requests.withColumn("_json", F.col(parsed))
        body_error = F.when(
            ~F.coalesce(F.schema_of_variant("_json").startswith("OBJECT<"), F.lit(False)),
            F.lit("payload: not a JSON object"))
    df = df.select(*keep, "_json", body_error.alias("_body_error"))
    df, fields = with_fields(df, "_json", names, keep + ["_body_error"])
    rules_by_name = rules(fields)
    carried = keep + ["_body_error"]
    for stage in range(max((len(r.pre) for r in rules_by_name.values()), default=0)):
        pre = [c.alias(f"_f_{n}_{k}") for n, r in rules_by_name.items()
               if stage < len(r.pre) for k, c in r.pre[stage].items()]
        df = df.select("*", *pre)
    df = df.select(*carried, *[c for c in df.columns if c.startswith("_f_")],
                   *[r.value.alias(f"_c_{n}") for n, r in rules_by_name.items()])
    df = df.select(*carried, *[f"_c_{n}" for n in rules_by_name],
                   *[r.error(F.col(f"_c_{n}")).alias(f"_e_{n}")
                     for n, r in rules_by_name.items()])
    checks = rules_by_name
    errors = F.when(F.col("_body_error").isNotNull(), F.array("_body_error")).otherwise(
        errors_array(*[F.col(f"_e_{n}") for n in checks]))
    df = df.select(*keep, *[f"_c_{n}" for n in checks], errors.alias("errors"))
    df = df.withColumn("accepted", F.size("errors") == 0)
    values = [F.when(F.col("accepted"), F.col(f"_c_{n}")).alias(n) for n in checks]
    out = df.select(*keep, *values, "errors", "accepted")
    # Observed metrics: lines checked and accepted per run, readable through an
    # ``Observation`` or a query listener. The node also keeps later filters on ``accepted``
    # above the checks, so the optimizer does not inline every stage into the filter.
    return out.observe(f"request_checks_{uuid.uuid4().hex[:12]}",
                       F.count(F.lit(1)).alias("lines"),
                       F.count(F.when(F.col("accepted"), 1)).alias("accepted"))


def check_service_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Service registration lines with typed attributes, ``errors`` and ``accepted``."""
    return _check(requests, list(SERVICE_FIELDS),
                  lambda f: {n: string_rule(f[n], m) for n, m in SERVICE_FIELDS.items()}, body)


def _metric_rules(f: dict[str, FieldCols]) -> dict[str, Rule]:
    return {
        "service_name": string_rule(f["service_name"], 100),
        "timestamp": timestamp_rule(f["timestamp"]),
        "cpu_usage": percent_rule(f["cpu_usage"]),
        "memory_usage": percent_rule(f["memory_usage"]),
        "response_time_ms": int32_rule(f["response_time_ms"]),
        "request_count": int32_rule(f["request_count"]),
        "error_rate": percent_rule(f["error_rate"]),
    }


def check_metric_requests(requests: DataFrame, body: str = "body",
                          parsed: str | None = None) -> DataFrame:
    """Metric lines with stored values, raw percentages, ``errors`` and ``accepted``.

    ``raw_<percentage>`` is the accepted double before storage rounding, as archived.
    """
    out = _check(requests, METRIC_FIELDS, _metric_rules, body, parsed)
    for n in PERCENT_FIELDS:
        out = out.withColumn(f"raw_{n}", F.col(n)).withColumn(n, percent_value(F.col(n)))
    return out


def _incident_rules(f: dict[str, FieldCols]) -> dict[str, Rule]:
    return {
        "service_name": string_rule(f["service_name"], 100),
        "timestamp": timestamp_rule(f["timestamp"]),
        "severity": string_rule(f["severity"], 50),
        "incident_type": string_rule(f["incident_type"], 100),
        "duration_minutes": int32_rule(f["duration_minutes"]),
        "resolved": bool_rule(f["resolved"]),
    }


def check_incident_requests(requests: DataFrame, body: str = "body",
                            parsed: str | None = None) -> DataFrame:
    """Incident lines with stored values, ``errors`` and ``accepted``."""
    return _check(requests, INCIDENT_FIELDS, _incident_rules, body, parsed)


def verdicts(checked: DataFrame) -> DataFrame:
    """One row per line: ``line_id``, ``accepted``, ``errors``."""
    return checked.select("line_id", "accepted", "errors")


def conformed_metrics(checked: DataFrame) -> DataFrame:
    """Accepted metric lines as the values the fact table stores."""
    return checked.where("accepted").select("line_id", "received_at", *METRIC_FIELDS)


def conformed_incidents(checked: DataFrame) -> DataFrame:
    """Accepted incident lines as the values the incident table stores."""
    return checked.where("accepted").select("line_id", "received_at", *INCIDENT_FIELDS)
