"""Every job with reference SQL returns what the SQL states, over the sf0.01 tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from jobs import job
from svcpulse.plans import reference_sql

TABLES = ["services", "service_payloads", "metric_payloads", "incident_payloads",
          "service_metrics", "incidents", "raw_objects", "summary_snapshots"]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{os.path.join(sf001, t + '.parquet')}'")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in job(name)(spark, sf001).collect())
    exp = sorted(repr(tuple(_norm(x) for x in r))
                 for r in duck.sql(reference_sql.reference_sql(name)).fetchall())
    assert got == exp


def test_order_of_service_health(spark, sf001):
    rows = job("service_health")(spark, sf001).collect()
    keys = [(r["health_score"], r["service_name"]) for r in rows]
    assert keys == sorted(keys)
