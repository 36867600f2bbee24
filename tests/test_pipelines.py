import glob
import json
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import health
from svcpulse.plans import pipelines, quality
from svcpulse.sources import storage
from svcpulse.sources.tables import read_table


def test_ingest_metrics_laws(spark, sf001, tmp_root):
    requests = read_table(spark, sf001, "metric_payloads")
    current = read_table(spark, sf001, "service_metrics")
    res = pipelines.ingest_requests(spark, requests, current, "metric", tmp_root)
    stored = res.stored.collect()
    conformed = {r["line_id"]: r for r in quality.conform_metrics(spark, sf001).collect()}
    assert {r["line_id"] for r in stored} == set(conformed)
    for r in stored[:200]:
        c = conformed[r["line_id"]]
        assert all(r[k] == c[k] for k in schemas.METRIC_VALUE_COLUMNS)
    top = current.agg(F.max("id")).first()[0]
    by_line = sorted((r["line_id"], r["id"]) for r in stored)
    ids = [i for _, i in by_line]
    assert min(ids) > top and ids == sorted(ids) and len(set(ids)) == len(ids)
    rejects = spark.read.parquet(res.rejects_path).count()
    assert len(stored) + rejects == requests.count()
    raw = spark.read.json(res.raw_path)
    assert raw.count() == len(stored)
    env = raw.first()
    assert env["event_type"] == "metrics" and env["ingested_at"].endswith("+00:00")
    assert env["object_key"].startswith("metrics/")
    assert res.receipts.where("status = 'created'").count() == len(stored)
    # Envelopes are keyed by the receipt (ingest) date, even for events a year older.
    received = {r["line_id"]: r["received_at"] for r in requests.collect()}
    by_line = {r["line_id"]: r for r in stored}
    late = [k for k, r in by_line.items() if (received[k] - r["timestamp"]).days > 300]
    assert late
    envs = raw.select("object_key", "ingest_date").collect()
    keys_by_date = {e["object_key"]: e["ingest_date"] for e in envs}
    for e in envs:
        assert e["object_key"].split("/")[1:4] == str(keys_by_date[e["object_key"]]).split("-")
    dates = {str(received[k].date()) for k in late}
    assert dates <= {str(d) for d in keys_by_date.values()}
    # Running the same batch again replaces its own output.
    again = pipelines.ingest_requests(spark, requests, current, "metric", tmp_root)
    assert again.stored.count() == len(stored)
    assert spark.read.json(again.raw_path).count() == len(stored)


def test_register_services_laws(spark, sf001, tmp_root):
    requests = read_table(spark, sf001, "service_payloads")
    current = read_table(spark, sf001, "services")
    once = pipelines.register(spark, requests, current, tmp_root)
    rows = {r["service_name"]: r for r in once.collect()}
    before = {r["service_name"]: r for r in current.collect()}
    assert set(before) <= set(rows)
    for name, r in before.items():
        assert rows[name]["id"] == r["id"] and rows[name]["created_at"] == r["created_at"]
    new_ids = [r["id"] for n, r in rows.items() if n not in before]
    assert not new_ids or min(new_ids) > max(r["id"] for r in before.values())
    assert len({r["id"] for r in rows.values()}) == len(rows)
    checked = quality.checked(spark, sf001, "service").where("accepted").collect()
    last = {}
    for r in sorted(checked, key=lambda r: r["line_id"]):
        last[r["service_name"]] = (r["team"], r["environment"], r["criticality"])
    for name, attrs in last.items():
        r = rows[name]
        assert (r["team"], r["environment"], r["criticality"]) == attrs
    twice = pipelines.register(spark, requests, once, tmp_root)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _document(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return json.loads("".join(open(p).read() for p in parts))


def test_refresh_writes_table_and_snapshot(spark, sf001, tmp_root):
    calc = datetime(2026, 3, 1, 12, 30, 5, 123456)
    m = read_table(spark, sf001, "service_metrics")
    i = read_table(spark, sf001, "incidents")
    out = pipelines.refresh(spark, m, i, tmp_root, calc).collect()
    exp = health.service_health(m, i).collect()
    assert [tuple(r)[:8] for r in out] == [tuple(r) for r in exp]
    assert {r["calculated_at"] for r in out} == {calc}
    doc = _document(os.path.join(tmp_root, "processed", "service_health_summary", "2026", "03",
                                 "01", "20260301T123005Z.json"))
    assert doc["dataset"] == "service_health_summary"
    assert doc["calculated_at"] == "2026-03-01T12:30:05.123456+00:00"
    assert [r["service_name"] for r in doc["records"]] == [r["service_name"] for r in exp]
    assert [Decimal(str(r["health_score"])) for r in doc["records"]] == [
        r["health_score"] for r in exp]
    listed = storage.list_zone_objects(spark, os.path.join(tmp_root, "processed"),
                                       documents=True).collect()
    assert [r["object_key"] for r in listed] == [
        "service_health_summary/2026/03/01/20260301T123005Z.json"]


def test_refresh_of_empty_input_and_failed_run(spark, tmp_root):
    calc = datetime(2026, 3, 2)
    m = spark.createDataFrame([], schemas.SERVICE_METRICS)
    i = spark.createDataFrame([], schemas.INCIDENTS)
    assert pipelines.refresh(spark, m, i, tmp_root, calc).count() == 0
    doc = _document(os.path.join(tmp_root, "processed", "service_health_summary", "2026", "03",
                                 "02", "20260302T000000Z.json"))
    assert doc["records"] == []
    # A mean too large for decimal(10,2) fails the run and keeps the previous summary.
    big = spark.createDataFrame([(1, "x", datetime(2026, 1, 1), Decimal("1"), Decimal("1"),
                                  2147483647, 1, Decimal("1"))], schemas.SERVICE_METRICS)
    ok = spark.createDataFrame([(1, "y", datetime(2026, 1, 1), Decimal("1"), Decimal("1"),
                                 5, 1, Decimal("1"))], schemas.SERVICE_METRICS)
    pipelines.refresh(spark, ok, i, tmp_root, datetime(2026, 3, 3))
    with pytest.raises(Exception):
        pipelines.refresh(spark, big, i, tmp_root, datetime(2026, 3, 4))
    table = os.path.join(tmp_root, "service_health_summary")
    latest = storage.read_latest(spark, table, schemas.SERVICE_HEALTH)
    assert [r["service_name"] for r in latest.collect()] == ["y"]


@pytest.mark.parametrize("fraction", [0.0, 0.4, 0.9, 1.0])
def test_incremental_refresh_equals_full(spark, sf001, tmp_root, fraction):
    m = read_table(spark, sf001, "service_metrics")
    i = read_table(spark, sf001, "incidents")
    state = os.path.join(tmp_root, "state")
    if fraction > 0:
        mcut = int(m.agg(F.percentile_approx("id", fraction)).first()[0])
        icut = int(i.agg(F.percentile_approx("id", fraction)).first()[0])
        pipelines.incremental_refresh(spark, m.where(F.col("id") <= mcut),
                                      i.where(F.col("id") <= icut), state)
    got = pipelines.incremental_refresh(spark, m, i, state).collect()
    exp = health.service_health(m, i).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in exp]
    again = pipelines.incremental_refresh(spark, m, i, state).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in exp]


def test_backfill_latest_day_equals_health(spark, sf001, tmp_root):
    m = read_table(spark, sf001, "service_metrics")
    i = read_table(spark, sf001, "incidents")
    out = pipelines.backfill_health(spark, m, i, tmp_root)
    last = out.agg(F.max("as_of_date")).first()[0]
    end = F.date_add(F.lit(last), 1).cast("timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in out.where(F.col("as_of_date") == last).collect())
    exp = sorted(tuple(r) for r in health.service_health(
        m.where(F.col("timestamp") < end), i.where(F.col("timestamp") < end)).collect())
    assert got == exp
    assert os.path.isdir(os.path.join(tmp_root, "health_daily", f"as_of_date={last}"))


def test_curated_rollup_is_partitioned_by_day(spark, sf001, tmp_root):
    m = read_table(spark, sf001, "service_metrics")
    i = read_table(spark, sf001, "incidents")
    out = pipelines.curated_daily(spark, m, i, tmp_root)
    assert out.agg(F.sum("samples")).first()[0] == m.count()
    assert out.agg(F.sum("incident_count")).first()[0] == i.count()
    days = glob.glob(os.path.join(tmp_root, "curated", "service_daily_metrics", "day=*"))
    assert len(days) == out.select("day").distinct().count()


def test_ingest_of_only_rejected_lines(spark, tmp_root):
    # Made-up request lines for the test: none of them is a valid metric.
    lines = spark.createDataFrame(
        [(1, datetime(2026, 1, 1), None, "not json"), (2, datetime(2026, 1, 1), "h", None)],
        schemas.REQUEST_LOG)
    current = spark.createDataFrame([], schemas.SERVICE_METRICS)
    res = pipelines.ingest_requests(spark, lines, current, "metric", tmp_root)
    assert res.stored.count() == 0
    assert spark.read.parquet(res.rejects_path).count() == 2
    reg = pipelines.register(spark, lines, spark.createDataFrame([], schemas.SERVICES), tmp_root)
    assert reg.count() == 0


def test_receipts_point_at_archived_envelopes(spark, sf0001, tmp_root):
    requests = read_table(spark, sf0001, "metric_payloads")
    current = read_table(spark, sf0001, "service_metrics")
    res = pipelines.ingest_requests(spark, requests, current, "metric", tmp_root)
    rec = res.receipts.collect()
    assert len(rec) == res.stored.count()
    keys = {(str(r["ingest_date"]), r["object_key"])
            for r in spark.read.json(res.raw_path).collect()}
    places = [r["location"].split("#") for r in rec]
    assert all(os.path.isdir(folder) for folder, _ in places)
    assert {(folder.split("ingest_date=")[1], key) for folder, key in places} == keys
    assert all(r["status"] == "created" and r["record"]["id"] > 0 for r in rec)


def test_batches_continue_ids_without_rescanning(spark, sf0001, tmp_root):
    log = read_table(spark, sf0001, "incident_payloads")
    current = read_table(spark, sf0001, "incidents")
    mid = log.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    first = pipelines.ingest_requests(spark, log.where(F.col("line_id") <= mid), current,
                                      "incident", tmp_root).stored.collect()
    # A later batch continues above the first batch's ids, even when the current table
    # passed in is stale (its id range comes from the recorded ranges).
    second = pipelines.ingest_requests(spark, log.where(F.col("line_id") > mid), current,
                                       "incident", tmp_root).stored.collect()
    assert min(r["id"] for r in second) > max(r["id"] for r in first)
    again = pipelines.ingest_requests(spark, log.where(F.col("line_id") <= mid), current,
                                      "incident", tmp_root).stored.collect()
    assert sorted((r["line_id"], r["id"]) for r in again) == sorted(
        (r["line_id"], r["id"]) for r in first)
