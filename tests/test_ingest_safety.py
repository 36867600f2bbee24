"""Ingest faults that good data never shows. All request bodies here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import snapshot, validation
from svcpulse.plans import pipelines
from svcpulse.sources import payloads, storage

GOOD = {"service_name": "a", "timestamp": "2026-01-01T00:00:00Z", "cpu_usage": 1,
        "memory_usage": 2, "response_time_ms": 3, "request_count": 4, "error_rate": 5}


def lines(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies, 1)), "line_id long, body string").select(
        "line_id", F.lit("2026-01-02 00:00:00").cast("timestamp_ntz").alias("received_at"),
        F.lit("x").alias("sender"), "body")


def test_odd_bodies_get_a_verdict_and_stop_nothing(spark):
    good = json.dumps(GOOD)
    bad = [good + tail for tail in ("] }", "],{}", "],[{}", "{}", ',"x"')]
    bad += [json.dumps(GOOD | {"timestamp": t}) for t in (
        "2026-01-01T00:00:00\n", "2026-01-01\n", "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00", "12\n")]
    bad += [json.dumps(GOOD | {"cpu_usage": "1\n"}), json.dumps(GOOD | {"request_count": "1\n"})]
    checked = validation.check_metric_requests(lines(spark, [good, *bad, good + " \n"]))
    assert [r.accepted for r in checked.orderBy("line_id").collect()] == [
        True, *[False] * len(bad), True]


def test_other_lines_with_the_same_ids_are_another_batch(spark, tmp_root):
    stored = spark.createDataFrame([], schemas.TABLES["service_metrics"])
    first, second = (lines(spark, [json.dumps(GOOD | {"service_name": n})] * 2) for n in "ab")
    pipelines.ingest_requests(spark, first, stored, "metric", tmp_root)
    grown = pipelines.ingest_requests(spark, first, stored, "metric", tmp_root).stored.drop("line_id")
    grown = grown.withColumn("id", F.col("id") + 1000)
    later = pipelines.ingest_requests(spark, second, grown, "metric", tmp_root).stored
    assert min(r.id for r in later.collect()) > 1000
    facts = pipelines.read_table(spark, tmp_root, "service_metrics")
    assert dict(facts.groupBy("service_name").count().collect()) == {"a": 2, "b": 2}


def test_a_failed_refresh_leaves_the_old_summary(spark, sf0001, tmp_root, monkeypatch):
    metrics, incidents = (pipelines.read_table(spark, sf0001, t)
                          for t in ("service_metrics", "incidents"))
    before = pipelines.refresh(spark, metrics, incidents, tmp_root).count()

    def fail(*args):
        raise OSError("no space")

    monkeypatch.setattr(snapshot, "export_snapshot", fail)
    with pytest.raises(OSError):
        pipelines.refresh(spark, metrics.limit(1), incidents, tmp_root)
    table = os.path.join(tmp_root, "service_health_summary")
    assert storage.read_latest(spark, table, schemas.HEALTH_SUMMARY).count() == before


def test_line_ids_follow_files_and_never_repeat(spark, tmp_root):
    for number, (name, size) in enumerate((("a", 2), ("b", 5000))):
        path = os.path.join(tmp_root, f"{name}.jsonl")
        with open(path, "w") as file:
            file.writelines(f"{name}{i:05}\n" for i in range(size))
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
    read = payloads.read_request_lines(spark, tmp_root).orderBy("line_id").collect()
    assert [r.body for r in read] == sorted(r.body for r in read)
    assert [r.line_id for r in read] == list(range(1, 5003))


def test_newest_version_is_found_without_opening_the_old(spark, tmp_root, monkeypatch):
    for number in range(4):
        storage.write_version(spark.range(number), tmp_root, storage.version_name(number))
    looked, exists = [], storage.exists
    monkeypatch.setattr(storage, "exists", lambda s, p: looked.append(p) or exists(s, p))
    assert storage.latest_version(spark, tmp_root) == storage.version_name(3)
    assert len(looked) == 1
    assert storage.latest_version(spark, tmp_root, below=storage.version_name(2)) == \
        storage.version_name(1)
