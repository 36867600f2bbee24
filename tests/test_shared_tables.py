"""Stored fact tables under several writers, compaction and reads by day.

All request bodies here are made up for the tests."""

import glob
import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators.numbering import numbered
from svcpulse.plans import maintenance, pipelines, quality, zones
from svcpulse.sources import ids, storage
from svcpulse.sources.tables import read_table
from svcpulse.streaming import ingest, jobs, summaries
from svcpulse.streaming.sources import stream_table

ONCE = {"availableNow": True}
METRIC = {"cpu_usage": 1, "memory_usage": 2, "response_time_ms": 3, "request_count": 4,
          "error_rate": 5}
INCIDENT = {"severity": "low", "incident_type": "x", "duration_minutes": 1, "resolved": True}


def requests(spark, kind, first, count):
    values = METRIC if kind == "metric" else INCIDENT
    rows = [(first + n, json.dumps({"service_name": f"s{n % 3}", **values,
                                    "timestamp": f"2026-01-0{n % 4 + 1}T00:00:00Z"}))
            for n in range(count)]
    return spark.createDataFrame(rows, "line_id long, body string").select(
        "line_id", F.lit("2026-01-09 00:00:00").cast("timestamp_ntz").alias("received_at"),
        F.lit("x").alias("sender"), "body")


def follow(spark, root, kind):
    """Run the stream over the request log under ``root`` until it has read all of it."""
    table = pipelines.INGEST_KINDS[kind][1]
    summaries.run_to_end(ingest.start_ingest_stream(
        spark, stream_table(spark, root, f"{kind}_payloads"), read_table(spark, root, table), kind,
        root, os.path.join(root, "_checkpoints", kind), ONCE))


def test_streams_batches_and_restarts_share_one_id_sequence(spark, tmp_root):
    storage.init_tables(spark, tmp_root)
    state = os.path.join(tmp_root, "state")

    def refreshed():
        rows = pipelines.incremental_refresh(
            spark, *(read_table(spark, tmp_root, t) for t in schemas.FACT_TABLES), state)
        return {r.service_name: (r.total_requests, r.incident_count) for r in rows.collect()}

    for turn, first in enumerate((100, 50)):  # the second file has smaller line ids
        for kind in ("metric", "incident"):
            requests(spark, kind, first, 6).write.mode("append").parquet(
                f"{tmp_root}/{kind}_payloads.parquet")
            follow(spark, tmp_root, kind)
            table = pipelines.INGEST_KINDS[kind][1]
            pipelines.ingest_requests(spark, requests(spark, kind, 100, 6),
                                      read_table(spark, tmp_root, table), kind, tmp_root,
                                      f"load-{turn}")
        assert refreshed() == {f"s{n}": (4 * 4 * (turn + 1), 4 * (turn + 1)) for n in range(3)}
    for table in schemas.FACT_TABLES:
        held = [r.id for r in read_table(spark, tmp_root, table).collect()]
        assert len(held) == len(set(held)) == 24


def test_an_owner_keeps_its_ids_and_others_get_their_own(spark, tmp_root):
    assert ids.reserve(spark, tmp_root, "t", "a", 10, above=5) == 5
    assert ids.reserve(spark, tmp_root, "t", "b/1", 10) == 15
    assert ids.reserve(spark, tmp_root, "t", "a", 10, above=99) == 5
    assert ids.reserve(spark, tmp_root, "t", "c", 1, above=99) == 99
    assert ids.reserve(spark, tmp_root, "other", "a", 10) == 0


def test_every_kind_of_writer_in_turn_stores_what_batches_store(spark, sf0001):
    added = jobs.mixed_ingest(spark, sf0001).persist()
    for kind, table, columns, accepted in (
            ("metrics", "service_metrics", schemas.METRIC_VALUE_COLUMNS, quality.conform_metrics),
            ("incidents", "incidents", schemas.INCIDENT_VALUE_COLUMNS, quality.conform_incidents)):
        mine = added.where(F.col("kind") == kind)
        stored = mine.where("origin = 'log'").select("line_id", *columns)
        expected = accepted(spark, sf0001).select("line_id", *columns)
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
        lost = zones.restore_lost_facts(spark, sf0001).where(F.col("kind") == kind)
        assert mine.where("origin = 'raw zone'").count() == lost.agg(F.sum("restored")).first()[0]
        assert mine.select("id").distinct().count() == mine.count()
        top = read_table(spark, sf0001, table).agg(F.max("id")).first()[0]
        assert mine.agg(F.min("id")).first()[0] > top


def test_request_files_of_both_endpoints_are_stored_in_order(spark, tmp_root):
    root = os.path.join(tmp_root, "store")
    storage.init_tables(spark, root)
    files = os.path.join(tmp_root, "files")
    for lot in range(2):
        for kind, name in (("metrics", "metric"), ("incidents", "incident")):
            os.makedirs(f"{files}/{kind}", exist_ok=True)
            for number in range(3):
                bodies = [r.body for r in requests(spark, name, 0, 5).collect()]
                path = f"{files}/{kind}/{9 - number}-{lot}.jsonl"
                with open(path, "w") as file:
                    file.write("\n".join([*bodies, "", "{", ""]))
                at = 1_700_000_000 + 10 * lot + number
                os.utime(path, (at, at))
        stored = jobs.ingest_request_files(spark, files, root, root, files_per_batch=2).collect()
        for kind in ("metrics", "incidents"):
            days = [r.timestamp.day for r in sorted(stored, key=lambda r: r.id) if r.kind == kind]
            assert days == [1, 2, 3, 4, 1] * 3 * (lot + 1)
    rejects = spark.read.parquet(f"{root}/rejects/metric")
    assert rejects.count() == 12 and rejects.select("line_id").distinct().count() == 12


def test_numbers_follow_the_order_of_runs(spark, tmp_root):
    spark.range(0, 50, 1, 7).withColumn("run", -F.floor(F.col("id") / 7)).write.parquet(
        f"{tmp_root}/rows")
    rows = numbered(spark.read.parquet(f"{tmp_root}/rows"), "number", "run").collect()
    assert sorted(r.number for r in rows) == list(range(1, 51))
    assert [r.run for r in sorted(rows)] == sorted(r.run for r in rows)
    assert numbered(spark.read.parquet(f"{tmp_root}/rows").where("id < 0"), "number").count() == 0


@pytest.fixture()
def streamed(spark, sf0001, tmp_root):
    """Incidents as a flat file and two batches, and all of them as rows."""
    rows = read_table(spark, sf0001, "incidents")
    path = f"{tmp_root}/incidents.parquet"
    rows.where("id % 3 = 0").coalesce(1).write.parquet(path)
    for batch in (1, 2):
        (rows.where(f"id % 3 = {batch}").withColumn("event_date", F.to_date("timestamp"))
         .repartition(2).write.partitionBy("event_date").parquet(f"{path}/batch={batch}"))
    return sorted(map(tuple, rows.collect()))


def held(spark, root):
    return sorted(map(tuple, read_table(spark, root, "incidents").collect()))


def test_compaction_merges_files_and_keeps_rows(spark, tmp_root, streamed, monkeypatch):
    assert held(spark, tmp_root) == streamed

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(storage, "add_entry", stop)
        with pytest.raises(OSError):
            maintenance.compact_table(spark, tmp_root, "incidents")
    assert held(spark, tmp_root) == streamed

    add = storage.add_entry

    def late(*entry):
        pipelines.ingest_requests(spark, requests(spark, "incident", 1, 8),
                                  read_table(spark, tmp_root, "incidents"), "incident", tmp_root, "late")
        monkeypatch.setattr(storage, "add_entry", add)
        return add(*entry)

    monkeypatch.setattr(storage, "add_entry", lambda s, log, *entry: late(s, log, *entry)
                        if "_compacted" in log else add(s, log, *entry))
    days = maintenance.compact_table(spark, tmp_root, "incidents").collect()
    now = held(spark, tmp_root)
    assert len(now) == len(streamed) + 8 == sum(d.row_count for d in days)
    assert [row for row in now if row[1] not in ("s0", "s1", "s2")] == streamed
    days = maintenance.compact_table(spark, tmp_root, "incidents").collect()
    assert {d.files_after for d in days} == {1} and max(d.files_before for d in days) == 2
    log = os.path.join(tmp_root, "incidents.parquet", "_compacted", "log")
    entries = len(os.listdir(log))
    again = maintenance.compact_table(spark, tmp_root, "incidents").collect()
    assert all(d.files_before == d.files_after == 1 for d in again)
    assert len(os.listdir(log)) == entries and held(spark, tmp_root) == now
    line_ids = ingest.stored_rows(spark, tmp_root, "incident").select("line_id")
    assert sorted(r[0] for r in line_ids.collect()) == list(range(1, 9))


def test_no_task_of_a_compaction_writes_two_files(spark, tmp_root, streamed):
    partitions = "spark.sql.shuffle.partitions"
    was = spark.conf.get(partitions)
    spark.conf.set(partitions, "2")  # far fewer than there are days
    try:
        days = maintenance.compact_table(spark, tmp_root, "incidents", target=5000).collect()
    finally:
        spark.conf.set(partitions, was)
    files = glob.glob(f"{tmp_root}/incidents.parquet/_compacted/batch=*/event_date=*/part-*.parquet")
    assert len({os.path.basename(f).split("-")[1] for f in files}) == len(files) > 2
    assert max(d.files_after for d in days) > 1
    assert held(spark, tmp_root) == streamed


def test_large_days_are_split_and_streams_see_rows_once(spark, tmp_root, streamed):
    days = maintenance.compact_table(spark, tmp_root, "incidents", target=1500).collect()
    assert max(d.files_after for d in days) > 1
    assert all(d.files_after <= d.files_before for d in days)
    assert held(spark, tmp_root) == streamed
    out, checkpoint = summaries.folder(tmp_root, "summary")
    summaries.run_to_end(summaries.start_incidents_summary_stream(
        stream_table(spark, tmp_root, "incidents"), out, checkpoint, ONCE))
    published = spark.read.parquet(storage.version_path(out, storage.latest_version(spark, out)))
    assert published.agg(F.sum("incident_count")).first()[0] == len(streamed)


def test_days_prune_files(spark, tmp_root, streamed, sf0001):
    day = date(2026, 2, 1)
    for _ in range(2):  # as ingested, then compacted
        rows = read_table(spark, tmp_root, "incidents", since=day, until=day)
        assert sorted(map(tuple, rows.collect())) == [r for r in streamed if r[2].date() == day] != []
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(event_date" in plan
        maintenance.compact_table(spark, tmp_root, "incidents")
    single = read_table(spark, sf0001, "incidents", since=day, until=day)
    assert single.count() == rows.count()


def test_a_single_file_stays_as_it_is(spark, sf0001):
    days = maintenance.compact_table(spark, sf0001, "incidents").collect()
    assert {(d.files_before, d.files_after) for d in days} == {(1, 1)}
