import json
import os

import pytest

import brute_rules as B
from svcpulse.plans import zones
from svcpulse.sources.tables import read_table


def _readable_envelope(key, body):
    obj = B.parse_object(body)
    if obj is None:
        return None
    if not isinstance(obj.get("event_type"), str) or obj["event_type"] != key.split("/")[0]:
        return None
    if not isinstance(obj.get("ingested_at"), str) or not isinstance(obj.get("payload"), dict):
        return None
    return obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrupt_objects_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(root, "raw_objects.parquet")):
        pytest.skip("table absent")
    objs = read_table(spark, root, "raw_objects").collect()
    exp = {r["object_key"]: len(r["body"]) == 0 for r in objs
           if _readable_envelope(r["object_key"], r["body"]) is None}
    got = {r["object_key"]: r["empty"] for r in zones.corrupt_raw_objects(spark, root).collect()}
    assert got == exp
    vol = zones.raw_zone_daily_volume(spark, root).collect()
    assert sum(r["objects"] for r in vol) == len(objs)
    assert sum(r["unreadable"] for r in vol) == len(exp)


@pytest.mark.parametrize("event_type,rules,cols", [
    ("metrics", B.METRIC, ["service_name", "timestamp", "cpu_usage", "memory_usage",
                           "response_time_ms", "request_count", "error_rate"]),
    ("incidents", B.INCIDENT, ["service_name", "timestamp", "severity", "incident_type",
                               "duration_minutes", "resolved"]),
])
def test_replay_matches_plain_python(spark, sf001, tmp_root, event_type, rules, cols):
    objs = read_table(spark, sf001, "raw_objects").collect()
    exp = {}
    for r in objs:
        if not r["object_key"].startswith(event_type + "/"):
            continue
        env = _readable_envelope(r["object_key"], r["body"])
        if env is None:
            continue
        try:
            ingested = B.timestamp(env["ingested_at"])
        except B.Bad:
            continue
        if B.NUM.fullmatch(env["ingested_at"]):
            continue
        values = B.check(json.dumps(env["payload"]), rules)
        if values is not None:
            exp[r["object_key"]] = (ingested, *values)
    out = zones.replay_raw(spark, sf001, event_type, tmp_root)
    got = {r["object_key"]: (r["ingested_at"], *[r[c] for c in cols]) for r in out.collect()}
    assert got == exp
    rejects = spark.read.parquet(os.path.join(tmp_root, "rejects")).count()
    total = sum(1 for r in objs if r["object_key"].startswith(event_type + "/"))
    assert rejects + len(got) == total


def test_snapshot_records_match_plain_python(spark, sf001):
    docs = read_table(spark, sf001, "summary_snapshots").collect()
    exp = set()
    for d in docs:
        obj = B.parse_object(d["body"])
        if obj is None or obj.get("dataset") != "service_health_summary":
            continue
        if not isinstance(obj.get("records"), list) or not isinstance(obj.get("calculated_at"), str):
            continue
        calc = B.timestamp(obj["calculated_at"])
        for pos, rec in enumerate(obj["records"], start=1):
            exp.add((d["object_key"], calc, pos, rec["service_name"], rec["health_score"],
                     rec["incident_count"]))
    got = {(r["object_key"], r["calculated_at"], r["position"], r["service_name"],
            float(r["health_score"]), r["incident_count"])
           for r in zones.snapshot_records(spark, sf001).collect()}
    assert got == {(a, b, c, d, float(e), f) for a, b, c, d, e, f in exp}
    latest = zones.latest_published_health(spark, sf001).collect()
    newest = max((x[1], x[0]) for x in exp)[1] if exp else None
    assert len(latest) == len({x[3] for x in exp if x[0] == newest})


def test_zone_folder_readers(spark, sf0001, tmp_root):
    from svcpulse.operators import zones as zone_ops
    from svcpulse.plans import pipelines
    from svcpulse.sources import zones as zone_sources

    # An object-store style zone: one indented envelope per file in nested date folders.
    objs = read_table(spark, sf0001, "raw_objects").limit(20).collect()
    for r in objs:
        path = os.path.join(tmp_root, "zone", r["object_key"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(r["body"])
    read = zone_sources.read_object_files(spark, os.path.join(tmp_root, "zone"))
    got = {(r["object_key"], r["body"]) for r in read.collect()}
    assert got == {(r["object_key"], r["body"]) for r in objs}
    # The JSON Lines envelopes written by ingest read back as readable envelopes.
    res = pipelines.ingest_requests(spark, read_table(spark, sf0001, "metric_payloads"),
                                    read_table(spark, sf0001, "service_metrics"), "metric",
                                    os.path.join(tmp_root, "ingest"))
    env = zone_ops.envelopes(zone_sources.read_ingest_envelopes(
        spark, os.path.join(tmp_root, "ingest", "raw")))
    assert env.where("readable").count() == res.stored.count()
    replayed = zone_ops.replay_envelopes(env, "metrics").where("accepted")
    cols = ["service_name", "timestamp", "cpu_usage", "memory_usage", "response_time_ms",
            "request_count", "error_rate"]
    assert sorted(tuple(r[c] for c in cols) for r in replayed.collect()) == sorted(
        tuple(r[c] for c in cols) for r in res.stored.collect())
