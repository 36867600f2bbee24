import os

from svcpulse.sources import payloads, storage
from svcpulse.operators import validation


def test_request_lines_from_json_lines(spark, tmp_root):
    folder = os.path.join(tmp_root, "incoming", "2026", "01")
    os.makedirs(folder)
    # Made-up request bodies for the test.
    with open(os.path.join(folder, "part-1.jsonl"), "w") as f:
        f.write('{"service_name": "a", "team": "t", "environment": "prod", "criticality": "high"}\n')
        f.write('{"service_name": 5}\n')
    lines = payloads.read_request_lines(spark, os.path.join(tmp_root, "incoming"))
    got = validation.check_service_requests(lines).orderBy("line_id").collect()
    assert [r["accepted"] for r in got] == [True, False]
    assert len({r["line_id"] for r in got}) == 2
    assert all(r["received_at"] is not None and r["sender"].endswith("part-1.jsonl") for r in got)


def test_init_tables_is_idempotent_and_listing(spark, tmp_root):
    first = storage.init_tables(spark, tmp_root)
    again = storage.init_tables(spark, tmp_root)
    assert first == again
    assert spark.read.parquet(first["service_metrics"]).count() == 0
    zone = first["processed"]
    os.makedirs(os.path.join(zone, "service_health_summary", "2026", "01", "02"))
    for stamp in ["20260102T000000Z", "20260102T010000Z"]:
        with open(os.path.join(zone, "service_health_summary", "2026", "01", "02",
                               f"{stamp}.json"), "w") as f:
            f.write("{}")
    listed = storage.list_zone_objects(spark, zone, "service_health_summary", limit=10).collect()
    assert [r["object_key"] for r in listed] == [
        "service_health_summary/2026/01/02/20260102T000000Z.json",
        "service_health_summary/2026/01/02/20260102T010000Z.json"]
    assert all(r["size_bytes"] == 2 for r in listed)
