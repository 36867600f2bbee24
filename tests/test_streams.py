import os

from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import aggregates, health
from svcpulse.plans import pipelines, quality
from svcpulse.sources import storage
from svcpulse.sources.payloads import stream_request_lines
from svcpulse.sources.tables import read_table
from svcpulse.streaming import ingest, summaries
from svcpulse.streaming.sources import stream_table

ONCE = {"availableNow": True}


def _split(spark, df, folder, name, parts, order):
    """Write ``df`` as ``parts`` files of one table folder, in ``order``."""
    path = os.path.join(folder, f"{name}.parquet")
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for k in range(parts):
        chunk = df.where((F.col(order) >= lo + k * step) & (F.col(order) < lo + (k + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(path)
    return path


def test_health_stream_equals_batch_across_restart(spark, sf001, tmp_root):
    m = read_table(spark, sf001, "service_metrics")
    i = read_table(spark, sf001, "incidents")
    src = os.path.join(tmp_root, "src")
    _split(spark, m.where("id % 2 = 0"), src, "service_metrics", 2, "id")
    _split(spark, i.where("id % 2 = 0"), src, "incidents", 2, "id")
    out, ckpt = summaries.folder(tmp_root, "health")

    def run():
        q = summaries.start_health_stream(stream_table(spark, src, "service_metrics", 1),
                                          stream_table(spark, src, "incidents", 1), out, ckpt,
                                          ONCE)
        summaries.run_to_end(q)

    run()
    # More rows arrive after a stop; the restarted query resumes from its checkpoint.
    _split(spark, m.where("id % 2 = 1"), src, "service_metrics", 2, "id")
    _split(spark, i.where("id % 2 = 1"), src, "incidents", 2, "id")
    run()
    got = sorted(tuple(r) for r in storage.read_latest(spark, out, schemas.SERVICE_HEALTH)
                 .collect())
    exp = sorted(tuple(r) for r in health.service_health(m, i).collect())
    assert got == exp


def test_incident_summary_stream_equals_batch(spark, sf001, tmp_root):
    i = read_table(spark, sf001, "incidents")
    src = os.path.join(tmp_root, "src")
    _split(spark, i, src, "incidents", 3, "id")
    out, ckpt = summaries.folder(tmp_root, "inc")
    summaries.run_to_end(summaries.start_incidents_summary_stream(
        stream_table(spark, src, "incidents", 1), out, ckpt, ONCE))
    got = sorted(tuple(r) for r in spark.read.parquet(
        storage.version_path(out, storage.latest_version(spark, out))).collect())
    exp = sorted(tuple(r) for r in aggregates.incidents_summary(i).collect())
    assert got == exp


def test_ingest_stream_equals_batch_and_replay_adds_nothing(spark, sf001, tmp_root):
    log = read_table(spark, sf001, "incident_payloads")
    current = read_table(spark, sf001, "incidents")
    src = os.path.join(tmp_root, "src")
    _split(spark, log, src, "incident_payloads", 3, "line_id")
    out = os.path.join(tmp_root, "stream")
    ckpt = os.path.join(out, "_checkpoint")

    def run():
        summaries.run_to_end(ingest.start_ingest_stream(
            spark, stream_table(spark, src, "incident_payloads", 1), current, "incident", out,
            ckpt, ONCE))

    run()
    run()
    got = ingest.stored_rows(spark, out, "incident").collect()
    batch = pipelines.ingest_requests(spark, log, current, "incident",
                                      os.path.join(tmp_root, "batch")).stored.collect()
    cols = schemas.INCIDENT_VALUE_COLUMNS
    assert sorted((r["line_id"], *[r[c] for c in cols]) for r in got) == sorted(
        (r["line_id"], *[r[c] for c in cols]) for r in batch)
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids)
    assert min(ids) > current.agg(F.max("id")).first()[0]
    # Drop the last commit of the test's own checkpoint: on restart Spark runs that
    # micro-batch again with the same id, as after a failure, and it must add nothing.
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert ingest.stored_rows(spark, out, "incident").count() == len(got)
    raw = spark.read.json(os.path.join(out, "raw", "incidents"))
    assert raw.count() == len(got)


def test_register_stream_equals_batch(spark, sf001, tmp_root):
    log = read_table(spark, sf001, "service_payloads")
    initial = read_table(spark, sf001, "services")
    src = os.path.join(tmp_root, "src")
    _split(spark, log, src, "service_payloads", 3, "line_id")
    out = os.path.join(tmp_root, "stream")
    ckpt = os.path.join(out, "_checkpoint")

    def run():
        summaries.run_to_end(ingest.start_register_stream(
            spark, stream_table(spark, src, "service_payloads", 1), initial, out, ckpt, ONCE))

    run()
    got = storage.read_latest(spark, os.path.join(out, "services"), schemas.SERVICES)
    before_replay = sorted(map(tuple, got.collect()))
    # Replay the last micro-batch (drop its commit from the test's own checkpoint).
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    got = storage.read_latest(spark, os.path.join(out, "services"), schemas.SERVICES)
    assert sorted(map(tuple, got.collect())) == before_replay
    exp = pipelines.register(spark, log, initial, os.path.join(tmp_root, "batch"))
    cols = ["service_name", "team", "environment", "criticality", "created_at"]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(
        tuple(r[c] for c in cols) for r in exp.collect())
    before = {r["service_name"]: r["id"] for r in initial.collect()}
    after = {r["service_name"]: r["id"] for r in got.collect()}
    assert all(after[n] == i for n, i in before.items())
    assert len(set(after.values())) == len(after)


def test_request_files_stream_into_the_table_across_a_restart(spark, sf0001, tmp_root):
    bodies = read_table(spark, sf0001, "incident_payloads").where("body is not null").select(
        F.regexp_replace("body", r"[\r\n]", " ").alias("value"))
    current = read_table(spark, sf0001, "incidents")
    files, out = os.path.join(tmp_root, "files"), os.path.join(tmp_root, "out")
    # The second run finds the same requests again under other file names.
    for parts in (3, 2):
        bodies.repartition(parts).write.mode("append").text(files)
        summaries.run_to_end(ingest.start_ingest_stream(
            spark, stream_request_lines(spark, files, 2), current, "incident", out,
            os.path.join(out, "_checkpoint"), ONCE))
    stored = ingest.stored_rows(spark, out, "incident").collect()
    accepted = quality.conform_incidents(spark, sf0001).count()
    assert len(stored) == 2 * accepted > 0
    assert len({r.id for r in stored}) == len({r.line_id for r in stored}) == len(stored)
    assert min(r.id for r in stored) > current.agg(F.max("id")).first()[0]
