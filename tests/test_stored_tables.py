"""Jobs that write into the tables that reports read, and that read their own output back."""

from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.plans import pipelines, quality, reports, zones
from svcpulse.sources.tables import read_table


def test_a_cycle_on_one_folder_feeds_every_report(spark, sf0001, tmp_root):
    for log in ("service_payloads", "metric_payloads", "incident_payloads"):
        read_table(spark, sf0001, log).write.parquet(f"{tmp_root}/{log}.parquet")
    first = pipelines.ingest_and_refresh(spark, tmp_root, tmp_root).collect()
    accepted = quality.conform_metrics(spark, sf0001).count()
    assert first and read_table(spark, tmp_root, "service_metrics").count() == accepted
    assert first == reports.health_with_registry(spark, tmp_root).collect()
    assert any(r.registered for r in first)
    again = pipelines.ingest_and_refresh(spark, tmp_root, tmp_root).collect()
    assert again == first


def test_a_cycle_beside_given_tables_counts_both(spark, sf0001):
    rows = pipelines.ingest_and_refresh(spark, sf0001).collect()
    metrics = (read_table(spark, sf0001, "service_metrics").select("service_name")
               .unionByName(quality.conform_metrics(spark, sf0001).select("service_name")))
    assert {r.service_name for r in rows} == {r[0] for r in metrics.distinct().collect()}


def test_published_snapshot_agrees_with_the_table(spark, sf0001):
    rows = zones.published_snapshot_check(spark, sf0001).orderBy("position").collect()
    health = reports.service_health(spark, sf0001).collect()
    assert all(r.matches for r in rows)
    assert [r.position for r in rows] == list(range(1, len(health) + 1))
    assert [(r.service_name, r.published_score) for r in rows] == [
        (r.service_name, r.health_score) for r in health]


def test_envelopes_written_by_ingest_replay_to_the_stored_values(spark, sf0001, tmp_root):
    listed = zones.raw_zone_written_by_ingest(spark, sf0001).persist()
    assert listed.select("object_key").distinct().count() == listed.count()
    listed.select("object_key", F.col("ingested_at").alias("last_modified"), "size_bytes",
                  "body").write.parquet(f"{tmp_root}/raw_objects.parquet")
    columns = schemas.METRIC_VALUE_COLUMNS
    replayed = zones.replay_raw_metrics(spark, tmp_root).select(columns)
    stored = quality.conform_metrics(spark, sf0001).select(columns)
    assert replayed.count() == stored.count() and replayed.exceptAll(stored).isEmpty()


def test_lost_facts_come_back_once(spark, sf0001, tmp_root):
    read_table(spark, sf0001, "raw_objects").write.parquet(f"{tmp_root}/raw_objects.parquet")
    held = read_table(spark, sf0001, "incidents")
    held.write.parquet(f"{tmp_root}/incidents.parquet")
    lost = zones.restore_facts(spark, tmp_root, "incidents", tmp_root)
    missing = lost.agg(F.sum("restored")).first()[0]
    now = read_table(spark, tmp_root, "incidents")
    assert missing and now.count() == held.count() + missing
    assert now.select("id").distinct().count() == now.count()
    assert held.exceptAll(now).isEmpty()
    assert zones.restore_facts(spark, tmp_root, "incidents", tmp_root).isEmpty()
