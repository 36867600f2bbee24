"""Old facts move to the archive, and reports over all time stay as they are."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.plans import maintenance, reports
from svcpulse.sources import storage
from svcpulse.sources.facts import read_archived
from svcpulse.sources.tables import read_table, table_path

REPORTS = (reports.service_health, reports.metrics_summary, reports.incidents_summary)


def stored(spark, root):
    return {t: sorted(map(tuple, read_table(spark, root, t).collect())) for t in schemas.FACT_TABLES}


def archived(spark, root):
    return {t: sorted(map(tuple, read_archived(spark, table_path(root, t), schemas.TABLES[t]).collect()))
            for t in schemas.FACT_TABLES}


def told(spark, root):
    return [list(map(tuple, report(spark, root).collect())) for report in REPORTS]


def add(rows, root, table, batch):
    rows.withColumn("event_date", F.to_date("timestamp")).write.partitionBy("event_date").parquet(
        f"{table_path(root, table)}/batch={batch}")


def test_old_facts_expire(spark, sf0001, tmp_root, monkeypatch):
    archive = os.path.join(tmp_root, "archive")
    late = {}
    for table in schemas.FACT_TABLES:  # a third each: not laid out by day, in a batch, and still to come
        third = F.pmod("id", F.lit(3))
        rows = read_table(spark, sf0001, table)
        rows.where(third == 0).write.parquet(table_path(tmp_root, table))
        add(rows.where(third == 1), tmp_root, table, "first")
        late[table] = rows.where(third == 2)
    before, reported = stored(spark, tmp_root), told(spark, tmp_root)
    newest = max(r[2] for r in before["service_metrics"] + before["incidents"])
    border = (newest - timedelta(days=30)).date()

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(storage, "add_entry", stop)
        with pytest.raises(OSError):
            maintenance.expire_facts(spark, tmp_root, archive)
    assert stored(spark, tmp_root) == before and not any(archived(spark, tmp_root).values())

    report = maintenance.expire_facts(spark, tmp_root, archive).collect()
    staying, gone = stored(spark, tmp_root), archived(spark, tmp_root)
    for table, kind in (("service_metrics", "metric"), ("incidents", "incident")):
        kept = [r for r in before[table] if r[2].date() >= border]
        moved = [r for r in before[table] if r[2].date() < border]
        assert kept and moved
        assert staying[table] == kept and gone[table] == moved
        for r in report:
            assert r[f"{kind}_rows_kept"] == sum(k[1] == r.service_name for k in kept)
            assert r[f"{kind}_rows_moved"] == sum(m[1] == r.service_name for m in moved)
    assert {r.service_name for r in report} == {r[1] for rows in before.values() for r in rows}
    assert told(spark, tmp_root) == reported
    assert {r.service_name: r.health_score for r in report if r.health_score is not None} == {
        r.service_name: r.health_score for r in reports.service_health(spark, tmp_root).collect()}

    # Late rows count at once, survive a compaction, and move with the next run.
    for table, rows in late.items():
        add(rows, tmp_root, table, "late")
    reported = told(spark, sf0001)
    assert told(spark, tmp_root) == reported
    maintenance.compact_facts(spark, tmp_root).count()
    maintenance.expire_facts(spark, tmp_root, archive).count()
    assert told(spark, tmp_root) == reported
    whole = stored(spark, sf0001)
    assert stored(spark, tmp_root) == {
        t: [r for r in rows if r[2].date() >= border] for t, rows in whole.items()}
    assert archived(spark, tmp_root) == {
        t: [r for r in rows if r[2].date() < border] for t, rows in whole.items()}
    again = maintenance.expire_facts(spark, tmp_root, archive)
    assert again.agg(F.sum("metric_rows_moved"), F.sum("incident_rows_moved")).first()[:] == (0, 0)


def test_a_single_file_cannot_expire(spark, sf0001, tmp_root):
    with pytest.raises(ValueError, match="single file"):
        maintenance.expire_facts(spark, sf0001, tmp_root)
