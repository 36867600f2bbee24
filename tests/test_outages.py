"""Availability, owners, anomalies and silence alerts against plain-Python versions."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import outages, registry, timelines
from svcpulse.plans import quality
from svcpulse.sources import storage
from svcpulse.sources.tables import read_table
from svcpulse.streaming import alerts, summaries

DAY = timedelta(days=1)


def next_month(day):
    return (day.replace(day=28) + 4 * DAY).replace(day=1)


def availability(incidents, metrics):
    until = max(r.timestamp for r in incidents + metrics)
    months, spans = defaultdict(set), defaultdict(list)
    for r in incidents + metrics:
        months[r.service_name].add(r.timestamp.date().replace(day=1))
    for r in incidents:
        spans[r.service_name].append((r.timestamp, min(
            until, r.timestamp + timedelta(minutes=min(r.duration_minutes, 10**7)))))
    out = set()
    for name in months:
        merged = []
        for start, end in sorted(s for s in spans[name] if s[0] < s[1]):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        for start, end in merged:
            month = start.date().replace(day=1)
            while datetime(month.year, month.month, 1) < end:
                months[name].add(month)
                month = next_month(month)
        for month in months[name]:
            low = datetime(month.year, month.month, 1)
            after = next_month(month)
            high = datetime(after.year, after.month, 1)
            parts = [min(e, high) - max(s, low) for s, e in merged if s < high and e > low]
            down = Decimal(sum(parts, timedelta()) // timedelta(microseconds=1)) / 10**6
            left = Decimal((min(high, until) - low) // timedelta(microseconds=1)) / 10**6
            share = (100 * (left - down) / left).quantize(Decimal("0.001"), ROUND_HALF_UP) if left else None
            out.add((name, month, len(parts), down, share))
    return out


@pytest.mark.parametrize("odd", [False, True])
def test_availability(spark, sf0001, odd):
    incidents, metrics = (read_table(spark, sf0001, t) for t in ("incidents", "service_metrics"))
    if odd:  # repeated rows, long and empty incidents, and some that meet at a month's first moment
        long = incidents.limit(3).withColumn("duration_minutes", F.lit(2**31 - 1))
        none = incidents.limit(9).withColumn("duration_minutes", F.lit(0))
        newest = metrics.agg(F.max("timestamp")).first()[0]
        first = datetime(newest.year, newest.month, 1)
        meeting = spark.createDataFrame(
            [(i, "meeting", first + (i - 1) * timedelta(hours=1), "low", "made-up", 60, True)
             for i in range(3)], schemas.INCIDENTS)
        incidents = incidents.unionByName(incidents.limit(20)).unionByName(long).unionByName(
            none).unionByName(meeting)
    got = outages.service_availability(incidents, metrics)
    expected = availability(incidents.collect(), metrics.collect())
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_availability_of_a_month_that_just_begins(spark):
    rows = spark.createDataFrame([(1, "a", datetime(2026, 3, 1), "low", "made-up", 60, True)],
                                 schemas.INCIDENTS)
    none = spark.createDataFrame([], schemas.SERVICE_METRICS)
    assert [tuple(r) for r in outages.service_availability(rows, none).collect()] == [
        ("a", date(2026, 3, 1), 0, Decimal(0), None)]
    assert outages.service_availability(rows.limit(0), none).count() == 0


def test_incident_owners(spark, sf001):
    lines = quality.checked(spark, sf001, "service").where("accepted").persist()
    services, incidents = (read_table(spark, sf001, t) for t in ("services", "incidents"))
    incidents = incidents.unionByName(incidents.limit(5))
    known = {r.service_name: r for r in services.collect()}
    sent = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: r.line_id):
        sent[r.service_name].append(r)

    def entry(row):
        return row.team, row.environment, row.criticality

    expected = []
    for i in incidents.collect():
        of_service, base = sent[i.service_name], known.get(i.service_name)
        then = [r for r in of_service if r.received_at <= i.timestamp]
        held = then[-1] if then else base if base and base.created_at <= i.timestamp else None
        today = of_service[-1] if of_service else base
        expected.append((i.id, i.service_name, i.timestamp, *(entry(held) if held else [None] * 3),
                         then[-1].line_id if then else None,
                         entry(today) != entry(held) if held else None))
    got = list(map(tuple, registry.incident_owners(incidents, services, lines).collect()))
    assert {r[-1] for r in got} == {True, False, None}
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_metric_anomalies(spark, sf0001):
    metrics, incidents = (read_table(spark, sf0001, t) for t in ("service_metrics", "incidents"))
    by_day, covered = defaultdict(list), defaultdict(list)
    rows = metrics.collect()
    for r in rows:
        by_day[r.service_name, r.timestamp.date()].append(r)
    for i in incidents.collect():
        covered[i.service_name].append((i.timestamp, i.timestamp + timedelta(minutes=i.duration_minutes)))
    expected = set()
    for (name, day), of_day in by_day.items():
        past = [r for back in range(1, 29) for r in by_day.get((name, day - back * DAY), ())]
        for measure in ("response_time_ms", "error_rate") if len(past) >= 20 else ():
            values = [Decimal(r[measure]) for r in past]
            middle = median(values)
            spread = median(abs(v - middle) for v in values)
            expected |= {(r.id, measure, name, r.timestamp, Decimal(r[measure]), middle, spread,
                          any(a <= r.timestamp < b for a, b in covered[name]))
                         for r in of_day if r[measure] > middle + 8 * spread}
    got = list(map(tuple, outages.metric_anomalies(metrics, incidents).collect()))
    assert expected and len(got) == len(expected) and set(got) == expected


def test_anomalies_take_medians_once_and_of_many_services_together(spark, sf0001):
    metrics, incidents = (read_table(spark, sf0001, t) for t in ("service_metrics", "incidents"))
    plan = outages.metric_anomalies(metrics, incidents)._jdf.queryExecution().toString()
    assert "InPandas" not in plan and "MapInArrow" not in plan

    rows = pa.table({
        "service_name": [f"s{n // 60}" for n in range(6000)], "measure": ["error_rate"] * 6000,
        "block": [1] * 6000, "part": [n // 120 for n in range(6000)],  # two services share each part
        "day": [28 if n % 60 == 59 else n % 28 for n in range(6000)],
        "value_h": [n % 7 + n // 60 + 99 * (n % 60 == 59) for n in range(6000)], "n": [1] * 6000})
    found = [sorted(tuple(r.values()) for batch in outages._outlying_days(28, 20, 8, least)(
        iter(rows.to_batches(size))) for r in batch.to_pylist()) for least, size in ((9999, 9999), (50, 7))]
    assert found[0] == found[1] == sorted(
        (f"s{n}", "error_rate", 28, int(100 * median(values)),
         int(100 * median(abs(v - median(values)) for v in values)))
        for n in range(100) for values in [[i % 7 + n for i in range(60 * n, 60 * n + 59)]])


def test_silence_alerts_follow_late_samples_and_restarts(spark, sf0001, tmp_root):
    metrics = read_table(spark, sf0001, "service_metrics")
    feed, out, checkpoint = (os.path.join(tmp_root, n) for n in ("feed", "out", "checkpoint"))
    told = {}
    for number in range(4):  # every part has samples of all times, so most come late
        metrics.where(F.pmod(F.xxhash64("id"), F.lit(4)) == number).coalesce(1).write.mode(
            "append").parquet(feed)
        stream = spark.readStream.schema(schemas.SERVICE_METRICS).parquet(feed)
        summaries.run_to_end(alerts.start_silence_alerts(stream, out, checkpoint,
                                                         trigger={"availableNow": True}))
        for n in storage.read_latest(spark, f"{out}/notices", alerts.NOTICES).collect():
            known = (n.service_name, n.silent_since) in told
            assert known == (n.notice != "raised")
            told[n.service_name, n.silent_since] = n
        told = {k: n for k, n in told.items() if n.notice != "withdrawn"}
    assert len(storage.committed_versions(spark, f"{out}/alerts")) == 4
    final = storage.read_latest(spark, f"{out}/alerts", alerts.ALERTS).collect()
    assert {tuple(n)[1:] for n in told.values()} == set(map(tuple, final))
    assert all(r.due_at == r.silent_since + DAY for r in final)
    gaps = timelines.reporting_gaps(metrics).select("service_name", "gap_start", "gap_end").collect()
    assert gaps and sorted(map(tuple, gaps), key=repr) == sorted(
        ((r.service_name, r.silent_since, r.back_at) for r in final), key=repr)
