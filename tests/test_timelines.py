"""Silences, incident effects and registry changes against plain-Python versions."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import registry, timelines
from svcpulse.plans import quality, reports
from svcpulse.sources.tables import read_table


def by_service(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.service_name].append(r)
    return found


def mean(values):
    if not values:
        return None
    return (Decimal(sum(values)) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_reporting_gaps(spark, sf0001):
    rows = read_table(spark, sf0001, "service_metrics").collect()
    newest, day, expected = max(r.timestamp for r in rows), timedelta(days=1), set()
    for name, of_service in by_service(rows).items():
        times = sorted({r.timestamp for r in of_service})
        for a, b in zip(times, [*times[1:], None]):
            if (b or newest) - a > day:
                expected.add((name, a, b, ((b or newest) - a) // timedelta(seconds=1)))
    got = reports.reporting_gaps(spark, sf0001).collect()
    assert expected and set(map(tuple, got)) == expected and len(got) == len(expected)


def test_a_gap_of_exactly_the_least_length_is_none(spark):
    start = datetime(2026, 1, 1, 5)
    times = [start, start + timedelta(days=1), start + timedelta(days=2, microseconds=1), None]
    rows = spark.createDataFrame([(1, "a", t) for t in times],
                                 "id long, service_name string, timestamp timestamp_ntz")
    assert [tuple(r) for r in timelines.reporting_gaps(rows).collect()] == [
        ("a", times[1], times[2], 86400)]
    assert timelines.reporting_gaps(rows.limit(0)).count() == 0


def test_incident_impact(spark, sf0001):
    samples = by_service(read_table(spark, sf0001, "service_metrics").collect())
    incidents = read_table(spark, sf0001, "incidents")
    # A long and an endless incident beside the given ones, and a repeated row.
    odd = incidents.limit(2).withColumn("id", -F.col("id")).withColumn(
        "duration_minutes", F.when(F.col("id") % 2 == 0, 100_000).otherwise(2**31 - 1))
    incidents = incidents.unionByName(odd).unionByName(odd)
    expected = []
    for i in incidents.collect():
        # Minutes beyond what datetime holds cover everything on that side.
        lasted = timedelta(minutes=min(i.duration_minutes, 500_000_000))
        def within(r, sign):
            gone = (r.timestamp - i.timestamp) * sign
            return timedelta(0) <= gone < lasted if sign > 0 else timedelta(0) < gone <= lasted
        during, before = ([r for r in samples[i.service_name] if within(r, s)] for s in (1, -1))
        expected.append((i.id, i.service_name, i.timestamp, len(during), len(before),
                         *[mean([r[c] for r in rows]) for c in ("response_time_ms", "error_rate")
                           for rows in (during, before)]))
    got = timelines.incident_impact(incidents, read_table(spark, sf0001, "service_metrics"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_registry_changes(spark, sf001):
    lines = quality.checked(spark, sf001, "service").where("accepted").persist()
    services = read_table(spark, sf001, "services")
    known = {r.service_name: r for r in services.collect()}
    expected = []
    for line in sorted(lines.collect(), key=lambda r: r.line_id):
        old = known.get(line.service_name)
        for name in ("team", "environment", "criticality"):
            if old is not None and old[name] != line[name]:
                expected.append((line.line_id, line.received_at, line.service_name, name,
                                 old[name], line[name]))
        known[line.service_name] = line
    for size in (7, 1_000_000):
        got = registry.registry_changes(services, lines, size).collect()
        assert expected and sorted(map(tuple, got)) == sorted(expected)
    empty = spark.createDataFrame([], schemas.SERVICES)
    assert registry.registry_changes(empty, lines.limit(0)).count() == 0
