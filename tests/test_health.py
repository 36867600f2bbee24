from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from svcpulse import schemas
from svcpulse.operators import aggregates, health

METRIC_ROWS = [
    ("a", "10.00", "20.00", 100, 1000, "1.00"),
    ("a", "10.01", "30.00", 101, 500, "1.01"),
    ("b", "50.05", "40.00", 200, 10, "0.00"),
    ("c", "0.05", "100.00", 2000, 2147483647, "0.00"),
    ("c", "0.05", "100.00", 2000, 2147483647, "0.00"),
]


def metrics_df(spark, rows):
    ts = datetime(2026, 1, 1)
    data = [(i + 1, r[0], ts, Decimal(r[1]), Decimal(r[2]), r[3], r[4], Decimal(r[5]))
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.SERVICE_METRICS)


def incidents_df(spark, rows):
    ts = datetime(2026, 1, 1)
    data = [(i + 1, r[0], ts, r[1], "latency_spike", r[2], True) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.INCIDENTS)


def test_hand_worked_health(spark):
    m = metrics_df(spark, METRIC_ROWS)
    i = incidents_df(spark, [("a", "high", 10), ("a", "high", 15), ("d", "low", 3)])
    got = [tuple(r) for r in health.service_health(m, i).collect()]
    d = Decimal
    assert got == [
        ("c", d("0.05"), d("100.00"), d("2000.00"), d("0.00"), 4294967294, 0, d("-0.01")),
        ("b", d("50.05"), d("40.00"), d("200.00"), d("0.00"), 10, 0, d("85.00")),
        ("a", d("10.01"), d("25.00"), d("100.50"), d("1.01"), 1500, 2, d("87.92")),
    ]
    summary = [tuple(r) for r in aggregates.incidents_summary(i).collect()]
    assert summary == [("a", "high", 2, d("12.50")), ("d", "low", 1, d("3.00"))]


def test_mean_is_rounded_once(spark):
    rows = [("x", "0.01", "0.00", 0, 0, "0.00")] * 5000 + [("x", "0.00", "0.00", 0, 0, "0.00")] * 5001
    s = aggregates.metrics_summary(metrics_df(spark, rows)).first()
    assert s["avg_cpu_usage"] == Decimal("0.00") and s["metric_count"] == 10001


def test_no_metrics_gives_no_rows(spark):
    m = metrics_df(spark, [])
    i = incidents_df(spark, [("d", "low", 3)])
    assert health.service_health(m, i).count() == 0


def _exact_mean(values):
    mean = Fraction(sum(values)) / len(values)
    q = (abs(mean) * 100 * 2 + 1) // 2
    return Decimal(int(q)) / 100 * (1 if mean >= 0 else -1)


def _exact_score(e, r, c, n):
    x = Fraction(100) - 5 * Fraction(e) - Fraction(r) / 20 - Fraction(c) / 10 - Fraction(n, 2)
    q = (abs(x) * 100 * 2 + 1) // 2
    return (Decimal(int(q)) / 100) * (1 if x >= 0 else -1)


percent = st.integers(0, 10000).map(lambda h: Decimal(h) / 100)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(percent, st.integers(0, 5000), percent), min_size=1, max_size=30),
       st.integers(0, 40), st.integers(1, 6))
def test_score_equals_exact_fractions(spark, samples, incidents, parts):
    rows = [("s", str(c), "1.00", r, 1, str(e)) for c, r, e in samples]
    m = metrics_df(spark, rows).repartition(parts)
    i = incidents_df(spark, [("s", "low", 1)] * incidents)
    got = health.service_health(m, i).first()
    e = _exact_mean([x[2] for x in samples])
    r = _exact_mean([Decimal(x[1]) for x in samples])
    c = _exact_mean([x[0] for x in samples])
    assert got["avg_error_rate"] == e and got["avg_response_time_ms"] == r
    assert got["avg_cpu_usage"] == c
    assert got["health_score"] == _exact_score(e, r, c, incidents)
