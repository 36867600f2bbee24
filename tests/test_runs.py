"""Reports of daily runs and health changes, against the same days ingested one by one."""

from collections import Counter

from pyspark.sql import functions as F

from svcpulse.operators import health
from svcpulse.plans import forecast, quality, runs
from svcpulse.sources.tables import read_table


def test_run_report_adds_up(spark, sf0001):
    rows = runs.ingest_run_report(spark, sf0001).collect()
    for endpoint, name, table in (("services", "service", "services"), ("incidents", "incident", "incidents"),
                                  ("metrics", "metric", "service_metrics")):
        mine = sorted((r for r in rows if r.endpoint == endpoint), key=lambda r: r.run_date)
        log = read_table(spark, sf0001, f"{name}_payloads")
        verdict = dict(getattr(quality, f"validate_{name}_payloads")(spark, sf0001).select(
            "line_id", "accepted").collect())
        lines = [(r.received_at.date(), verdict[r.line_id]) for r in log.collect()]
        assert {r.run_date: r.lines for r in mine} == Counter(day for day, _ in lines)
        assert {r.run_date: r.accepted for r in mine if r.accepted} == Counter(d for d, ok in lines if ok)
        assert all(r.lines == r.accepted + r.rejected for r in mine)
        assert all(r.archived == (0 if endpoint == "services" else r.accepted) for r in mine)
        held = read_table(spark, sf0001, table).count()
        for r in mine:
            held += r.added
            assert r.table_rows == held
        if endpoint == "services":
            known = {r.service_name for r in read_table(spark, sf0001, table).collect()}
            assert sum(r.added for r in mine) == len({
                r.service_name for r in quality.validation.check_service_requests(log).where(
                    "accepted").collect()} - known)
        else:
            assert all(r.added == r.accepted for r in mine)


def test_changes_lead_from_the_first_state_to_the_last(spark, sf0001):
    changes = runs.publish_health_changes(spark, sf0001).collect()
    metrics, incidents = (read_table(spark, sf0001, t) for t in ("service_metrics", "incidents"))
    new_metrics, new_incidents = quality.conform_metrics(spark, sf0001), quality.conform_incidents(spark, sf0001)
    days = sorted({r.run_date for r in changes})
    for day in (days[0], days[len(days) // 2], days[-1]):
        def state(until, op):
            old = [held.drop("id").unionByName(new.where(op(F.to_date("received_at"), F.lit(until)))
                                               .drop("line_id", "received_at"))
                   for held, new in ((metrics, new_metrics), (incidents, new_incidents))]
            return {r.service_name: r for r in health.service_health(*old).collect()}

        before, after = state(day, lambda a, b: a < b), state(day, lambda a, b: a <= b)
        expected = {(*after[s], before[s].health_score if s in before else None)
                    for s in after if after[s] != before.get(s)}
        assert {tuple(r)[1:] for r in changes if r.run_date == day} == expected


def test_later_values_leave_a_forecast_as_it_was(spark, sf0001, tmp_root):
    metrics, incidents = (read_table(spark, sf0001, t) for t in ("service_metrics", "incidents"))
    first = forecast.risk_forecast(spark, metrics, incidents, f"{tmp_root}/a").collect()
    days = sorted({r.day for r in first})
    assert len(days) == 15 and len(first) == 15 * len({r.service_name for r in first})
    assert all(0 <= r.risk <= 1 and (r.had_incident is None) == (r.day == days[-1]) for r in first)
    quality_ = spark.read.parquet(f"{tmp_root}/a/quality").first()
    assert quality_.error < quality_.constant_error and quality_.rows == 14 * len(first) / 15
    later = F.to_date("timestamp") >= F.lit(days[5])
    busy = metrics.withColumn("error_rate", F.when(later, F.lit(99)).otherwise(F.col("error_rate")))
    moved = incidents.withColumn("service_name", F.when(later, "another").otherwise(F.col("service_name")))
    again = forecast.risk_forecast(spark, busy, moved, f"{tmp_root}/b").collect()

    def until(rows):
        return {(r.service_name, r.day): round(r.risk, 9) for r in rows if r.day <= days[5]}

    assert until(again) == until(first)
    assert forecast.risk_forecast(spark, metrics, incidents.limit(0), f"{tmp_root}/c").count() == 0
