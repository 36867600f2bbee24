"""Forecast of incidents per service and day."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.functions.clock import ntz_literal
from svcpulse.operators import risk
from svcpulse.session import run_dir, utc_now
from svcpulse.sources import storage
from svcpulse.sources.tables import read_table

LEARNED_DAYS = 60


def risk_forecast(spark: SparkSession, metrics: DataFrame, incidents: DataFrame, out: str,
                  days: int = 14) -> DataFrame:
    """Chance of an incident for each known service, on the latest days with incidents and the next.

    The model learns from the sixty days before the first forecast day only, so later facts never
    change it, and each day's numbers come from the days before it. The model goes to ``out/model``
    and its quality, on the days whose outcome is known, to ``out/quality``.

    Without any incident there is no day to forecast. Without both kinds of days to learn from, the
    risk is the smoothed share of days with an incident.
    """
    with storage.persisted(risk.daily_activity(metrics, incidents)) as daily:
        latest = [row.day for row in daily.where("incident_day = 1").select("day").distinct()
                  .orderBy(F.desc("day")).limit(days).collect()]
        if not latest:
            return spark.createDataFrame(
                [], "service_name string, day date, risk double, had_incident boolean")
        first, final = min(latest), max(latest) + timedelta(days=1)
        known = daily.where((F.col("samples") > 0) & (F.col("day") < F.lit(first)))
        services = known.groupBy("service_name").agg(F.min("day").alias("since"))

        def asked(dates: list) -> DataFrame:
            day = F.explode(F.array(*[F.lit(d) for d in dates])).alias("day")
            return services.select("service_name", "since", day).where("day > since")

        learned = risk.features(daily, asked(
            [first - timedelta(days=n) for n in range(1, LEARNED_DAYS + 1)]))
        with storage.persisted(learned) as learned:
            seen = {r.had_incident: r["count"] for r in learned.groupBy("had_incident").count().collect()}
            model = risk.train_risk_model(learned) if len(seen) == 2 else None
        rows = risk.features(daily, asked([*latest, final]))
        if model is None:
            share = (seen.get(True, 0) + 1) / (sum(seen.values()) + 2)
            found = rows.select("service_name", "day", F.lit(share).alias("risk"), "had_incident")
        else:
            model.write().overwrite().save(os.path.join(out, "model"))
            found = risk.forecast(PipelineModel.load(os.path.join(out, "model")), rows)
        found = found.withColumn("had_incident", F.when(F.col("day") < F.lit(final), F.col("had_incident")))
        found.write.mode("overwrite").parquet(os.path.join(out, "forecast"))
    result = spark.read.parquet(os.path.join(out, "forecast"))
    quality(result).withColumn("measured_at", ntz_literal(utc_now())).write.mode("append").parquet(
        os.path.join(out, "quality"))
    return result


def quality(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the risks, that of the best single constant, and the rows judged."""
    outcome = F.col("had_incident").cast("double")
    judged = forecast.where("had_incident is not null")
    return judged.agg(F.avg(F.pow(F.col("risk") - outcome, 2)).alias("error"),
                      F.var_pop(outcome).alias("constant_error"), F.count("*").alias("rows"))


def service_risk_forecast(spark: SparkSession, root: str) -> DataFrame:
    return risk_forecast(spark, read_table(spark, root, "service_metrics"),
                         read_table(spark, root, "incidents"), run_dir(spark, "service_risk_forecast"))
