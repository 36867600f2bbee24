"""The chance that a service has an incident on a day, judged from the days before.

For each service and day, sums over its earlier days tell how often it had incidents (ever, in four
weeks, in one week), how it performed lately and how busy it was. A logistic regression turns them
into a probability. No number of a day looks at that day or later ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["ever", "month", "week", "errors", "latency", "traffic"]
_SUMS = ["incident_day", "samples", "errors", "latency"]


def _number(day: Column) -> Column:
    return F.datediff(day, F.lit(date(1970, 1, 1)))


def daily_activity(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per service and day with any fact: whether it had an incident, and sums of its samples."""
    day = F.to_date("timestamp").alias("day")
    m = metrics.groupBy("service_name", day).agg(
        F.count("*").alias("samples"), F.sum(F.col("error_rate").cast("double")).alias("errors"),
        F.sum(F.col("response_time_ms").cast("double")).alias("latency"))
    i = incidents.groupBy("service_name", day).agg(F.lit(1).alias("incident_day"))
    return m.join(i, ["service_name", "day"], "full").fillna(0)


def features(daily: DataFrame, days: DataFrame) -> DataFrame:
    """FEATURES and ``had_incident`` for every service and day of ``days`` (service_name, day)."""
    asked = days.select("service_name", "day", F.lit(1).alias("asked"))
    rows = (daily.withColumn("asked", F.lit(0)).unionByName(asked, allowMissingColumns=True)
            .fillna(0).withColumn("number", _number(F.col("day"))))
    # A service has one row for each active day and each day asked for, however many facts it has.
    own = Window.partitionBy("service_name").orderBy("number")

    def before(name: str, span: int | None = None) -> Column:
        first = Window.unboundedPreceding if span is None else -span
        return F.coalesce(F.sum(name).over(own.rangeBetween(first, -1)), F.lit(0))

    known = F.col("number") - F.min("number").over(own)
    rows = rows.select(
        "service_name", "day", "asked", F.max("incident_day").over(own.rangeBetween(0, 0)).alias("had"),
        *[before(n).alias(f"{n}_ever") for n in _SUMS], known.alias("known"),
        *[before(n, 28).alias(f"{n}_month") for n in _SUMS[:2]],
        *[before(n, 7).alias(f"{n}_week") for n in _SUMS])

    def odds(hits: str, tries: Column) -> Column:
        rate = (F.col(hits) + 0.5) / (tries + 1.0)
        return F.log(rate / F.greatest(1.0 - rate, F.lit(1e-3)))

    def mean(name: str) -> Column:
        """The week's mean against the service's usual one."""
        usual = F.col(f"{name}_ever") / F.greatest("samples_ever", F.lit(1))
        lately = (F.col(f"{name}_week") + usual) / (F.col("samples_week") + 1)
        return F.log((lately + 1) / (usual + 1))

    span = F.greatest(F.col("known"), F.lit(1))
    return rows.where("asked = 1").select(
        "service_name", "day", (F.col("had") > 0).alias("had_incident"),
        odds("incident_day_ever", span).alias("ever"),
        odds("incident_day_month", F.least(span, F.lit(28))).alias("month"),
        odds("incident_day_week", F.least(span, F.lit(7))).alias("week"),
        mean("errors").alias("errors"), mean("latency").alias("latency"),
        F.log1p(F.col("samples_month") / F.least(span, F.lit(28))).alias("traffic"))


def train_risk_model(rows: DataFrame) -> PipelineModel:
    """Fit the regression on rows of :func:`features`."""
    labelled = rows.withColumn("label", F.col("had_incident").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(labelled)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """service_name, day, risk and had_incident."""
    return model.transform(rows).select(
        "service_name", "day", vector_to_array("probability")[1].alias("risk"), "had_incident")
