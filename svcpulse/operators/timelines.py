"""What happened to a service over time: silences between samples, and the effect of incidents.

A busy service's rows are cut into spans of time, so no task has to hold all of them in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from svcpulse.functions.clock import ntz_literal, utc_micros
from svcpulse.functions.exact import exact_mean, hundredths

_HOUR = 3_600_000_000
_SUMS = ["samples", "response_time_sum", "error_h"]


def greatest_so_far(events: DataFrame, value: str, include_now: bool = True) -> DataFrame:
    """Adds ``so_far``: the greatest `value` among the service's events up to each one's ``at``.

    ``at`` is in microseconds. Events at the same moment count if `include_now`. The maximum is
    taken within each hour of a service and over its hours, so no task orders a whole service.
    """
    events = events.withColumn("hour", F.floor(F.col("at") / _HOUR))
    hours = events.groupBy("service_name", "hour").agg(F.max(value).alias("top"))
    before = Window.partitionBy("service_name").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = hours.select("service_name", "hour", F.max("top").over(before).alias("earlier"))
    within = Window.partitionBy("service_name", "hour").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow if include_now else -1)
    return (events.withColumn("within", F.max(value).over(within))
            .join(earlier, ["service_name", "hour"], "left")
            .withColumn("so_far", F.greatest("within", "earlier"))
            .drop("hour", "within", "earlier"))


def active_spans(metrics: DataFrame, min_gap_seconds: int) -> DataFrame:
    """First and last sample of each service in every span of time as long as the least gap.

    Such a span can't hold a gap, so nothing else of it matters. Rows without a timestamp take no
    part. Works on streams as well.
    """
    least = min_gap_seconds * 1_000_000
    return (metrics.where("timestamp is not null")
            .groupBy("service_name", F.floor(utc_micros("timestamp") / least).alias("span"))
            .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))


def silences(spans: DataFrame, newest: datetime | None, min_gap_seconds: int) -> DataFrame:
    """Gaps between the spans' samples: gap_start, gap_end (null if it lasts) and micros.

    A silence that lasts counts up to `newest`.
    """
    until = F.lit(None).cast("timestamp_ntz") if newest is None else ntz_literal(newest)
    following = F.lead("first").over(Window.partitionBy("service_name").orderBy("span"))
    return (spans.select("service_name", F.col("last").alias("gap_start"),
                         following.alias("gap_end"))
            .withColumn("micros", utc_micros(F.coalesce("gap_end", until)) - utc_micros("gap_start"))
            .where(F.col("micros") > min_gap_seconds * 1_000_000))


def reporting_gaps(metrics: DataFrame, min_gap_seconds: int = 86_400) -> DataFrame:
    """Silences of more than `min_gap_seconds` (above 0) between samples of a service.

    The last silence counts up to the newest sample of any service and has no ``gap_end``.
    """
    newest = metrics.agg(F.max("timestamp")).first()[0]
    found = silences(active_spans(metrics, min_gap_seconds), newest, min_gap_seconds)
    return found.select("service_name", "gap_start", "gap_end",
                        F.floor(F.col("micros") / 1_000_000).cast("long").alias("gap_seconds"))


def incident_impact(incidents: DataFrame, metrics: DataFrame) -> DataFrame:
    """Samples and their means while each incident lasted, and in the equally long time before.

    Both are differences of running sums at three moments: the incident's start, its end, and as
    long before its start. Running sums are taken within each hour of a service and over its
    hours, so an incident never meets the samples it covers one by one, however long it lasts.
    An incident without a service or timestamp has no samples.
    """
    start, lasted = utc_micros("timestamp"), F.col("duration_minutes").cast("long") * 60_000_000
    incident = ["id", "service_name", "timestamp", "duration_minutes"]
    moments = incidents.select(*incident, F.posexplode(F.array(
        start - lasted, start, start + lasted)).alias("moment", "at"))
    samples = metrics.where("service_name is not null and timestamp is not null").select(
        "service_name", start.alias("at"), F.lit(1).cast("long").alias("samples"),
        F.col("response_time_ms").cast("long").alias("response_time_sum"),
        hundredths("error_rate").alias("error_h"))
    events = (samples.unionByName(moments, allowMissingColumns=True).fillna(0, _SUMS)
              .withColumn("hour", F.floor(F.col("at") / _HOUR)))

    hours = events.groupBy("service_name", "hour").agg(*[F.sum(c).alias(c) for c in _SUMS])
    earlier = (Window.partitionBy("service_name").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = hours.select("service_name", "hour",
                          *[F.sum(c).over(earlier).alias(f"{c}_earlier") for c in _SUMS])
    # At equal times the moment comes first: a sample counts from its own time on.
    so_far = (Window.partitionBy("service_name", "hour").orderBy("at", F.col("moment").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = (events.select(*incident, "moment", "hour",
                             *[F.sum(c).over(so_far).alias(c) for c in _SUMS])
               .where("moment is not null").join(before, ["service_name", "hour"], "left"))

    def at(moment: int, name: str):
        total = F.col(name) + F.coalesce(f"{name}_earlier", F.lit(0))
        return F.max(F.when(F.col("moment") == moment, total))

    windows = reached.groupBy(*incident).agg(
        F.count(F.when(F.col("moment") == 1, 1)).cast("int").alias("copies"),
        *[(at(2, c) - at(1, c)).alias(f"{c}_during") for c in _SUMS],
        *[(at(1, c) - at(0, c)).alias(f"{c}_before") for c in _SUMS])
    windows = windows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))

    def means(total: str, name: str):
        return [exact_mean(total.format(w), f"samples_{w}").alias(f"{name}_{w}")
                for w in ("during", "before")]

    return windows.select(
        "id", "service_name", "timestamp",
        *[F.coalesce(f"samples_{w}", F.lit(0)).cast("long").alias(f"samples_{w}")
          for w in ("during", "before")],
        *means("(cast(response_time_sum_{} as decimal(38,0)) * 100)", "avg_response_time_ms"),
        *means("error_h_{}", "avg_error_rate"))
