"""Alerts for services that went silent, kept current while samples arrive.

The stream keeps the first and last sample of each service in every span of time as long as the
least gap. On each trigger it publishes all silences as a new version of ``<out>/alerts``, and what
changed since the trigger before as the same version of ``<out>/notices``, for whoever is on call. The
clock is the newest sample of any service, so an alert is raised although its service sends nothing.
Late samples count at their event time. A repeated trigger replaces its own versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from svcpulse.operators import timelines
from svcpulse.sources import storage
from svcpulse.streaming.summaries import DEFAULT_TRIGGER

ALERTS = StructType([StructField("service_name", StringType())] + [
    StructField(name, TimestampNTZType()) for name in ("silent_since", "due_at", "back_at")])
NOTICES = StructType([StructField("notice", StringType()), *ALERTS.fields])


def silence_alerts(spans: DataFrame, min_gap_seconds: int) -> DataFrame:
    """One row per silence; back_at is null while it lasts."""
    newest = spans.agg(F.max("last")).first()[0]
    return timelines.silences(spans, newest, min_gap_seconds).select(
        "service_name", F.col("gap_start").alias("silent_since"),
        (F.col("gap_start") + F.expr(f"interval {min_gap_seconds} seconds")).alias("due_at"),
        F.col("gap_end").alias("back_at"))


def changed_alerts(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts raised, closed (or closed at another time), reopened and withdrawn between two states."""
    old, new = before.alias("old"), now.alias("new")
    both = old.join(new, F.col("old.service_name").eqNullSafe(F.col("new.service_name"))
                    & (F.col("old.silent_since") == F.col("new.silent_since")), "full")
    notice = (F.when(F.col("old.silent_since").isNull(), "raised")
              .when(F.col("new.silent_since").isNull(), "withdrawn")
              .when(F.col("old.back_at").eqNullSafe(F.col("new.back_at")), None)
              .when(F.col("new.back_at").isNull(), "reopened").otherwise("closed"))
    return both.select(notice.alias("notice"), *[
        F.when(F.col("new.silent_since").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}"))
        .alias(c) for c in ALERTS.names]).where("notice is not null")


def start_silence_alerts(metrics: DataFrame, out: str, checkpoint: str,
                         min_gap_seconds: int = 86_400, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Keep alerts and notices current as samples stream in."""
    alerts, notices = os.path.join(out, "alerts"), os.path.join(out, "notices")

    def publish(spans: DataFrame, batch_id: int) -> None:
        spark, version = spans.sparkSession, storage.version_name(batch_id)
        with storage.persisted(spans) as kept:
            storage.write_version(silence_alerts(kept, min_gap_seconds), alerts, version)
        now = spark.read.schema(ALERTS).parquet(storage.version_path(alerts, version))
        before = storage.read_latest(spark, alerts, ALERTS, below=version)
        if before is None:
            before = spark.createDataFrame([], ALERTS)
        storage.write_version(changed_alerts(before, now), notices, version)

    return (timelines.active_spans(metrics, min_gap_seconds).writeStream.outputMode("complete")
            .foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())
