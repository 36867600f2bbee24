"""Data-quality views over the ingest request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MICROS_PER_SECOND = 1000000


def rejects_by_day(verdicts: DataFrame) -> DataFrame:
    """Lines, accepted and rejected per kind and UTC day of receipt.

    ``verdicts`` has ``kind``, ``received_at`` and ``accepted``.
    """
    return (verdicts.groupBy("kind", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                 F.count(F.when(~F.col("accepted"), 1)).alias("rejected")))


def rejects_by_sender(verdicts: DataFrame) -> DataFrame:
    """Lines and rejected lines per kind and sender (null senders form one group)."""
    return (verdicts.groupBy("kind", "sender")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def repeated_bodies(logs: DataFrame) -> DataFrame:
    """Non-null bodies carried by two or more lines of the same kind, compared as exact text.

    Lines whose body hash occurs once are discarded first, so that only the small share of
    possibly repeated bodies is grouped on the text itself.
    """
    lines = logs.where(F.col("body").isNotNull()).withColumn("_hash", F.xxhash64("body"))
    possible = (lines.groupBy("kind", "_hash").agg(F.count(F.lit(1)).alias("_lines"))
                .where("_lines >= 2").select("kind", "_hash"))
    return (lines.join(possible, ["kind", "_hash"], "left_semi").groupBy("kind", "body")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("lines") >= 2))


def floor_seconds(micros: F.Column) -> F.Column:
    """Whole seconds of a microsecond count, rounded down (also when negative)."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))
            / MICROS_PER_SECOND).cast("long")


def late_arrivals(conformed: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Per UTC receipt day: accepted lines, late ones and the largest lag in whole seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    d = conformed.select(F.to_date("received_at").alias("day"), lag.alias("lag_us"))
    return (d.groupBy("day")
            .agg(F.count(F.lit(1)).alias("accepted"),
                 F.count(F.when(F.col("lag_us") > lag_seconds * MICROS_PER_SECOND, 1))
                 .alias("late"),
                 F.max("lag_us").alias("max_lag_us"))
            .select("day", "accepted", "late",
                    floor_seconds(F.col("max_lag_us")).alias("max_lag_seconds")))
