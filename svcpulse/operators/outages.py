"""Downtime of services, and samples out of line with a service's recent past."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.clock import utc_micros
from svcpulse.functions.exact import from_hundredths, hundredths
from svcpulse.operators.timelines import greatest_so_far
from svcpulse.session import shared_dir

_DAY = 86_400_000_000


def _incident_ends(incidents: DataFrame) -> DataFrame:
    """service_name, at and end (in microseconds) of incidents; one row for each start."""
    lasted = F.col("duration_minutes").cast("long") * 60_000_000
    return (incidents.where("service_name is not null and timestamp is not null")
            .groupBy("service_name", utc_micros("timestamp").alias("at"))
            .agg(F.max(lasted).alias("lasted"))
            .select("service_name", "at", (F.col("at") + F.col("lasted")).alias("end")))


def _month(micros: Column) -> Column:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / _DAY).cast("int"))
    return F.trunc(day, "month")


def _since_1970(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * _DAY


def service_availability(incidents: DataFrame, metrics: DataFrame) -> DataFrame:
    """Outages, downtime and availability of each service per month.

    A service is down from an incident's start until its duration has passed. Time that several
    incidents cover counts once: each adds only what lies beyond the latest end before it. The
    report ends with the newest row; availability is null for a month that begins just then. Rows
    without a service or timestamp take no part.
    """
    seen = metrics.select("service_name", "timestamp").unionByName(
        incidents.select("service_name", "timestamp")).where(
        "service_name is not null and timestamp is not null")
    until = F.lit(seen.agg(F.max(utc_micros("timestamp"))).first()[0] or 0).cast("long")
    active = seen.select("service_name", F.trunc("timestamp", "month").alias("month")).distinct()

    down = _incident_ends(incidents).withColumn("end", F.least("end", until)).where("end > at")
    added = (greatest_so_far(down, "end", include_now=False)
             .withColumn("begin", F.greatest("at", "so_far")).where("end > begin")
             .withColumn("opens", F.coalesce(F.col("so_far") < F.col("at"), F.lit(True))))
    months = F.sequence(_month(F.col("begin")), _month(F.col("end") - 1), F.expr("interval 1 month"))
    month, following = _since_1970(F.col("month")), _since_1970(F.add_months("month", 1))
    parts = added.withColumn("month", F.explode(months)).select(
        "service_name", "month",
        (F.least("end", following) - F.greatest("begin", month)).alias("down"),
        # An outage counts where it opens, and in each later month from whose start it goes on.
        ((F.col("begin") <= month) | F.col("opens")).cast("long").alias("outages"))

    zero = F.lit(0).cast("long")
    elapsed = F.least(following, until) - month
    return (parts.unionByName(active.select("*", zero.alias("down"), zero.alias("outages")))
            .groupBy("service_name", "month")
            .agg(F.sum("outages").alias("outages"), F.sum("down").alias("down"))
            .withColumn("elapsed", elapsed)
            .select("service_name", "month", "outages",
                    F.expr("cast(cast(down as decimal(20,0)) * 0.000001 as decimal(20,6))")
                    .alias("down_seconds"),
                    F.expr("""case when elapsed > 0 then cast(0.001 * cast(
                        (200000 * (elapsed - down) + elapsed) div (2 * elapsed) as decimal(10,0))
                        as decimal(6,3)) end""").alias("availability")))


def _outlying_days(days: int, min_rows: int, factor: int, least: int = 200_000):
    """Median of the past and median distance from it, for the days on which a value stands out.

    Takes counted values whose rows of one service, measure and block of days share a ``part`` and
    come in its order. Thousands of small services are judged at once, so that a service costs what
    its rows cost. Numbers stay whole: medians are found in half hundredths and returned in
    ten-thousandths.

    The function is defined in here so that it travels with the query: workers need not have this
    package installed.
    """
    def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size, enough = [], 0, least
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                rows = pa.Table.from_batches(held)
                part = rows["part"].to_numpy()
                last = int(np.argmax(part == part[-1]))
                if last:
                    yield rows[:last]
                held, size = rows[last:].to_batches(), size - last
                enough = max(least, 2 * size)
        if size:
            yield pa.Table.from_batches(held)

    def numbered(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    def judged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        names = {c: rows[c].combine_chunks().dictionary_encode() for c in ("service_name", "measure")}
        name, measure = (n.indices.to_numpy().astype(np.int64) for n in names.values())
        block, day, value, count = (rows[c].to_numpy() for c in ("block", "day", "value_h", "n"))
        lowest = value.min()
        half = 2 * (value - lowest)
        width = half.max() + 1
        of = numbered((2 * name + measure) * rows.num_rows + numbered(block))
        ordered = of * width + half
        order = np.argsort(ordered)
        of, ordered, half, block, day, count = (
            c[order] for c in (of, ordered, half, block, day, count))
        first = np.flatnonzero(np.diff(of, prepend=-1))
        end = np.append(first[1:], len(of))
        place = (day - (block - 1) * days).astype(np.int32)  # the block's own days come after `days` earlier ones
        for number in range(days):
            today = place == days + number
            past = (place >= number) & (place < days + number)
            so_far = np.append(0, np.cumsum(np.where(past, count, 0)))
            total = so_far[end] - so_far[first]
            top = np.full(len(first), -1)
            top[of[today]] = half[today]  # values ascend, so the last one stays
            at = np.flatnonzero((top >= 0) & (total >= max(min_rows, 1)))
            middle = np.stack([(total[at] - 1) // 2, total[at] // 2])
            median = half[np.searchsorted(so_far[1:], so_far[first[at]] + middle, "right")].sum(0) // 2

            def within(reach: np.ndarray) -> np.ndarray:
                least, most = np.maximum(median - reach, 0), np.minimum(median + reach, width - 1)
                return (so_far[np.searchsorted(ordered, at * width + most, "right")]
                        - so_far[np.searchsorted(ordered, at * width + least)])

            # Few days have a value so high that half of the past could be near enough to the median.
            room = top[at] - median
            high = (room > 0) & (within(np.maximum(room, 0) // max(factor, 1)) > middle[0])
            at, median, room, middle = at[high], median[high], room[high], middle[:, high]
            # The middle distances are the least ones within which more than `middle` rows lie.
            near, far = np.zeros_like(middle), np.full_like(middle, width)
            while (near < far).any():
                reach = (near + far) // 2
                enough = within(reach) > middle
                near, far = np.where(enough, near, reach + 1), np.where(enough, reach, far)
            spread = near.sum(0)  # in quarter hundredths
            out = 2 * room > factor * spread
            at = first[at[out]]
            yield pa.RecordBatch.from_pydict({
                **{c: n.dictionary.take(n.indices.take(order[at])) for c, n in names.items()},
                "day": block[at] * days + number,
                "median": median[out] * 50 + lowest * 100, "spread": spread[out] * 25})

    def outlying(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            yield from judged(rows)

    return outlying


def metric_anomalies(metrics: DataFrame, incidents: DataFrame, days: int = 28, min_rows: int = 20,
                     factor: int = 8) -> DataFrame:
    """Samples whose response time or error rate is far above their service's recent past.

    The past of a day is the `days` calendar days before it. A value stands out if it exceeds their
    median by more than `factor` times their median distance from it; with fewer than `min_rows`
    earlier rows nothing is judged. ``reported`` tells whether an incident of the service covers the
    sample. Days enter the medians as counts of equal values, in blocks of `days`, so busy services
    and long histories stay small. What is found is checkpointed, as it is used twice.
    """
    spark = metrics.sparkSession
    samples = (metrics.where("service_name is not null and timestamp is not null")
               .select("id", "service_name", "timestamp",
                       F.datediff("timestamp", F.lit("1970-01-01").cast("date")).cast("long").alias("day"),
                       (F.col("response_time_ms").cast("long") * 100).alias("response_time_ms"),
                       hundredths("error_rate").alias("error_rate")))
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value_h"))
                         for name in ("response_time_ms", "error_rate")])
    counts = (samples.select("service_name", "day", F.inline(measures)).where("value_h is not null")
              .groupBy("service_name", "measure", "day", "value_h").agg(F.count("*").alias("n")))
    # A day's past lies in its own block of days and in the one before.
    block = F.floor(F.col("day") / days)
    usual = (counts.withColumn("block", F.explode(F.array(block, block + 1)))
             .withColumn("part", F.xxhash64("service_name", "measure", "block"))
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_outlying_days(days, min_rows, factor),
                         "service_name string, measure string, day long, median long, spread long")
             .groupBy("service_name", "day")
             .agg(F.collect_list(F.struct("measure", "median", "spread")).alias("usual")))
    value = F.when(F.col("measure") == "error_rate", F.col("error_rate")).otherwise(
        F.col("response_time_ms"))
    found = (samples.join(usual, ["service_name", "day"]).select("*", F.inline("usual"))
             .withColumn("value_h", value)
             .where(F.col("value_h") * 100 > F.col("median") + factor * F.col("spread"))
             .select("id", "measure", "service_name", "timestamp", "value_h", "median", "spread"))
    shared_dir(spark)
    found = found.checkpoint()

    moments = found.withColumn("at", utc_micros("timestamp"))
    covered = greatest_so_far(
        moments.unionByName(_incident_ends(incidents), allowMissingColumns=True), "end")

    def exact(name: str) -> Column:
        return F.expr(f"cast(cast({name} as decimal(20,0)) * 0.0001 as decimal(14,4))").alias(name)

    return covered.where("measure is not null").select(
        "id", "measure", "service_name", "timestamp", from_hundredths("value_h").alias("value"),
        exact("median"), exact("spread"),
        F.coalesce(F.col("so_far") > F.col("at"), F.lit(False)).alias("reported"))
