"""Consecutive row numbers without sorting or gathering the rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, name: str, *order: str, within: str | None = None) -> DataFrame:
    """Add consecutive numbers from 1, by ``order`` and then by place in the input.

    ``within`` names a column each of whose values has numbers of its own.

    Rows that agree on ``order`` have to lie together, as the lines of one split of a file do. Each
    such run is counted, running sums of the counts give its first number, and a row adds its place
    in the run. So only one row per run (a file split or a partition) is ever sorted. The rows must
    come straight from files or a checkpoint, which every read deals out alike.
    """
    place, part, first, size, before = (f"{n}_{uuid4().hex}" for n in (
        "place", "part", "first", "size", "before"))
    placed = rows.withColumn(place, F.monotonically_increasing_id())
    placed = placed.withColumn(part, F.shiftright(place, 33))  # the partition stands above 33 bits
    keys = [*([within] if within else []), *order, part]
    groups = Window.partitionBy(within) if within else Window
    earlier = groups.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(*keys).agg(F.min(place).alias(first), F.count("*").alias(size))
            .withColumn(before, F.coalesce(F.sum(size).over(earlier), F.lit(0))).drop(size))
    return placed.join(runs, keys).select(
        (F.col(before) + F.col(place) - F.col(first) + 1).alias(name), *rows.columns)
