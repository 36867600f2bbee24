"""Helpers for work on groups of rows: connected components, bounded blocks, whole groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.session import shared_dir


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder, so that lost executors cost nothing."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of edges never grows, and no step
    gathers a node's neighbours in one place.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "root")
                  .where("a <> root").distinct())
        smaller = larger.withColumnRenamed("root", "b")
        least = smaller.groupBy("a").agg(F.min("b").alias("root"))
        handed = smaller.join(least, "a").where("b <> root").select(F.col("b").alias("a"), "root")
        edges = saved(handed.union(least).distinct().withColumnRenamed("root", "b"))
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def in_blocks(rows: DataFrame, group: str, order: str, size: int) -> DataFrame:
    """Rows of groups with two or more values of `order`, in blocks that hold every pair of rows.

    A group of up to `size` rows is one block. A larger one is cut into parts of `size` rows and
    has a block for each two parts, so no task ever holds a whole large group. Adds part, first
    and second; (group, first, second) names a block.
    """
    whole = Window.partitionBy(group)
    rows = (rows.withColumn("members", F.count("*").over(whole))
            .withColumn("least", F.min(order).over(whole))
            .withColumn("greatest", F.max(order).over(whole)).where("least <> greatest")
            .withColumn("part", F.floor((F.row_number().over(whole.orderBy(order)) - 1) / size)))
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("members") - 1) / size).cast("int")))
    return (rows.withColumn("other", other)
            .withColumn("first", F.least("part", "other").cast("int"))
            .withColumn("second", F.greatest("part", "other").cast("int"))
            .drop("members", "least", "greatest", "other", "part"))


def by_block(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Bring each block's rows together, in order."""
    keys = [group, "first", "second"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, order)


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches again, cut so that no group of equal keys lies in two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        starts = group_starts(batch, keys)
        same = held and all(held[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys)
        if held and not same:
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(starts) > 1:
            yield pd.concat([*held, batch.iloc[: starts[-1]]], ignore_index=True)
            held, batch = [], batch.iloc[starts[-1] :]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new group of equal keys begins."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of `size` positions, over links left-right."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root
