"""Exact top-k search by inner product over vector-approximation files.

Each component x counts as floor(scale * x). The approximation file holds one byte for each component:
its cell among at most 256 between the least and the greatest value there. Only this file is scanned.
The cells bound a query's score with every vector from both sides; what can't reach the k-th best lower
bound over all blocks is out, and only for the rest are exact vectors read and multiplied.

Of vectors that are equal, those with the smallest ids are enough for any query, so large groups of
copies are cut to these first. Vectors that are null or hold a null, NaN or infinite component take no
part. Shorter vectors count as ending in zeros. A candidate with the query's own id is left out. Of
queries that share an id, the smallest vector counts. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.llm.groups import saved

CELLS = 256
#: Vectors of one block of candidates, and of queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024
_EXACT = 2.0**52


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def _whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, as doubles; those beyond 2**52 have no fraction."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: x * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < _EXACT, F.floor(x).cast("double")).otherwise(x))


def _grid(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least and greatest value of each component, one row per task."""
    low = high = np.zeros(0)
    for batch in batches:
        width = max(len(low), batch["vector"].map(len).max())
        grid = _grid(batch["vector"], width)
        low, high = (np.pad(side, (0, width - len(side))) for side in (low, high))
        low, high = np.minimum(low, grid.min(axis=0)), np.maximum(high, grid.max(axis=0))
    yield pd.DataFrame({"low": [low], "high": [high]})


class Cells:
    """The grid of an approximation file: where cells begin in each component, and their width."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low = low
        self.step = np.maximum(1.0, np.ceil((high - low + 1) / CELLS))

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.low) // self.step, 0, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of cell middles by query, and how far off each query's can be.

        Where every value has a cell of its own and sums stay whole, that is nothing.
        """
        middle = self.low + cells * self.step + (self.step - 1) / 2
        near, size = queries @ middle.T, np.abs(queries) @ np.maximum(
            np.abs(self.low), np.abs(self.low + CELLS * self.step))
        rounding = np.where(size < _EXACT, 0.0, 1e-9 * size)
        return near, np.abs(queries) @ ((self.step - 1) / 2) + rounding


def _scan(grid: Cells, count: int):
    def scan(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")  # so that equal scores are in order of ids
            ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
            cells = np.frombuffer(b"".join(candidates["cells"]), np.uint8).reshape(len(ids), -1)
            own = queries["vec_id"].to_numpy()
            near, slack = grid.bounds(_grid(queries["vector"], len(grid.low)), cells)
            for query, score, off in zip(own, near, slack):
                score = np.where(ids == query, -np.inf, score)
                left = np.arange(len(ids))
                if len(ids) > count:
                    sure = np.partition(score, -count)[-count]
                    left = np.flatnonzero(score + off >= sure - off)
                left = left[score[left] > -np.inf]
                if not off:  # scores are exact, and so is the order
                    left = left[np.argsort(-score[left], kind="stable")[:count]]
                found.append((np.full(len(left), query), rows[left], score[left] - off, score[left] + off))
        names = ["query_id", "row", "least", "most"]
        columns = [np.concatenate(side) for side in zip(*found)] if found else [[]] * 4
        return pd.DataFrame(dict(zip(names, columns))).astype({"query_id": "int64", "row": "int64"})

    return scan


def exact_scores(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Integer inner products row by row; Python's integers where a double could round."""
    sure = np.einsum("ij,ij->i", np.abs(left), np.abs(right)) < _EXACT
    scores = np.einsum("ij,ij->i", left, right)
    return [int(s) if plain else max(-2**63, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a, b))))
            for s, plain, a, b in zip(scores, sure, left, right)]


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            count: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of each query's best `count` vectors, and vectors_read: how
    many exact vectors the query needed.

    Every block of queries meets every block of the approximation file in a task of its own.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("vec_id"), _whole(F.col(vector), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    exact = saved(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
                  .select("vec_id", "vector")).withColumn("row", F.monotonically_increasing_id())
    queries = saved(rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")))
    sides = exact.select("vector").mapInPandas(_ranges, "low array<double>, high array<double>").collect()
    width = max([1, *(len(side.low) for side in sides)])
    low, high = (np.array([np.pad(side[name], (0, width - len(side[name]))) for side in sides]
                          or [np.zeros(width)]) for name in ("low", "high"))
    grid = Cells(low.min(axis=0), high.max(axis=0))

    @F.pandas_udf("binary")
    def cells(held: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in grid.approximate(_grid(held, width))], dtype=object)

    parts, query_parts = (-(-frame.count() // size) or 1 for frame, size in (
        (exact, CANDIDATE_BLOCK), (queries, QUERY_BLOCK)))

    def dealt(frame: DataFrame, mine: str, size: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(size)).cast("int")
        return frame.withColumn(mine, block).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    approximate = exact.select("vec_id", "row", cells("vector").alias("cells"))
    met = saved(dealt(queries, "query_part", query_parts, "part", parts).groupBy("part", "query_part")
                .cogroup(dealt(approximate, "part", parts, "query_part", query_parts)
                         .groupBy("part", "query_part"))
                .applyInPandas(_scan(grid, count), "query_id long, row long, least double, most double"))
    surest = Window.partitionBy("query_id").orderBy(F.desc("least"))
    bound = (met.withColumn("rank", F.row_number().over(surest)).where(F.col("rank") <= count)
             .groupBy("query_id").agg(F.min("least").alias("bound"), F.count("*").alias("found")))
    left = met.join(bound, "query_id").where((F.col("found") < count) | (F.col("most") >= F.col("bound")))

    @F.pandas_udf("long")
    def score(asked: pd.Series, held: pd.Series) -> pd.Series:
        return pd.Series(exact_scores(_grid(asked, width), _grid(held, width)), dtype="int64")

    scored = (left.select("query_id", "row").join(exact, "row")
              .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")),
                    "query_id").select("query_id", "vec_id", score("asked", "vector").alias("score")))
    of_query = Window.partitionBy("query_id")
    order = of_query.orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("vectors_read", F.count("*").over(of_query))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score", "vectors_read"))
