"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent, normalised. At 1 the
mix is as found; at 0 all sources weigh the same. The exponent is bisected until the mix has a
wanted entropy, or no source repeats more often than a limit.

Weights turn into whole passes over a source and part of one more. Each source is cut into blocks
by a hash of the document key; every pass has its own order of blocks, and the last one stops
where the source's token budget is spent, to within a thousandth of a block. The default budget
is the smallest that keeps every document at least once.

A null source is a source of its own. Texts without words count no tokens but go along with
their block. Rows with equal keys are drawn together.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.llm.groups import saved

BLOCKS = 1024
#: Documents meet their source's plan in slices of its blocks, so a large source is many tasks' work.
SLICES = 64
#: Exponents tried at once: each look at the sources halves the interval four times.
_TRIED = 15


@dataclass(frozen=True)
class Mix:
    """What to mix to: give the entropy in nats, or the most passes over any source."""

    entropy: float | None = None
    most_passes: float | None = None
    budget: float | None = None


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, mix: Mix, looks: int = 6) -> float:
    """Bisect the exponent over (share) rows, one per source.

    Entropy and passes both fall as the exponent rises. Only sums over sources leave Spark.
    """
    low, high = 0.0, 1.0
    for _ in range(looks):
        tried = [low + (high - low) * (i + 1) / (_TRIED + 1) for i in range(_TRIED)]
        sums = [f(F.pow("share", F.lit(a))) for a in tried
                for f in (F.sum, lambda p: F.sum(p * F.log("share")))]
        row = shares.agg(*sums, F.max("share"), F.min("share")).first()
        if row[0] is None:
            return 1.0
        too_flat = []
        for i, exponent in enumerate(tried):
            total, logs = row[2 * i], row[2 * i + 1]
            if mix.entropy is not None:
                from math import log
                too_flat.append(log(total) - exponent * logs / total > mix.entropy)
            else:
                too_flat.append((row[-2] / row[-1]) ** (1 - exponent) > mix.most_passes)
        flat = sum(too_flat)
        low, high = ([low, *tried][flat], [*tried, high][flat])
    return high


def _drawn_blocks(sizes: DataFrame, block: str, rest: str) -> DataFrame:
    """Per source: blocks that fit in the budget, in the order of the last pass; the block it
    ends in; what is left for that one."""
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit("last pass"), block), block)
    run = sizes.withColumn("until", F.sum("tokens").over(order))
    fits = F.col("until") <= F.col(rest)
    edge = F.min(F.when(~fits, F.struct("until", "tokens", block)))
    return (run.groupBy("source").agg(
        F.collect_list(F.when(fits, F.col(block))).alias("whole"), edge.alias("edge"),
        F.first(rest).alias("rest"))
        .select("source", "whole", F.col("edge")[block].alias("edge"),
                (F.col("rest") - F.col("edge.until") + F.col("edge.tokens")).alias("left")))


def plan_mix(documents: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source",
             text: str = "text", tokens: Column | None = None) -> DataFrame:
    """One row per source: tokens, weight, passes, and what the last part of a pass holds."""
    tokens = word_count(F.col(text)) if tokens is None else tokens
    sized = saved(documents.select(
        F.to_json(F.struct(F.col(source).alias("s"))).alias("source"), _block(key, 0).alias("block"),
        _block(key, 1).alias("inner"), tokens.alias("tokens"))
        .groupBy("source", "block", "inner").agg(F.sum("tokens").alias("tokens")))
    totals = saved(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(everything))
    exponent = find_exponent(shares, mix)
    weighed = shares.withColumn("weight", F.pow("share", F.lit(exponent)))
    total, least = weighed.agg(F.sum("weight"), F.max(F.col("tokens") / F.col("weight"))).first()
    budget = mix.budget or (least or 0) * (total or 1)
    weighed = (weighed.withColumn("weight", F.col("weight") / F.lit(total or 1.0))
               .withColumn("wanted", F.round(F.col("weight") * F.lit(float(budget))).cast("long"))
               .withColumn("passes", F.floor(F.col("wanted") / F.col("tokens")))
               .withColumn("rest", F.col("wanted") - F.col("passes") * F.col("tokens"))
               .select("source", F.col("tokens").alias("held"), "weight", "passes", "rest"))
    blocks = sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    outer = _drawn_blocks(blocks.join(weighed, "source"), "block", "rest")
    edges = sized.join(outer.select("source", F.col("edge").alias("block"), "left"),
                       ["source", "block"])
    inner = _drawn_blocks(edges, "inner", "left").select("source", F.col("whole").alias("part"))
    return (totals.select("source").join(weighed, "source", "left")
            .join(outer.drop("left"), "source", "left").join(inner, "source", "left"))


def _block(key: str, level: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), F.col(key)), F.lit(BLOCKS)).cast("int")


def mixed(documents: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source",
          text: str = "text", tokens: Column | None = None) -> DataFrame:
    """Every drawn document, once per pass, with pass (from 1) and place, its block's position in
    that pass; columns of those names are replaced. Read it by pass and place."""
    # Names that no column of the documents has.
    owner, part, planned, times, number, order = (
        f"{name}_{uuid4().hex}" for name in ("source", "slice", "plan", "times", "pass", "place"))
    sliced = plan_mix(documents, mix, key, source, text, tokens).withColumn(
        part, F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    plan = sliced.select(
        F.col("source").alias(owner), part, F.struct(
            F.coalesce("passes", F.lit(1)).alias("passes"),
            F.filter("whole", lambda block: block % SLICES == F.col(part)).alias("whole"), "edge",
            F.when(F.col("edge") % SLICES == F.col(part), F.col("part")).alias("part")
        ).alias(planned))
    rows = documents.select("*", F.to_json(F.struct(F.col(source).alias("s"))).alias(owner),
                            (_block(key, 0) % SLICES).alias(part))
    held = F.col(planned)
    more = (F.array_contains(held["whole"], _block(key, 0))
            | ((held["edge"] == _block(key, 0)) & F.array_contains(held["part"], _block(key, 1))))
    drawn = (rows.join(plan, [owner, part])
             .withColumn(times, (held["passes"] + F.when(more, 1).otherwise(0)).cast("int"))
             .where(F.col(times) > 0)
             .withColumn(number, F.explode(F.sequence(F.lit(1), F.col(times)))))
    last = F.col(number) > held["passes"]
    drawn = drawn.withColumn(order, F.when(last, F.xxhash64(F.lit("last pass"), _block(key, 0)))
                             .otherwise(F.xxhash64(number, _block(key, 0))))
    kept = [F.col(c) for c in documents.columns if c not in ("pass", "place")]
    return drawn.select(*kept, F.col(number).alias("pass"), F.col(order).alias("place"))
