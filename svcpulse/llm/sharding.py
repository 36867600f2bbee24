"""Shard placement through a lookup table that changes little when shards come or go.

Every shard ranks the slots of a prime-sized table in an order of its own. Shards take turns and
claim their best free slot until the table is full, so each gets an equal part. A row's key
hashes to a slot. The table has a fixed size, is broadcast, and places a row in constant time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot. `slots` is prime, so that every step size
    visits all of them, and at least a hundred times the shards, so that parts stay even."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need to be given, each once")
    if slots < 100 * len(shards) or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots has to be a prime of at least a hundred times the shards")
    place, step = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            if not free:
                break
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def with_shard(rows: DataFrame, shards: list[str], key: str = "doc_id", name: str = "shard",
               slots: int = SLOTS) -> DataFrame:
    """Add each row's shard, in place of any column of that name.

    Equal keys share a shard. Rows without a key are spread by their other columns.
    """
    spark = rows.sparkSession
    slot, held = f"slot_{uuid.uuid4().hex}", f"held_{uuid.uuid4().hex}"
    table = spark.createDataFrame(
        [(n, shards[s]) for n, s in enumerate(lookup_table(shards, slots))],
        f"{slot} int, {held} string")
    others = [c for c in rows.columns if c != key]
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(
        F.xxhash64(*others) if others else F.lit(0))
    placed = rows.withColumn(slot, F.pmod(hashed, F.lit(slots)).cast("int"))
    kept = [F.col(c) for c in rows.columns if c != name]
    return (placed.join(F.broadcast(table), slot, "left")
            .select(*kept, F.col(held).alias(name)))
