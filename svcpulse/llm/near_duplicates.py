"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words; fewer words form one run, and a text
without words has an empty set that is linked with nothing. Words are lower-cased in A-Z only.

A sketch has a register for each of 150 hash functions: the number of leading zeros of the
smallest hash and the eleven bits after them. Sketches that agree on one of thirty bands of five
registers become candidates; the estimated similarity, corrected for registers that agree by
chance, drops those far below the threshold. What remains falls into clusters, in which all
pairs are compared on their whole sets, in blocks of bounded size.

Equal sets are one node throughout, so copies never multiply. Documents without an id get the
component of an equal document with one, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.groups import (by_block, connected_components, group_starts, in_blocks, roots,
                                 saved, whole_groups)

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 5
MANTISSA_BITS = 11
REGISTERS = BANDS * ROWS
_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 2**32, REGISTERS, np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 2**32, REGISTERS, np.uint64).astype(np.uint32)
#: Documents of one block when sketches are compared, and when whole sets are.
SKETCH_BLOCK, SET_BLOCK = 1024, 256


def shingle_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, raw, offsets in W.joined((t or "").encode("utf-8", "replace").lower() for t in texts):
        start, end = W.word_bounds(raw, W.WHITE_SPACE)
        word = W.hash_words(raw, start, end)
        edges = np.searchsorted(start, offsets).tolist()
        runs = np.zeros(max(0, len(word) - SHINGLE_WORDS + 1), np.uint64)
        for place in range(SHINGLE_WORDS):
            runs = runs * np.uint64(W.BASE) + word[place : place + len(runs)]
        runs = W.mix(runs)
        for low, high in zip(edges, edges[1:]):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(runs[low : high - SHINGLE_WORDS + 1])
            elif high > low:
                whole = np.array([high - low], np.uint64)
                for place in range(low, high):
                    whole = whole * np.uint64(W.BASE) + word[place : place + 1]
                yield W.mix(whole)
            else:
                yield np.zeros(0, np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), REGISTERS), np.uint32)
    for column in range(REGISTERS):
        out[:, column] = np.minimum.reduceat(hashes * _FACTORS[column] + _SHIFTS[column], starts)
    bits = np.frexp(out.astype(np.float64))[1].astype(np.int64)  # 32 less the leading zeros
    mantissa = (out.astype(np.uint64) << (33 - bits).astype(np.uint64)) & np.uint64(2**32 - 1)
    return ((32 - bits) << MANTISSA_BITS | (mantissa >> np.uint64(32 - MANTISSA_BITS)).astype(
        np.int64)).astype(">u2")


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.iloc[low : low + 256]
            sets = list(shingle_hashes(part["text"].tolist()))
            full = [s for s in sets if len(s)]
            rows = iter(registers(full) if full else ())
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets],
                "same": [_fingerprint(s) for s in sets],
                "sketch": [next(rows).tobytes() if len(s) else None for s in sets]})


def _fingerprint(hashes: np.ndarray) -> bytes | None:
    """128 bits that equal sets share."""
    if not len(hashes):
        return None
    return np.array([hashes.sum(), W.mix(hashes ^ np.uint64(W.BASE)).sum()], np.uint64).tobytes()


def _similar_sketches(floor: float):
    """Links rows of a block whose estimated similarity is at least `floor`."""
    chance = 2.0 ** -MANTISSA_BITS / 3

    def estimated(equal: np.ndarray) -> np.ndarray:
        return (equal / REGISTERS - chance) / (1 - chance)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["band", "first", "second"]
        for rows in whole_groups(batches, keys):
            ids = rows["rep"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, REGISTERS)
            starts = group_starts(rows, keys)
            sizes = np.diff(np.append(starts, len(rows)))
            lead = np.repeat(starts, sizes)
            near = estimated((sketch == sketch[lead]).sum(axis=1)) >= floor
            found = [(ids[near], ids[lead[near]])]
            apart = np.add.reduceat(~near, starts)
            for low, size in zip(starts[apart > 0], sizes[apart > 0]):
                block = sketch[low : low + size]
                equal = np.zeros((size, size), np.int16)
                for column in block.T:
                    equal += column[:, None] == column
                left, right = np.nonzero(np.triu(estimated(equal) >= floor, 1))
                found.append((ids[low : low + size],
                              ids[low : low + size][roots(size, left, right)]))
            a, b = (np.concatenate(side) for side in zip(*found))
            yield pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()

    return link


def _equal_sets(percent: int):
    """Links documents of a block by their whole sets."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["cluster", "first", "second"]
        for rows in whole_groups(batches, keys):
            starts = [*group_starts(rows, keys), len(rows)]
            for low, high in zip(starts, starts[1:]):
                part = rows.iloc[low:high]
                sets = list(shingle_hashes(part["text"].tolist()))
                ids = part["rep"].to_numpy()
                mine = [_fingerprint(s) == same for s, same in zip(sets, part["same"])]
                sets, ids = [s for s, m in zip(sets, mine) if m], ids[mine]
                left, right = _linked(sets, percent)
                linked = ids[roots(len(ids), left, right)]
                yield pd.DataFrame({"a": ids, "b": linked})[ids != linked]

    return link


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked where 100 * intersection >= percent * union of their sets. component_id
    is the smallest id reachable over links, and kept marks the document that has it.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = saved(rows.mapInPandas(
        _sketches, "doc_id long, n_shingles long, same binary, sketch binary"))
    nodes = saved(sketches.where("same is not null and doc_id is not null").groupBy("same")
                  .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))

    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.substring("sketch", 1 + width * i, width), F.lit(i))
                      for i in range(BANDS)])
    candidates = in_blocks(nodes.select("rep", F.explode(bands).alias("band")), "band", "rep",
                           SKETCH_BLOCK)
    share = percent / 100
    floor = share - 5 * (share * (1 - share) / REGISTERS) ** 0.5
    near = by_block(candidates.join(nodes.select("rep", "sketch"), "rep"), "band", "rep")
    clusters = connected_components(
        near.select("band", "first", "second", "rep", "sketch")
        .mapInPandas(_similar_sketches(floor), "a long, b long"))

    members = in_blocks(clusters.select(F.col("node").alias("rep"), F.col("root").alias("cluster")),
                        "cluster", "rep", SET_BLOCK)
    members = members.join(nodes.select("rep", "same"), "rep")
    texts = members.join(rows.withColumnRenamed("doc_id", "rep"), "rep")
    links = (by_block(texts, "cluster", "rep")
             .select("cluster", "first", "second", "rep", "same", "text")
             .mapInPandas(_equal_sets(percent), "a long, b long"))
    components = connected_components(links).withColumnRenamed("node", "rep")

    component = nodes.join(components, "rep", "left").select(
        "same", F.coalesce("root", "rep").alias("component_id"))
    return (sketches.join(component, "same", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns.

    Of several rows with the same id one stays. Rows without an id can't be told apart; all stay.
    """
    kept = near_duplicates(documents, key, text, percent).where("kept").select(
        F.col("doc_id").alias(key)).distinct()
    named = documents.join(kept, key, "left_semi").select(documents.columns)
    return named.dropDuplicates([key]).unionByName(documents.where(F.col(key).isNull()))
