"""Lines that repeat an earlier line of the corpus, exactly or within two edits.

Two lines of equal or nearly equal length that differ by at most k edits share one of k + 1
segments of the shorter one, close to its place. So every line is indexed by its segments, and
probes the indexes of its own and of slightly shorter lengths with the substrings that could be
such a segment. What meets is sifted by letter counts and confirmed by a bit-parallel edit
distance over the whole lines.

Lines are cut at line feeds; those of white space only don't count. Edits are counted in UTF-8
bytes. Lines of fewer than 24 bytes repeat only exactly, as edits would change what they say.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.groups import by_block, group_starts, in_blocks, saved, whole_groups

SHORTEST_EDITED = 24
BLOCK = 2048
#: Sixteen three-bit counts make up a line's letter counts.
_COUNTS = 3 * np.arange(16, dtype=np.uint64)
#: A task remembers the hashes of this many lines, so that copies are mostly sent once.
REMEMBERED = 1 << 20


def _lines(texts: list[str | None]) -> Iterator[tuple]:
    """Per slice of texts: buffer, starts and ends of lines, the text of each, and its number."""
    encoded = ((t or "").encode("utf-8", "replace") for t in texts)
    for first, raw, offsets in W.joined(encoded, b"\n"):
        feeds = np.flatnonzero(raw == 10)
        start = np.concatenate(([0], feeds[:-1] + 1))
        inked = np.concatenate(([0], np.cumsum(~W.WHITE_SPACE[raw])))
        text = np.searchsorted(offsets, start, "right") - 1
        number = np.arange(len(start)) - np.searchsorted(start, offsets[:-1])[text]
        full = inked[feeds] > inked[start]
        yield raw, start[full], feeds[full], first + text[full], number[full]


def _letter_counts(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sixteen counts, modulo 8, of the bytes of each line by their low bits."""
    step = np.zeros(len(raw) + 1, np.int32)
    step[start], step[end] = 1, -1  # a line feed lies between any two lines
    inside = np.cumsum(step[:-1], dtype=np.int32) > 0
    line = np.repeat(np.arange(len(start)), end - start)
    counts = np.bincount(line * 16 + (raw[inside] & 15), minlength=16 * len(start))
    counts = (counts.reshape(-1, 16) & 7).astype(np.uint64)
    return (counts << _COUNTS).sum(axis=1, dtype=np.uint64)


def _segment(length: np.ndarray, number: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of one of the nearly equal parts of lines; the last ones are longer."""
    size, longer = length // parts, length % parts
    start = number * size + np.maximum(0, number - (parts - longer))
    return start, size + (number >= parts - longer)


def _meeting_keys(raw: np.ndarray, start: np.ndarray, end: np.ndarray, most: int
                  ) -> Iterator[tuple[np.ndarray, bool]]:
    """Keys of each line: of its own segments, then of the segments it could share."""
    ranges, length, parts = W.RangeHash(raw), end - start, most + 1

    def key(low: np.ndarray, size: np.ndarray, of_length: np.ndarray, number: int) -> np.ndarray:
        place = (of_length * parts + number).astype(np.uint64)
        return W.mix(ranges(low, low + size) ^ W.mix(place + np.uint64(1)))

    for number in range(parts):
        low, size = _segment(length, number, parts)
        yield key(start + low, size, length, number), False
    for shorter in range(most + 1):
        for number in range(parts):
            low, size = _segment(length - shorter, number, parts)
            before, after = number, most - number
            for moved in range(max(-before, shorter - after), min(before, shorter + after) + 1):
                if not shorter and not moved:
                    continue  # the line's own segment, which is indexed and asks as well
                yield key(start + low + moved, size, length - shorter, number), True


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"]
        for raw, start, end, text, number in _lines(batch["text"].tolist()):
            yield pd.DataFrame({"doc_id": ids.iloc[text].array, "line_no": number,
                                "line": W.hash_words(raw, start, end).view(np.int64)})


def _lines_once(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Lines long enough to be edited: buffer, starts, ends, hashes.

    A line that the task has seen is left out, unless it was forgotten in the meantime.
    """
    seen = np.empty(0, np.uint64)
    for batch in batches:
        for raw, start, end, _, _ in _lines(batch["text"].tolist()):
            long = end - start >= SHORTEST_EDITED
            start, end = start[long], end[long]
            hashes = W.hash_words(raw, start, end)
            line, first = np.unique(hashes, return_index=True)
            new = np.isin(line, seen, assume_unique=True, invert=True)
            first = np.sort(first[new])
            if len(first):
                seen = line if len(seen) > REMEMBERED else np.concatenate((seen, line[new]))
                yield raw, start[first], end[first], hashes[first].view(np.int64)


def _keys(most: int):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for raw, start, end, line in _lines_once(batches):
            counts = _letter_counts(raw, start, end).view(np.int64)
            for keys, probes in _meeting_keys(raw, start, end, most):
                yield pd.DataFrame({"probes": probes, "key": keys.view(np.int64), "line": line,
                                    "counts": counts})
    return emit


def _pairs(most: int):
    """Lines of a block that meet and whose letter counts allow so few edits."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "first", "second"]
        for rows in whole_groups(batches, names):
            starts = group_starts(rows, names)
            sizes = np.diff(np.append(starts, len(rows)))
            line, probes = rows["line"].to_numpy(), rows["probes"].to_numpy()
            counts = ((rows["counts"].to_numpy().view(np.uint64)[:, None] >> _COUNTS)
                      & np.uint64(7)).astype(np.int8)
            two = starts[(sizes == 2)]
            apart = np.zeros(len(two), np.int16)
            for column in counts.T:
                gap = (column[two] - column[two + 1]) & 7
                apart += np.minimum(gap, 8 - gap)
            two = two[(apart <= 2 * most) & ~(probes[two] & probes[two + 1])
                      & (line[two] != line[two + 1])]
            a, b = line[two], line[two + 1]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()
            indexed = (np.add.reduceat(~probes, starts, dtype=np.int64) > 0) & (sizes > 2)
            for low, size in zip(starts[indexed], sizes[indexed]):
                asking = low + np.unique(line[low : low + size], return_index=True)[1]
                held = low + np.flatnonzero(~probes[low : low + size])
                held = held[np.unique(line[held], return_index=True)[1]]
                apart = np.zeros((len(asking), len(held)), np.int16)
                for column in counts.T:
                    gap = (column[asking][:, None] - column[held]) & 7
                    apart += np.minimum(gap, 8 - gap)
                a, b = np.nonzero((apart <= 2 * most) & (line[asking][:, None] != line[held]))
                a, b = line[asking[a]], line[held[b]]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()
    return meet


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether two lines differ by at most `most` edits.

    What both begin and end with is cut off; the rest runs through bit vectors, one step per byte,
    until the distance can't come back below the limit.
    """
    if abs(len(a) - len(b)) > most:
        return False
    shared = len(commonprefix([a, b]))
    a, b = a[shared:], b[shared:]
    shared = len(commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - shared], b[: len(b) - shared]
    if not a or not b:
        return len(a) + len(b) <= most
    full, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    places: dict[int, int] = {}
    for place, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << place
    rises, falls = full, 0
    for left, byte in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(byte, 0)
        crossing = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(crossing | rises), crossing & rises
        distance += bool(up & last) - bool(down & last)
        if distance - left > most:
            return False
        up = up << 1 | 1
        rises, falls = (down << 1 | ~(crossing | up)) & full, up & crossing & full
    return distance <= most


def near_lines(documents: DataFrame, most: int = 2) -> DataFrame:
    """(a, b) hashes of different lines that differ by at most `most` edits; needs doc_id, text."""
    text = documents.select("text")
    # The flag comes first: next to the row's header it compresses to nothing.
    keys = text.mapInPandas(_keys(most), "probes boolean, key long, line long, counts long")
    met = by_block(in_blocks(keys, "key", "line", BLOCK), "key", "line")
    pairs = saved(met.select("key", "first", "second", "probes", "line", "counts")
                  .mapInPandas(_pairs(most), "a long, b long").distinct())

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for raw, start, end, line in _lines_once(batches):
            data = raw.tobytes()
            yield pd.DataFrame({"line": line, "bytes": [data[i:j] for i, j in zip(start, end)]})

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([within_edits(a, b, most) for a, b in zip(left, right)], dtype=bool)

    sought = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    known = saved(text.mapInPandas(texts, "line long, bytes binary")
                  .join(sought, "line", "left_semi").dropDuplicates(["line"]))
    return (pairs.join(known.select(F.col("line").alias("a"), F.col("bytes").alias("left")), "a")
            .join(known.select(F.col("line").alias("b"), F.col("bytes").alias("right")), "b")
            .where(near("left", "right")).select("a", "b"))


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", most: int = 2
                   ) -> DataFrame:
    """doc_id, n_lines, and repeated: the numbers, from 0, of lines that an earlier line says.

    Earlier is what has a smaller (doc_id, line number). A line repeats if its text occurred
    before, or if a line within `most` edits did. Rows that share an id are one document.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    lines = saved(rows.mapInPandas(_occurrences, "doc_id long, line_no int, line long"))
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at"))
    pairs = near_lines(rows, most)
    placed = (pairs.join(first.select(F.col("line").alias("a"), F.col("at").alias("a_at")), "a")
              .join(first.select(F.col("line").alias("b"), F.col("at").alias("b_at")), "b"))
    later = placed.select(F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b"))
                          .alias("line")).distinct().withColumn("near", F.lit(True))
    first = first.join(later, "line", "left")
    again = F.col("near").isNotNull() | ~F.struct("doc_id", "line_no").eqNullSafe(F.col("at"))
    found = (lines.join(first, "line").groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_list(F.when(again, F.col("line_no")))).alias("repeated"))
        .withColumnRenamed("doc_id", "owner"))
    return (rows.select("doc_id").distinct()
            .join(found, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
            .select("doc_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text, repeated):
    """The text without the given lines, as a column."""
    lines = F.split(text, "\n", -1)
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.filter(F.arrays_zip(lines.alias("line"), numbers.alias("number")),
                    lambda x: ~F.array_contains(repeated, x["number"]))
    return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")
