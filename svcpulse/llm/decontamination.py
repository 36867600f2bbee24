"""Benchmark passages in documents, found by edit distance over words.

Words are lower-cased runs of letters. An item matches where a document has a passage within 15 %
of the item's words in edits.

Windows of documents and of the items take random walks that turn edits into substitutions: at each
step a random bit of the current word decides whether to move on. Two windows meet if a walk shows
the same words at its sampled steps, in any of several repetitions. One more walk always moves on and
samples all its steps: it finds every match that keeps five words in a row, which all matches do whose
edits are fewer than their runs of five words. What meets is sifted by the words it shares with the
item and confirmed by an exact, bit-parallel edit distance over the item-sized passage.

Items of fewer than five words would match ordinary text and take no part, nor do null texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.workers import Shared

RUN_WORDS = 5
FEWEST_WORDS = 5
MOST_EDITS = 0.15
#: Steps of each random walk whose words make up a key. Further walks are for short items only, in
#: which an edit leaves few words in a row.
SAMPLED = ((0, 3, 6, 9), (1, 3, 5, 8), (0, 2, 5, 8), (0, 1, 6, 7))
SAMPLED_SHORT = ((0, 2, 4), (0, 1, 3))
SHORT_WORDS = 13
#: Items are looked for in rounds of this many, or of this many bytes of text if that is less. This
#: bounds what is broadcast.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 50_000, 1 << 26


def _word_slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, word hashes, and where each text's words begin, per slice of texts.

    Each text's words are followed by a blank, 0, which no walk leaves.
    """
    for first, raw, offsets in W.joined((t or "").lower().encode("utf-8", "replace")
                                        for t in texts):
        start, end = W.word_bounds(raw, W.NON_LETTERS)
        edges = np.searchsorted(start, offsets)
        number = np.arange(len(edges))
        words = np.zeros(len(start) + len(edges) - 1, np.uint64)
        blank = np.zeros(len(words), bool)
        blank[edges[1:] + number[:-1]] = True
        words[~blank] = W.hash_words(raw, start, end)
        yield first, words, edges + number


def walk_keys(words: np.ndarray, short: bool = True) -> Iterator[np.ndarray]:
    """The key of the window at each word, for the walk that always moves and the random ones.

    A walk that hardly moved says nothing; its key is 0. `short` adds the walks for short items.
    """
    size = len(words)
    runs = np.zeros(size, np.uint64)
    padded = np.append(words, np.zeros(RUN_WORDS, np.uint64))
    for place in range(RUN_WORDS):
        runs = runs * np.uint64(W.BASE) + padded[place : place + size]
    yield W.mix(runs)
    for number, sampled in enumerate(SAMPLED + SAMPLED_SHORT if short else SAMPLED, 1):
        bits = W.mix(words ^ np.uint64(number * 0x2545F4914F6CDD1D)).astype(np.uint16)
        bits[words == 0] = 0
        at, key = np.arange(size, dtype=np.int32), np.full(size, number, np.uint64)
        for step in range(sampled[-1] + 1):
            if step in sampled:
                key = key * np.uint64(W.BASE) + np.take(words, at, mode="clip")
            if step < sampled[-1]:
                at += ((np.take(bits, at, mode="clip") >> np.uint16(step)) & np.uint16(1)).astype(np.int32)
        moved = at - np.arange(size, dtype=np.int32)
        yield np.where(moved >= len(sampled) - 1, W.mix(key), np.uint64(0))


class Item:
    """An item's words as bit masks of their places, for the edit distance."""

    def __init__(self, key: int, words: np.ndarray):
        self.key, self.words, self.size = key, words, len(words)
        self.most = int(MOST_EDITS * len(words))
        self.places: dict[int, int] = {}

    def fewest_edits(self, passage: list[int]) -> tuple[int, int]:
        """Edits between the item and the nearest part of a passage, and where that part ends."""
        if not self.places:
            for place, word in enumerate(self.words.tolist()):
                self.places[word] = self.places.get(word, 0) | 1 << place
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        rises, falls, distance = full, 0, self.size
        best = distance, 0
        for end, word in enumerate(passage, 1):
            same = self.places.get(word, 0)
            crossing = (((same & rises) + rises) ^ rises) | same
            up, down = falls | (full & ~(crossing | rises)), rises & crossing
            distance += bool(up & last) - bool(down & last)
            if distance < best[0]:
                best = distance, end
            up, down, held = up << 1, down << 1, same | falls
            rises, falls = (down | ~(held | up)) & full, up & held & full
        return best


class BenchmarkIndex:
    """Items by the keys of the walks from each of their words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[Item] = []
        found: list[tuple[np.ndarray, ...]] = []
        for first, words, edges in _word_slices([text for _, text in items]):
            keys = list(walk_keys(words))
            for number, (low, high) in enumerate(zip(edges, edges[1:] - 1), first):
                if high - low >= FEWEST_WORDS:
                    place = np.arange(high - low)
                    owner = np.full(high - low, len(self.items))
                    runs = high - low - RUN_WORDS + 1
                    found.append((keys[0][low : low + runs], owner[:runs], place[:runs]))
                    walks = keys[1:] if high - low < SHORT_WORDS else keys[1 : 1 + len(SAMPLED)]
                    found += [(walk[low:high], owner, place) for walk in walks]
                    self.items.append(Item(items[number][0], words[low:high].copy()))
        keys, owner, place = (np.concatenate(side) for side in zip(*found)) if found else (
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        order = np.lexsort((place, owner, keys))
        order = order[keys[order] != 0]
        self.keys, self.owner, self.place = keys[order], owner[order], place[order]
        bits = min(26, max(16, int(16 * len(keys)).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, bool)
        self.slots[(self.keys >> self.shift).astype(np.int64)] = True
        self.sizes = np.array([item.size for item in self.items], np.int64)
        self.most = np.array([item.most for item in self.items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.short = bool(len(self.sizes)) and bool(self.sizes.min() < SHORT_WORDS)
        self.words = np.concatenate([item.words for item in self.items]) if found else keys

    def _meetings(self, words: np.ndarray) -> np.ndarray:
        """Different (item, start) that some walk suggests: rows of two columns."""
        out, span = [np.zeros(0, np.int64)], 4 * len(words) + 4 * int(self.sizes.max(initial=1))
        for keys in walk_keys(words, self.short):
            hit = np.flatnonzero(self.slots[(keys >> self.shift).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, keys[hit], side) for side in ("left", "right"))
            times = high - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            out.append(self.owner[entry] * span + np.repeat(hit, times) - self.place[entry] + span // 2)
        item, start = np.divmod(np.unique(np.concatenate(out)), span)
        return np.stack([item, start - span // 2], axis=1)

    def _sifted(self, words: np.ndarray, met: np.ndarray) -> np.ndarray:
        """Meetings whose passage has all words of the item but as many as may be edited."""
        _, rank = np.unique(np.concatenate((self.words, words)), return_inverse=True)
        known, held = rank[: len(self.words)], rank[len(self.words) :]
        span = len(words) + 1
        placed = np.sort(held * span + np.arange(len(words)))
        placed = np.append(placed, np.iinfo(np.int64).max)
        kept = []
        for part in np.array_split(met, len(met) // 4096 + 1):
            item, start = part.T
            size, most = self.sizes[item], self.most[item]
            each = np.repeat(np.arange(len(part)), size)
            word = known[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                         + self.starts[item][each]]
            low, high = np.maximum(start - most, 0), np.minimum(start + size + most, len(words))
            found = placed[np.searchsorted(placed, word * span + low[each])] < word * span + high[each]
            kept.append(part[np.bincount(each, found, len(part)) >= size - most])
        return np.concatenate(kept)

    def leaks(self, words: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item id, first word of the passage, edits) of each match, best per item."""
        met = self._meetings(words)
        if not len(met):
            return
        best: dict[tuple[int, int], tuple[int, int]] = {}
        past = None
        for number, start in self._sifted(words, met).tolist():
            item = self.items[number]
            middle = min(max(start + item.size // 2, 0), len(words) - 1)
            row = int(np.searchsorted(edges, middle, "right")) - 1
            # Starts in a text that one passage covers are looked at once.
            if past and past[:2] == (number, row) and start <= past[2] + item.most // 2:
                continue
            past = number, row, start
            low = max(int(edges[row]), start - 2 * item.most)
            high = min(int(edges[row + 1]) - 1, start + item.size + 2 * item.most)
            edits, end = item.fewest_edits(words[low:high].tolist())
            if edits <= item.most and edits < best.get((row, number), (item.size, 0))[0]:
                best[row, number] = edits, max(low, low + end - item.size) - int(edges[row])
        for (row, number), (edits, start) in best.items():
            yield row, self.items[number].key, start, edits


def _found(index: BenchmarkIndex, texts: list[str | None]) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in texts]
    for first, words, edges in _word_slices(texts):
        for row, item, start, edits in index.leaks(words, edges):
            out[first + row].append({"item_id": item, "first_word": start, "edits": edits})
    return out


def leaked_items(items: list[tuple[int, str]], text: Column) -> Column:
    """array<struct<item_id, first_word, edits>>: benchmark items in each whole text."""
    shared = Shared(BenchmarkIndex(items))

    @F.pandas_udf("array<struct<item_id: long, first_word: long, edits: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(_found(shared.value, texts.tolist()), dtype=object)

    return find(text)


def _rounds(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's texts in lists of bounded length and size; a larger text is a list alone."""
    held: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.where(F.col(text).isNotNull()).select(
            item, text, F.octet_length(text)).toLocalIterator():
        if held and (len(held) == ITEMS_AT_ONCE or size + row[2] > BYTES_AT_ONCE):
            yield held
            held, size = [], 0
        held.append((row[0], row[1]))
        size += row[2]
    if held:
        yield held


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, item_id, first_word and edits of every benchmark item found in a document."""
    found = documents.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, first_word long, edits int")
    for items in _rounds(benchmark, item, item_text):
        leaks = documents.select(F.col(key).cast("long").alias("doc_id"), F.explode(
            leaked_items(items, F.col(text))).alias("leak"))
        found = found.union(leaks.select("doc_id", "leak.*"))
    return found


def drop_leaking(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents in which no benchmark item is found, with all their columns."""
    for items in _rounds(benchmark, item, item_text):
        documents = documents.where(F.size(leaked_items(items, F.col(text))) == 0)
    return documents
