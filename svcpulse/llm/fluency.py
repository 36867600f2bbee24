"""Log-probability of texts under a hashed maximum-entropy model.

A token's probability has two factors. The first is a softmax over 64 classes: the commonest tokens
are classes of their own, and the others share a class by their last two bytes. Its features are the
token before, the tokens two and three before (skips), and the two tokens before together (an
n-gram), each hashed to a row of weights. The second factor is the token's share of its class.

Training counts tokens over all texts, then makes a gradient update for each feature in turn. Tasks
add up what each of the feature's rows saw and what the model expected there; Spark sums both by row,
and the weights move by the logarithm of their ratio: the gradient, scaled so that one update fits the
feature to the model so far. Every text takes part in one update, so training grows with the corpus
while the model keeps its size.

Tokens are runs of anything but space and tab to carriage return, with A-Z made small, and one end
after each text. Null texts count as empty: they consist of an end. Tokens are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.groups import saved
from svcpulse.llm.workers import Shared

CLASSES, SINGLES = 64, 32
#: Rows of weights per feature, and how many common tokens have a row of their own as context.
ROWS, CONTEXTS = 4096, 3968
FEATURES = 4
END = np.uint64(0x5851F42D4C957F2D)
#: A token takes part in what is broadcast if it is at least one in so many; so many can be, then.
TABLE_SIZE = 1 << 20
SMOOTHING = 0.1
#: Events that an update adds to each row as the model expects them, so that rare rows move little.
CAUTION = 200
#: Tokens whose class probabilities are worked out together.
BLOCK = 4096


def tokens(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: first text, number of texts, and each token's hash, ending and text."""
    for first, raw, offsets in W.joined((t or "").encode("utf-8", "replace").lower() for t in texts):
        start, end = W.word_bounds(raw, W.WHITE_SPACE)
        size = len(offsets) - 1
        owner = np.searchsorted(offsets, start, "right") - 1
        text = np.repeat(np.arange(size), np.bincount(owner, minlength=size) + 1)
        word = np.ones(len(text), bool)
        word[np.flatnonzero(np.diff(text, append=size))] = False
        hashes, ending = np.full(len(text), END), np.zeros(len(text), np.int8)
        hashes[word] = W.hash_words(raw, start, end)
        last = raw[end - 1].astype(np.uint32) + (raw[np.maximum(end - 2, start)].astype(np.uint32) << 8)
        ending[word] = SINGLES + ((last * np.uint32(0x9E3779B1)) >> np.uint32(27)).astype(np.int8)
        yield first, size, hashes, ending, text


class TokenTable:
    """The common tokens of a corpus with their counts, found by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        bits = max(8, int(4 * len(hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        edges = np.arange((1 << bits) + 1, dtype=np.float64) * 2.0 ** (64 - bits)
        self.starts = np.searchsorted(self.hashes >> self.shift, np.arange(len(edges))).astype(np.int32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each token's place in the table, or -1."""
        slot = (hashes >> self.shift).astype(np.int64)
        place, stop = self.starts[slot], self.starts[slot + 1]
        found = np.full(len(hashes), -1, np.int32)
        left = np.flatnonzero(place < stop)
        at, stop = place[left], stop[left]
        while len(left):
            same = self.hashes[at] == hashes[left]
            found[left[same]] = at[same]
            more = ~same & (at + 1 < stop)
            left, at, stop = left[more], at[more] + 1, stop[more]
        return found


def _by_text(text: np.ndarray, hashes: np.ndarray, size: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different tokens, how often it has them, and where the second text and so on begin."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (hashes != np.roll(hashes, 1)))
    times = np.diff(new, append=len(text)).astype(np.int32)
    return hashes[new], times, np.searchsorted(text[new], np.arange(1, size))


@dataclass
class FluencyModel:
    """Counts and weights. `members` and `kinds` are the tokens and different tokens of each class."""

    table: TokenTable
    total: int
    kinds_total: int
    members: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.table.hashes, -self.table.counts))
        size = len(order)
        self.single = np.full(size + 1, -1, np.int8)
        self.single[order[: SINGLES - 1]] = np.arange(1, min(SINGLES, size + 1))
        self.single[:-1][self.table.hashes == END] = 0
        self.context = np.full(size + 1, -1, np.int32)
        self.context[order[:CONTEXTS]] = np.arange(min(CONTEXTS, size)) + CLASSES
        self.log_count = np.log10(np.append(self.table.counts, 0) + SMOOTHING)
        self.log_share = np.where(np.arange(CLASSES) < SINGLES, 0.0, np.log10(
            self.members + SMOOTHING * (self.kinds + 1)))

    def events(self, hashes: np.ndarray, ending: np.ndarray, text: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's place in the table, its class, and its row of weights for each feature."""
        place = self.table.places(hashes)
        own = self.single[place]
        kind = np.where(hashes == END, 0, np.where(own >= 0, own, ending)).astype(np.int64)
        context = self.context[place]
        context = np.where(context >= 0, context, ending)
        before = np.zeros((3, len(text)), np.int64)  # row 0 stands for the beginning of a text
        for step in (1, 2, 3):
            same = text[step:] == text[:-step]
            before[step - 1, step:] = np.where(same, context[:-step], 0)
        pair = (before[0] * 0x9E3779B1 + before[1] * 0x85EBCA77) % (1 << 32) >> 20
        rows = np.stack([before[0], before[1] + ROWS, before[2] + 2 * ROWS, pair + 3 * ROWS])
        return place, kind, rows

    def odds(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Per block of tokens: where it is, each class's odds, and one over their sum."""
        ones = np.ones(CLASSES, np.float32)
        for low in range(0, rows.shape[1], BLOCK):
            part = slice(low, min(low + BLOCK, rows.shape[1]))
            out = np.take(self.weights, rows[0, part], axis=0, mode="clip")
            more = np.empty_like(out)
            for feature in rows[1:, part]:
                out += np.take(self.weights, feature, axis=0, out=more, mode="clip")
            out += self.bias
            np.exp(out, out=out)
            yield part, out, 1 / (out @ ones)

    def score(self, texts: list[str | None]) -> Iterator[pd.DataFrame]:
        """Per slice of texts: what is known without the counts of rare tokens, and those tokens."""
        for first, size, hashes, ending, text in tokens(texts):
            place, kind, rows = self.events(hashes, ending, text)
            chance = np.empty(len(text))
            for part, odds, share in self.odds(rows):
                chance[part] = odds[np.arange(len(share)), kind[part]] * share
            common = place >= 0
            counted = np.where(common, self.log_count[place], 0.0)
            inside = np.where(kind < SINGLES, 0.0, counted) - self.log_share[kind]
            rare, times, edges = _by_text(text[~common], hashes[~common], size)
            yield pd.DataFrame({
                "n_tokens": np.bincount(text, minlength=size),
                "common": np.bincount(text[common], minlength=size),
                "base": np.bincount(text, counted, size),
                "model": np.bincount(text, np.log10(chance) + inside, size),
                "rare": np.split(rare.view(np.int64), edges), "times": np.split(times, edges)})

    def gradient(self, texts: list[str | None], feature: int, seen: np.ndarray,
                 expected: np.ndarray) -> None:
        """Add what each row of a feature saw, and what the model expected there."""
        for _, _, hashes, ending, text in tokens(texts):
            _, kind, rows = self.events(hashes, ending, text)
            own = (rows[feature] - feature * ROWS).astype(np.uint16)
            seen += np.bincount(own.astype(np.int64) * CLASSES + kind,
                                minlength=seen.size).reshape(seen.shape)
            for part, odds, share in self.odds(rows):
                order = np.argsort(own[part], kind="stable")
                row = own[part][order].astype(np.int64)
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                odds *= share[:, None]
                expected[row[starts]] += np.add.reduceat(odds[order], starts, axis=0)

    def update(self, feature: int, seen: np.ndarray, expected: np.ndarray) -> None:
        """Fit a feature's weights to what its rows saw, against what the model expected."""
        usual = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-9) + 1e-6
        change = np.log((seen + CAUTION * usual) / (expected + CAUTION * usual))
        self.weights[feature * ROWS : (feature + 1) * ROWS] += change.astype(np.float32)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different tokens with their endings and counts, summed over about a million tokens."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for _, _, hashes, ending, _ in tokens(batch["text"].tolist()):
            held.append((hashes, ending))
            size += len(hashes)
            if size > 1 << 20:
                yield _token_counts(held)
                held, size = [], 0
    if held:
        yield _token_counts(held)


def _token_counts(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    hashes, ending = (np.concatenate(side) for side in zip(*held))
    token, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    return pd.DataFrame({"token": token.view(np.int64), "ending": ending[first], "n": counts})


def _gradients(shared: Shared, feature: int):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, expected = np.zeros((ROWS, CLASSES)), np.zeros((ROWS, CLASSES))
        for batch in batches:
            shared.value.gradient(batch["text"].tolist(), feature, seen, expected)
        rows = np.flatnonzero(seen.sum(axis=1))
        both = np.concatenate((seen[rows], expected[rows]), axis=1).astype(np.float32)
        yield pd.DataFrame({"row": rows, "sums": [row.tobytes() for row in both]})
    return add


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of sums for each row of weights."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, held in zip(batch["row"].tolist(), batch["sums"]):
            sums[row] = sums.get(row, 0) + np.frombuffer(held, np.float32).astype(np.float64)
    yield pd.DataFrame({"row": list(sums), "sums": [held.tobytes() for held in sums.values()]})


@dataclass
class Fluency:
    """A trained model with the counts of all tokens, as a frame of token, ending and n."""

    model: FluencyModel
    counts: DataFrame


def train_fluency(documents: DataFrame, key: str = "doc_id", text: str = "text") -> Fluency:
    """Learn from every text. Without any, all tokens are unknown."""
    rows = documents.select(F.col(text).alias("text"),
                            F.pmod(F.xxhash64(F.col(key)), F.lit(FEATURES)).alias("part"))
    counts = saved(rows.select("text").mapInPandas(_counted, "token long, ending int, n long")
                   .groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    total = sum(row.n for row in endings)
    # At most TABLE_SIZE tokens can have so large a share.
    common = counts.where(F.col("n") * TABLE_SIZE >= total).toArrow()
    hashes, ending, n = (common[c].to_numpy() for c in ("token", "ending", "n"))
    order = np.argsort(hashes.view(np.uint64))
    hashes, ending, n = hashes[order].view(np.uint64), ending[order], n[order]
    members, kinds = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in endings:
        members[row.ending], kinds[row.ending] = row.n, row.kinds
    model = FluencyModel(TokenTable(hashes, n), total, sum(row.kinds for row in endings), members, kinds,
                         np.zeros((FEATURES * ROWS, CLASSES), np.float32), np.zeros(CLASSES, np.float32))
    alone = model.single[:-1] >= 0
    usual = np.bincount(model.single[:-1][alone], n[alone], CLASSES)
    members -= np.bincount(ending[alone], n[alone], CLASSES).astype(np.int64)
    kinds -= np.bincount(ending[alone], minlength=CLASSES)
    model.__post_init__()
    model.bias = np.log((usual + members + 1) / (total + CLASSES)).astype(np.float32)
    for feature in range(FEATURES):
        found = (rows.where(F.col("part") == feature).select("text")
                 .mapInPandas(_gradients(Shared(model), feature), "row int, sums binary")
                 .repartition("row").mapInPandas(_summed, "row int, sums binary").toArrow())
        sums = np.zeros((ROWS, 2 * CLASSES))
        for row, held in zip(found["row"].to_pylist(), found["sums"].to_pylist()):
            sums[row] = np.frombuffer(held)
        model.update(feature, sums[:, :CLASSES], sums[:, CLASSES:])
    return Fluency(model, counts)


def fluency(documents: DataFrame, learned: Fluency, key: str = "doc_id", text: str = "text"
            ) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text.

    `score` is the model's log10 probability of the text, and `base_score` that of independent tokens
    with smoothed shares. Common tokens are scored where the texts are read; the counts of the others
    are joined by token, so no token that many texts hold is ever gathered.
    """
    shared = Shared(learned.model)
    total, kinds = learned.model.total, learned.model.kinds_total

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for found in shared.value.score(batch["text"].tolist()):
                found.insert(0, "doc_id", batch["doc_id"].iloc[first : first + len(found)].array)
                first += len(found)
                yield found

    scored = saved(documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        score, f"doc_id {documents.schema[key].dataType.simpleString()}, n_tokens long, common long, "
        "base double, model double, rare array<long>, times array<int>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("held"))
            .select("row", F.col("held.rare").alias("token"), "held.times"))
    known = learned.counts.where(F.col("n") * TABLE_SIZE < total).select("token", "n")
    added = (rare.join(known, "token", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    usual = float(np.log10(total + SMOOTHING * (kinds + 1)))
    return scored.join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * usual).alias("base_score"),
        (F.col("model") + more).alias("score"))
