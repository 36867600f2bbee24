"""Toxic spans and document scores from a linear-chain conditional random field.

Words are tagged toxic or not by a two-state chain over features of the word and its beginnings.
Only whole texts carry labels, so the words to learn from are labelled first: the smallest set of
features that explains the toxic texts and is rare in the clean ones marks its words as toxic.
Forward-backward gives each word's probability; a text's score is a logistic function of the sum
of their squares, so that many unlikely words don't add up, and neighbouring words of 0.5 or more form a span.

Null and empty texts have no words; they get the score of a text without any toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.language import sample_by_label
from svcpulse.llm.workers import Shared

FEATURE_BITS = 18
#: A word's features: the whole word, and its first bytes where it is longer.
BEGINNINGS = (3, 4, 5, 6)
_LEAST_SUM = 1e-4


def _features(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Feature numbers by word; 0 stands for a beginning that the word doesn't have."""
    shift = np.uint64(64 - FEATURE_BITS)
    out = np.zeros((len(start), 1 + len(BEGINNINGS)), np.int64)
    out[:, 0] = W.hash_words(raw, start, end) >> shift
    for column, length in enumerate(BEGINNINGS, 1):
        rows = np.flatnonzero(end - start > length)
        begun = W.hash_words(raw, start[rows], start[rows] + length)
        out[rows, column] = W.mix(begun + np.uint64(length)) >> shift
    return out


class _Chains:
    """Words of many texts laid out step by step, so that all texts advance together."""

    def __init__(self, text: np.ndarray, texts: int):
        length = np.bincount(text, minlength=texts)
        order = np.argsort(-length, kind="stable")
        rank = np.empty(texts, np.int64)
        rank[order] = np.arange(texts)
        longest = int(length.max(initial=0))
        active = texts - np.cumsum(np.bincount(length, minlength=longest + 1))[:longest]
        self.edges = np.concatenate(([0], np.cumsum(active))).astype(np.int64)
        step = np.arange(len(text)) - (np.cumsum(length) - length)[text]
        self.place = self.edges[step] + rank[text]

    def marginals(self, emission: np.ndarray, start: float, moves: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of state 1, and the expected count of each move between states."""
        (stay, enter), (leave, remain) = moves
        toxic = np.empty(len(emission))
        toxic[self.place] = np.exp(np.clip(emission, -30, 30))
        ahead, behind = np.empty_like(toxic), np.ones_like(toxic)
        edges = self.edges.tolist()
        last = None
        for low, high in zip(edges, edges[1:]):
            if last is None:
                last = toxic[low:high] * start
            else:
                last = last[: high - low]
                last = toxic[low:high] * (enter + remain * last) / (stay + leave * last)
            ahead[low:high] = last
        for before, low, high in zip(edges[-3::-1], edges[-2:0:-1], edges[:1:-1]):
            after = toxic[low:high] * behind[low:high]
            behind[before : before + high - low] = (leave + remain * after) / (stay + enter * after)
        odds = ahead * behind
        chance = odds / (1 + odds)
        used = np.zeros((2, 2))
        if len(edges) > 2:
            later = np.arange(edges[1], edges[-1])
            sizes = np.diff(edges)
            earlier = later - np.repeat(sizes[:-1], sizes[1:])
            after = toxic[later] * behind[later]
            parts = np.array([[np.full(len(later), stay), enter * after],
                              [leave * ahead[earlier], remain * ahead[earlier] * after]])
            used = (parts / parts.sum(axis=(0, 1))).sum(axis=2)
        return chance[self.place], used


@dataclass
class ToxicityModel:
    """Feature weights, state moves, and the two numbers that turn a sum into a score."""

    weights: np.ndarray
    start: float
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def tag(self, texts: list[bytes]) -> Iterator[tuple]:
        """Per slice of texts: first text, word starts, word ends, text of each word, chances."""
        for first, raw, offsets in W.joined(texts):
            start, end = W.word_bounds(raw, W.NON_LETTERS)
            text = np.searchsorted(offsets, start, "right") - 1
            emission = self.weights[_features(raw, start, end)].sum(axis=1)
            chance, _ = _Chains(text, len(offsets) - 1).marginals(emission, self.start, self.moves)
            yield first, offsets, start, end, text, chance

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Log of the summed squares of each text's chances."""
        total = np.zeros(len(texts))
        for first, offsets, _, _, text, chance in self.tag(texts):
            total[first : first + len(offsets) - 1] = np.bincount(text, chance**2, len(offsets) - 1)
        return np.log(total + _LEAST_SUM)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Scores, and the character offsets of toxic spans."""
        raw = [_lowered(t) for t in texts]
        total = np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        for first, offsets, start, end, text, chance in self.tag(raw):
            total[first : first + len(offsets) - 1] = np.bincount(text, chance**2, len(offsets) - 1)
            hit = np.flatnonzero(chance >= 0.5)
            runs = np.split(hit, np.flatnonzero((np.diff(hit) > 1) | (np.diff(text[hit]) > 0)) + 1)
            for run in runs if len(hit) else []:
                row, base = text[run[0]], offsets[text[run[0]]]
                whole = raw[first + row]
                low = len(whole[: start[run[0]] - base].decode("utf-8", "replace"))
                size = len(whole[start[run[0]] - base : end[run[-1]] - base]
                           .decode("utf-8", "replace"))
                spans[first + row].append({"start": low, "end": low + size})
        logit = self.slope * np.log(total + _LEAST_SUM) + self.offset
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), spans


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def _telling_features(features: np.ndarray, text: np.ndarray, toxic: np.ndarray,
                      least: int, clean_weight: float) -> np.ndarray:
    """Features that together mark the toxic texts: each time the one that marks most texts not
    marked yet, less its clean texts at `clean_weight`, as long as it marks `least` more."""
    size = 1 << FEATURE_BITS
    pairs = np.unique(np.repeat(text, features.shape[1]) * size + features.ravel())
    owner, feature = pairs // size, pairs % size
    feature, owner = feature[feature > 0], owner[feature > 0]
    clean = np.bincount(feature[~toxic[owner]], minlength=size)
    feature, owner = feature[toxic[owner]], owner[toxic[owner]]
    chosen = []
    while len(feature):
        gain = np.bincount(feature, minlength=size) - clean_weight * clean
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        marked = np.isin(owner, owner[feature == best])
        feature, owner = feature[~marked], owner[~marked]
    return np.array(chosen, np.int64)


def fit_toxicity_model(samples: list[tuple[str, int]], rounds: int = 12, least: int = 3,
                       clean_weight: float = 4.0) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs; equal texts count once."""
    samples = sorted(set(samples))
    toxic = np.array([label == 1 for _, label in samples], bool)
    raw, offsets = W.join([_lowered(text) for text, _ in samples])
    start, end = W.word_bounds(raw, W.NON_LETTERS)
    text = np.searchsorted(offsets, start, "right") - 1
    features = _features(raw, start, end)
    telling = _telling_features(features, text, toxic, least, clean_weight)
    marked = np.isin(features, telling).any(axis=1) & toxic[text]
    chains = _Chains(text, len(samples))
    weights = np.zeros(1 << FEATURE_BITS)
    bias, gathered = -4.0, np.full(1 << FEATURE_BITS, 1e-8)
    log_moves, moved = np.zeros((2, 2)), np.full((2, 2), 1e-8)
    observed = np.zeros((2, 2))
    inside = np.flatnonzero(np.diff(text) == 0)
    np.add.at(observed, (marked[inside].astype(int), marked[inside + 1].astype(int)), 1)
    flat = features.ravel()
    for _ in range(rounds if marked.any() else 0):
        chance, used = chains.marginals(weights[features].sum(axis=1) + bias, 1.0,
                                        np.exp(log_moves))
        slope = np.bincount(flat, np.repeat(marked - chance, features.shape[1]), len(weights))
        slope[0] = 0
        gathered += slope**2
        weights += slope / np.sqrt(gathered)
        step = observed - used
        moved += step**2
        log_moves += 0.3 * step / np.sqrt(moved)
    weights = weights + bias / features.shape[1]  # every word has as many features
    model = ToxicityModel(weights.astype(np.float32), 1.0, np.exp(log_moves))
    model.slope, model.offset = 0.0, -3.0
    if toxic.any():
        evidence = model.evidence([_lowered(text) for text, _ in samples])
        model.slope, model.offset = _logistic(evidence, toxic)
    return model


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit; clean texts weigh three times as much."""
    sides = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    weight = np.where(toxic, 0.5 / sides[0], 1.5 / sides[1])
    rows = np.stack([evidence, np.ones(len(evidence))], axis=1)
    value = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ value, -30, 30)))
        slope = rows.T @ (weight * (toxic - chance)) - 0.01 * value * [1, 0]
        curve = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2)
        value += np.linalg.solve(curve, slope)
    return float(value[0]), float(value[1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id",
                         text: str = "text", label: str = "toxic", per_label: int = 1000
                         ) -> ToxicityModel:
    """Fit on about `per_label` texts of each label; rows without a key, text or label are left out.

    Without any toxic text to learn from, every text scores low.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")
                          ).where("key is not null and label in (0, 1)")
    chosen = F.broadcast(sample_by_label(known, "label", "key", per_label))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")
                            ).where("text is not null").join(chosen, "key").select("text", "label")
    samples = [(r["text"], r["label"]) for r in rows.toLocalIterator()]
    return fit_toxicity_model(samples)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """struct<score: double, spans: array<struct<start: int, end: int>>> of each whole text."""
    shared = Shared(model)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, spans = shared.value.score(texts.tolist())
        return pd.DataFrame({"score": scores, "spans": spans})

    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """Documents that score below the threshold, with all their columns."""
    return documents.where(toxicity(model, F.col(text))["score"] < threshold)
