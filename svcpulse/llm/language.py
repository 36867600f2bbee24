"""Language identification by unigram pieces, summed over every segmentation of a word.

Each language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways of cutting it into pieces, found by the forward algorithm;
a text's log-probability is the sum over its words. Piece probabilities are fitted by
expectation maximisation on a bounded sample of labelled texts.

Texts are lower-cased and every ASCII character that is no letter ends a word. A null text, or
one without any letter, has language ``und`` and score 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.llm import words as W
from svcpulse.llm.workers import Shared

UNDETERMINED = "und"
#: Longer words are scored one by one, with sums rescaled on the way so that they stay above zero.
#: For fitting, which uses a sample, they are cut into runs of about this many bytes.
LONGEST_WORD = 40
_WORD_START = "▁"
_SLOT_BITS = 17


def _slots(hashes: np.ndarray, layer: int) -> np.ndarray:
    """Slot of each hash in a table: the top bits of a product, another product per layer."""
    factor = np.uint64((0xD6E8FEB86659FD93 * (2 * layer + 1)) % 2**64)
    return (hashes * factor) >> np.uint64(64 - _SLOT_BITS)


def vocabulary_pieces(path: str | None = None) -> list[str]:
    """Pieces of a sentencepiece model; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceTable:
    """Finds pieces by the hash of their bytes. Rows 1 to 256 are the single bytes; row 0 is none.

    A piece that begins a word is another piece than the same letters inside a word.
    """

    def __init__(self, pieces: list[str]):
        known: dict[tuple[bool, bytes], int] = {(False, bytes([b])): b + 1 for b in range(256)}
        for piece in pieces:
            opens = piece.startswith(_WORD_START)
            body = piece.removeprefix(_WORD_START).lower().encode()
            if _WORD_START.encode() not in body and any(map(str.isalpha, body.decode())):
                known.setdefault((opens, body), len(known) + 1)
        self.size = len(known) + 1
        self.lengths = sorted({len(body) for _, body in known}, reverse=True)
        self.layers = {opens: self._layers({b: i for (o, b), i in known.items() if o == opens})
                       for opens in (False, True)}
        self.taken = {opens: layers[0][0] != 0 for opens, layers in self.layers.items()}

    @staticmethod
    def _layers(rows: dict[bytes, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Tables by hash slot; pieces whose slot is taken go to the next table."""
        raw = np.frombuffer(b"".join(rows) + b" ", np.uint8)
        end = np.cumsum([len(b) for b in rows])
        start = end - [len(b) for b in rows]
        left_hash, left_row = W.RangeHash(raw)(start, end), np.array(list(rows.values()))
        layers = []
        while len(left_hash):
            slot = _slots(left_hash, len(layers))
            _, first = np.unique(slot, return_index=True)
            hashes, ids = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.int32)
            hashes[slot[first]], ids[slot[first]] = left_hash[first], left_row[first]
            layers.append((hashes, ids))
            rest = np.setdiff1d(np.arange(len(left_hash)), first)
            left_hash, left_row = left_hash[rest], left_row[rest]
        return layers

    def rows(self, hashes: np.ndarray, opens: bool) -> np.ndarray:
        found = np.zeros(len(hashes), np.int32)
        slot = _slots(hashes, 0)
        left = np.flatnonzero(self.taken[opens][slot])  # a small table that stays in cache
        slot = slot[left]
        for number, (known, ids) in enumerate(self.layers[opens]):
            slot = slot if number == 0 else _slots(hashes[left], number)
            same = known[slot] == hashes[left]
            found[left[same]] = ids[slot[same]]
            left = left[~same]
        return found


def _lattice(ranges: W.RangeHash, start: np.ndarray, length: int, table: PieceTable
             ) -> Iterator[tuple[int, int, np.ndarray]]:
    """(from, to, piece rows) of every arc of equally long words, by rising end."""
    for to in range(1, length + 1):
        for begin in [to - size for size in table.lengths if size <= to]:
            hashes = ranges(start + begin, start + to)
            rows = table.rows(hashes, False)
            if not begin:
                opening = table.rows(hashes, True)
                rows = np.where(opening > 0, opening, rows)
            yield begin, to, rows


def _by_length(start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    length = end - start
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(length[part[0]]), part


def word_log_probabilities(raw: np.ndarray, start: np.ndarray, end: np.ndarray,
                           table: PieceTable, probability: np.ndarray) -> np.ndarray:
    """Per word and language, the log of the summed probability of all segmentations."""
    out = np.zeros((len(start), probability.shape[1]))
    ranges = W.RangeHash(raw)
    for length, part in _by_length(start, end):
        if length > LONGEST_WORD:
            for word in part:
                out[word] = _long_word(ranges, start[word], length, table, probability)
            continue
        forward = np.zeros((length + 1, len(part), probability.shape[1]))
        forward[0] = 1
        for begin, to, rows in _lattice(ranges, start[part], length, table):
            hit = np.flatnonzero(rows)
            if len(hit):
                forward[to, hit] += forward[begin, hit] * probability[rows[hit]]
        out[part] = np.log(forward[length])
    return out


def _long_word(ranges: W.RangeHash, start: int, length: int, table: PieceTable,
               probability: np.ndarray) -> np.ndarray:
    """The same for one word of any length."""
    sizes = np.array(table.lengths)
    rows = np.zeros((length + 1, len(sizes)), np.int32)
    for column, size in enumerate(sizes):
        begin = start + np.arange(max(0, length - size + 1))
        rows[size : size + len(begin), column] = table.rows(ranges(begin, begin + size), False)
        if len(begin):
            opening = table.rows(ranges(begin[:1], begin[:1] + size), True)[0]
            rows[size, column] = opening or rows[size, column]
    window = int(sizes.max())
    forward = np.zeros((window + length + 1, probability.shape[1]))  # begins with empty places
    forward[window], log = 1, np.zeros(probability.shape[1])
    for to in range(1, length + 1):
        forward[window + to] = (forward[window + to - sizes] * probability[rows[to]]).sum(axis=0)
        if to % 16 == 0:
            held = forward[to : window + to + 1]
            largest = held.max(axis=0)
            held /= largest
            log += np.log(largest)
    return log + np.log(forward[-1])


def _arcs(raw: np.ndarray, start: np.ndarray, end: np.ndarray, table: PieceTable
          ) -> list[tuple[int, np.ndarray, list]]:
    """Per word length: the words, and the pieces found between each two places of them."""
    ranges = W.RangeHash(raw)
    return [(length, part, [(b, t, h, r[h])
                            for b, t, r in _lattice(ranges, start[part], length, table)
                            if len(h := np.flatnonzero(r))])
            for length, part in _by_length(start, end)]


def _expected_pieces(lattices: list, counts: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in the counted words of each language."""
    expected = np.zeros_like(probability)
    for length, part, arcs in lattices:
        forward = np.zeros((length + 1, len(part), probability.shape[1]))
        backward = np.zeros_like(forward)
        forward[0], backward[length] = 1, 1
        for begin, to, hit, rows in arcs:
            forward[to, hit] += forward[begin, hit] * probability[rows]
        for begin, to, hit, rows in sorted(arcs, key=lambda arc: -arc[0]):
            backward[begin, hit] += backward[to, hit] * probability[rows]
        weight = counts[part] / forward[length]
        for begin, to, hit, rows in arcs:
            use = forward[begin, hit] * probability[rows] * backward[to, hit] * weight[hit]
            for language in range(use.shape[1]):
                expected[:, language] += np.bincount(rows, use[:, language], len(expected))
    return expected


def _cut_words(texts: list[bytes], longest: int | None = None
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray, ...]]:
    """Per slice of texts: first text, buffer, word starts and ends, each word's text.

    Words longer than `longest` bytes are cut between characters.
    """
    for first, raw, offsets in W.joined(texts):
        start, end = W.word_bounds(raw, W.NON_LETTERS)
        runs = np.maximum(1, -(-(end - start) // longest)) if longest else np.ones(1, np.int64)
        if len(runs) and runs.max() > 1:
            step = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            low = np.repeat(start, runs) + step * longest
            for _ in range(3):  # no character has more than three further bytes
                low = low - ((raw[low] & 0xC0 == 0x80) & (step > 0))
            last = np.append(step[1:] == 0, True)
            start, end = low, np.where(last, np.repeat(end, runs), np.append(low[1:], 0))
        text = np.searchsorted(offsets, start, "right") - 1
        yield first, raw, start, end, text, len(offsets) - 1


def _distinct(raw: np.ndarray, start: np.ndarray, end: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and first positions of the different words, and each word's number among them."""
    return np.unique(W.hash_words(raw, start, end), return_index=True, return_inverse=True)


class _RecentScores:
    """Log-probabilities of words met before: one word per slot, the last one stays."""

    def __init__(self, languages: int, bits: int = 19):
        self.shift = np.uint64(64 - bits)
        self.hashes = np.zeros(1 << bits, np.uint64)
        self.scores = np.zeros((1 << bits, languages))

    def of(self, hashes: np.ndarray, compute) -> np.ndarray:
        slot = hashes >> self.shift
        out = self.scores[slot]
        missing = np.flatnonzero(self.hashes[slot] != hashes)
        out[missing] = compute(missing)
        self.hashes[slot[missing]], self.scores[slot[missing]] = hashes[missing], out[missing]
        return out


@dataclass
class LanguageModel:
    """Languages, their prior log-probabilities, and piece probabilities by language."""

    languages: list[str]
    prior: np.ndarray
    table: PieceTable
    probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its posterior at the scale of one word's
        standard deviation, so that long texts don't all score 1."""
        prepared = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        recent = self.__dict__.setdefault("_recent", _RecentScores(len(self.languages)))
        total = np.zeros((len(texts), len(self.languages)))
        number = np.zeros(len(texts))
        for first, raw, start, end, text, size in _cut_words(prepared):
            if not len(start):
                continue
            hashes, distinct, which = _distinct(raw, start, end)
            scores = recent.of(hashes, lambda some: word_log_probabilities(
                raw, start[distinct[some]], end[distinct[some]], self.table, self.probability))
            for language in range(len(self.languages)):
                total[first : first + size, language] += np.bincount(
                    text, scores[which, language], size)
            number[first : first + size] += np.bincount(text, minlength=size)
        total += self.prior
        best = total.argmax(axis=1)
        gap = (total - total.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(number, 1))[:, None]
        score = 1 / np.exp(gap).sum(axis=1)
        names = []
        for row, text in enumerate(texts):
            known = number[row] and (prepared[row].isascii() or any(map(str.isalpha, text)))
            names.append(self.languages[best[row]] if known else UNDETERMINED)
            if not known:
                score[row] = 0
        return names, score


def fit_language_model(samples: list[tuple[str, str]], pieces: list[str], rounds: int = 3
                       ) -> LanguageModel:
    """Fit piece probabilities on (text, language) pairs."""
    languages = sorted({language for _, language in samples}) or [UNDETERMINED]
    table = PieceTable(pieces)
    place = np.array([languages.index(language) for _, language in samples], np.int64)
    kept: dict[bytes, np.ndarray] = {}
    for first, raw, start, end, text, _ in _cut_words(
            [t.lower().encode("utf-8", "replace") for t, _ in samples], LONGEST_WORD):
        if not len(start):
            continue
        _, distinct, which = _distinct(raw, start, end)
        counts = np.zeros((len(distinct), len(languages)))
        np.add.at(counts, (which, place[first + text]), 1)
        data = raw.tobytes()
        for row, word in enumerate(distinct):
            word = data[start[word] : end[word]]
            kept[word] = kept[word] + counts[row] if word in kept else counts[row]
    raw = np.frombuffer(b" ".join(kept) + b" ", np.uint8)
    end = np.cumsum([len(word) + 1 for word in kept], dtype=np.int64) - 1
    start = end - [len(word) for word in kept]
    counts = np.array(list(kept.values())).reshape(len(kept), len(languages))
    probability = np.full((table.size, len(languages)), 1 / table.size)
    probability[0] = 0
    lattices = _arcs(raw, start, end, table)
    for _ in range(rounds):
        expected = _expected_pieces(lattices, counts, probability)
        expected[1:] += 0.01
        expected[0] = 0
        probability = expected / expected.sum(axis=0)
    prior = np.log(np.bincount(place, minlength=len(languages)) + 1.0)
    return LanguageModel(languages, prior, table, probability)


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, chosen by a hash of the key, so always the same."""
    counts = {r[label]: r["n"] for r in
              rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for name, n in counts.items()
                           for x in (name, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return rows.where(drawn < share[F.col(label)])


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                         key: str = "doc_id", per_language: int = 300,
                         vocabulary: str | None = None) -> LanguageModel:
    """Fit on about `per_language` labelled texts of each language; rows without both are left out.

    Without any labelled text, every prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("label"),
                           F.col(key).alias("key")).where("text is not null and label is not null")
    chosen = sample_by_label(rows, "label", "key", per_language).select("text", "label")
    samples = sorted((r["text"], r["label"]) for r in chosen.toLocalIterator())
    return fit_language_model(samples, vocabulary_pieces(vocabulary))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """struct<lang_pred: string, score: double> of each whole text."""
    shared = Shared(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)
