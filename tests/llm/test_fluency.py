"""Language-model scores against a plain version, and what the model learns. Texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from svcpulse.llm import fluency as L
from svcpulse.llm import queries as Q


def token_list(text):
    small = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]


@pytest.mark.parametrize("table", [1 << 20, 20])
def test_base_scores_and_counts_equal_a_plain_version(texts, monkeypatch, table):
    monkeypatch.setattr(L, "TABLE_SIZE", table)  # with 20, most tokens are joined
    chance = random.Random(8)
    names = "the of É red Blue river cloud lamp stone x, end.".split() + [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(chance.choice(names) for _ in range(chance.randrange(40)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "never seen never seen the"), (3, "the"), (3, "the")]
    learned = L.train_fluency(texts([r for r in rows if r[0] % 3 == 0]))
    counts = Counter(t for key, text in rows if key % 3 == 0 for t in token_list(text))
    total = sum(counts.values())
    found = L.fluency(texts(rows), learned).collect()
    expected = []
    for key, text in rows:
        held = token_list(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in held)
        expected.append((key, len(held), sum(counts[t] > 0 for t in held), total, round(base, 6)))
    assert sorted((*r[:4], round(r.base_score, 6)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)


def test_class_probabilities_sum_to_one(texts):
    names = [f"{a}{b}" for a in "abcdefgh" for b in ("n", "s", "ing", "é")]
    chance = random.Random(1)
    model = L.train_fluency(texts([(i, " ".join(chance.choices(names, k=30))) for i in range(60)])).model
    _, _, hashes, ending, text = next(L.tokens(["an bs", "new words"]))
    place, kind, rows = model.events(hashes, ending, text)
    _, odds, share = next(model.odds(rows))
    assert np.allclose(odds.sum(axis=1) * share, 1) and len(np.unique(kind)) > 2
    # All tokens of a shared class, and one unknown, have that class's whole probability.
    for number in range(L.SINGLES, L.CLASSES):
        inside = [n + L.SMOOTHING for n, own, h in zip(model.table.counts, model.single, model.table.hashes)
                  if own < 0 and ending_of(names, h) == number] + [L.SMOOTHING]
        assert np.isclose(np.log10(sum(inside)), model.log_share[number])


def ending_of(names, wanted):
    """The class by ending of the token with a given hash."""
    _, _, hashes, ending, _ = next(L.tokens([" ".join(names)]))
    return dict(zip(hashes.tolist(), ending.tolist())).get(int(wanted))


def test_held_out_texts_are_likelier_than_by_single_tokens(spark, sf001):
    rows = Q.document_fluency(spark, sf001).where("held_out").persist()
    gain = rows.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.1
    assert rows.where("score > base_score").count() > 0.9 * rows.count()


def test_an_empty_corpus_teaches_nothing(texts):
    learned = L.train_fluency(texts([(1, "a")]).limit(0))
    found = L.fluency(texts([(1, "a b"), (2, None)]), learned).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found) == [
        (1, 3, 0, 0.0), (2, 1, 0, 0.0)]
