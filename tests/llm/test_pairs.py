"""Operators on pairs, against plain comparisons of everything with everything.

All texts here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from svcpulse.llm import nearest as N
from svcpulse.llm import near_duplicates as D
from svcpulse.llm import repeated_lines as R
from svcpulse.llm.groups import connected_components


def words(chance, count):
    return [chance.choice("red blue stone river cloud seven lamp".split()) + str(chance.randrange(30))
            for _ in range(count)]


def shingles(text):
    held = (text or "").encode().lower().split()
    if not held:
        return set()
    return {b" ".join(held[i : i + 5]) for i in range(max(1, len(held) - 4))}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_duplicates_equal_brute_force(texts, monkeypatch):
    monkeypatch.setattr(D, "SET_BLOCK", 8)  # so that groups span several blocks
    monkeypatch.setattr(D, "SKETCH_BLOCK", 16)
    chance = random.Random(5)
    rows = []
    for group in range(12):
        base = words(chance, chance.choice([3, 5, 30, 150, 400]))
        for _ in range(chance.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(len(copy))] = "changed" + str(chance.randrange(99))
            rows.append((len(rows) * 3, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "One two"), (1004, "one  TWO"),
             (None, "one two"), (1005, rows[0][1]), (1005, rows[0][1])]
    found = {r.doc_id: r for r in D.near_duplicates(texts(rows), percent=85).collect()}
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (found[i].component_id, found[i].n_shingles) for i in sets} == {
        i: (root[i], len(sets[i])) for i in sets}
    assert found[None].component_id == 1003
    kept = D.drop_near_duplicates(texts(rows), percent=85)
    assert kept.columns == texts(rows).columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(set(root.values()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 80), (7, 7)],
                                  "a long, b long")
    assert dict(connected_components(edges).collect()) == {i: 0 for i in range(61)} | {80: 80, 90: 80}


def test_repeated_lines_equal_brute_force(texts, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 4)
    chance = random.Random(2)
    base = ["".join(chance.choice("abcdefgh ") for _ in range(chance.randrange(20, 60)))
            for _ in range(25)]

    def changed(line):
        line = list(line)
        for _ in range(chance.choice([0, 0, 1, 2, 3])):
            line[chance.randrange(len(line))] = chance.choice(["x", "", "yy", "é"])
        return "".join(line)

    rows = [(i, "\n".join(changed(chance.choice(base)) for _ in range(chance.randrange(5))))
            for i in range(60)] + [(900, None), (901, "\n \n"), (902, "Ω" * 30)]
    found = {r.doc_id: (r.n_lines, r.repeated) for r in R.repeated_lines(texts(rows)).collect()}
    seen = []
    for key, text in rows:
        lines = [(n, line.encode()) for n, line in enumerate((text or "").split("\n"))
                 if line.strip()]
        again = []
        for number, line in lines:
            if any(line == old or min(len(line), len(old)) >= R.SHORTEST_EDITED
                   and edits(line, old) <= 2 for old in seen):
                again.append(number)
            seen.append(line)
        assert found[key] == (len(lines), again)


def test_copies_of_a_line_from_several_tasks_keep_the_first(texts, spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 4)  # ten rows of a key: the last part has one line twice
    text = "the same beginning of a line that goes on\nthe same beginning, but then all is newer"
    rows = spark.sparkContext.parallelize([(i, text) for i in range(5)], 5)
    found = {r.doc_id: r.repeated for r in R.repeated_lines(texts(rows)).collect()}
    assert found == {0: [], **{i: [0, 1] for i in range(1, 5)}}


def test_lines_are_removed_from_a_text(spark):
    frame = spark.createDataFrame([("a\nb\n\nc", [1, 3])], "text string, gone array<int>")
    assert frame.select(R.without_lines(F.col("text"), F.col("gone"))).first()[0] == "a\n"


@pytest.mark.parametrize("large", [False, True])
def test_nearest_equals_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(N, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(N, "QUERY_BLOCK", 7)
    random_ = np.random.default_rng(1)
    rows = [(i, (random_.normal(size=6) * (1e9 if large and i % 9 == 0 else 1)).tolist())
            for i in range(250)]
    rows += [(i, rows[3][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (420, [1.0, None]), (440, [float("nan")]), (460, [float("inf")])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = N.nearest(frame, F.col("vec_id") % 20 == 0, count=15).collect()
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    limit = 2**63 - 1
    for query in [i for i in whole if i % 20 == 0]:
        scores = sorted((-max(-limit - 1, min(limit, sum(a * b for a, b in zip(whole[query], v)))), i)
                        for i, v in whole.items() if i != query)[:15]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [
            (n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert len(found) == 15 * sum(i % 20 == 0 for i in whole)
    assert large or all(r.vectors_read < 100 for r in found)
    assert N.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
