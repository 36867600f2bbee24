"""Operators on single texts: held-out accuracy, exact counts, planted cases.

All texts, labels and edits here are made up for the tests."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from svcpulse.llm import decontamination as C
from svcpulse.llm import html_text as H
from svcpulse.llm import language as L
from svcpulse.llm import mixing as M
from svcpulse.llm import queries as Q
from svcpulse.llm import sharding as S
from svcpulse.llm import token_counts as T
from svcpulse.llm.toxicity import fit_toxicity_model

COMMON = "the of and to in is that for it was on are as with they be at one have this".split()


def test_languages_held_out(spark, sf001):
    found = Q.document_languages(spark, sf001)
    truth = Q.read(spark, sf001, "documents").select("doc_id", "lang")
    hits = found.join(truth, "doc_id").where("held_out and lang is not null")
    assert hits.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(texts):
    model = Q.train_language_model(texts([(1, "the cat and the dog")]).withColumn("lang", F.lit("en")))
    rows = texts([(1, None), (2, ""), (3, "12 !?"), (4, "x" * 5000), (5, "Ωμέγα")])
    found = rows.select("doc_id", Q.predicted_language(model, F.col("text"))["lang_pred"]).collect()
    assert [r[1] for r in sorted(found)] == ["und", "und", "und", "en", "en"]
    none = Q.train_language_model(rows.limit(0).withColumn("lang", F.lit("en")))
    assert none.predict(["a text"])[0] == ["und"]


def test_word_probabilities_equal_a_sum_over_all_segmentations():
    pieces = ["▁the", "he", "th", "internationalization", "▁inter", "é", "воскресенье"]
    table = L.PieceTable(pieces)
    chance = np.random.default_rng(3)
    probability = chance.random((table.size, 2)) / 50
    probability[0] = 0
    words = ["the", "he", "thethe", "internationalization", "воскресенье" * 9, "xhe" * 30, "é"]
    raw, offsets = L.W.join([w.encode() for w in words])
    start, end = offsets[:-1], offsets[1:] - 1
    found = L.word_log_probabilities(raw, start, end, table, probability)
    rows = {(opens, body): int(table.rows(L.W.RangeHash(np.frombuffer(body, np.uint8))(
        np.array([0]), np.array([len(body)])), opens)[0])
        for opens in (False, True) for body in {p.strip("▁").encode() for p in pieces}
        | {bytes([b]) for w in words for b in w.encode()}}
    for word, logs in zip(words, found):
        word = word.encode()
        sums = [[Fraction(1), Fraction(1)]]
        for to in range(1, len(word) + 1):
            sums.append([Fraction(0), Fraction(0)])
            for begin in range(to):
                row = (rows.get((True, word[:to]), 0) if not begin else 0) or rows.get(
                    (False, word[begin:to]), 0)
                for language in (0, 1):
                    sums[to][language] += sums[begin][language] * Fraction(probability[row, language])
        exact = [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]
        assert np.allclose(logs, exact)


def test_toxic_words_are_learned_and_located():
    chance = random.Random(3)

    def text(toxic):
        held = [chance.choice(COMMON) + chance.choice(["", "s", "er"]) for _ in range(60)]
        if toxic:
            held[chance.randrange(60)] = "vilesnark" + chance.choice(["", "ish", "en"])
        return " ".join(held), int(toxic)

    model = fit_toxicity_model([text(i % 2) for i in range(300)])
    fresh = [text(i % 2) for i in range(100)] + [("Ωμέγα Vilesnark!", 1), ("", 0), (None, 0)]
    scores, spans = model.score([t for t, _ in fresh])
    assert [int(s >= 0.5) for s in scores] == [label for _, label in fresh]
    assert spans[100] == [{"start": 6, "end": 15}]


def test_leaks_with_edits_are_found(texts, spark):
    chance = random.Random(4)
    items = [(i, " ".join(chance.choice(COMMON) + chance.choice("aeiouxyz") for _ in range(30)))
             for i in range(20)]
    documents = []
    for item, text in items:
        held = text.upper().split()
        held[10], held[20:21] = "other", []
        documents.append((item, " ".join(chance.choices(COMMON, k=50) + held + COMMON)))
    documents += [(100, " ".join(chance.choices(COMMON, k=900))), (101, None), (102, "")]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "the of")], "item_id long, text string")
    found = C.find_leaks(texts(documents), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(i, i, 2) for i in range(20)]
    clean = C.drop_leaking(texts(documents), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [100, 101, 102]
    assert C.drop_leaking(texts(documents), benchmark.limit(0)).count() == len(documents)


def edited(chance, words, count, fresh):
    words = list(words)
    for _ in range(count):
        at = chance.randrange(len(words))
        words[at : at + chance.randrange(2)] = [fresh()] if chance.random() < 0.6 else []
    return words


def fewest_edits(item, text):
    """Edits between an item and the nearest part of a text, by the whole table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for word in text:
        new = [0]
        for place, wanted in enumerate(item, 1):
            new.append(min(row[place] + 1, new[-1] + 1, row[place - 1] + (word != wanted)))
        row, best = new, min(best, new[-1])
    return best


def test_leaks_equal_a_comparison_of_everything():
    chance = random.Random(11)
    names = ["".join(chance.choices("abcdefghij", k=chance.randrange(2, 7))) for _ in range(500)]

    def fresh():
        return names[int(500 * chance.random() ** 2)]

    phrase = "which of these is right about".split()
    items, documents = [], []
    for number in range(240):
        size = (5, 7, 8, 12, 20, 40, 90, 300)[number % 8]
        item = [*(phrase if number % 3 == 0 and size > 9 else []), *(fresh() for _ in range(size))]
        items.append((number, " ".join(item)))
        held = edited(chance, item, int(0.15 * size) if number % 2 else chance.randrange(size), fresh)
        documents.append([fresh() for _ in range(30)] + phrase + held + [fresh() for _ in range(30)])
    found = C._found(C.BenchmarkIndex(items), [" ".join(d) for d in documents])
    hits = wanted = 0
    for (number, item), document, leaks in zip(items, documents, found):
        item = item.split()
        edits = fewest_edits(item, document)
        mine = [leak["edits"] for leak in leaks if leak["item_id"] == number]
        assert all(e == edits for e in mine) or edits < min(mine) <= int(0.15 * len(item))
        wanted += edits <= int(0.15 * len(item))
        hits += bool(mine) and edits <= int(0.15 * len(item))
    assert wanted > 100 and hits >= 0.99 * wanted


def test_long_items_are_looked_for_in_several_rounds(texts, spark, monkeypatch):
    monkeypatch.setattr(C, "BYTES_AT_ONCE", 60)
    items = [(1, "one two three four five six"), (2, "red green blue black white grey"),
             (3, "north south east west up down " * 3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    assert [[key for key, _ in held] for held in C._rounds(benchmark, "item_id", "text")] == [
        [1, 2], [3]]
    found = C.find_leaks(texts([(key, f"so {text} so") for key, text in items]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3)}


def test_mix_keeps_every_document_and_meets_its_limit(spark):
    rows = [(i, "word " * 10, "big" if i < 800 else "small" if i < 900 else None)
            for i in range(950)] + [(2000, None, "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    count = dict(M.mixed(documents, M.Mix(most_passes=2.0)).groupBy("source").count().collect())
    assert count["big"] == 800 and count[None] == 100 and count["empty"] == 1
    assert 100 < count["small"] <= 200
    drawn = M.mixed(documents, M.Mix(entropy=1.0986, budget=600 * 10.0))
    count = dict(drawn.groupBy("source").count().collect())
    assert all(abs(count[s] - 200) <= 5 for s in ("big", "small", None))
    assert M.mixed(documents.limit(0), M.Mix(most_passes=2.0)).count() == 0


def test_shards_are_even_and_stay_when_one_leaves(texts):
    names = [f"s{i}" for i in range(10)]
    before, after = S.lookup_table(names), S.lookup_table(names[:-1])
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)
    placed = S.with_shard(texts([(1, "a"), (1, "b"), (None, "a"), (None, "b")]), names)
    assert placed.columns.count("shard") == 1
    found = placed.where("doc_id = 1").select("shard").distinct().collect()
    assert len(found) == 1 and placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        S.lookup_table(names, 1000)


def test_counts_follow_random_edits():
    count, chance = T._counter(None), random.Random(6)
    for text in ["", "a", "it's 12 %%\n\n fine", "some words here " * 300, "&" * 3000,
                 "河水在春天上涨，云带来雨。" * 300, "12.5,7\n" * 500, "if(x1>=2){y='s';}\t\r\n  " * 150]:
        tree = T.TokenTree.of(text, count)
        for _ in range(15):
            start = chance.randrange(len(text) + 1)
            stop = start + chance.choice([0, 1, 7, 2500])
            new = chance.choice(["", " ", "'s", "x", "the end " * 300])
            text, _ = tree.edit(text, start, stop, new, count)
            assert tree.tokens == count(text) and sum(tree.chars) == len(text)


@pytest.mark.parametrize("text", ["河水在春天上涨，云带来雨。" * 2000, "12 345 6789 " * 2500,
                                  "for(i=0;i<n;i++){a[i]=b;}\n" * 1500])
def test_an_edit_encodes_only_its_surroundings(text):
    count = T._counter(None)
    tree = T.TokenTree.of(text, count)
    assert max(tree.chars) < 2 * T.LEAF_CHARS
    text, encoded = tree.edit(text, 9000, 9010, "new", count)
    assert encoded < 4 * T.LEAF_CHARS and tree.tokens == count(text)


def test_null_texts_and_edits_have_counts(spark):
    frame = spark.sql("""select cast(null as string) text, array(named_struct(
        'start', 0, 'stop', 5, 'replacement', 'two words')) edits
        union all select 'one two', null""")
    tree = T.token_tree(F.col("text"))
    found = frame.select(T.edited_tokens(F.col("text"), tree, F.col("edits"))["tokens"]).collect()
    assert sorted(r[0] for r in found) == [2, 2]


PAGE = """<div class="site-header">Logo</div><main><div class="cookie-notice">Cookies</div>
<article class="post"><header><h2>Title</h2></header><p>One&nbsp;two <a href="x">li</a>nk &amp; more
<aside>side</aside><p>Three<form><input>Send</form><script>var t="</p>"</script></article>
<section class="comments"><article class="comment">No</article></section></main><footer>f</footer>"""


def test_main_text_of_pages(spark):
    menu = "<div><a>Home</a> <a>News of the day</a> <a>About our team</a> <a>Contact</a></div>"
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", None),
            (3, "http://b.example/1", menu + "<div>Rivers rise in spring.</div>"),
            (4, "http://b.example/2", menu + "<div>Clouds bring rain.</div>"), (5, None, "<b>x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in H.main_text(frame).collect()}
    assert {key: text for key, (text, _) in found.items()} == {
        1: "Title One two link & more Three", 2: "", 3: "Rivers rise in spring.",
        4: "Clouds bring rain.", 5: "x"}
    assert all(size == len(text) for text, size in found.values())


@pytest.mark.parametrize("opened", [
    '<div class="content-sidebar-wrap">', '<div class="no-sidebar">', '<div id="page-with-menu">',
    '<form id="page">'])
def test_articles_in_wrappers_are_kept(opened):
    closed = "</form>" if opened.startswith("<form") else "</div>"
    page = f"""<p>Out</p>{opened}<article><h2 id="search">Search</h2><p>One</p>
        <section id="related-work"><p>Two</p></section><section id="notice"><p>Three</p></section>
        <div class="related">No</div><form>No</form></article>{closed}"""
    assert H.article_text(page) == "Search One Two Three"


@pytest.mark.parametrize("named", ['id="top-menu"', 'class="site-nav"', 'class="ad_box"',
                                   'class="advert-box"', 'class="left-sidebar-inner"'])
def test_furniture_with_names_of_several_words_is_left_out(named):
    assert H.article_text(f"<main><div {named}>Out</div><p>Text</p></main>") == "Text"


def test_text_beside_an_article_element_is_kept():
    page = '<article>Summary</article><p>Out</p><div class="article-body"><p>Text</p></div>'
    assert H.article_text(page) == "Summary Text"


@pytest.mark.parametrize("opened", ['<div class="wide sidebar">', '<div id="comments">', "<aside>"])
def test_articles_in_furniture_are_left_out(opened):
    closed = "</aside>" if opened == "<aside>" else "</div>"
    page = f"{opened}<article>Teaser</article>{closed}<article>Text</article>"
    assert H.article_text(page) == "Text"


def test_only_blocks_of_the_host_are_cut_from_pages_without_article(spark):
    quote = "as the old saying goes all rivers run to the sea"
    story = f"<p>A long story about water, {quote}, and yet it never fills.</p><p>The end.</p>"
    menu = "<ul><li><a>Home</a></li><li>Made with care by the whole team</li></ul>"
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>Page {i} says {quote} again.</p>")
            for i in range(12)]
    rows += [(20 + i, "http://b.example/", f"{story}<p>Seen {i}</p>") for i in range(12)]
    rows += [(40, "http://c.example/1", story), (41, "http://c.example/2", story)]
    rows += [(50 + i, None if i % 2 else "no host", f"{menu}<p>Page {i}</p>") for i in range(12)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in H.main_text(frame).collect()}
    told = f"A long story about water, {quote}, and yet it never fills. The end."
    assert found == {
        **{i: f"Page {i} says {quote} again." for i in range(12)},
        **{20 + i: f"{told} Seen {i}" for i in range(12)}, 40: told, 41: told,
        **{50 + i: f"Home Made with care by the whole team Page {i}" for i in range(12)}}


def test_pipeline_runs_on_whole_and_empty_tables(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    assert set(result.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard"}
    assert 0 < result.select("doc_id").distinct().count() <= 200
    docs = Q.read(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["mix_slice", "mix_source", "mix_plan", "mix_count", "passes", "whole", "edge", "tokens",
             "weight", "block"]
    documents = spark.createDataFrame([(i, "a b", "s") for i in range(9)],
                                      "doc_id long, text string, source string")
    documents = documents.select("*", *[F.lit(n).alias(n) for n in names], F.lit(7).alias("pass"))
    drawn = M.mixed(documents, M.Mix(most_passes=2.0))
    assert drawn.columns == [*documents.columns, "place"]
    assert {tuple(r[n] for n in names) for r in drawn.collect()} == {tuple(names)}
