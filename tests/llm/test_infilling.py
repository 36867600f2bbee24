"""Fill-in-the-middle examples against a plain version. All texts here are made up."""

import hashlib

from pyspark.sql import functions as F

from svcpulse.llm import infilling as I


def plainly(text, key):
    text = text or ""
    draws = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(draws[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_go_back(texts, monkeypatch):
    monkeypatch.setattr(I, "SLICE_BYTES", 50)  # so that texts span several slices
    bodies = ["", None, "a", "é", "𝄞 clef <", "<P>", "two\r\nlines\x00 end", "ab<S", "é 日本語 " * 40, "x" * 999]
    rows = [(i, bodies[i % len(bodies)]) for i in range(300)] + [(None, "no key"), (5, "again"), (5, "again")]
    made = texts(rows).select("doc_id", "text", I.infilled(F.col("text"), F.col("doc_id")).alias("made"))
    found = made.select("doc_id", "text", "made.*", I.restored(
        F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.low, r.high, r.output) == plainly(r.text, r.doc_id)
        assert r.back == (r.text or "")
    assert made.limit(0).count() == 0
