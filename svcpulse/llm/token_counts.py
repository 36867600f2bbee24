"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves of about a thousand characters at places where the tokenizer's
pre-tokens always end, whatever stands further away: before white space, and between letters, numbers
and other signs. Only a single longer run, such as a number of a thousand digits, makes a longer leaf,
as its tokens depend on all of it. A segment tree holds the leaves'
token counts and their sums. An edit encodes only the leaves it touches, and a neighbour where it
comes within a character of a cut; sums are updated on the way to the root.

A null text counts as empty and has no tokens. Edits apply in order, each to the result of the one
before; offsets beyond the text's end stand for its end, and null edits change nothing.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from svcpulse.llm.workers import Kept

LEAF_CHARS = 1000
#: Pre-tokens of the byte-level vocabularies: contractions, then runs of letters, numbers and
#: other signs, each with a space before it, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Not between an apostrophe and a letter, which may belong together.
_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])"
                     r"|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")


_ENCODINGS = Kept()


def _encoding(ranks: str):
    import tiktoken

    if ranks not in _ENCODINGS:
        with open(ranks, "rb") as lines:
            pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        _ENCODINGS[ranks] = tiktoken.Encoding(
            "counts", pat_str=PRE_TOKENS, mergeable_ranks=pieces, special_tokens={})
    return _ENCODINGS[ranks]


def _cut(text: str) -> list[str]:
    leaves, low = [], 0
    while low < len(text):
        cut = _CUT.search(text, low + LEAF_CHARS)
        high = cut.start() if cut else len(text)
        leaves.append(text[low:high])
        low = high
    return leaves


class TokenTree:
    """Character lengths of a text's leaves, and a segment tree over their token counts."""

    def __init__(self, chars: list[int], sums: list[int]):
        self.chars, self.sums = chars, sums

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        leaves = _cut(text)
        return cls([len(leaf) for leaf in leaves], _summed([count(leaf) for leaf in leaves]))

    @property
    def tokens(self) -> int:
        return self.sums[1] if len(self.chars) > 1 else sum(self.sums)

    def edit(self, text: str, start: int, stop: int, replacement: str, count) -> tuple[str, int]:
        """The edited text, and how many of its characters were encoded."""
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        first, low = 0, 0
        while first < len(self.chars) - 1 and low + self.chars[first] + 1 < start:
            low += self.chars[first]
            first += 1
        last, high = first, low + (self.chars[first] if self.chars else 0)
        while last < len(self.chars) - 1 and high <= stop + 1:
            last += 1
            high += self.chars[last]
        region = text[low:start] + replacement + text[stop:high]
        leaves = _cut(region)
        size, leaf_count = len(self.chars), len(leaves)
        counts = [count(leaf) for leaf in leaves]
        if size > 1 and leaf_count == last - first + 1:
            for place, (leaf, tokens) in enumerate(zip(leaves, counts), first):
                self.chars[place] = len(leaf)
                self._update(place + size, tokens)
        else:
            kept = self.sums[size:] if size > 1 else self.sums
            self.chars[first : last + 1] = [len(leaf) for leaf in leaves]
            self.sums = _summed([*kept[:first], *counts, *kept[last + 1 :]])
        return text[:start] + replacement + text[stop:], len(region)

    def _update(self, node: int, tokens: int) -> None:
        self.sums[node] = tokens
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


def _summed(counts: list[int]) -> list[int]:
    """A tree in one list: leaves in the second half, each parent the sum of its two children."""
    if len(counts) < 2:
        return counts
    sums = [0] * len(counts) + counts
    for node in range(len(counts) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _counter(ranks: str | None):
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = _encoding(path).encode_ordinary
    return lambda text: len(encode(text))


def token_tree(text: Column, ranks: str | None = None) -> Column:
    """struct<chars, sums>: the tree to store beside a text. `ranks` is the vocabulary's file."""
    @F.pandas_udf("chars array<int>, sums array<int>")
    def build(texts: pd.Series) -> pd.DataFrame:
        count = _counter(ranks)
        trees = [TokenTree.of(t or "", count) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "sums": [t.sums for t in trees]})

    return build(text)


def edited_tokens(text: Column, tree: Column, edits: Column, ranks: str | None = None) -> Column:
    """struct<tokens_before, tokens, encoded_chars, chars, sums> after the edits.

    `tree` is the text's stored tree; `edits` is an array of structs of start, stop and
    replacement, where the characters from start up to stop are replaced.
    """
    @F.pandas_udf("tokens_before long, tokens long, encoded_chars long, chars array<int>, "
                  "sums array<int>")
    def follow(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        count, rows = _counter(ranks), []
        for body, chars, sums, steps in zip(texts, trees["chars"], trees["sums"], changes):
            body, held, encoded = body or "", TokenTree(list(map(int, chars)),
                                                        list(map(int, sums))), 0
            before = held.tokens
            for step in steps if steps is not None else ():
                if step is not None and step["start"] is not None and step["stop"] is not None:
                    body, more = held.edit(body, int(step["start"]), int(step["stop"]),
                                           step["replacement"] or "", count)
                    encoded += more
            rows.append((before, held.tokens, encoded, held.chars, held.sums))
        return pd.DataFrame(rows, columns=["tokens_before", "tokens", "encoded_chars", "chars",
                                           "sums"])

    return follow(text, tree, edits)
