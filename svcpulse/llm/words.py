"""Words of many texts at once: where they lie in the bytes, and 64-bit hashes of them.

A word's hash is a polynomial in its bytes modulo 2**64, so the hash of any byte range follows
from two running sums. That keeps hashing free of per-word Python work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from svcpulse.llm.workers import Kept

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Texts are joined up to this many bytes before they are hashed together.
SLICE_BYTES = 1 << 20

#: Bytes that end a word: space, and tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is no lower-case letter ends a word; bytes of other scripts don't.
NON_LETTERS = np.array([b < 128 and not 97 <= b <= 122 for b in range(256)])


_POWERS = Kept()


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least `size` of them."""
    size = max(SLICE_BYTES * 2, 1 << (size - 1).bit_length())
    if size not in _POWERS:
        out = []
        for base in (BASE, BASE_INVERSE):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            out.append(np.cumprod(powers))
        _POWERS.clear()
        _POWERS[size] = out[0], out[1]
    return _POWERS[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, raw: np.ndarray):
        self.up, self.down = powers(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.up[: len(raw)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def word_bounds(raw: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a buffer."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~ends_word[raw]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def hash_words(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mixed hashes of the given words, in blocks, so that memory doesn't follow the buffer."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + 2 * SLICE_BYTES, "right")))
        low = start[first]
        ranges = RangeHash(raw[low : end[last - 1]])
        out[first:last] = mix(ranges(start[first:last] - low, end[first:last] - low))
        first = last
    return out


def joined(texts: Iterable[bytes], glue: bytes = b" "
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, each followed by one byte of glue, in buffers of about SLICE_BYTES.

    Yields the number of the first text, the buffer, and where each text starts in it, with the
    buffer's length last. A longer text is a buffer of its own.
    """
    held: list[bytes] = []
    size = first = 0
    for text in texts:
        if held and size + len(text) > SLICE_BYTES:
            yield first, *join(held, glue)
            first += len(held)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, *join(held, glue)


def join(texts: list[bytes], glue: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """One buffer of all texts, and where each text starts in it."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return np.frombuffer(glue.join(texts) + glue, np.uint8), offsets
