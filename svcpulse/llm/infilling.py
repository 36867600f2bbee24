"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A text is a list of code points. Two cuts divide it into prefix, middle and suffix, which are
written behind marks in one of two orders: prefix, suffix, middle ("psm") or suffix, prefix, middle
("spm"). Texts that are empty, hold a mark, or are not chosen stay plain.

The work is a pipeline of whole Arrow batches: texts become lists of units, the lists are flattened
with the number of their text, each unit's place decides its part, and the units of a part are joined
again. Long texts go through in slices that carry the place of their first unit, so memory doesn't
follow the length of a text.

Null texts count as empty; null keys are drawn as the empty key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text whose units are in memory at once.
SLICE_BYTES = 1 << 18


def _slices(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Slices of texts, cut between code points: their bytes, the text of each, and its first unit."""
    held, owner, first, size = [], [], [], 0
    for number, text in enumerate(texts):
        raw = memoryview(text.as_buffer() or b"")
        low = unit = 0
        while low < len(raw) or not low:
            high = min(len(raw), low + SLICE_BYTES)
            while high < len(raw) and raw[high] & 0xC0 == 0x80:
                high -= 1
            held.append(raw[low:high])
            owner.append(number)
            first.append(unit)
            size += high - low
            if high < len(raw):
                unit += int(np.count_nonzero(np.frombuffer(raw[low:high], np.uint8) & 0xC0 != 0x80))
            if size >= SLICE_BYTES:
                yield pa.array(held, pa.large_binary()), np.array(owner), np.array(first)
                held, owner, first, size = [], [], [], 0
            if high == len(raw):
                break
            low = high
    if held:
        yield pa.array(held, pa.large_binary()), np.array(owner), np.array(first)


def code_points(slices: pa.Array) -> pa.LargeListArray:
    """Each slice as a list of its code points."""
    _, offsets, data = slices.buffers()
    edges = np.frombuffer(offsets, np.int64)[: len(slices) + 1]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    starts = np.flatnonzero(raw & 0xC0 != 0x80)
    units = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)), pa.py_buffer(raw))
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, edges - edges[0]), units)


def _three_parts(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Units before `low`, from there to `high`, and from `high` on, joined for each text."""
    found: list[list[pa.Array]] = [[], [], []]
    owners = []
    for slices, owner, first in _slices(texts):
        lists = code_points(slices)
        parent = pc.list_parent_indices(lists).to_numpy()
        units = pc.list_flatten(lists)
        starts = lists.offsets.to_numpy()[:-1]
        ordinal = np.arange(len(units)) - starts[parent] + first[parent]
        role = (ordinal >= low[owner[parent]]).astype(np.int8) + (ordinal >= high[owner[parent]])
        for part, out in enumerate(found):
            mine = role == part
            counts = np.bincount(parent[mine], minlength=len(slices))
            rebuilt = pa.LargeListArray.from_arrays(
                np.concatenate(([0], np.cumsum(counts))), pc.filter(units, pa.array(mine)))
            out.append(pc.binary_join(rebuilt, pa.scalar("", pa.large_string())))
        owners.append(owner)
    counts = np.bincount(np.concatenate(owners), minlength=len(texts)) if owners else []
    edges = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    return [pc.binary_join(pa.LargeListArray.from_arrays(
        edges, pa.concat_arrays(out) if out else pa.array([], pa.large_string())),
        pa.scalar("", pa.large_string())) for out in found]


def arranged(texts: pa.Array, forms: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
    """Texts of one batch in their forms; `low` and `high` are the units before which to cut."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    plain = pc.equal(forms, "plain")
    moved = pc.filter(texts, pc.invert(plain))
    low, high = (pc.filter(cut, pc.invert(plain)).to_numpy(zero_copy_only=False)
                 for cut in (low, high))
    prefix, middle, suffix = _three_parts(moved, low, high)

    def joined(*pieces: str | pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(*pieces, pa.scalar("", pa.large_string()))

    mark = {name: pa.scalar(name, pa.large_string()) for name in (PREFIX, SUFFIX, MIDDLE)}
    psm = joined(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle)
    spm = joined(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle)
    written = pc.if_else(pc.equal(pc.filter(forms, pc.invert(plain)), "spm"), spm, psm)
    return pc.replace_with_mask(texts, pc.invert(plain), written)


def _draw(key: Column, number: int) -> Column:
    """The number-th of eight 32-bit draws that a key always gives."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def infilled(text: Column, key: Column, percent: int = 90, suffix_first_percent: int = 20) -> Column:
    """struct<n, form, low, high, output> of each text.

    `n` counts its code points; `low` and `high` are those before the first and the second cut, null
    for plain texts. About `percent` of the texts are cut, and of these `suffix_first_percent` have
    the suffix first. The key alone decides all draws.
    """
    whole = F.coalesce(text, F.lit(""))
    size = F.length(whole).cast("long")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((size == 0) | marked | (_draw(key, 3) % 100 >= percent), "plain")
            .when(_draw(key, 4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = [_draw(key, number) % (size + 1) for number in (1, 2)]
    low, high = (F.when(form != "plain", cut(*cuts)) for cut in (F.least, F.greatest))

    @F.arrow_udf("string")
    def write(texts: pa.Array, forms: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        return arranged(texts, forms, low, high).cast(pa.string())

    return F.struct(size.alias("n"), form.alias("form"), low.alias("low"), high.alias("high"),
                    write(whole, form, low, high).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
