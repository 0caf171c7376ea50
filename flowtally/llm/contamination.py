"""Finds benchmark passages in training texts.

The benchmark's word n-grams form a hash set that every executor gets (Spark
broadcasts it with the task's code). Each task
hashes all word windows of its texts at once, looks them up, and compares the
words of each hit with the benchmark's own, so a result never rests on a hash
alone. Texts are read whole and never shuffled.

The set is sent to the tasks in blocks of bounded size. A benchmark of more
than one block takes one pass over the texts for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.arrays import LOWER, RangeHash, blocks, runs, utf8
from flowtally.storage import reliable_checkpoint

#: Words in a window. An item of fewer words is one window.
WINDOW_WORDS = 13

#: Benchmark characters in a block; its index takes about ten times as many bytes.
BLOCK_CHARS = 8_000_000

#: Word characters: digits, letters, and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True

_SIEVE_BITS = 22

_RESULT = "words long, ranges array<struct<start:int,end:int>>, items array<string>"
_RANGE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


class _Words:
    """The words of some texts: bytes, positions, rows and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hashing: RangeHash) -> None:
        self.data = LOWER[data]
        self.starts, self.ends, self.rows = runs(_WORD[self.data], offsets)
        self.sums = hashing.sums(hashing.of(hashing.sums(self.data), self.starts, self.ends))
        self.hashing = hashing

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of ``length`` words in one row."""
        first = np.arange(max(0, len(self.starts) - length + 1))
        first = first[self.rows[first] == self.rows[first + length - 1]]
        return first, self.hashing.of(self.sums, first, first + length)

    def text(self, first: int, length: int) -> list[bytes]:
        spans = zip(self.starts[first : first + length], self.ends[first : first + length])
        return [self.data[a:b].tobytes() for a, b in spans]


class Grams:
    """The hash set of a block of benchmark items, by window length."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int) -> None:
        self.ids = ids
        self.words = _Words(*utf8(texts), RangeHash())
        counts = np.bincount(self.words.rows, minlength=len(ids))
        self.tables = {}
        for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            first, hashes = self.words.windows(length)
            items = self.words.rows[first]
            own = np.ones(len(first), bool) if length == window else counts[items] == length
            order = np.argsort(hashes[own], kind="stable")
            self.tables[length] = (hashes[own][order], first[own][order])

    def sieves(self) -> dict[int, np.ndarray]:
        """For each length, which leading bits occur among the hashes."""
        out = {n: np.zeros(1 << _SIEVE_BITS, bool) for n in self.tables}
        for n, (known, _) in self.tables.items():
            out[n][known >> np.uint64(64 - _SIEVE_BITS)] = True
        return out

    def hits(self, words: _Words, sieves: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
        """First word, length and benchmark row of each verified hit."""
        out = []
        for length, (known, places) in self.tables.items():
            first, hashes = words.windows(length)
            maybe = np.flatnonzero(sieves[length][hashes >> np.uint64(64 - _SIEVE_BITS)])
            low = np.searchsorted(known, hashes[maybe], side="left")
            high = np.searchsorted(known, hashes[maybe], side="right")
            for k in np.flatnonzero(low < high).tolist():
                at = int(first[maybe[k]])
                text = words.text(at, length)
                for place in places[low[k] : high[k]].tolist():
                    if self.words.text(place, length) == text:
                        out.append((at, length, int(self.words.rows[place])))
        return out


def _scanned(grams: Grams):
    def scanned(texts: pa.Array, ranges: list, items: list, sieves, hashing) -> pa.Array:
        data, offsets = utf8(texts)
        counts = np.zeros(len(texts), np.int64)
        for low, high in blocks(offsets):
            own = offsets[low : high + 1] - offsets[low]
            words = _Words(data[offsets[low] : offsets[high]], own, hashing)
            counts[low:high] = np.bincount(words.rows, minlength=high - low)
            begins = np.searchsorted(words.rows, np.arange(high - low))
            found: dict[int, list] = {}
            for at, length, item in grams.hits(words, sieves):
                found.setdefault(int(words.rows[at]), []).append((at, length, item))
            for row, hits in found.items():
                spans = [(int(at - begins[row]), int(at - begins[row]) + n) for at, n, _ in hits]
                spans += [(r["start"], r["end"]) for r in ranges[low + row]]
                ids = {grams.ids[item] for *_, item in hits} - {None}
                ranges[low + row] = _union(spans)
                items[low + row] = sorted(ids | set(items[low + row]))
        columns = [
            pa.array(counts),
            pa.array(ranges, pa.list_(_RANGE)),
            pa.array(items, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "ranges", "items"])

    @F.arrow_udf(_RESULT)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sieves, hashing = grams.sieves(), RangeHash()
        for texts, ranges, items in batches:
            yield scanned(texts, ranges.to_pylist(), items.to_pylist(), sieves, hashing)

    return scan


def _union(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    into: str = "contamination",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a column ``into`` on the benchmark passages in each text.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. The column holds ``words`` (how many the text has), ``ranges``
    (the words inside a benchmark window, as disjoint ranges of word numbers
    from 0, end exclusive) and ``items`` (ids of the items found, sorted as
    strings). A null or empty text has no words; an item without words is never
    found; an item without an id still marks words. An existing column of the
    name ``into`` is replaced.
    """
    items = benchmark.select(
        F.col(item).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / block_chars))
    none = F.struct(
        F.lit(0).cast("long").alias("words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    out = docs.withColumn(into, none)
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        grams = Grams(block["id"].to_pylist(), block["text"].combine_chunks(), window)
        scan = _scanned(grams)
        out = out.withColumn(into, scan(F.col(text), F.col(into)["ranges"], F.col(into)["items"]))
        if k + 1 < passes:
            out = reliable_checkpoint(out)
    return out


def hit_words(contamination: str = "contamination") -> Column:
    """How many words of the text lie inside benchmark windows."""
    return F.aggregate(
        F.col(contamination)["ranges"],
        F.lit(0).cast("long"),
        lambda n, r: n + r["end"].cast("long") - r["start"],
    )


def is_contaminated(contamination: str = "contamination", one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies inside benchmark windows."""
    hit = hit_words(contamination)
    return (hit > 0) & (hit * one_in >= F.col(contamination)["words"])
