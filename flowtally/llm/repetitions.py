"""Finds stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with a smallest period: words that far apart
are equal, and the word before and the word after would break that. Only runs with
several rounds count.

Each word of a run occurs in it once a round. So a word that is rarer than that within
a segment of the text is in no run there, and splits the segment; its parts are split in
the same way until nothing changes. Ordinary prose is gone by then. In the segments
that are left, each lag is scanned at which two rounds in a row are seen to repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.llm.arrays import RangeHash, blocks, runs, slices, utf8

#: Rounds that a run has at least.
ROUNDS = 4

#: Words that a run has at least.
WORDS = 6

#: Places that are compared at a time.
_PLACES = 1 << 20

# White space in UTF-8: a blank, and the control characters from tab to return.
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where one of the keys differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _segments(word: np.ndarray, row: np.ndarray, rounds: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segments whose words are all frequent enough there."""
    place, order = np.arange(len(word)), np.argsort(word, kind="stable")
    segment, present = row.copy(), np.ones(len(word), bool)
    starts, sizes = [place[:0]], [place[:0]]
    while len(place):
        # Segments are stretches of the text, so with places ordered by word, the
        # places of a word in one segment are neighbours.
        own = np.diff(_changes(word[order], segment[order]), append=len(order))
        rare = order[np.repeat(own < rounds, own)]
        present[rare] = False
        split = np.zeros(int(segment[place[-1]]) + 1, bool)
        split[segment[rare]] = True
        stable = place[~split[segment[place]]]
        first = _changes(segment[stable]) if len(stable) else stable
        starts.append(stable[first])
        sizes.append(np.diff(first, append=len(stable)))
        present[stable] = False
        place = place[present[place]]
        if len(place):
            # What is left of one segment falls apart where words are missing.
            first = _changes(place - np.arange(len(place)), segment[place])
            size = np.diff(first, append=len(place))
            segment[place] = np.repeat(np.arange(len(first)), size)
            present[place[np.repeat(size < least, size)]] = False
            place = place[present[place]]
        order = order[present[order]]
    return np.concatenate(starts), np.concatenate(sizes)


def _lags(sizes: np.ndarray, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Segment, lag and number of whole rounds, in order of lag, for all lags that a
    run can have. Segments are ordered by size, the largest first."""
    longest = int(sizes[0]) // rounds if len(sizes) else 0
    lag = 1
    while lag <= longest:
        some = np.arange(lag, min(longest, lag + _PLACES // len(sizes) + 1) + 1)
        fit = np.searchsorted(-sizes, -some * rounds, side="right")
        segment, lags = _ranges(np.zeros(len(some), np.int64), fit), np.repeat(some, fit)
        whole = sizes[segment] // lags
        ends = np.cumsum(whole)
        low = 0
        while low < len(lags):
            high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PLACES, side="right")), low + 1)
            yield segment[low:high], lags[low:high], whole[low:high]
            low = high
        lag = int(some[-1]) + 1


def _find_runs(
    word: np.ndarray, row: np.ndarray, hashing: RangeHash, rounds: int, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start, then period."""
    starts, sizes = _segments(word, row, rounds, least)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    sums = hashing.sums(word) if len(starts) else None
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def new_ones(segment: np.ndarray, lag: np.ndarray, at: np.ndarray, period: int):
        """Leaves out what the runs of a period explain: they repeat at its multiples."""
        start, end = found[period]
        run = np.searchsorted(start, at, side="right") - 1
        known = (lag % period == 0) & (run >= 0) & (at + 3 * lag <= end[run])
        return segment[~known], lag[~known], at[~known]

    for segment, lag, whole in _lags(sizes, rounds):
        # A run of four rounds or more has three whole ones, counted from the start of
        # the segment, that are equal.
        count = whole - 2
        round_ = _ranges(np.zeros(len(count), np.int64), count)
        segment, lag = np.repeat(segment, count), np.repeat(lag, count)
        at = starts[segment] + round_ * lag
        same = word[at] == word[at + lag]
        segment, lag, at = segment[same], lag[same], at[same]
        same = hashing.of(sums, at, at + 2 * lag) == hashing.of(sums, at + lag, at + 3 * lag)
        segment, lag, at = segment[same], lag[same], at[same]
        for period in found:
            segment, lag, at = new_ones(segment, lag, at, period)
        while len(lag):
            period = int(lag[0])
            own = np.unique(segment[: np.searchsorted(lag, period, side="right")])
            places = _ranges(starts[own], sizes[own] - period)
            equal = word[places] == word[places + period]
            first, last, _ = runs(equal, np.concatenate([[0], np.cumsum(sizes[own] - period)]))
            long = last - first + period >= max(least, rounds * period)
            start, end = places[first[long]], places[last[long] - 1] + 1 + period
            order = np.argsort(start)
            rest = slice(int(np.searchsorted(lag, period, side="right")), None)
            segment, lag, at = segment[rest], lag[rest], at[rest]
            if len(start):
                before = found.get(period, (start[:0], end[:0]))
                found[period] = tuple(np.concatenate(x) for x in zip(before, (start[order], end[order])))
                found[period] = tuple(x[np.argsort(found[period][0])] for x in found[period])
                segment, lag, at = new_ones(segment, lag, at, period)
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    start, end = (np.concatenate(x) for x in zip(*found.values()))
    period = np.repeat(list(found), [len(s) for s, _ in found.values()])
    # The same stretch at a multiple of its period isn't another run.
    order = np.lexsort((period, end, start))
    start, end, period = (x[order][_changes(start[order], end[order])] for x in (start, end, period))
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _judge(column: pa.Array, hashing: RangeHash, rounds: int, least: int) -> pa.Array:
    data, offsets = utf8(column)
    inside = ~_WHITE[data]
    first, last, row = runs(inside, offsets) if len(data) else (offsets[:0],) * 3
    ends = np.concatenate([[0], np.cumsum(last - first)])
    words = pa.Array.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
    )
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    start, length, period = _find_runs(
        words.dictionary_encode().indices.to_numpy(), row, hashing, rounds, least
    )
    # A run keeps its first round.
    steps = np.zeros(len(first) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    texts = pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
    owner = row[start] if len(start) else start
    found = pa.StructArray.from_arrays(
        [pa.array(start - bounds[owner] if len(start) else start), pa.array(length), pa.array(period)], fields=list(_RUN)
    )
    cuts = np.searchsorted(owner, np.arange(len(column) + 1))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(bounds), pa.int64()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found),
            pc.binary_join(texts, pa.scalar(b" ", pa.large_binary())).cast(pa.string()),
        ],
        ["words", "runs", "collapsed"],
    )


def find_repetitions(text: str | Column, rounds: int = ROUNDS, words: int = WORDS) -> Column:
    """A struct of ``words`` (how many the text has), ``runs`` and ``collapsed``.

    Words are separated by ASCII white space. ``runs`` holds ``start`` (a word's number,
    from 0), ``length`` and ``period`` of each run of at least so many ``rounds`` and
    ``words``, by start, then period; runs can overlap. ``collapsed`` is the text without
    the words that come after the first round of a run, joined by single blanks. Null and
    empty texts have no words, no runs and an empty text. ``rounds`` is 4 or more.
    """
    if rounds < 4:
        raise ValueError("a run needs four rounds or more")

    @F.arrow_udf("words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashing = RangeHash()
        for column in slices(batches):
            _, offsets = utf8(column)
            for low, high in blocks(offsets):
                yield _judge(column.slice(low, high - low), hashing, rounds, words)

    return judged(F.col(text) if isinstance(text, str) else text)
