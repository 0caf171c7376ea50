"""Removes passages that repeat across documents, keeping the first copy.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. These strings are the suffixes of all texts, cut at
``length`` bytes, and equal ones are found by a radix sort from the most
significant digit down; suffixes that are alone in their group drop out early.

The first digit is the smallest hash among the short strings (``DIGIT`` bytes)
inside a suffix. Equal suffixes have the same one, at the same place, and so do
runs of neighbouring suffixes, which travel as one record of a few bytes:

1. Each task cuts its texts into such runs. Equal runs within a task are settled
   there, so a passage with very many copies reaches the sort once for each task.
2. The runs are dealt by their digit. A run whose whole text also occurs in an
   earlier document is removed. One that shares only its digit with another
   document needs a closer look; one that is alone is kept.
3. The runs in question send their bytes, those with the same digit to one task, and
   their suffixes are sorted eight bytes at a time, down to ``length`` bytes. Where a
   single digit has too many runs for one task (a phrase that starts very many different
   passages), its suffixes are dealt by their whole string instead, and sorted alike.
   Equal ones within a task are settled before that.

The texts themselves are shuffled once, and never compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.arrays import BLOCK_BYTES, RangeHash, blocks, utf8

#: Bytes of a string that counts as repeated.
LENGTH = 50

#: Bytes of the strings whose hash is the first digit.
DIGIT = 18

#: Bytes of text whose runs form one bucket of the sort.
BUCKET_BYTES = 32_000_000

#: Runs in question whose suffixes are sorted in one task, at about 2 KB each; twice as
#: many where one digit comes on top.
TASK_RUNS = 50_000

# Marks groups of suffixes that are dealt by their string.
_BY_STRING = 1 << 62

_RUNS = 100_000

# A suffix that is dealt by its whole string; ``told`` if it is known to be repeated.
_SUFFIX = np.dtype([("code", "u8"), ("more", "u8"), ("doc", "i8"), ("key", "i8"), ("start", "i4"), ("told", "?")])

_RUNS = "bucket int, doc binary, key binary, count binary, code binary, more binary, low binary, high binary, size binary"
_ANSWER = "key long, bucket long, open boolean, starts array<int>, ends array<int>"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the (first) smallest of each ``width`` neighbouring values is."""
    at = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < width:
        shift = min(span, width - span)
        later = values[shift:] < values[:-shift]
        values = np.where(later, values[shift:], values[:-shift])
        at = np.where(later, at[shift:], at[:-shift])
        span += shift
    return at


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, hashing: RangeHash) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, digit and content hashes of each run of
    suffixes with the same first digit."""
    count = len(data) - length + 1
    if count < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    digit = min(DIGIT, length)
    sums, at = hashing.sums(data), np.arange(len(data) - digit + 1)
    digits = hashing.of(sums, at, at + digit)
    place = _least(digits, length - digit + 1)
    # Suffixes that would reach into the next text don't exist.
    for end in offsets[1:-1].tolist():
        place[max(0, end - length + 1) : end] = -1
    change = np.flatnonzero(np.diff(place, prepend=-2))
    sizes = np.diff(change, append=count)
    real = place[change] >= 0
    first, sizes = change[real], sizes[real]
    row = np.searchsorted(offsets, first, side="right") - 1
    return row, first - offsets[row], sizes, digits[place[first]], hashing.of(sums, first, first + sizes + length - 1)


def _groups(*keys: np.ndarray) -> np.ndarray:
    """True where any of the sorted keys changes."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _answers(bucket: np.ndarray, key: np.ndarray, is_open: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """One row for each document, kind of answer and bucket, with its ranges."""
    order = np.lexsort((starts, bucket, is_open, key))
    bucket, key, is_open, starts, ends = (x[order] for x in (bucket, key, is_open, starts, ends))
    first = np.flatnonzero(_groups(key, is_open, bucket))
    cuts = pa.array(np.append(first, len(key)), pa.int32())
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (starts, ends)]
    columns = [pa.array(key[first]), pa.array(bucket[first], pa.int64()), pa.array(is_open[first]), *lists]
    return pa.table(columns, ["key", "bucket", "open", "starts", "ends"])


def _cut_runs(length: int, buckets: int):
    names = [c.split()[0] for c in _RUNS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = RangeHash()
        for batch in batches:
            batch = batch.filter(batch["doc"].is_valid())
            if not batch.num_rows:
                continue
            docs, keys = batch["doc"].to_numpy(), batch["key"].to_numpy()
            data, offsets = utf8(batch["data"])
            parts = []
            for low, high in blocks(offsets):
                own = offsets[low : high + 1] - offsets[low]
                row, *rest = _runs(data[offsets[low] : offsets[high]], own, length, hashing)
                parts.append((row + low, *rest))
            row, start, size, digit, code = (np.concatenate(x) for x in zip(*parts))
            # The bucket takes some bits of the digit, the code others.
            bucket = ((digit >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            more = (code >> np.uint64(48)).astype(np.uint16)
            code = (digit << np.uint64(32)) | (code & np.uint64(0xFFFFFFFF))
            # Runs that an earlier document of this batch has are settled: size 0
            # marks them, and they go to any bucket.
            order = np.lexsort((docs[row], more, code))
            new = _groups(code[order], more[order])
            least = docs[row][order][new][np.cumsum(new) - 1]
            settled = np.zeros(len(row), bool)
            settled[order] = docs[row][order] > least
            code[settled] = size[settled]
            more[settled] = 0
            bucket[settled] = row[settled] % buckets
            size[settled] = 0
            order = np.lexsort((row, bucket))
            row, start, size, code, more = (x[order] for x in (row, start, size, code, more))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[b], edges[b + 1])
                there = np.flatnonzero(_groups(row[own]))
                own_rows, counts = row[own][there], np.diff(there, append=edges[b + 1] - edges[b])
                arrays = (
                    docs[own_rows], keys[own_rows], counts.astype(np.int32), code[own], more[own],
                    (start[own] & 0xFFFF).astype(np.uint16), (start[own] >> 16).astype(np.uint16), size[own].astype(np.uint8),
                )
                rows.append((b, *(x.tobytes() for x in arrays)))
            if rows:
                kinds = [pa.int32()] + [pa.binary()] * 8
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return cut


def _sort_runs(length: int, task_runs: int):
    kinds = dict(doc=np.int64, key=np.int64, count=np.int32, code=np.uint64, more=np.uint16, low=np.uint16, high=np.uint16, size=np.uint8)

    def sort(table: pa.Table) -> pa.Table:
        c = {n: np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in kinds.items()}
        doc, key = np.repeat(c["doc"], c["count"]), np.repeat(c["key"], c["count"])
        start, size = c["low"].astype(np.int64) | c["high"].astype(np.int64) << 16, c["size"].astype(np.int64)
        bucket = table["bucket"][0].as_py()
        settled = size == 0
        done = [x[settled] for x in (key, start, start + c["code"].astype(np.int64))]
        doc, key, start, size, code, more = (x[~settled] for x in (doc, key, start, size, c["code"], c["more"]))
        order = np.lexsort((doc, more, code))
        doc, key, start, size, code, more = (x[order] for x in (doc, key, start, size, code, more))
        new, digit = _groups(code, more), _groups(code >> np.uint64(32))
        repeated = doc > doc[new][np.cumsum(new) - 1]
        # Do different runs of different documents share the digit?
        group, first = np.cumsum(digit) - 1, np.flatnonzero(digit)
        if len(first):
            least, most = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
            mixed = (np.add.reduceat(new.astype(np.int64), first) > 1) & (least < most)
            shared = ~repeated & mixed[group]
        else:
            shared = repeated
        told = repeated | shared
        key = np.concatenate([done[0], key[told]])
        is_open = np.concatenate([np.zeros(len(done[0]), bool), shared[told]])
        starts = np.concatenate([done[1], start[told]])
        ends = np.concatenate([done[2], (start + size)[told]]) + length - 1
        # Digits go to the next task together, as many as it can take. A negative bucket
        # stands for a digit that is too large for one.
        sizes = np.bincount(group[shared], minlength=len(first))
        large = sizes > task_runs
        before = np.cumsum(np.where(large, 0, sizes)) - np.where(large, 0, sizes)
        part = np.where(large, -1, bucket << 24 | before // max(task_runs, 1))
        to = np.concatenate([np.zeros(len(done[0]), np.int64), np.where(shared, part[group], 0)[told]])
        return _answers(to, key, is_open, starts, ends)

    return sort


def _suffixes(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Place in the joined bytes of all runs, place in the document, and row of each
    suffix. Each row has so many runs."""
    sizes = ends - starts
    suffixes = sizes - length + 1
    run = np.repeat(np.arange(len(sizes)), suffixes)
    step = np.arange(len(run)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    owner = np.repeat(np.arange(len(counts)), counts)[run]
    return (np.cumsum(sizes) - sizes)[run] + step, starts[run] + step, owner


def _deal_suffixes(rows: list[tuple], length: int, parts: int, hashing: RangeHash) -> list[tuple]:
    """The suffixes of some runs as runs of their own, in groups by their strings."""
    doc, key, starts, ends, texts = zip(*rows)
    counts = np.array([len(s) for s in starts])
    starts, ends = (np.concatenate(x).astype(np.int64) for x in (starts, ends))
    at, start, owner = _suffixes(starts, ends, counts, length)
    doc, key = np.array(doc)[owner], np.array(key)[owner]
    data = np.frombuffer(b"".join(texts), np.uint8)
    part = hashing.of(hashing.sums(data), at, at + length) % np.uint64(parts)
    strings = np.zeros((len(at), -(-length // 8) * 8), np.uint8)
    strings[:, :length] = data[at[:, None] + np.arange(length)]
    words = strings.view(np.uint64).T
    order = np.lexsort((doc, *words))
    new = _groups(*words[:, order])
    told = np.zeros(len(at), bool)
    told[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    # What is settled needs no bytes and can go anywhere, so it is spread by document.
    group = np.where(told, -1 - (key.view(np.uint64) % np.uint64(parts)).astype(np.int64), _BY_STRING | part.astype(np.int64))
    order = np.lexsort((start, key, group))
    cuts = np.flatnonzero(_groups(group[order], key[order]))
    out = []
    for own in np.split(order, cuts[1:]) if len(order) else []:
        k, text = own[0], b"" if told[own[0]] else strings[own, :length].tobytes()
        out.append((int(group[k]), int(doc[k]), int(key[k]), start[own], start[own] + length, text))
    return out


def _send_bytes(length: int, parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the runs that need a closer look, by bucket."""
        hashing = RangeHash()
        for batch in batches:
            rows, large, size = [], [], 0
            columns = (batch[c].to_pylist() for c in ("doc", "key", "data", "answers"))
            for doc, key, data, answers in zip(*columns):
                for a in answers or ():
                    if a["open"]:
                        text = b"".join(data[s:e] for s, e in zip(a["starts"], a["ends"]))
                        if a["bucket"] >= 0:
                            rows.append((a["bucket"], doc, key, a["starts"], a["ends"], text))
                            continue
                        large.append((doc, key, a["starts"], a["ends"], text))
                        size += len(text)
                        if size >= BLOCK_BYTES:
                            yield _sent(_deal_suffixes(large, length, parts, hashing))
                            large, size = [], 0
            if large:
                rows += _deal_suffixes(large, length, parts, hashing)
            yield _sent(rows)

    return send


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "doc", "key", "starts", "ends", "data"]
    )


def _ranges(key: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Repeated suffixes as answers; neighbouring ones become one range."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = _groups(key)
    new[1:] |= start[1:] > start[:-1] + 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key))[: len(first)] - 1
    none = np.zeros(len(first), np.int64)
    return _answers(none, key[first], none > 0, start[first], start[last] + length)


def _sort_suffixes(length: int):
    def sort(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, _ = utf8(table["data"].combine_chunks())
        lists = [table[c].combine_chunks() for c in ("starts", "ends")]
        counts = np.diff(lists[0].offsets.to_numpy())
        starts, ends = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        if table["bucket"][0].as_py() < 0:
            return _ranges(np.repeat(table["key"].to_numpy(), counts), starts, length)
        at, start, owner = _suffixes(starts, ends, counts, length)
        doc = table["doc"].to_numpy()[owner]
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        words = np.zeros(len(data), np.uint64)
        for k in range(8):
            words = words << np.uint64(8) | padded[k : k + len(data)]
        group, left = np.zeros(len(at), np.int64), np.arange(len(at))
        for depth in [*range(0, length - 8, 8), length - 8] if length >= 8 else []:
            value = words[at[left] + depth]
            order = np.lexsort((value, group))
            new = _groups(group[order], value[order])
            number = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            own = doc[left[order]]
            several = np.minimum.reduceat(own, first) < np.maximum.reduceat(own, first) if len(first) else new
            stays = several[number]
            left, group = left[order[stays]], number[stays]
        new = _groups(group)
        least = np.minimum.reduceat(doc[left], np.flatnonzero(new)) if len(left) else doc[:0]
        hit = left[doc[left] > least[np.cumsum(new) - 1]]
        key, start = table["key"].to_numpy()[owner[hit]], start[hit]
        return _ranges(key, start, length)

    return sort


def _without(data: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for text, *answers in zip(data.to_pylist(), one.to_pylist(), two.to_pylist()):
        ranges = sorted(
            r for a in answers for x in a or () if not x["open"] for r in zip(x["starts"], x["ends"])
        )
        parts, end, runs = [], 0, 0
        for start, stop in ranges:
            if start > end or not runs:
                parts.append(text[end:start])
                runs += 1
            end = max(end, stop)
        kept.append(b"".join(parts) + text[end:])
        removed.append(len(text) - len(kept[-1]))
        spans.append(runs)
    columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "removed", "spans"])


def remove_repeats(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", length: int = LENGTH, task_runs: int = TASK_RUNS
) -> DataFrame:
    """One row per document: its id, ``bytes`` (the length of its text in UTF-8),
    ``removed`` bytes, ``spans`` (runs of removed bytes) and ``kept``, the rest.

    Strings are judged on the input, so what is removed doesn't depend on other
    removals; ``kept`` may end within a character. A null text is empty. Documents
    without an id neither lose nor remove anything, and those that share an id
    don't count as different. ``length`` is 8 to 250 bytes.
    """
    if not 8 <= length <= 250:
        raise ValueError("length must be 8 to 250 bytes")
    data = F.coalesce(text, F.lit("")).cast("binary")
    rows = docs.select(F.col(doc).cast("long").alias("doc"), data.alias("data"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    buckets = int(size // BUCKET_BYTES) + 8
    # All later steps read this one shuffle.
    texts = rows.select("doc", F.xxhash64("doc", "data").alias("key"), "data").repartition("key")
    runs = texts.mapInArrow(_cut_runs(length, buckets), _RUNS)
    answers = runs.groupBy("bucket").applyInArrow(_sort_runs(length, task_runs), _ANSWER)
    answer = F.collect_list(F.struct("bucket", "open", "starts", "ends"))
    told = texts.join(answers.groupBy("key").agg(answer.alias("answers")), "key", "left")
    looked = (
        told.select("doc", "key", "data", "answers")
        .mapInArrow(_send_bytes(length, 16 * buckets), "bucket long, doc long, key long, starts array<int>, ends array<int>, data binary")
        .groupBy("bucket")
        .applyInArrow(_sort_suffixes(length), _ANSWER)
    )
    full = told.join(looked.groupBy("key").agg(answer.alias("closer")), "key", "left")
    cut = F.arrow_udf(_without, "kept binary, removed long, spans long")
    out = full.select(
        "doc",
        F.octet_length("data").cast("long").alias("bytes"),
        cut("data", "answers", "closer").alias("out"),
    )
    return out.select(F.col("doc").alias(doc), "bytes", "out.removed", "out.spans", "out.kept")
