"""Token ids of a corpus as compact binary files, for training runs to stream.

Texts are encoded with the tokenizers library. The ids of all documents, in order
of document id, form one long sequence, written as Huffman codes: frequent ids take
fewer bits. A folder of such files holds

* ``codebook``: the bits that each id's code has. The codes are canonical: they
  follow from these lengths alone.
* ``documents``: one row per document, in ascending order over the part files: its
  number of ids, its codes, and where every ``BLOCK``-th id starts in them, in bits.
  From there on, decoding needs nothing that comes before, so all blocks of many
  documents are decoded side by side, with one table lookup for each id.

Both are Parquet, so they can be written to and read from any store that Spark knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.arrays import slices, utf8
from flowtally.storage import scratch_folder

#: Ids between two places where decoding can start.
BLOCK = 256

#: The most bits that a code has, unless there are too many ids for that.
CODE_BITS = 18

#: The most different ids; all of them, with their counts, fit on the driver.
MOST_IDS = 1 << 24

#: The largest tokenizer file that is sent to the tasks.
MOST_TOKENIZER_BYTES = 64_000_000

#: Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000

#: Bytes of ids or codes that are turned into arrays at a time.
PART_BYTES = 1 << 21

# Kinds of bytes: white space, ASCII letters, other visible ASCII characters, first
# bytes of two-byte characters (none of which is white space), and what follows them.
_OTHER, _BLANK, _LETTER, _MARK, _FIRST, _NEXT = range(6)


def _kind(byte: int) -> int:
    if chr(byte).isspace() and 9 <= byte <= 32 and not 28 <= byte <= 31:
        return _BLANK
    if 33 <= byte < 127:
        return _LETTER if chr(byte).isalpha() else _MARK
    return _FIRST if 0xC3 <= byte < 0xE0 else _NEXT if 0x80 <= byte < 0xC0 else _OTHER


_KINDS = bytes(map(_kind, range(256)))

# Neighbours, as eight times the first one's kind and the second one's, between which a
# word starts: 1 for always, 2 if the first byte ends a two-byte character.
_STARTS = bytearray(256)
_STARTS[8 * _LETTER + _BLANK] = _STARTS[8 * _MARK + _BLANK] = _STARTS[8 * _LETTER + _MARK] = 1
_STARTS[8 * _NEXT + _BLANK] = 2


# ------------------------------------------------------------------- encoding


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: places that no token spans. These are the starts of texts,
    of white space after a visible character, and of ASCII marks and digits after an
    ASCII letter."""
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    found = np.frombuffer(bytearray(pairs.tobytes().translate(_STARTS)), np.uint8)
    unsure = np.flatnonzero(found == 2)
    found[unsure[kinds[unsure - 1] != _FIRST]] = 0
    starts = np.concatenate([[False], found.view(np.int8) > 0])
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class _Encoder:
    """Encodes texts word by word, and each different word once."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        whole = Tokenizer.from_str(tokenizer)
        self._model, self._cut = whole.model, whole.pre_tokenizer
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[bytes, list[int]] = {}

    def _learn(self, words: list[bytes]) -> None:
        plain, tokenize, known = [], self._model.tokenize, self._known
        for word in words:
            text = word.decode()
            # A line end before letters is a part of its own.
            letters = text.removeprefix("\n") if len(text) > 1 else text
            if letters.removeprefix(" ").isalpha():
                plain.append((word, letters))
            else:
                known[word] = self._ids(text)
        if plain:
            line_end = self._ids("\n")
            # Letters after at most one blank are merged as one part. The library
            # writes their bytes as characters; that of a line end is Ċ.
            [(spelled, _)] = self._bytes.pre_tokenize_str("\n".join(letters for _, letters in plain))
            for (word, _), part in zip(plain, spelled.split("Ċ")):
                ids = [t.id for t in tokenize(part)]
                known[word] = line_end + ids if word[0] == 10 else ids

    def _ids(self, text: str) -> list[int]:
        return [t.id for part, _ in self._cut.pre_tokenize_str(text) for t in self._model.tokenize(part)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        starts = _words(data, offsets)
        ends = pa.py_buffer(np.append(starts, len(data)))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(data)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        self._learn([w for w in distinct if w not in self._known])
        ids = pa.array([self._known[w] for w in distinct], pa.list_(pa.int32())).take(coded.indices)
        sums = np.concatenate([[0], np.cumsum(np.diff(ids.offsets.to_numpy()), dtype=np.int64)])
        return ids.flatten().to_numpy(), np.diff(sums[np.searchsorted(starts, offsets)])


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer's JSON file; tasks need no copy of it. It has to be
    byte-level, with the pattern that such tokenizers split texts by."""
    from tokenizers import Tokenizer, pre_tokenizers

    with open(path, encoding="utf-8") as f:
        content = f.read(MOST_TOKENIZER_BYTES + 1)
    if len(content) > MOST_TOKENIZER_BYTES:
        raise ValueError(f"{path} is longer than {MOST_TOKENIZER_BYTES} characters")
    read = Tokenizer.from_str(content)
    cut = read.pre_tokenizer
    if not isinstance(cut, pre_tokenizers.ByteLevel) or cut.add_prefix_space or not cut.use_regex or read.normalizer:
        raise ValueError(f"{path} is no byte-level tokenizer with the usual split pattern")
    return content


def _joined(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Rows of ids as binary values of little-endian 32-bit numbers."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * 4
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), data]).cast(pa.binary())


def token_ids(text: str | Column, tokenizer: str, end: int | None = None) -> Column:
    """The ids of ``text`` as little-endian 32-bit numbers in one binary value, with
    the id ``end`` after them. Null and empty texts have only that one. Strings that
    look like special tokens are ordinary text."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer)
        for column in slices(batches):
            found, counts = encoder.encode(column)
            if end is not None:
                found = np.insert(found, np.cumsum(counts), end)
                counts = counts + 1
            yield _joined(found, counts)

    return ids(F.col(text) if isinstance(text, str) else text)


# -------------------------------------------------------------------- codebook


class Codebook(NamedTuple):
    """Ids, ordered by the length of their codes, then by id; and these lengths."""

    ids: np.ndarray
    bits: np.ndarray

    @property
    def longest(self) -> int:
        return int(self.bits[-1]) if len(self.bits) else 0

    def codes(self) -> np.ndarray:
        """Each id's code: the code before it, plus one, filled up to its length."""
        steps = np.int64(1) << (self.longest - self.bits)
        return (np.cumsum(steps) - steps) >> (self.longest - self.bits)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for all ``longest`` next bits that there can be."""
        times = np.int64(1) << (self.longest - self.bits)
        # A single id has half of the codes.
        spare = (0, (1 << self.longest) - int(times.sum()))
        return np.pad(np.repeat(self.ids, times), spare), np.pad(np.repeat(self.bits, times), spare)


def codebook(ids: np.ndarray, counts: np.ndarray, most: int = CODE_BITS) -> Codebook:
    """The code lengths, up to ``most``, with which all ids take the fewest bits.

    Package-merge: ids are sorted by count, and pairs of the items of one level
    compete with the ids again on the next. How many ids are among the items used
    on each level says how long their codes are.
    """
    order = np.lexsort((ids, counts))
    ids, counts = ids[order], counts[order].astype(np.float64)
    n = len(ids)
    if n < 2:
        return Codebook(ids, np.ones(n, np.int64))
    most = max(most, int(n - 1).bit_length())
    levels = [counts[:0]]
    for _ in range(most - 1):
        items = np.sort(np.concatenate([counts, levels[-1]]))
        levels.append(items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1))
    bits, used = np.zeros(n, np.int64), 2 * n - 2
    for pairs in reversed(levels):
        order = np.argsort(np.concatenate([counts, pairs]), kind="stable")
        packed = int((order[:used] >= n).sum())
        bits[: used - packed] += 1
        used = 2 * packed
    order = np.lexsort((ids, bits))
    return Codebook(ids[order], bits[order])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for column in slices(b["ids"] for b in batches):
        data, _ = utf8(column)
        own = np.bincount(data.view("<u4"), minlength=len(total))
        own[: len(total)] += total
        total = own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])


# ----------------------------------------------------------------------- codes


def _pack(codes: np.ndarray, bits: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Codes written one after the other, each at its own bit. Every 32-bit word holds
    the start of a code, unless it lies between two documents."""
    out = np.zeros(size // 32 + 2, np.uint64)
    if len(codes):
        word = at >> 5
        value = codes.astype(np.uint64) << (64 - (at & 31) - bits).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        # No two codes share a bit, so adding them is joining them.
        out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").view(np.uint8)


def _encode_codes(book: Codebook):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(int(book.ids.max(initial=0)) + 1, np.int64)
        place[book.ids] = np.arange(len(book.ids))
        codes = book.codes()
        for batch in batches:
            done = 0
            for column in slices(iter([batch["ids"]]), PART_BYTES):
                data, offsets = utf8(column)
                ids = place[data.view("<u4")]
                bits = book.bits[ids]
                ends, first = np.concatenate([[0], np.cumsum(bits)]), offsets // 4
                # Each document starts at a whole byte.
                sizes = (np.diff(ends[first]) + 7) // 8
                starts = np.concatenate([[0], np.cumsum(sizes)])
                counts = np.diff(first)
                shift = np.repeat(starts[:-1] * 8 - ends[first[:-1]], counts)
                packed = _pack(codes[ids], bits, ends[:-1] + shift, int(starts[-1]) * 8)
                written = pa.Array.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(starts), pa.py_buffer(packed)]
                )
                blocks = -(-counts // BLOCK)
                every = np.concatenate([[0], np.cumsum(blocks)])
                own = np.arange(every[-1]) - np.repeat(every[:-1], blocks)
                from_id = np.repeat(first[:-1], blocks)
                marks = ends[from_id + own * BLOCK] - ends[from_id]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(column)),
                        pa.array(counts),
                        written.cast(pa.binary()),
                        pa.ListArray.from_arrays(pa.array(every, pa.int32()), pa.array(marks)),
                    ],
                    ["doc_id", "n_ids", "codes", "marks"],
                )
                done += len(column)

    return coded


def _decode_codes(book: Codebook):
    @F.arrow_udf("binary")
    def ids(codes: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        to_id, to_bits = book.table()
        longest = np.int64(book.longest)
        for written, marks, n_ids in codes:
            done = 0
            for column in slices(iter([written]), PART_BYTES):
                data, offsets = utf8(column)
                counts = n_ids.slice(done, len(column)).to_numpy()
                starts = marks.slice(done, len(column))
                done += len(column)
                # The next 32 bits from each byte on.
                padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
                ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
                blocks = -(-counts // BLOCK)
                at = starts.flatten().to_numpy() + np.repeat(offsets[:-1] * 8, blocks)
                first = np.concatenate([[0], np.cumsum(counts)])
                own = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                into = np.repeat(first[:-1], blocks) + own * BLOCK
                left = np.minimum(np.repeat(first[1:], blocks) - into, BLOCK)
                # Longest blocks first, so that those still running stay in front.
                order = np.argsort(-left, kind="stable")
                at, into, left = at[order], into[order], left[order]
                out = np.zeros(first[-1], np.uint32)
                for step in range(int(left[0]) if len(left) else 0):
                    if left[len(at) - 1] <= step:
                        running = int(np.searchsorted(-left, -step))
                        at, into = at[:running], into[:running]
                    code = (ahead[at >> 3] >> (32 - longest - (at & 7))) & ((1 << longest) - 1)
                    out[into + step] = to_id[code]
                    at = at + to_bits[code]
                yield _joined(out, counts)

    return ids


# ----------------------------------------------------------------------- files


def _running(counts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many ids come before each row of a partition."""
    total = 0
    for column in counts:
        own = column.to_numpy()
        yield pa.array(total + np.cumsum(own) - own)
        total += int(own.sum())


def write_ids(docs: DataFrame, path: str, doc: str = "doc_id", ids: str = "ids") -> None:
    """Writes the ids of all documents to the new folder ``path``.

    ``ids`` is a column made by :func:`token_ids`; null counts as no ids. Document ids
    are whole numbers; a null one comes first, and rows with the same one are ordered
    by their codes. ``docs`` is read several times, so it should be a written table.
    An empty one gives files without rows.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc).cast("long").alias("doc_id"), F.coalesce(ids, F.lit(b"")).alias("ids")
    )
    found = rows.select("ids").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counted = found.limit(MOST_IDS + 1).toArrow()
    if len(counted) > MOST_IDS:
        raise ValueError(f"there are more than {MOST_IDS} different ids")
    book = codebook(counted["id"].to_numpy(), counted["count"].to_numpy())
    lengths = pa.table({"id": pa.array(book.ids, pa.int64()), "bits": pa.array(book.bits, pa.int64())})
    spark.createDataFrame(lengths).coalesce(1).write.parquet(f"{path}/codebook")

    # Document ids that cut the corpus into parts of about the same number of rows.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] if shares else None
    cut = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.size(F.filter(cut, lambda c: c < F.col("doc_id")))
    before = F.arrow_udf(_running, "long")
    (
        rows.mapInArrow(_encode_codes(book), "doc_id long, n_ids long, codes binary, marks array<long>")
        .repartitionById(parts, part)
        .sortWithinPartitions("doc_id", "codes")
        .select(F.spark_partition_id().alias("part"), before("n_ids").alias("before"), "*")
        .write.parquet(f"{path}/documents")
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Reads back what :func:`write_ids` wrote: ``doc_id``, ``start`` (the ids of all
    documents before it), ``n_ids`` and ``ids``."""
    lengths = spark.read.parquet(f"{path}/codebook").toArrow()
    order = np.lexsort((lengths["id"].to_numpy(), lengths["bits"].to_numpy()))
    book = Codebook(lengths["id"].to_numpy()[order], lengths["bits"].to_numpy()[order])
    rows = spark.read.parquet(f"{path}/documents")
    # One row for each part that was written.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    starts = sizes.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id",
        (F.col("_start") + F.col("before")).alias("start"),
        "n_ids",
        _decode_codes(book)("codes", "marks", "n_ids").alias("ids"),
    )


def write_texts(
    docs: DataFrame, path: str, tokenizer: str, end: int | None = None, doc: str = "doc_id", text: str = "text"
) -> None:
    """Encodes texts and writes their ids to the new folder ``path``. The ids are kept
    in the session's scratch folder meanwhile, so each text is encoded once."""
    spark = docs.sparkSession
    encoded = scratch_folder(spark, "token-ids")
    ids = token_ids(text, tokenizer, end).alias("ids")
    docs.select(F.col(doc).alias("doc_id"), ids).write.option("compression", "zstd").parquet(encoded)
    write_ids(spark.read.parquet(encoded), path)
