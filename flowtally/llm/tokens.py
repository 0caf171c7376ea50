"""Byte-level BPE token ids of texts, and the bytes of ids.

The tiktoken library does the merging, with a rank file given by path. The
file is read on the driver and travels with the task code, so executors need
no copy. Long texts are cut into pieces first, only where no token can span
the cut, so that neither the split pattern nor the merging ever meets an
unbounded input; the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.arrays import slices

#: Splits a text into the parts that are merged separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 50_000

#: No part spans these places: before a blank or line end that follows a visible
#: character, and between a letter and a digit or a mark of punctuation.
_SAFE_CUT = regex.compile(
    r"(?<=[^\s\p{C}])(?=[ \n])|(?<=[a-zA-Z一-鿿])(?=[0-9.,;:!?、。，])"
)

#: White space that the library's search would hold too many places for.
_LONG_BLANK = regex.compile(r"\p{White_Space}{10000,}+")

#: Texts that are decoded at a time.
_DECODED = 512

#: The largest rank file that is sent to the tasks.
MOST_RANK_BYTES = 64_000_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and a number."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            content = f.read(MOST_RANK_BYTES + 1)
    else:
        size, content = spark.read.format("binaryFile").load(path).select("length", "content").first()
    if len(content) > MOST_RANK_BYTES:
        raise ValueError(f"{path} has more than {MOST_RANK_BYTES} bytes")
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that encode separately."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _encoder(ranks: dict[bytes, int], pattern: str):
    """A function from a text to arrays of its ids."""
    import tiktoken

    def encoding(pattern: str):
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    split, whole = encoding(pattern), encoding(r"[\s\S]+")

    def encoded(text: str) -> Iterator[np.ndarray]:
        start = 0
        for blank in _LONG_BLANK.finditer(text):
            # A run of white space is one part, but for its last character if
            # something visible follows.
            end = blank.end() - (blank.end() < len(text))
            for part in pieces(text[start : blank.start()]):
                yield split.encode_to_numpy(part, disallowed_special=())
            yield whole.encode_to_numpy(text[blank.start() : end], disallowed_special=())
            start = end
        for part in pieces(text[start:]):
            yield split.encode_to_numpy(part, disallowed_special=())

    return encoded


def _id_lists(column: pa.Array, encoded) -> pa.ListArray:
    """The ids of each text of a column."""
    values, ends = [], [0]
    for text in column:
        own = list(encoded(text.as_py() or ""))
        values += own
        ends.append(ends[-1] + sum(map(len, own)))
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode(text: str | Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of ``text``. Null and empty texts have none. Strings that
    look like special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = _encoder(ranks, pattern)
        for column in slices(batches):
            yield _id_lists(column, encoded)

    return ids(F.col(text) if isinstance(text, str) else text)


def encode_and_verify(text: str | Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of ``ids``, as from :func:`encode`, and ``exact``: whether they decode to
    the same text. One Python step does both, so a task holds the vocabulary once."""

    @F.arrow_udf("ids array<int>, exact boolean")
    def verified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded, table = _encoder(ranks, pattern), _token_table(ranks)
        for column in slices(batches):
            ids = _id_lists(column, encoded)
            parts = [_token_bytes(ids.slice(k, _DECODED), table) for k in range(0, len(ids), _DECODED)]
            own = pc.fill_null(column, "").cast(pa.binary())
            exact = pc.equal(pa.concat_arrays(parts), own) if parts else pa.array([], pa.bool_())
            yield pa.StructArray.from_arrays([ids, exact], ["ids", "exact"])

    return verified(F.col(text) if isinstance(text, str) else text)


def _token_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each id."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _token_bytes(column: pa.ListArray, table: pa.Array) -> pa.Array:
    """The joined bytes of each row's ids."""
    data = table.take(column.flatten())
    if not len(data):
        return pa.array([b""] * len(column), pa.binary())
    starts = np.frombuffer(data.buffers()[1], np.int64)[: len(data) + 1]
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.concatenate([[0], np.cumsum(lengths)])
    offsets = pa.py_buffer(starts[rows].astype(np.int64))
    out = pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, data.buffers()[2]])
    return out.cast(pa.binary())


def decode(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; they need not be valid UTF-8. Null
    gives no bytes; an id without a token fails."""

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _token_table(ranks)
        for column in (c.slice(k, _DECODED) for c in batches for k in range(0, len(c), _DECODED)):
            yield _token_bytes(column, table)

    return joined(F.coalesce(ids, F.array().cast("array<int>")))
