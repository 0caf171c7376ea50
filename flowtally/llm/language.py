"""Labels the language of every word, and from that of a whole text.

The model is a linear-chain conditional random field over words. Its features
are a word's beginnings and endings, the letter groups inside it, and the word
itself (the lexicon). It learns from labelled documents: stretches of different
ones are joined, so that the transitions tell how rarely a text changes its
language. A text's words are labelled by forward-backward in stretches; the
mean probabilities decide the text's language, and their value is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm.arrays import BLOCK_BYTES, RangeHash, blocks, runs, slices, utf8
from flowtally.llm.crf import Crf, Features
from flowtally.storage import reliable_checkpoint

#: The label of a text without letters.
UNKNOWN = "und"

#: Words that are labelled together.
STRETCH = 64

#: Bits of a feature's number.
FEATURE_BITS = 17

# Letters in UTF-8 after lower-casing: a-z, and everything beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class Sample:
    """Bounds of what the model learns from: different texts of each language,
    characters from the start of each, characters of all together, and stretches of
    words. With many languages, each text's share of all characters gets smaller."""

    documents: int = 400
    characters: int = 50_000
    all_characters: int = 100_000_000
    stretches: int = 6_000


def _numbers(values: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of values; each kind of feature is spread by itself."""
    spread = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * kind)
    return (spread >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _features(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashing: RangeHash) -> Features:
    out: Features = [(_numbers(hashing.of(hashing.sums(text), starts, ends), 9), None)]
    first, last = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for n in range(4):
        inside = starts + n < ends
        first = first << 8 | np.where(inside, text[np.minimum(starts + n, ends - 1)], 0)
        last = last << 8 | np.where(inside, text[np.maximum(ends - 1 - n, starts)], 0)
        out += [(_numbers(first, n), None), (_numbers(last, 4 + n), None)]
    groups = np.maximum(ends - starts - 2, 0)
    owners = np.repeat(np.arange(len(starts)), groups)
    at = np.arange(len(owners)) - np.repeat(np.cumsum(groups) - groups, groups) + starts[owners]
    letters = text.astype(np.int64)
    inner = letters[at] << 16 | letters[at + 1] << 8 | letters[at + 2]
    return out + [(_numbers(inner, 8), owners)]


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8(pc.utf8_lower(column.cast(pa.large_string())))


@dataclass
class LanguageModel:
    languages: list[str]
    crf: Crf

    def shares(self, column: pa.Array, hashing: RangeHash) -> np.ndarray:
        """The mean probability of each language over each text's words."""
        data, offsets = _read(column)
        out = np.zeros((len(column), len(self.languages)))
        # With many languages the tables of a block get wide, so blocks get smaller.
        for low, high in blocks(offsets, BLOCK_BYTES * 50 // max(50, len(self.languages))):
            text = data[offsets[low] : offsets[high]]
            starts, ends, rows = runs(_LETTER[text], offsets[low : high + 1] - offsets[low])
            if not len(starts):
                continue
            counts = np.bincount(rows, minlength=high - low)
            scores = self.crf.scores(_features(text, starts, ends, hashing), len(starts))
            chances = self.crf.marginals(scores, _stretches(counts))
            filled = np.flatnonzero(counts)
            begins = (np.cumsum(counts) - counts)[filled]
            sums = np.add.reduceat(chances, begins, axis=0, dtype=np.float64)
            out[low + filled] = sums / counts[filled, None]
        return out


def _stretches(counts: np.ndarray) -> np.ndarray:
    """Lengths of the stretches that texts of so many words are cut into."""
    parts = -(-counts // STRETCH)
    out = np.full(parts.sum(), STRETCH)
    filled = parts > 0
    out[np.cumsum(parts)[filled] - 1] = (counts - (parts - 1) * STRETCH)[filled]
    return out


def has_letters(text: str | Column) -> Column:
    """Whether a text has a letter of any script; null for a null text."""
    return F.rlike(text, F.lit(r"\p{L}"))


def learn_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    where: Column | None = None,
    sample: Sample = Sample(),
) -> LanguageModel | None:
    """A model from the labelled rows of ``docs`` that fulfil ``where``; None if
    there are none. Every language is learned, from its first texts by their hash,
    so the sample depends only on the rows' content."""
    rows = docs.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.lit(True if where is None else where).alias("use")
    ).where("use and lang is not null").where(has_letters("text"))
    rows = rows.withColumn("place", F.xxhash64("text"))
    # Copies of a text are one, and only hashes are ranked.
    places = reliable_checkpoint(rows.select("lang", "place").distinct())
    counts = places.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # Hashes are spread evenly. The lowest ones, up to where twice as many as needed are
    # expected, hold the first texts; so no task ranks all hashes of a frequent language.
    limit = F.lit(-(2.0**63)) + F.lit(2.0**64 * 2 * sample.documents) / F.col("n")
    low = places.join(F.broadcast(counts), "lang").where(F.col("place") <= limit)
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    last = reliable_checkpoint(
        ranked.where(F.col("rank") <= sample.documents).groupBy("lang").agg(F.max("place").alias("last"))
    )
    share = sample.all_characters // max(1, last.count() * sample.documents)
    chosen = rows.join(F.broadcast(last), "lang").where("place <= last")
    start = F.substring("text", 1, max(1, min(sample.characters, share))).alias("text")
    texts = chosen.select("place", "lang", start).distinct().orderBy("place", "lang").toArrow()
    if not texts.num_rows:
        return None
    learned = texts["text"].cast(pa.large_string()).combine_chunks()
    return fit_languages(learned, texts["lang"].to_pylist(), sample.stretches)


def fit_languages(texts: pa.Array, langs: list[str], stretches: int = 6_000) -> LanguageModel | None:
    """A model from texts and their languages."""
    data, offsets = _read(texts)
    starts, ends, rows = runs(_LETTER[data], offsets)
    if not len(starts):
        return None
    known = sorted({langs[r] for r in np.unique(rows).tolist()})
    truth = np.array([known.index(x) if x in known else 0 for x in langs])[rows]
    of_language = [np.flatnonzero(truth == k) for k in range(len(known))]
    random, hashing, batches = np.random.default_rng(0), RangeHash(), []
    for _ in range(max(1, stretches // 100)):
        words = []
        for _ in range(100):
            # One to three pieces of texts make a stretch.
            cuts = np.sort(random.integers(0, STRETCH + 1, random.integers(0, 3)))
            for length in np.diff(cuts, prepend=0, append=STRETCH):
                own = of_language[random.integers(len(known))]
                words.append(own[(random.integers(len(own)) + np.arange(length)) % len(own)])
        chosen = np.concatenate(words)
        features = _features(data, starts[chosen], ends[chosen], hashing)
        batches.append((features, truth[chosen], np.full(100, STRETCH)))
    return LanguageModel(known, Crf(len(known), 1 << FEATURE_BITS).fit(batches, rounds=3))


def language(text: str | Column, model: LanguageModel | None) -> Column:
    """``lang`` and ``score`` (0 to 1) of a text. A null text or one without
    letters is ``und`` with score 0, as is every text without a model."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double")
    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashing, names = RangeHash(), np.array(model.languages, object)
        for column in slices(batches):
            shares = model.shares(column, hashing)
            columns = [pa.array(names[shares.argmax(axis=1)], pa.string()), pa.array(shares.max(axis=1).clip(0, 1))]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    # Not marked as repeatable, or a filter on the result would label each text twice.
    return F.when(has_letters(text), labels.asNondeterministic()(text)).otherwise(unknown)
