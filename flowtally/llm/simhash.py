"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, one vote of all word shingles for each. Two
documents are near duplicates if their fingerprints differ in few bits;
everything reachable over such links is one group.

Links are found between different fingerprints only, so copies cost nothing.
Fingerprints that differ in at most ``radius`` bits agree on at least ``keep``
of ``radius + keep`` blocks of bits. Each choice of ``keep`` blocks therefore
deals them into shards, and every link lies within some shard. A shard is a
BK-tree: the children of a node are keyed by their distance to it, and a search
follows only keys within the radius. Large shards are split into trees of
bounded size, each visited by the whole shard. Tasks emit only as many links as
connect what they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.components import connected_components
from flowtally.storage import reliable_checkpoint

#: Words in a shingle.
SHINGLE_WORDS = 4

#: Bits in which the fingerprints of near duplicates may differ.
RADIUS = 4

#: Fingerprints in one tree.
TREE_SIZE = 4096

#: Shingles whose bits are counted at a time.
_COUNTED = 65_536


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a long.

    Words are separated by ASCII white space, with A-Z in lower case. Every run of
    ``shingle_words`` words, joined by blanks, is hashed (XXH64, seed 42); a text of
    fewer words is one shingle. A bit is set if more than half of the hashes have
    it. A text without words, null included, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for column in batches:
            out = np.zeros(len(column), np.uint64)
            for row, value in enumerate(column):
                words = (value.as_py() or b"").lower().split()
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                size = min(shingle_words, len(words))
                count = len(words) - size + 1
                starts = np.concatenate([[0], ends[: count - 1] + 1]).tolist()
                spans = zip(starts, ends[size - 1 :].tolist())
                hashes = (xxh64_intdigest(joined[a:b], 42) for a, b in spans)
                hashes = np.fromiter(hashes, np.uint64, count).astype("<u8")
                votes = np.zeros(64, np.int64)
                for k in range(0, count, _COUNTED):
                    part = hashes[k : k + _COUNTED].view(np.uint8).reshape(-1, 8)
                    votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                out[row] = np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0]
            yield pa.array(out.view(np.int64))

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _block_masks(radius: int, keep: int) -> list[int]:
    """The bits of every choice of ``keep`` out of ``radius + keep`` blocks."""
    edges = [round(64 * i / (radius + keep)) for i in range(radius + keep + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, keep)]


class Tree:
    """A BK-tree of 64-bit numbers under the Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def near(self, value: int, radius: int) -> list[int]:
        """The members within ``radius`` of ``value``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            if children:
                for key in range(max(1, distance - radius), distance + radius + 1):
                    if key in children:
                        open_nodes.append(children[key])
        return found


def _shard_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, parents = None, Tree(), {}

        def root(x: int) -> int:
            while (up := parents.setdefault(x, x)) != x:
                parents[x] = x = parents[up]
            return x

        for batch in batches:
            a, b = [], []
            columns = (batch[c].to_pylist() for c in ("choice", "shared", "part", "member", "fingerprint"))
            for choice, shared, part, member, value in zip(*columns):
                if shard != (choice, shared, part):
                    shard, tree, parents = (choice, shared, part), Tree(), {}
                unsigned = value & 0xFFFFFFFFFFFFFFFF
                for other in tree.near(unsigned, radius):
                    x, y = root(unsigned), root(other)
                    if x != y:
                        parents[x] = y
                        a.append(value)
                        b.append(other - (1 << 64) if other >> 63 else other)
                if member:
                    tree.add(unsigned)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def fingerprint_links(
    fingerprints: DataFrame,
    column: str,
    radius: int = RADIUS,
    keep: int = 2,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints within ``radius``
    bits of each other: same components as all such pairs, but far fewer rows.

    ``keep`` sets the bits that the members of a shard share, ``64 * keep /
    (radius + keep)``; 2 suits up to some hundred million fingerprints, 3 more.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(radius, keep)]
    choices = F.array(*[F.lit(m).cast("long") for m in masks])
    dealt = (
        fingerprints.select(F.col(column).alias("fingerprint"))
        .distinct()
        .select("fingerprint", F.posexplode(choices).alias("choice", "mask"))
        .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    )
    shards = dealt.groupBy("choice", "shared").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size)
    own = F.pmod(F.xxhash64("fingerprint"), trees).cast("int")
    placed = (
        dealt.join(shards, ["choice", "shared"])
        .withColumn("own", own)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("own"))))
        .select("choice", "shared", "part", (F.col("part") == F.col("own")).alias("member"), "fingerprint")
    )
    ordered = placed.repartition("choice", "shared", "part").sortWithinPartitions(
        "choice", "shared", "part", F.desc("member")
    )
    return ordered.mapInArrow(_shard_links(radius), "a long, b long")


def _least_of_groups(prints: DataFrame, value: str, radius: int) -> DataFrame:
    """``fingerprint`` and ``least``, the smallest ``value`` in its group."""
    firsts = prints.groupBy("fingerprint").agg(F.min(value).alias("first"))
    links = fingerprint_links(firsts, "fingerprint", radius)
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    linked = firsts.join(roots, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first").alias("least"))
    least = linked.join(groups, "root").select("fingerprint", "least")
    return reliable_checkpoint(
        firsts.join(least, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("least"))
    )


def near_duplicates(
    docs: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id of its group.

    A null id never names a group unless the group has no other. Rows with the same
    id are separate documents.
    """
    prints = reliable_checkpoint(
        docs.select(F.col(doc).alias("doc"), simhash(text, shingle_words).alias("fingerprint"))
    )
    return prints.join(_least_of_groups(prints, "doc", radius), "fingerprint").select(
        F.col("doc").alias(doc), "fingerprint", F.col("least").alias("component_id")
    )


def one_of_each_group(
    docs: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the
    smallest id. Columns stay as they are.

    Documents without an id come last, so one of them stays only if its group has no
    other. Of different texts under the smallest id, one stays.
    """
    mark = F.xxhash64(text)
    place = F.struct(F.col(doc).isNull().alias("unnamed"), F.col(doc).alias("doc"), mark.alias("mark"))
    prints = reliable_checkpoint(docs.select(place.alias("place"), simhash(text, shingle_words).alias("fingerprint")))
    kept = _least_of_groups(prints, "place", radius).select("least.doc", "least.mark").distinct()
    same = docs[doc].eqNullSafe(kept["doc"]) & (F.xxhash64(docs[text]) == kept["mark"])
    return docs.join(kept, same, "left_semi").dropDuplicates([doc, text])
