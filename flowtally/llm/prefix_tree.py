"""The tree of all beginnings of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so the tree shows what a
training run could share: a prefix that many conversations have needs to be processed
once. Each node is a sequence of turns; its parent is the sequence without the last.

Subtree totals come from parallel tree contraction, whose number of joins grows with
the logarithm of the tree's size, however deep it is. Each round

* rakes the leaves: their totals are known, and are added to their parents;
* compresses chains: of nodes with a single child, those are taken out that are no
  neighbours of each other. What they hold moves to the parent, and the child hangs
  there from now on.

Once nothing is left, the nodes that were taken out get their totals from the children
they had, in the opposite order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.storage import reliable_checkpoint

_KEY_BYTES = 16


def _chained(turns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A key of each beginning of a sequence of turns, and the length of its last text.
    The empty one comes first."""
    for column in turns:
        flat = column.flatten()
        roles, texts = (pc.fill_null(flat.field(k), "") for k in (0, 1))
        lengths = iter(pc.utf8_length(texts).to_pylist())
        parts = zip(roles.cast(pa.large_binary()).to_pylist(), texts.cast(pa.large_binary()).to_pylist())
        keys, chars, ends = [], [], [0]
        for count in pc.fill_null(pc.list_value_length(column), 0).to_pylist():
            chain = hashlib.blake2b(digest_size=_KEY_BYTES)
            keys.append(chain.digest())
            chars.append(0)
            for _ in range(count):
                for part in next(parts):
                    chain.update(len(part).to_bytes(8) + part)
                keys.append(chain.digest())
                chars.append(next(lengths))
            ends.append(len(keys))
        nodes = pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(chars, pa.int64())], ["node", "chars"])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), nodes)


def beginnings(conversations: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each conversation and number of turns, from 0 to all: ``conv_id``,
    ``depth``, ``node`` (equal for equal turns), ``parent`` (the node of one turn less),
    ``chars`` of the last text, and ``whole`` where there are no more turns.

    ``turns`` is an array of structs of a role and a text, in order. A null or empty
    array is a conversation without turns; a null role or text counts as empty. The
    result is written to the session's shared folder, so it can be read several times.
    """
    keys = F.arrow_udf(_chained, "array<struct<node: binary, chars: long>>")
    chains = conversations.select(F.col(conversation).alias("conv_id"), keys(turns).alias("_keys"))
    rows = chains.select("conv_id", "_keys", F.posexplode("_keys").alias("depth", "_key"))
    return reliable_checkpoint(
        rows.select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "_key.node",
            F.get("_keys", F.col("depth") - 1)["node"].alias("parent"),
            "_key.chars",
            (F.col("depth") == F.size("_keys") - 1).alias("whole"),
        )
    )


def _children(nodes: DataFrame) -> DataFrame:
    """How many children each parent has, and one of them."""
    own = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node"))
    return own.agg(F.count(F.lit(1)).alias("children"), F.min("node").alias("child"))


def _rake(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves, whose sums are totals, and the rest with the leaves' sums added."""
    marked = reliable_checkpoint(nodes.join(_children(nodes), "node", "left"))
    leaves = marked.where(F.col("children").isNull()).select(nodes.columns)
    sums = leaves.groupBy(F.col("parent").alias("node")).agg(F.sum("leaves").alias("_l"), F.sum("saved").alias("_s"))
    rest = marked.where(F.col("children").isNotNull()).join(sums, "node", "left")
    return leaves, rest.select("node", "parent", *_added())


def _added() -> list:
    return [
        (F.col(total) + F.coalesce(more, F.lit(0))).alias(total) for total, more in (("leaves", "_l"), ("saved", "_s"))
    ]


def _compress(nodes: DataFrame, round_: int) -> tuple[DataFrame, DataFrame]:
    """The nodes taken out of chains, with the child of each, and the nodes that stay."""
    nodes = reliable_checkpoint(nodes)

    def rank(node: str):
        return F.xxhash64(node, F.lit(round_))

    # Of neighbours, only the one of lowest rank can go.
    out = reliable_checkpoint(
        nodes.join(_children(nodes).where(F.col("children") == 1), "node")
        .where(F.col("parent").isNotNull() & (rank("node") < rank("parent")) & (rank("node") < rank("child")))
        .select("node", "parent", "child", "leaves", "saved")
    )
    none = F.lit(None)
    changes = (
        out.select("node", F.lit(True).alias("_out"), none.cast("binary").alias("_p"), none.cast("long").alias("_l"), none.cast("long").alias("_s"))
        .union(out.select("child", none, "parent", none, none))
        .union(out.select("parent", none, none, "leaves", "saved"))
        .groupBy("node")
        .agg(F.max("_out").alias("_out"), F.max("_p").alias("_p"), F.sum("_l").alias("_l"), F.sum("_s").alias("_s"))
    )
    stay = nodes.join(changes, "node", "left").where(F.col("_out").isNull())
    return out, stay.select("node", F.coalesce("_p", "parent").alias("parent"), *_added())


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node``, and the sums of ``leaves`` and ``saved`` over its subtree."""
    columns = ["node", "leaves", "saved"]
    raked, taken = [], []
    while not nodes.isEmpty():
        leaves, rest = _rake(nodes)
        out, nodes = _compress(rest, len(raked))
        raked.append(leaves.select(columns))
        taken.append(out)
    totals = None
    for leaves, out in zip(reversed(raked), reversed(taken)):
        if totals is not None and not out.isEmpty():
            child = totals.select(F.col("node").alias("child"), F.col("leaves").alias("_l"), F.col("saved").alias("_s"))
            totals = totals.union(reliable_checkpoint(out.join(child, "child").select("node", *_added())))
        totals = leaves if totals is None else totals.union(leaves)
    return totals


def prefix_tree(rows: DataFrame) -> DataFrame:
    """One row for each node of the tree, from the rows of :func:`beginnings`.

    ``node``; ``conv_id``, the smallest of its conversations; ``depth``;
    ``parent_conv_id``, the same of its parent (null at the root); ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree; and
    ``saved``, the characters that sharing spares there: those of each node's last text,
    for every conversation but one. Without conversations there are no nodes.
    """
    found = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"),
    )
    found = reliable_checkpoint(found)
    nodes = found.join(_children(found).drop("child"), "node", "left")
    nodes = reliable_checkpoint(nodes.withColumn("children", F.coalesce("children", F.lit(0))))
    if nodes.isEmpty():
        totals = nodes.select("node", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    else:
        leaf = (F.col("children") == 0).cast("long")
        saved = (F.col("n_convs") - 1) * F.col("chars")
        totals = _subtree_totals(nodes.select("node", "parent", leaf.alias("leaves"), saved.alias("saved")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(parents, "parent", "left").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        "saved",
    )


def digest_members(rows: DataFrame, group: str = "node", member: str = "conv_id") -> DataFrame:
    """``group``, and the SHA-256 digest of its members, in ascending order, joined by
    commas. Members are numbers; null is none.

    A digest is computed from its start to its end, so a group goes through one task;
    its members are joined to long texts before that, and only one is held at a time.
    """
    names = [group, "_first", "_joined"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch[group])
            ends = [0, *runs.run_ends.to_pylist()]
            texts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), batch[member].cast(pa.string()))
            firsts = batch[member].take(pa.array(ends[:-1], pa.int64()))
            yield pa.RecordBatch.from_arrays([runs.values, firsts, pc.binary_join(texts, ",")], names)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, text in zip(batch[group].to_pylist(), batch["_joined"].to_pylist()):
                if key == last:
                    digest.update(b",")
                elif last is not None:
                    done.append((last, digest.hexdigest()))
                if key != last:
                    last, digest = key, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], [group, "digest"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], [group, "digest"])

    ranges = rows.select(group, F.col(member).cast("long").alias(member)).dropna().repartitionByRange(member)
    parts = ranges.sortWithinPartitions(group, member).mapInArrow(joined, f"{group} binary, _first long, _joined string")
    return parts.repartition(group).sortWithinPartitions(group, "_first").mapInArrow(digested, f"{group} binary, digest string")
