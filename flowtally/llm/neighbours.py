"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own centroids, and a pair of centroids
is a cell. A query takes the cells in the order of the summed distances of its
halves, from a heap, until they hold a learned share of all vectors; the vectors
in them are ranked by their true inner product.

Cells are packed into blocks of bounded size (a cell with very many vectors has
several), and a query goes once to each block in which it visits a cell. A task
holds one block at a time and streams queries past it, so neither a frequent
vector nor a large table needs more memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 8192

#: Queries that are compared with a block at once.
_QUERIES = 256


@dataclass(frozen=True)
class Fit:
    """How the index is learned: from about ``sample`` vectors, with about
    ``cell`` vectors in a cell and at most ``centroids`` for a half. The share
    of vectors that a query visits is what ``recall`` takes in the sample."""

    sample: int = 10_000
    cell: int = 200
    centroids: int = 256
    recall: float = 0.95


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    centres = np.unique(points, axis=0)
    centres = np.random.default_rng(0).permutation(centres)[:count].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    share: float = 1.0
    sizes: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        cut = self.first.shape[1]
        a, b = _nearest(vectors[:, :cut], self.first), _nearest(vectors[:, cut:], self.second)
        return a * len(self.second) + b

    def visited(self, query: np.ndarray) -> list[int]:
        """The query's cells, nearest first, until they hold its share of vectors."""
        cut = self.first.shape[1]
        halves = ((query[:cut], self.first), (query[cut:], self.second))
        near = [((c**2).sum(axis=1) - 2 * c @ half) for half, c in halves]
        a, b = (np.argsort(d, kind="stable") for d in near)
        da, db = near[0][a].tolist(), near[1][b].tolist()
        a, b, wanted, out = a.tolist(), b.tolist(), self.share * self.sizes.sum(), []
        heap, reached = [(da[0] + db[0], 0, 0)], [0] * len(a)
        # Row i of the sorted pairs is open up to column reached[i].
        while heap and wanted > 0:
            _, i, j = heapq.heappop(heap)
            cell = a[i] * len(b) + b[j]
            if self.sizes[cell]:
                out.append(cell)
                wanted -= self.sizes[cell]
            reached[i] = j + 1
            if j + 1 < len(b):
                heapq.heappush(heap, (da[i] + db[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (da[i + 1] + db[0], i + 1, 0))
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length, only finite components, and one
    that isn't zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == dimensions) & ~odd & F.exists(vector, lambda x: x != 0)


def learn_index(vectors: DataFrame, id: str, vector: str, count: int, fit: Fit) -> MultiIndex:
    """Centroids and the visited share, from a sample that depends only on the rows."""
    limit = int(min(1.0, fit.sample / count) * (1 << 30))
    chosen = vectors.where(F.pmod(F.xxhash64(id, vector), F.lit(1 << 30)) <= limit)
    sample = chosen.orderBy(id, vector).limit(2 * fit.sample).select(vector).toArrow()
    points = _matrix(sample[vector].combine_chunks()) if len(sample) else np.zeros((1, 2))
    cut = points.shape[1] // 2
    size = int(np.clip(round((count / fit.cell) ** 0.5), 1, fit.centroids))
    index = MultiIndex(_centroids(points[:, :cut], size), _centroids(points[:, cut:], size))
    index.sizes = np.bincount(index.cells(points), minlength=len(index.first) * len(index.second))
    # How far does a query go until it has met its neighbours?
    cells, needed = index.cells(points), []
    for k in range(0, len(points), max(1, len(points) // 200)):
        scores = points @ points[k]
        scores[k] = -np.inf
        order = index.visited(points[k])
        place = np.zeros(len(index.sizes))
        place[order] = np.cumsum(index.sizes[order]) / len(points)
        needed.append(place[cells[np.argsort(-scores)[:20]]])
    index.share = float(np.quantile(np.concatenate(needed), fit.recall))
    return index


def _placed(index: MultiIndex, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks of each cell."""
    parts = np.maximum(1, -(-index.sizes // block))
    first, filled, at = np.zeros(len(parts), np.int64), 0, 0
    for cell, size in enumerate(index.sizes.tolist()):
        if filled and filled + size > block:
            at, filled = at + 1, 0
        first[cell] = at
        filled += size
        if parts[cell] > 1:
            at, filled = at + int(parts[cell]), 0
    return first, parts


def _search(neighbours: int):
    def best(members: tuple, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, vectors, cells = members
        queries, own = np.stack([r[1] for r in rows]), np.array([r[0] for r in rows])
        scores = queries @ vectors.T
        for k, (_, _, visited) in enumerate(rows):
            scores[k, ~np.isin(cells, visited)] = -np.inf
        scores[own[:, None] == ids] = -np.inf
        least = np.full(len(rows), -np.inf)
        if len(ids) > neighbours:
            least = np.partition(scores, -neighbours, axis=1)[:, -neighbours]
        # Products of a matrix may round differently from place to place. So near
        # ties stay, and each pair's product is summed again in one fixed order.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        q, v = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
        exact = np.zeros(len(q))
        for d in range(vectors.shape[1]):
            exact += queries[q, d] * vectors[v, d]
        order = np.lexsort((ids[v], -exact, q))
        starts = np.searchsorted(q[order], np.arange(len(rows)))
        order = order[np.arange(len(order)) - starts[q[order]] < neighbours]
        columns = [pa.array(own[q[order]]), pa.array(ids[v[order]]), pa.array(exact[order])]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "found", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come block by block, each block's vectors before its queries.
        block, parts, members, waiting = None, [], None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"])
            blocks, is_query = batch["block"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            cells = batch["cells"]
            change = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for low, high in zip([0, *change.tolist()], [*change.tolist(), len(ids)]):
                if blocks[low] != block:
                    if waiting:
                        yield from best(members, waiting)
                    block, parts, members, waiting = blocks[low], [], None, []
                if not is_query[low]:
                    own = cells[low:high].flatten().to_numpy()
                    parts.append((ids[low:high], vectors[low:high], own))
                    continue
                if members is None and parts:
                    members = tuple(np.concatenate(x) for x in zip(*parts))
                for k in range(low, high) if parts else ():
                    waiting.append((ids[k], vectors[k], cells[k].values.to_numpy()))
                    if len(waiting) == _QUERIES:
                        yield from best(members, waiting)
                        waiting = []
        if waiting:
            yield from best(members, waiting)

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    neighbours: int = 20,
    fit: Fit = Fit(),
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id and ``score`` (the inner
    product in double precision) for each row for which ``queries`` is true.

    Neighbours are other rows' vectors, largest product first, ties to the smaller
    id. Rows without an id, and vectors that are null, zero, of an unusual length or
    hold a null or non-finite component take no part. Rows that share an id are one
    query and never neighbours of each other.
    """
    named = vectors.select(
        F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks")
    ).where("id is not null and vector is not null")
    common = named.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    named = named.where(usable(F.col("vector"), common["n"] if common else 0))
    count = named.count()
    result = "query_id long, found long, score double"
    if not count or common["n"] < 2:
        empty = named.sparkSession.createDataFrame([], result + ", rank int")
        return empty.select("query_id", "rank", F.col("found").alias(id), "score")
    index = learn_index(named, "id", "vector", count, fit)

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(column)).astype(np.int32))

    members = named.select("id", "vector", cell_of("vector").alias("cell"))
    sizes = members.groupBy("cell").count().collect()
    index.sizes = np.zeros(len(index.sizes), np.int64)
    index.sizes[[r["cell"] for r in sizes]] = [r["count"] for r in sizes]
    first, parts = _placed(index, BLOCK)

    @F.arrow_udf("int")
    def block_of(cells: pa.Array, salts: pa.Array) -> pa.Array:
        own = cells.to_numpy()
        return pa.array((first[own] + salts.to_numpy() % parts[own]).astype(np.int32))

    @F.arrow_udf("array<struct<block:int,cells:array<int>>>")
    def visits(column: pa.Array) -> pa.Array:
        out = []
        for query in _matrix(column):
            blocks: dict[int, list[int]] = {}
            for cell in index.visited(query):
                for part in range(parts[cell]):
                    blocks.setdefault(int(first[cell]) + part, []).append(cell)
            out.append([{"block": b, "cells": c} for b, c in blocks.items()])
        kind = pa.struct([("block", pa.int32()), ("cells", pa.list_(pa.int32()))])
        return pa.array(out, pa.list_(kind))

    salt = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    stored = members.select(
        block_of("cell", salt).alias("block"), F.lit(False).alias("is_query"), "id", "vector", F.array("cell").alias("cells")
    )
    asked = named.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select("id", "vector", F.explode(visits("vector")).alias("visit")).select(
        "visit.block", F.lit(True).alias("is_query"), "id", "vector", "visit.cells"
    )
    ordered = stored.union(asked).repartition("block").sortWithinPartitions("block", "is_query")
    found = ordered.mapInArrow(_search(neighbours), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("found").alias(id), "score")
