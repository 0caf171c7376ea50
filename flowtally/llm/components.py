"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.storage import reliable_checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that has
    a link to another one.

    Each round hangs the larger neighbours of every node on its smallest one, then
    the smaller neighbours; the links shrink to one star per component. The
    smallest neighbour is found by partial aggregation, and the joins hold only
    links, so a node with very many of them is no bottleneck.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    down = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = reliable_checkpoint(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # Larger neighbours of a node go to its smallest neighbour or itself.
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours of a node, and the node, go to the smallest of them.
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        down = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
        down = reliable_checkpoint(down.where("a != b").distinct())
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
