"""Bounded-memory summaries: frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(
    df: DataFrame, key: str, min_share: float, error: float, count: str = "records"
) -> DataFrame:
    """Items whose share of all rows may be at least ``min_share``.

    Every item with count >= ``min_share`` * n is returned; no item with count
    below (``min_share`` - ``error``) * n is; and ``count`` estimates an item's
    count with absolute error at most ``error`` * n. Nulls don't count as items.

    Spark's frequent-items sketch is merged across tasks. It errs by at most 3.5 n
    divided by the items it tracks, which is set to an eighth of ``error``.
    """
    tracked = 1 << math.ceil(math.log2(28 / error))
    most = math.ceil(1 / (min_share - error)) + 1
    items = df.select(F.col(key).cast("string").alias("item"))
    sketch = items.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"),
    )
    found = sketch.select("n", F.inline("top").alias("item", "count")).where("item is not null")
    return found.where(F.col("count") >= (min_share - error / 2) * F.col("n")).select(
        F.col("item").alias(key), F.col("count").cast("bigint").alias(count)
    )
