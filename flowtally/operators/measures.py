"""Traffic measures: per-record totals and per-key sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions import fields as X


def add_total(
    df: DataFrame, up: str = "up_flow", down: str = "down_flow", total: str = "total_flow"
) -> DataFrame:
    """Add ``total = up + down``; a result outside 64 bits fails the query."""
    return df.withColumn(total, X.checked_add(F.col(up), F.col(down), total))


def sum_by_key(
    df: DataFrame,
    key: str | Sequence[str] = "phone",
    up: str = "up_flow",
    down: str = "down_flow",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key with summed ``up`` and ``down`` and their total.

    The aggregation is a hash aggregate with a partial (map-side) step, so a
    key that holds a large share of all lines is pre-summed in every input
    task before the shuffle and never gathers its rows in one place. Overflow
    fails the query. ``extra`` adds further aggregate columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.groupBy(*keys).agg(
        X.checked_sum(up).alias(up), X.checked_sum(down).alias(down), *extra
    )
    return add_total(out, up, down)
