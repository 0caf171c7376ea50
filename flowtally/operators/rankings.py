"""Rank-based reports over a per-phone summary: top lists, shared ranks,
running shares and exact percentiles.

All of them avoid a window over the whole table: row numbers come from the
range-partitioned :func:`~flowtally.operators.ordering.number_rows`, and top-k
lists use an ordered limit (each task keeps its own top k before the merge).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.ordering import (
    PART_ID,
    ROW_ID,
    ROW_BITS,
    by_total_desc,
)
from flowtally.storage import reliable_checkpoint


def top_by_total(df: DataFrame, k: int = 10, name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest total, ties settled by phone, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own
    top ``k`` and only those reach the final merge.
    """
    top = df.orderBy(*by_total_desc(up=None)).limit(k)
    w = Window.orderBy(*by_total_desc(up=None))
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def top_by_total_per_group(
    df: DataFrame, group: str, k: int = 5, name: str = "rank"
) -> DataFrame:
    """The ``k`` heaviest rows of every ``group``, numbered 1..k within it.

    The filter on ``row_number`` lets Spark insert a partial window-group limit
    before the shuffle, so each task sends at most ``k`` rows per group even
    when one group holds most of the rows.
    """
    w = Window.partitionBy(group).orderBy(*by_total_desc(up=None))
    return (
        df.withColumn(name, F.row_number().over(w).cast("int"))
        .where(F.col(name) <= k)
    )


def shared_ranks(df: DataFrame, total: str = "total_flow", key: str = "phone") -> DataFrame:
    """Add ``rank`` (1 + rows with a larger total) and ``dense_rank``
    (1 + distinct larger totals). Equal totals share both.

    One range sort by (total descending, key); every row compares its total
    with the row before it (the first row of a partition borrows the last total
    of the previous one). A row that starts a new total starts a tie group:
    its place is the group's rank and the running count of starts is the dense
    rank, both carried across partitions through tables with one row per
    partition. No join on the total, so a total shared by very many rows (zero,
    say) never lands in one task.
    """
    tagged = df.orderBy(*by_total_desc(total, key, up=None)).withColumn(
        ROW_ID, F.monotonically_increasing_id()
    )
    tagged = reliable_checkpoint(tagged).withColumn(PART_ID, F.shiftright(F.col(ROW_ID), ROW_BITS))
    earlier = Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy(PART_ID).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(total, ROW_ID).alias("_last_total")
    )
    carries = parts.select(
        PART_ID,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.last("_last_total", ignorenulls=True).over(earlier).alias("_carry_total"),
    )
    inside = Window.partitionBy(PART_ID).orderBy(ROW_ID)
    low_bits = F.col(ROW_ID).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    prev = F.lag(total).over(inside)
    first_in_part = F.row_number().over(inside) == 1
    marked = tagged.join(F.broadcast(carries), PART_ID).select(
        "*",
        (F.col("_n0") + low_bits + 1).alias("_pos"),
        F.when(first_in_part, F.col("_carry_total")).otherwise(prev).alias("_prev_total"),
    )
    marked = marked.withColumn(
        "_starts",
        F.col("_prev_total").isNull() | (F.col("_prev_total") != F.col(total)),
    )
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn(
        "_starts_so_far", F.sum(F.col("_starts").cast("long")).over(running)
    ).withColumn(
        "_last_start", F.max(F.when(F.col("_starts"), F.col("_pos"))).over(running)
    )
    marked = reliable_checkpoint(marked)
    starts = marked.groupBy(PART_ID).agg(
        F.sum(F.col("_starts").cast("long")).alias("_s"),
        F.max(F.when(F.col("_starts"), F.col("_pos"))).alias("_max_start"),
    )
    offsets = starts.select(
        PART_ID,
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
        F.max("_max_start").over(earlier).alias("_start0"),
    )
    out = marked.join(F.broadcast(offsets), PART_ID).select(
        *df.columns,
        F.coalesce(F.col("_last_start"), F.col("_start0")).cast("bigint").alias("rank"),
        (F.col("_s0") + F.col("_starts_so_far")).cast("bigint").alias("dense_rank"),
    )
    return out


def running_share(
    df: DataFrame,
    total: str = "total_flow",
    position: str = "position",
    cumulative: str = "cumulative_flow",
    share: str = "cumulative_share",
) -> DataFrame:
    """Number rows by the ranking order and add the running sum of ``total``
    and its share of the grand total (null when the grand total is zero).

    Each range partition is summed on its own; the per-partition sums form a
    table with one row per partition from which the offsets come.
    """
    order = by_total_desc(total, up=None)
    tagged = df.orderBy(*order).withColumn(ROW_ID, F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged).withColumn(PART_ID, F.shiftright(F.col(ROW_ID), ROW_BITS))
    parts = tagged.groupBy(PART_ID).agg(F.count(F.lit(1)).alias("_n"), F.sum(total).alias("_s"))
    earlier = Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = parts.select(
        PART_ID,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
        F.sum("_s").over(everything).alias("_grand"),
    )
    within = Window.partitionBy(PART_ID).orderBy(ROW_ID).rowsBetween(Window.unboundedPreceding, 0)
    low_bits = F.col(ROW_ID).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    out = (
        tagged.join(F.broadcast(starts), PART_ID)
        .withColumn(position, (F.col("_n0") + low_bits + 1).cast("bigint"))
        .withColumn(cumulative, (F.col("_s0") + F.sum(total).over(within)).cast("bigint"))
        .withColumn(
            share,
            F.when(F.col("_grand") != 0, F.col(cumulative) / F.col("_grand")).cast("double"),
        )
    )
    return out.drop(ROW_ID, PART_ID, "_n0", "_s0", "_grand")


def nearest_rank_percentiles(
    df: DataFrame, quantiles: Sequence[str], total: str = "total_flow"
) -> DataFrame:
    """Nearest-rank percentiles: the k-th smallest ``total`` with k = ceil(q * N).

    ``quantiles`` are decimal strings so that ``q * N`` is computed exactly.
    No rows when ``df`` is empty.
    """
    # One row per distinct total, so a total that most rows share is one row too.
    counts = df.groupBy(total).agg(F.count(F.lit(1)).alias("_c"))
    tagged = counts.orderBy(total).withColumn(PART_ID, F.spark_partition_id())
    tagged = reliable_checkpoint(tagged)
    parts = tagged.groupBy(PART_ID).agg(F.sum("_c").alias("_s"))
    earlier = Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        PART_ID,
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_s").over(Window.partitionBy()).alias("_n"),
    )
    within = Window.partitionBy(PART_ID).orderBy(total).rowsBetween(Window.unboundedPreceding, 0)
    ranked = tagged.join(F.broadcast(starts), PART_ID).withColumn(
        "_last", F.col("_before") + F.sum("_c").over(within)
    )
    wanted = F.array(*[F.lit(Decimal(q)).cast("decimal(10,4)") for q in quantiles])
    here = F.filter(
        wanted,
        lambda q: F.greatest(F.ceil(q * F.col("_n")), F.lit(1)).between(
            F.col("_last") - F.col("_c") + 1, F.col("_last")
        ),
    )
    return ranked.select(F.explode(here).alias("q"), F.col(total)).withColumn("q", F.col("q").cast("double"))
