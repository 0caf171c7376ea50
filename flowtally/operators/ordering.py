"""Sorting and row numbering without funnelling rows through one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every row
into a single task. :func:`number_rows` instead range-partitions and sorts the
rows in parallel, records each row's place inside its partition, counts the
rows of every partition (a table with one row per partition) and adds the
running count of earlier partitions. Only that per-partition table, whose size
is bounded by the number of partitions, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.storage import reliable_checkpoint

# Helper columns of the range-partitioned numbering: a row's id from
# monotonically_increasing_id (partition index in the high bits, place in the
# partition in the low ROW_BITS bits) and its partition index.
ROW_ID = "_rid"
PART_ID = "_part"
_N = "_n"
_START = "_start"
_GROUP_START = "_group_start"
ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ``name`` in the total order ``order``.

    With ``partition_by`` the number restarts at 1 in each group; the groups
    are ordered first, so each group is a contiguous run of the global order
    and its numbers are the global ones minus the group's first. The first
    place of a group is carried across partitions like the numbering itself,
    with no join on the group key, so a group holding most rows is spread over
    many tasks like any other range.
    """
    keys = [F.col(c).asc() for c in partition_by] + list(order)
    tagged = df.orderBy(*keys).withColumn(ROW_ID, F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged).withColumn(PART_ID, F.shiftright(F.col(ROW_ID), ROW_BITS))
    earlier = Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)
    aggs = [F.count(F.lit(1)).alias(_N)]
    if partition_by:
        aggs.append(F.max_by(F.struct(*partition_by), ROW_ID).alias("_last_group"))
    counts = tagged.groupBy(PART_ID).agg(*aggs)
    carried = [F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_START)]
    if partition_by:
        carried.append(F.last("_last_group", ignorenulls=True).over(earlier).alias("_carry_group"))
    starts = counts.select(PART_ID, *carried)
    low_bits = F.col(ROW_ID).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    out = tagged.join(F.broadcast(starts), PART_ID).withColumn(
        name, (F.col(_START) + low_bits + F.lit(1)).cast("bigint")
    )
    if not partition_by:
        return out.drop(ROW_ID, PART_ID, _START)

    # A row opens its group when the row before it (the previous partition's
    # last row for a partition's first) belongs to another group.
    inside = Window.partitionBy(PART_ID).orderBy(ROW_ID)
    group = F.struct(*partition_by)
    prev_group = F.when(F.row_number().over(inside) == 1, F.col("_carry_group")).otherwise(
        F.lag(group).over(inside)
    )
    opens = prev_group.isNull() | ~prev_group.eqNullSafe(group)
    marked = out.withColumn("_opens", opens)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    marked = reliable_checkpoint(
        marked.withColumn("_open_at", F.max(F.when(F.col("_opens"), F.col(name))).over(running))
    )
    opened = marked.groupBy(PART_ID).agg(F.max(F.when(F.col("_opens"), F.col(name))).alias("_o"))
    carry_open = opened.select(PART_ID, F.max("_o").over(earlier).alias(_GROUP_START))
    numbered = marked.join(F.broadcast(carry_open), PART_ID).withColumn(
        name, F.col(name) - F.coalesce(F.col("_open_at"), F.col(_GROUP_START)) + F.lit(1)
    )
    return numbered.drop(ROW_ID, PART_ID, _START, "_carry_group", "_opens", "_open_at", _GROUP_START)


def by_total_desc(total: str = "total_flow", key: str = "phone", up: str | None = "up_flow"):
    """Ranking order: total descending, then key ascending, then up ascending."""
    order = [F.col(total).desc(), F.col(key).asc()]
    if up:
        order.append(F.col(up).asc())
    return order


def sort_by_key(df: DataFrame, key: str = "phone", name: str = "position") -> DataFrame:
    """Number rows by ``key`` ascending (binary, i.e. code point, order)."""
    return number_rows(df, [F.col(key).asc()], name)


def sort_by_total(
    df: DataFrame,
    total: str = "total_flow",
    key: str = "phone",
    up: str = "up_flow",
    name: str = "position",
) -> DataFrame:
    """Number rows by total descending, then key, then up; ties are never merged."""
    return number_rows(df, by_total_desc(total, key, up), name)


def sort_by_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Label positioned lines ``<file_name>-<offset>`` and number them by file
    name, then numeric offset, then full path."""
    labelled = df.withColumn("label", F.concat_ws("-", "file_name", F.col("offset").cast("string")))
    return number_rows(
        labelled,
        [F.col("file_name").asc(), F.col("offset").asc(), F.col("file_path").asc()],
        name,
    )
