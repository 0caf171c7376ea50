"""Usage sessions: a phone's records split wherever it was silent for longer
than a gap.

A window over the records of each phone would put every record of the busiest phone
in one task. Where only the sessions are wanted, records close in time are summed
before they meet. Where each record is to get its session's number, they are
range-partitioned on (phone, time), so a busy phone spreads over many tasks; each
task compares a record with the one before it, the first record of a partition
borrows the last record of the previous partition from a table with one row per
partition, and session numbers are a running count of session starts built the same
way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.ordering import PART_ID, ROW_ID, ROW_BITS
from flowtally.storage import reliable_checkpoint

SESSION_GAP_MS = 30 * 60 * 1000


def number_sessions(
    df: DataFrame, key: str, time_ms: str, gap_ms: int = SESSION_GAP_MS, then_by: str | None = None
) -> DataFrame:
    """Each record of ``df`` with its session's number ``_session``, unique over all keys.

    Records of a key at the same time are ordered by ``then_by``, if given; ``_before``
    is then the value of ``then_by`` in the session's record before, null for the first.
    """
    order = [F.col(c).asc() for c in (key, time_ms, then_by) if c]
    tagged = df.orderBy(*order).withColumn(ROW_ID, F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged).withColumn(PART_ID, F.shiftright(F.col(ROW_ID), ROW_BITS))

    # Last record of every partition, and for each partition the last record
    # of the nearest earlier non-empty one.
    record = F.struct(
        F.col(key).alias("k"), F.col(time_ms).alias("t"), (F.col(then_by) if then_by else F.lit(None)).alias("v")
    )
    ends = tagged.groupBy(PART_ID).agg(F.max_by(record, F.col(ROW_ID)).alias("_end"))
    before = Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(PART_ID, F.last("_end", ignorenulls=True).over(before).alias("_carry"))

    inside = Window.partitionBy(PART_ID).orderBy(ROW_ID)
    with_prev = tagged.join(F.broadcast(carry), PART_ID, "left").withColumn(
        "_prev", F.coalesce(F.lag(record).over(inside), F.col("_carry"))
    )
    starts = with_prev.withColumn(
        "_start",
        (
            F.col("_prev").isNull()
            | ~F.col("_prev.k").eqNullSafe(F.col(key))
            | ((F.col(time_ms) - F.col("_prev.t")) > F.lit(gap_ms))
        ).cast("long"),
    )

    # Session number: running count of starts in the global order.
    per_part = starts.groupBy(PART_ID).agg(F.sum("_start").alias("_s"))
    offsets = per_part.select(
        PART_ID, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0")
    )
    running = Window.partitionBy(PART_ID).orderBy(ROW_ID).rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.join(F.broadcast(offsets), PART_ID).withColumn(
        "_session", F.col("_s0") + F.sum("_start").over(running)
    )
    ahead = [F.when(F.col("_start") == 0, F.col("_prev.v")).alias("_before")] if then_by else []
    return numbered.select(*df.columns, "_session", *ahead)


def sessionize(
    df: DataFrame,
    key: str = "phone",
    time_ms: str = "record_ms",
    gap_ms: int = SESSION_GAP_MS,
    measures: Sequence[str] = ("up_flow", "down_flow"),
) -> DataFrame:
    """One row per session: ``key, session_start, session_end, lines`` and the
    summed ``measures``. A gap longer than ``gap_ms`` starts a new session; a
    gap of exactly ``gap_ms`` does not. Times are epoch milliseconds.

    Records in the same stretch of ``gap_ms`` are never in different sessions, so each
    task sums them first. What meets for a key is a row for each stretch with records:
    few, even for the busiest key.
    """
    time = F.col(time_ms)
    stretches = df.groupBy(key, (time - F.pmod(time, F.lit(max(gap_ms, 1)))).alias("_stretch")).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(m).alias(m) for m in measures],
    )
    # The sort, the windows and what follows each hold a partition in memory. With their
    # number given, Spark doesn't merge partitions up to its target size.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = stretches.repartition(partitions, key)
    in_order = Window.partitionBy(key).orderBy("_stretch")
    silent = (F.col("_first") - F.lag("_last").over(in_order)) > F.lit(gap_ms)
    starts = stretches.withColumn("_start", F.coalesce(silent, F.lag("lines").over(in_order).isNull()))
    numbered = starts.withColumn("_session", F.count_if("_start").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.timestamp_millis(F.min("_first")).alias("session_start"),
        F.timestamp_millis(F.max("_last")).alias("session_end"),
        F.sum("lines").alias("lines"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
    ).drop("_session")
