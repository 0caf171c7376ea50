"""How subscribers move from site to site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.ordering import number_rows
from flowtally.operators.sessions import SESSION_GAP_MS, number_sessions
from flowtally.plans.subscribers import full_records
from flowtally.storage import reliable_checkpoint


def frequent_paths(
    visits: DataFrame, visitor: str, place: str, time_ms: str, least: int = 2, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Unbroken runs of two or more places that at least ``least`` visitors pass in a session.

    Returns ``path`` (the places joined by tabs), ``visitors`` and the ``sessions`` that
    hold it. Repeated rows count once, and so does a place that directly follows itself.
    Rows without a visitor, place or time are left out.

    A path can only be frequent if it is so without its first and without its last place.
    So paths grow by one place in each pass, from two frequent ones that overlap; all
    others are dropped on the way, and the passes end with the longest frequent path.
    Visits are matched by their place in the order of all visits, so even a session with
    most of them is spread over many tasks.
    """
    rows = visits.select(
        F.col(visitor).alias("who"), F.col(time_ms).alias("ms"), F.col(place).alias("place")
    ).dropna().distinct()
    numbered = number_sessions(rows, "who", "ms", gap_ms, then_by="place")
    moves = numbered.where(~F.col("place").eqNullSafe(F.col("_before")))
    steps = number_rows(
        moves.select("who", "place", "ms", F.col("_session").alias("session")),
        [F.col("session"), F.col("ms"), F.col("place")],
        "n",
    ).drop("ms")
    # Paths of one place, each with the number of its first visit.
    found = reliable_checkpoint(steps.select("who", "session", "n", F.col("place").alias("path"), "place"))
    results = []
    while True:
        following = found.select(
            "session", (F.col("n") - 1).alias("n"), F.col("place").alias("next")
        )
        longer = found.join(following, ["session", "n"]).select(
            "who", "session", "n", F.concat_ws("\t", "path", "next").alias("path"), F.col("next").alias("place")
        )
        longer = reliable_checkpoint(longer)
        # A session has one visitor, so sessions are counted first.
        once = longer.groupBy("path", "session").agg(F.first("who").alias("who"))
        counts = once.groupBy("path").agg(
            F.count_distinct("who").alias("visitors"), F.count(F.lit(1)).alias("sessions")
        )
        frequent = reliable_checkpoint(counts.where(F.col("visitors") >= least))
        results.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, results)
        found = reliable_checkpoint(longer.join(frequent.select("path"), "path", "left_semi"))


def frequent_host_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences of hosts that two or more phones visit one after another in a session."""
    visits = full_records(spark, tables).select("phone", "ms", "host")
    return frequent_paths(visits, "phone", "host", "ms").withColumnRenamed("visitors", "phones")
