"""Tables built a piece at a time: per-day totals and a merged totals table.

``build_daily_totals`` adds or recomputes single days of per-phone totals.
Each run writes its days under ``day=D/run=R`` and then commits them; the
table is, per day, the most recently committed run. Recomputing a day
therefore replaces only that day, processing days in any order or twice
gives the same table, and after a stop the days not yet committed are simply
built by the next run.

``merge_into_totals`` keeps a per-phone totals table: it is seeded from
earlier summaries and each new batch of log lines is merged by phone
(existing phones updated, new ones inserted). Every merge writes a new
version and commits it together with the batch name, so merging a batch
again is a no-op and a failed merge leaves the current version in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators import measures as M
from flowtally.operators import records as REC
from flowtally.sinks import commits as C
from flowtally.storage import path_exists, reliable_checkpoint, set_aside, subfolders

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DAY_COMMITS = "day date, run string, committed_at timestamp"
DAILY_SCHEMA = "phone string, up_flow bigint, down_flow bigint, total_flow bigint, day date, run string"


def file_day(source_file: str = "source_file"):
    """UTC date written after ``log_`` in a log file's name (the cut time), else null."""
    return X.name_date(F.col(source_file), "log_")


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per day of file and phone: summed up and down and their total."""
    recs = REC.parse_traffic_log(lines.withColumn("day", file_day()), keep=["day"])
    return M.sum_by_key(recs, key=["day", "phone"])


def build_daily_totals(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    days: Iterable | None = None,
) -> list:
    """Build the given ``days`` (dates, ``None`` for lines without a dated file
    name) into ``table``; without ``days``, build every day not yet committed.
    Returns the days built.

    The log is read once: the per-day totals are aggregated and kept, and the
    days they hold (a short list) come from that small table.
    """
    table = table.rstrip("/")
    day = file_day()
    if days is None:
        done = [r.day for r in C.commits(spark, table, DAY_COMMITS).select("day").distinct().collect()]
        dated = [d for d in done if d is not None]
        wanted = ~day.isin(dated) if dated else F.lit(True)
        wanted = (wanted & day.isNotNull()) | (day.isNull() if None not in done else F.lit(False))
    else:
        todo = list(days)
        wanted = F.lit(False)
        for d in todo:
            wanted = wanted | (day.isNull() if d is None else day == F.lit(d))
    totals = reliable_checkpoint(daily_totals(lines.where(wanted)))
    if days is None:
        todo = [r.day for r in totals.select("day").distinct().collect()]
    if not todo:
        return []
    run = C.new_run_id()
    totals.withColumn("run", F.lit(run)).write.mode("append").partitionBy("day", "run").parquet(table)
    at = C.now()
    C.append_commits(spark, table, [(d, run, at) for d in todo], DAY_COMMITS)
    for d in todo:
        _hide_older_runs(spark, f"{table}/day={NULL_PARTITION if d is None else d}", f"run={run}")
    return todo


def _hide_older_runs(spark: SparkSession, folder: str, live: str) -> None:
    """Renames a day's replaced runs, so that an ordinary read of the table counts
    the day once."""
    if path_exists(spark, folder):
        for name in subfolders(spark, folder):
            if name != live:
                set_aside(spark, f"{folder}/{name}", "replaced", hidden=True)


def current_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per day, the rows of its latest committed run."""
    table = table.rstrip("/")
    log = C.commits(spark, table, DAY_COMMITS)
    live = C.latest_per(log, ["day"], "run")
    if not path_exists(spark, table):
        return spark.createDataFrame([], DAILY_SCHEMA).drop("run")
    data = spark.read.schema(DAILY_SCHEMA).parquet(table)
    joined = data.join(
        F.broadcast(live).withColumnRenamed("day", "_d").withColumnRenamed("run", "_r"),
        data["day"].eqNullSafe(F.col("_d")) & (data["run"] == F.col("_r")),
    )
    return joined.select("day", "phone", "up_flow", "down_flow", "total_flow")


# ---------------------------------------------------------------- merged totals

VERSION_COMMITS = "version bigint, batch string, snapshot string, committed_at timestamp"
TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, total_flow bigint"


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return C.commits(spark, table, VERSION_COMMITS)


def _latest_version(spark: SparkSession, table: str):
    """``(version, snapshot folder)`` of the newest commit, or ``(None, None)``."""
    row = _versions(spark, table).agg(F.max_by(F.struct("version", "snapshot"), "version").alias("v")).collect()[0].v
    return (None, None) if row is None else (row.version, row.snapshot)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the totals table (empty before the seed)."""
    table = table.rstrip("/")
    _, snapshot = _latest_version(spark, table)
    if snapshot is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table}/{snapshot}")


def _write_version(spark: SparkSession, table: str, df: DataFrame, batch: str) -> None:
    """Write a new snapshot folder, then commit it. A snapshot left by a run
    that stopped before its commit is never read, and never in the way."""
    latest, _ = _latest_version(spark, table)
    version = 0 if latest is None else latest + 1
    snapshot = f"v={version}-{C.new_run_id()}"
    df.select("phone", "up_flow", "down_flow", "total_flow").write.mode("errorifexists").parquet(
        f"{table}/{snapshot}"
    )
    C.append_commits(spark, table, [(version, batch, snapshot, C.now())], VERSION_COMMITS)


def _merged(spark: SparkSession, table: str, batch: str) -> bool:
    """Whether ``batch`` has been committed to the table."""
    return not _versions(spark, table).where(F.col("batch") == batch).isEmpty()


def seed_totals(spark: SparkSession, table: str, summary_lines: DataFrame, batch: str = "seed") -> bool:
    """Seed the table from earlier summary lines (stored totals ignored).
    A no-op once ``batch`` has been committed; returns whether it wrote."""
    table = table.rstrip("/")
    if _merged(spark, table, batch):
        return False
    recs = REC.parse_traffic_summary(summary_lines, keep=[])
    base = current_totals(spark, table)
    _write_version(spark, table, _combine(base, M.sum_by_key(recs)), batch)
    return True


def merge_into_totals(spark: SparkSession, table: str, lines: DataFrame, batch: str) -> bool:
    """Merge per-phone sums of the log ``lines`` into the table as ``batch``.
    A no-op when ``batch`` was merged before; returns whether it wrote."""
    table = table.rstrip("/")
    if _merged(spark, table, batch):
        return False
    sums = M.sum_by_key(REC.parse_traffic_log(lines, keep=[]))
    _write_version(spark, table, _combine(current_totals(spark, table), sums), batch)
    return True


def _combine(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Full outer merge by phone: existing phones add the delta, new ones are inserted."""
    a = base.select("phone", F.col("up_flow").alias("_u0"), F.col("down_flow").alias("_d0"))
    b = delta.select("phone", F.col("up_flow").alias("_u1"), F.col("down_flow").alias("_d1"))
    j = a.join(b, "phone", "full_outer")
    up = X.checked_add(F.coalesce("_u0", F.lit(0)), F.coalesce("_u1", F.lit(0)), "up_flow")
    down = X.checked_add(F.coalesce("_d0", F.lit(0)), F.coalesce("_d1", F.lit(0)), "down_flow")
    return M.add_total(j.select("phone", up.alias("up_flow"), down.alias("down_flow")))
