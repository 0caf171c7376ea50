"""Keyed state tables maintained by streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it touched. Those changes are appended to a change table, one
``batch_id=N`` folder per micro-batch; the current table is, per key, the row
of the latest batch. A replayed micro-batch finds its folder already complete
and writes nothing, so the table is exactly-once across restarts.

An additive table holds each micro-batch's own sums instead, and its current rows
are their sums. Then the stream needs no state of its own, and a micro-batch costs
no more than its data, however many keys came before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowtally.storage import is_complete, path_exists, set_aside, subfolders


#: Micro-batches after which a change table is compacted.
COMPACT_EVERY = 50

#: Spark's file streams pass over files whose time is this far behind the newest
#: one; by default a week. Late deliveries must count whenever they come.
MAX_FILE_AGE = "36500d"

#: How many tasks Spark uses at most to look up the files of a read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def new_files(spark: SparkSession) -> DataStreamReader:
    """A reader of files as they land, however late.

    Spark looks up the files of every micro-batch in a task for each file, and each task
    sends its metrics to the driver. As many tasks as can run at once do the same. Spark
    reads this setting at every micro-batch, so the session keeps it.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    return spark.readStream.option("maxFileAge", MAX_FILE_AGE)


def in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in as many tasks as can run at once.

    A keyed step has a task for each partition of its state, however small a micro-batch
    is. Each task sends its metrics to the driver and writes files of its own, so a long
    stream would send and write far more than its data. One task can take several
    partitions in turn; the state stays spread as it is.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


#: Turns a micro-batch and the change table's rows before it into the batch's changes.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _change_writer(
    spark: SparkSession,
    store: str,
    name: str,
    key: str,
    merge: Merge | None = None,
    schema: str | None = None,
    additive: bool = False,
):
    folder = f"{store}/state/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        if is_complete(spark, target):
            return
        if path_exists(spark, target):
            set_aside(spark, target, "incomplete", hidden=True)
        if merge is not None:
            known = current(batch.sparkSession, store, name, [key], schema, upto=batch_id - 1)
            batch = merge(batch, known)
        if additive:
            batch = _summed_rows(batch, [key])
        in_few_tasks(batch).write.parquet(target)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, store, name, [key], additive)

    return write


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    store: str,
    name: str,
    mode: str = "update",
    available_now: bool = True,
    every: str = "1 minute",
    merge: Merge | None = None,
    schema: str | None = None,
    additive: bool = False,
):
    """Run (or resume) ``stream`` into the state table ``name`` of ``store``.

    ``update`` streams go to a change table, whose key is the stream's first
    column and which is compacted now and then; ``append`` streams go to Spark's
    file sink. With ``available_now`` the call returns once everything
    available has been processed; otherwise the query keeps running on a
    processing-time trigger of ``every`` and is returned.

    With ``merge``, an ``update`` stream may be one without aggregation: the rows of
    a micro-batch and the current table before it (of the given ``schema``) are merged
    into the rows to change. With ``additive``, the rows of an ``update`` stream without
    aggregation are summed by key into an additive table; give its readers the same.
    """
    checkpoint = f"{store}/_checkpoints/{name}"
    if mode == "update":
        writer = stream.writeStream.outputMode("update").foreachBatch(
            _change_writer(spark, store, name, stream.columns[0], merge, schema, additive)
        )
        target = None
    else:
        writer = in_few_tasks(stream).writeStream.outputMode("append").format("parquet")
        target = f"{store}/state/{name}"
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=every)
    query = writer.start(target) if target else writer.start()
    if available_now:
        query.awaitTermination()
        return None
    return query


BASE = "_base"


def _latest_base(spark: SparkSession, folder: str) -> int | None:
    """Batch id covered by the newest complete compacted snapshot, if any."""
    base = f"{folder}/{BASE}"
    if not path_exists(spark, base):
        return None
    done = [
        int(n.split("=", 1)[1])
        for n in subfolders(spark, base)
        if n.startswith("upto=") and is_complete(spark, f"{base}/{n}")
    ]
    return max(done) if done else None


def _changes(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Change rows to consider: the newest snapshot (as its batch) plus the
    batches after it, up to ``upto`` when given."""
    changes = spark.read.parquet(folder)
    base = _latest_base(spark, folder)
    if base is not None:
        snapshot = spark.read.parquet(f"{folder}/{BASE}/upto={base}").withColumn(
            "batch_id", F.lit(base)
        )
        changes = changes.where(F.col("batch_id") > base).unionByName(snapshot)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    return changes


def _latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _summed_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return changes.groupBy(*keys).agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in values])


def current(
    spark: SparkSession,
    store: str,
    name: str,
    keys: Sequence[str],
    schema: str,
    upto: int | None = None,
    additive: bool = False,
) -> DataFrame:
    """The current rows of a change table: per key, the latest batch's row (of the
    batches up to ``upto``, if given), or the sums of all batches if it is ``additive``.

    When the table has been compacted, the newest snapshot stands for every
    batch up to it and only later batches are read (the batch folders are
    pruned by their ``batch_id``).
    """
    folder = f"{store}/state/{name}"
    if not path_exists(spark, folder) or upto is not None and upto < 0:
        return spark.createDataFrame([], schema)
    return (_summed_rows if additive else _latest_rows)(_changes(spark, folder, upto), keys)


def compact(
    spark: SparkSession, store: str, name: str, keys: Sequence[str], additive: bool = False
) -> int | None:
    """Write the current rows of a change table as a snapshot covering every
    batch so far, so that later reads skip those batches. Nothing is deleted,
    and a stream may keep appending meanwhile. Returns the last batch id
    covered (None for an empty table)."""
    folder = f"{store}/state/{name}"
    if not path_exists(spark, folder):
        return None
    last = spark.read.parquet(folder).agg(F.max("batch_id")).collect()[0][0]
    if last is None or last == _latest_base(spark, folder):
        return last
    rows = (_summed_rows if additive else _latest_rows)(_changes(spark, folder, upto=last), keys)
    target = f"{folder}/{BASE}/upto={last}"
    if path_exists(spark, target):
        set_aside(spark, target, "incomplete", hidden=True)
    rows.write.parquet(target)
    return last


def appended(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """The rows an append stream has written to its state table."""
    folder = f"{store}/state/{name}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
