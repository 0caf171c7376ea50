"""Running the landing-area streams continuously.

:func:`start` launches the ingest stream and every state stream as long-running
queries on a processing-time trigger. While they run, the ``*_table``
functions of :mod:`flowtally.streaming.reports` read the current tables at any
time. Stopping and starting again resumes every stream from its checkpoint
under ``store``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtally.streaming import landing as L
from flowtally.streaming import quotas
from flowtally.streaming import state as S
from flowtally.streaming.reports import state_streams


def start(
    spark: SparkSession,
    landing: str,
    store: str,
    every: str = "1 minute",
    files_per_trigger: int | None = None,
    quota: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingest stream and all state streams; returns the running queries.
    With ``quota`` (bytes a month), subscribers who pass it are announced too."""
    ingest = L.classify_first_deliveries(L.read_landing(spark, landing, files_per_trigger))
    queries = [
        ingest.writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", f"{store}/_checkpoints/ingest")
        .outputMode("append")
        .trigger(processingTime=every)
        .start(f"{store}/ingested")
    ]
    # The state streams read the ingest table, which must exist before they start.
    queries[0].processAllAvailable()
    for name, (stream, mode) in state_streams(spark, store).items():
        queries.append(S.run_stream(spark, stream, store, name, mode, available_now=False, every=every))
    if quota is not None:
        queries.append(quotas.watch_quota(spark, store, quota, available_now=False, every=every))
    return queries


def stop(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()
