"""Append-only commit logs for tables that are rebuilt piece by piece.

Data is always written to a new folder; a small commit log (a Parquet table
in the hidden ``_commits`` folder beside the data) then records which folder
is current. Readers join the data with the latest commit per piece, so an
interrupted write is simply never committed and nothing is overwritten or
deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.storage import path_exists

COMMITS = "_commits"


def new_run_id() -> str:
    """A fresh run identifier; the leading letter keeps it a string partition value."""
    return "r" + uuid.uuid4().hex


def commits(spark: SparkSession, table: str, schema: str) -> DataFrame:
    folder = f"{table.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def append_commits(spark: SparkSession, table: str, rows: list[tuple], schema: str) -> None:
    """Record ``rows`` (each ending with the commit time) in the commit log."""
    if rows:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{table.rstrip('/')}/{COMMITS}"
        )


def now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def latest_per(df: DataFrame, keys: list[str], pick: str, order: str = "committed_at") -> DataFrame:
    """Per key, the ``pick`` value of the latest commit."""
    return df.groupBy(*keys).agg(F.max_by(pick, order).alias(pick))
