"""Writing summaries and rankings as tab-separated text, and reading them back
in file order.

Lines are ``phone<TAB>up<TAB>down<TAB>total`` with no header, quoting or
escaping. Output is range-partitioned and sorted before the write, so the
part files, read in name order, give the global order; ``maxRecordsPerFile``
bounds every part file. A writer never replaces an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators.ordering import by_total_desc, number_rows
from flowtally.sources.text import relative_path, written_lines

SUMMARY_COLUMNS = ("phone", "up_flow", "down_flow", "total_flow")

# Upper bound on lines per part file, so no single output file grows without
# bound when one range partition is large.
MAX_LINES_PER_FILE = 500_000


def summary_line(columns: Sequence[str] = SUMMARY_COLUMNS) -> Column:
    """The columns joined by tabs; a null field, or a tab or line break inside
    the key, fails the query instead of shifting or splitting the line."""
    key = F.col(columns[0])
    parts = [F.col(c).cast("string") for c in columns]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    bad_key = key.rlike(r"[\t\r\n]")
    return (
        F.when(any_null, F.raise_error(F.lit("summary row has a null field")))
        .when(bad_key, F.raise_error(F.concat(F.lit("key holds a tab or line break: "), key)))
        .otherwise(F.concat_ws(X.TAB, *parts))
    )


# Part files are named part-00000, part-00001, ...: with more than this many
# write tasks the numbers gain a digit and name order stops following the
# range order.
MAX_ORDERED_PARTS = 99_999


def ordered_for_write(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order`` so that part files in
    name order hold the rows in order."""
    limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if limit > MAX_ORDERED_PARTS:
        return df.repartitionByRange(MAX_ORDERED_PARTS, *order).sortWithinPartitions(*order)
    return df.orderBy(*order)


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_LINES_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_tsv(df: DataFrame, path: str, key: str = "phone") -> None:
    """Write the summary in ``key`` order; fails if ``path`` exists."""
    ordered = ordered_for_write(df, [F.col(key).asc()])
    _write(ordered.select(summary_line().alias("value")), path)


def write_ranking(df: DataFrame, path: str) -> None:
    """Write the summary by total descending, then phone, then upload; part
    files in name order give the ranking. Fails if ``path`` exists."""
    ordered = ordered_for_write(df, by_total_desc())
    _write(ordered.select(summary_line().alias("value")), path)


def write_bucketed(df: DataFrame, path: str, bucket: str = "bucket", key: str = "phone") -> None:
    """Write one ``bucket=N`` folder per non-empty bucket, each in ``key`` order.

    Range partitioning on (bucket, key) spreads a large bucket over several
    ordered part files instead of one task; the writer's required grouping by
    bucket is already met by the sort, so it adds no second sort.
    """
    cols = [F.col(bucket), F.col(key)]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_ORDERED_PARTS:
        ranged = df.repartitionByRange(MAX_ORDERED_PARTS, *cols)
    else:
        ranged = df.repartitionByRange(*cols)
    ordered = ranged.sortWithinPartitions(bucket, key)
    _write(ordered.select(bucket, summary_line().alias("value")), path, [bucket])


def write_lines(df: DataFrame, path: str, files: Sequence[str], order: str = "line_no") -> None:
    """Write lines (``value``) as text files in one folder for each value of ``files``.

    Lines are dealt by range, so many small files share a task, and a large one becomes
    several part files whose name order is that of its lines. Fails if ``path`` exists.
    """
    keys = [*files, order]
    _write(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*files, "value"), path, files)


def lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """The lines below ``path`` with the columns that give their file order:
    ``file_path`` (relative to ``path``), ``_split`` (the split's start byte)
    and ``_row`` (the row's place in its split). A file scan returns the same
    rows in the same order each time it runs, so the order is stable."""
    lines = written_lines(spark, path)
    return lines.select(relative_path(F.col("_path"), path).alias("file_path"), "_split", "_row", "value")


def file_order() -> list[Column]:
    """Sort order of :func:`lines_in_file_order` rows."""
    return [F.col("file_path").asc(), F.col("_split").asc(), F.col("_row").asc()]


def read_ordered_lines(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """The lines of a written folder with ``position``: the 1-based place when
    its part files are read in name order, each top to bottom.

    With ``partition_by`` (for example ``["bucket"]``) the position restarts
    in each ``name=value`` sub-folder, whose value becomes an integer column.
    """
    lines = lines_in_file_order(spark, path)
    for name in partition_by:
        lines = lines.withColumn(
            name, F.regexp_extract("file_path", rf"(?:\A|/){name}=([^/]*)/", 1).cast("int")
        )
    numbered = number_rows(lines, file_order(), "position", partition_by)
    return numbered.select(*partition_by, "position", "value")


def parse_summary_text(df: DataFrame) -> DataFrame:
    """Split written summary lines back into typed columns."""
    f = F.split(F.col("value"), X.TAB, -1)
    return df.select(
        *[c for c in df.columns if c != "value"],
        X.field(f, 0).alias("phone"),
        X.field(f, 1).cast("bigint").alias("up_flow"),
        X.field(f, 2).cast("bigint").alias("down_flow"),
        X.field(f, 3).cast("bigint").alias("total_flow"),
    )
