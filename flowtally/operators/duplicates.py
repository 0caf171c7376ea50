"""Finding log files that were collected more than once under different names.

Each file gets a fingerprint made of its line count and two independent
64-bit hash sums over ``(line_no, value)``. The sums are order-free, so no
file's lines ever need to be gathered in one place. Files that share a
fingerprint get a second one from the SHA-256 digests of their lines, and only
those that agree on it too are identical. Both are plain aggregations: what
tasks exchange are sums, never the text of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.storage import reliable_checkpoint

#: Bytes of file names that are sent to every task; a longer list is joined by
#: Spark's own choice.
BROADCAST_BYTES = 32_000_000


def _quick_sums(line: str, value: str) -> list[Column]:
    hashes = F.xxhash64(F.col(line), F.col(value)), F.xxhash64(F.col(value), F.lit("\u0001"), F.col(line))
    return [F.sum(h.cast("decimal(38,0)")) for h in hashes]


def _digest_sums(line: str, value: str) -> list[Column]:
    """Sums of the four quarters of each line's digest, 60 bits of each."""
    number = F.coalesce(F.col(line).cast("string"), F.lit(""))
    text = F.coalesce(F.concat(F.lit(":"), value), F.lit(""))
    digest = F.sha2(F.concat(number, text), 256)
    return [F.sum(F.conv(F.substring(digest, 1 + 16 * k, 15), 16, 10).cast("decimal(38,0)")) for k in range(4)]


def _alike(lines: DataFrame, file: str, sums: list[Column]) -> DataFrame:
    """The files that share their line count and all sums with another one."""
    names = [f"_sum{k}" for k in range(len(sums))]
    prints = lines.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"), *[s.alias(n) for s, n in zip(sums, names)]
    )
    group = Window.partitionBy("lines", *names)
    return (
        prints.withColumn("same_as", F.min(file).over(group))
        .withColumn("group_files", F.count(F.lit(1)).over(group))
        .where(F.col("group_files") >= 2)
        .select(file, "same_as", "group_files", "lines")
    )


def _sent_if_short(files: DataFrame, file: str) -> DataFrame:
    """``files``, sent to every task of a join if all names together are short."""
    files = reliable_checkpoint(files)
    size = files.agg(F.coalesce(F.sum(F.octet_length(file)), F.lit(0))).first()[0]
    return F.broadcast(files) if size <= BROADCAST_BYTES else files


def identical_files(
    lines: DataFrame, file: str = "source_file", line: str = "line_no", value: str = "value"
) -> DataFrame:
    """One row per file that has an identical twin: ``file, same_as,
    group_files, lines``, where ``same_as`` is the group's smallest name."""
    maybe = _sent_if_short(_alike(lines, file, _quick_sums(line, value)).select(file), file)
    return _alike(lines.join(maybe, file, "left_semi"), file, _digest_sums(line, value))


def without_repeated_files(
    lines: DataFrame, file: str = "source_file", line: str = "line_no", value: str = "value"
) -> DataFrame:
    """The lines of ``lines`` keeping only one file of every identical group
    (the one with the smallest name)."""
    dupes = identical_files(lines, file, line, value)
    repeats = _sent_if_short(dupes.where(F.col(file) != F.col("same_as")).select(file), file)
    return lines.join(repeats, file, "left_anti")
