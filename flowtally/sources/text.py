"""Reading log files and job output folders as line tables.

All readers use Spark's text source. It cuts lines at LF, CRLF or a lone CR,
keeps inner empty lines, drops the empty line after a final terminator,
removes a byte-order mark at the start of a file, and decodes ``.gz``,
``.bz2``, ``.deflate`` (zlib), ``.lz4`` and ``.snappy`` files by their suffix
while reading, without writing a decoded copy anywhere. Files and folders
whose names start with ``_`` or ``.`` (job markers, checksums, staging
folders) are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.fields import BYTE_ORDER_MARK

# Largest read task when packing small files, as the jobs configure it.
PACKED_SPLIT_BYTES = 256 * 1024 * 1024

# What opening a file counts as when tasks are filled.
PACKED_OPEN_COST = 64 * 1024

Paths = str | Sequence[str]


def _paths(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _reader(spark: SparkSession, recursive: bool = True):
    return spark.read.option("recursiveFileLookup", str(recursive).lower())


def decoded_file_path() -> Column:
    """The scanned file's path as text (the metadata column is a URI, with
    spaces and other characters percent-encoded; a literal '+' stays '+')."""
    raw = F.col("_metadata.file_path")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def relative_path(full: Column, root: str) -> Column:
    """``full`` with everything up to and including ``root/`` removed."""
    base = urlparse(root).path.rstrip("/") + "/"
    at = F.instr(full, base)
    rest = F.substring(full, at + F.lit(len(base)), F.lit(1 << 30))
    return F.when(at > 0, rest).otherwise(full)


def scan_text_lines(spark: SparkSession, paths: Paths, recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``paths`` (column ``value``).

    Files are concatenated; identical lines, within or across files, all
    appear. Row order is not meaningful.
    """
    return _reader(spark, recursive).text(_paths(paths))


def _packing(spark: SparkSession, max_split_bytes: int) -> dict[str, str]:
    """Settings under which files fill read tasks up to ``max_split_bytes``,
    however many cores there are. A smaller limit of the session stays."""
    own = _as_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    packing = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": str(PACKED_OPEN_COST),
    }
    if own is None or own > max_split_bytes:
        packing["spark.sql.files.maxPartitionBytes"] = str(max_split_bytes)
    return packing


@contextmanager
def packed_reads(spark: SparkSession, max_split_bytes: int = PACKED_SPLIT_BYTES) -> Iterator[None]:
    """Packs small files for the actions inside the block, then restores the
    session's settings. Spark plans a read when its action runs."""
    packing = _packing(spark, max_split_bytes)
    before = {k: spark.conf.get(k, None) for k in packing}
    for k, v in packing.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _as_bytes(text: str) -> int | None:
    units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    t = text.strip().lower().rstrip("b") or "0"
    try:
        if t[-1] in units:
            return int(float(t[:-1]) * units[t[-1]])
        return int(t)
    except ValueError:
        return None


def scan_small_files(
    spark: SparkSession, paths: Paths, max_split_bytes: int = PACKED_SPLIT_BYTES
) -> DataFrame:
    """Lines of many small files, packed into few read tasks.

    The rows are exactly those of :func:`scan_text_lines`. As the result is read
    later, the session keeps the settings for packing; jobs that run their action
    at once use :func:`packed_reads` instead.
    """
    for k, v in _packing(spark, max_split_bytes).items():
        spark.conf.set(k, v)
    return scan_text_lines(spark, paths)


def scan_compressed(spark: SparkSession, paths: Paths) -> DataFrame:
    """Lines of a folder mixing plain and compressed files, each decoded by
    its suffix inside the read task. Compressing a file never changes its rows."""
    return scan_text_lines(spark, paths)


def written_lines(spark: SparkSession, paths: Paths, only: str = "*") -> DataFrame:
    """Lines of written text, such as job output, exactly as stored: ``_path`` of the
    file, ``_split`` (the start of the piece that a task reads), ``_row`` (the line's place
    in that piece) and ``value``.

    Spark's reader drops a U+FEFF at the start of a file. In a log file it is a mark
    of the encoding; in a summary it belongs to the first phone, and is put back here.
    Whether a file had one follows from its size, so the files are read once more, except
    compressed ones, whose size tells nothing. ``only`` is a pattern for file names.
    """
    reader = _reader(spark).option("pathGlobFilter", only).option("lineSep", "\n")
    lines = reader.text(_paths(paths)).select(
        decoded_file_path().alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("_metadata.file_size").alias("_size"),
        "value",
    )
    files = lines.where(~F.col("_path").rlike(r"\.(gz|bz2|deflate|lz4|snappy|zst)\z")).groupBy("_path").agg(
        F.min(F.struct("_split", "_row"))["_row"].alias("_row"),
        (F.max("_size") - F.sum(F.octet_length("value").cast("long") + 1)).alias("_more"),
    )
    # The mark has three bytes. A file without a final line end has one less than counted.
    marked = files.where(F.col("_more").isin(2, 3)).select("_row", F.lit(BYTE_ORDER_MARK).alias("_mark"))
    if not marked.isEmpty():
        value = F.concat(F.coalesce("_mark", F.lit("")), "value").alias("value")
        lines = lines.join(marked, "_row", "left").select("_path", "_split", "_row", value)
    # Files of other tools can end lines with CR LF, or with CR alone.
    pieces = F.split(F.regexp_replace("value", r"\r\z", ""), "\r", -1)
    return lines.select("_path", "_split", "_row", F.explode(pieces).alias("value"))


def scan_job_output(
    spark: SparkSession, folders: Paths, root: str | None = None
) -> DataFrame:
    """Lines of the part files of earlier jobs' output folders.

    Returns ``output_dir`` (the folder holding the part file, relative to
    ``root`` when given) and ``value``, the line exactly as stored. Only files
    named ``part*`` are read; markers and hidden files contribute nothing.
    """
    df = written_lines(spark, folders, "part*")
    folder = F.regexp_replace("_path", r"/[^/]*\z", "")
    if root is not None:
        folder = relative_path(folder, root)
    return df.select(folder.alias("output_dir"), "value")
