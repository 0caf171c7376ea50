"""Reports over a landing folder of raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators import records as REC
from flowtally.sources.positions import decoded_sizes, mark_only_files, scan_line_positions
from flowtally.sources.text import decoded_file_path, relative_path
from flowtally.operators.ordering import sort_by_position as _sort_by_position

# Codec of a file by its name suffix; anything else is read as plain text.
CODEC_BY_SUFFIX = (
    (".gz", "gzip"),
    (".bz2", "bzip2"),
    (".deflate", "deflate"),
    (".lz4", "lz4"),
    (".snappy", "snappy"),
)


def codec_of(path):
    expr = None
    for suffix, codec in CODEC_BY_SUFFIX:
        cond = path.endswith(suffix)
        expr = F.when(cond, F.lit(codec)) if expr is None else expr.when(cond, F.lit(codec))
    return expr.otherwise(F.lit("none"))


def codec_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, stored bytes, decoded bytes and lines per codec of a landing folder.

    The files come from Spark's own listing of the folder, which, unlike its
    scans, includes zero-byte files. Stored sizes come from a binary-file scan
    that reads no content; lines are counted with the splittable line reader,
    which decodes by suffix inside its tasks. Plain files decode to their
    stored size, so only compressed files are decoded, a block at a time, to
    measure theirs.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    binary = reader.format("binaryFile").load(folder)
    listed = spark.createDataFrame([(u,) for u in binary.inputFiles()], "uri string").select(
        relative_path(F.url_decode(F.regexp_replace("uri", r"\+", "%2B")), folder).alias("file_path")
    )
    uri_path = F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B"))
    sizes = binary.select(relative_path(uri_path, folder).alias("file_path"), F.col("length"))
    path = relative_path(decoded_file_path(), folder)
    lines = reader.format("text").load(folder).groupBy(path.alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    mark_only = mark_only_files(spark, folder, folder).select(
        "file_path", F.lit(1).cast("bigint").alias("_mark_line")
    )
    decoded = decoded_sizes(spark, folder, folder)
    per_file = (
        listed.join(sizes, "file_path", "left")
        .join(lines, "file_path", "left")
        .join(mark_only, "file_path", "left")
        .join(decoded, "file_path", "left")
    )
    codec = codec_of(F.col("file_path"))
    stored = F.coalesce("length", F.lit(0)).cast("bigint")
    return per_file.groupBy(codec.alias("codec")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(stored).cast("bigint").alias("stored_bytes"),
        F.sum(F.when(codec == "none", stored).otherwise(F.coalesce("decoded", F.lit(0))))
        .cast("bigint").alias("decoded_bytes"),
        F.sum(F.coalesce("lines", "_mark_line", F.lit(0))).cast("bigint").alias("lines"),
    )


def sort_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned lines of a landing folder, labelled ``name-offset`` and numbered
    by file name, then offset, then path."""
    return _sort_by_position(scan_line_positions(spark, folder, root=folder)).select(
        "file_path", "file_name", "offset", "label", "value", "position"
    )


def gateway_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, distinct phones and traffic per gateway of a landing folder.

    The gateway is the folder a log file sits in (``<day>/<gateway>/<file>``).
    Files are decoded by suffix inside the read tasks; lines are parsed like
    the main job, and a malformed measure fails the query.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = relative_path(decoded_file_path(), folder)
    tagged = lines.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1).alias("gateway"),
        "value",
    )
    recs = REC.parse_traffic_log(tagged, keep=["gateway", "file_path"])
    return recs.groupBy("gateway").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("phone").alias("phones"),
        X.checked_sum("up_flow").alias("up_flow"),
        X.checked_sum("down_flow").alias("down_flow"),
    )
