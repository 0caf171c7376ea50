"""End-to-end jobs: from log files to a written summary and ranking.

The main job reads a folder of log files (many small files packed into few
read tasks), totals every phone's upload and download traffic and writes

* the summary to ``OUT``: ``phone, up, down, total`` lines in phone order, and
* the ranking to ``OUT_sorted``: the same lines by total descending, then
  phone, written only after the summary succeeded.

The ranking is built from the written summary, as a second job over it, so a
restart can reuse a finished summary without reading the logs again. No job
overwrites an existing output folder; an unfinished folder (no success marker)
found by a resumed run is moved aside, never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import buckets as B
from flowtally.operators import measures as M
from flowtally.operators import records as REC
from flowtally.sinks import text as W
from flowtally.sources import text as S
from flowtally.storage import is_complete, path_exists, set_aside

SUMMARY_SUFFIX_SORTED = "_sorted"
RANKING_SUFFIX_SORT = "_sort"


def _require(src: str | None, out: str | None) -> tuple[str, str]:
    if not src or not out:
        raise ValueError("an input path and an output path are both required")
    return src, out.rstrip("/")


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def log_summary(lines: DataFrame) -> DataFrame:
    """Per-phone ``up_flow, down_flow, total_flow`` of a table of log lines."""
    return M.sum_by_key(REC.parse_traffic_log(lines, keep=[]))


def summary_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Re-read a written summary (any layout below ``folder``) as typed rows,
    the total recomputed from up and down."""
    lines = S.written_lines(spark, folder)
    return M.add_total(REC.parse_traffic_summary(lines, keep=[]))


def _write_summary(spark: SparkSession, src, out: str, bucketed: bool) -> None:
    with S.packed_reads(spark):
        summary = log_summary(S.scan_text_lines(spark, src))
        if bucketed:
            W.write_bucketed(summary.withColumn("bucket", B.prefix_bucket(F.col("phone"))), out)
        else:
            W.write_tsv(summary, out)


def summarize_and_rank(
    spark: SparkSession, src, out: str, bucketed: bool = False
) -> tuple[str, str]:
    """Run the main job; returns ``(summary_folder, ranking_folder)``.

    With ``bucketed`` the summary is split into one phone-ordered
    ``bucket=N`` folder per non-empty prefix bucket; the ranking stays global.
    Any parse, prefix or overflow error fails the job.
    """
    src, out = _require(src, out)
    ranking = out + SUMMARY_SUFFIX_SORTED
    _refuse_existing(spark, out, ranking)
    _write_summary(spark, src, out, bucketed)
    W.write_ranking(summary_from_folder(spark, out), ranking)
    return out, ranking


def resume_summarize_and_rank(
    spark: SparkSession, src, out: str, bucketed: bool = False
) -> tuple[str, str]:
    """Finish an interrupted main job, giving the outputs of one uninterrupted run.

    A complete summary is reused without reading the logs; an unfinished one
    is moved aside and rebuilt. A complete ranking is left untouched;
    otherwise it is (re)built from the complete summary.
    """
    src, out = _require(src, out)
    ranking = out + SUMMARY_SUFFIX_SORTED
    if path_exists(spark, out) and not is_complete(spark, out):
        set_aside(spark, out, "incomplete")
    if not path_exists(spark, out):
        if path_exists(spark, ranking):
            # A ranking without its summary cannot be trusted to match it.
            set_aside(spark, ranking, "orphaned")
        _write_summary(spark, src, out, bucketed)
    if path_exists(spark, ranking) and not is_complete(spark, ranking):
        set_aside(spark, ranking, "incomplete")
    if not path_exists(spark, ranking):
        W.write_ranking(summary_from_folder(spark, out), ranking)
    return out, ranking


def summarize_compressed_logs(spark: SparkSession, src, out: str) -> DataFrame:
    """Summarize a landing folder of plain and compressed logs into ``out``.

    Each file is decoded by its suffix inside its read task; nothing is
    written into or beside the input. Returns the written summary.
    """
    src, out = _require(src, out)
    _refuse_existing(spark, out)
    W.write_tsv(log_summary(S.scan_compressed(spark, src)), out)
    return W.parse_summary_text(S.written_lines(spark, out).select("value"))


def rank_summary(spark: SparkSession, src: str, out: str) -> str:
    """Rank the lines of one summary folder, without re-aggregating.

    The folder may have any name and layout (a bucketed summary, say); only part
    files are read. Every line must parse (phone, up, down), stored totals are
    ignored and repeated phones stay separate rows. The ranking is written to
    ``OUT_sort``, which must not exist; an empty summary gives an empty ranking.
    Returns the ranking folder.
    """
    src, out = _require(src, out)
    ranking = out + RANKING_SUFFIX_SORT
    _refuse_existing(spark, ranking)
    lines = S.scan_job_output(spark, src)
    W.write_ranking(M.add_total(REC.parse_traffic_summary(lines, keep=[])), ranking)
    return ranking
