"""Reports over the lines of earlier summary outputs (the ``summary_lines`` table).

A summary line is ``phone<TAB>up<TAB>down[<TAB>total[<TAB>...]]``. The total is
never trusted: it is recomputed from up and down, and a separate check
reports lines whose stored total is missing, wrong or unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators import measures as M
from flowtally.operators import records as REC
from flowtally.storage import load_table

SUMMARY_TABLE = "summary_lines"
LINE_KEY = ["output_dir", "part_file", "line_no"]


def summary_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, SUMMARY_TABLE)


def parse_traffic_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Phone, upload and download of every summary line; stored totals ignored."""
    return REC.parse_traffic_summary(summary_lines(spark, tables), keep=LINE_KEY)


def merge_summary_runs(spark: SparkSession, tables: str) -> DataFrame:
    """One per-phone total from the partial summaries of many earlier runs.

    Nothing is deduplicated: a run folder copied under a second name counts
    twice, as its lines are really there twice.
    """
    recs = REC.parse_traffic_summary(summary_lines(spark, tables), keep=[])
    return M.sum_by_key(recs, extra=[F.count(F.lit(1)).alias("lines")]).select(
        "phone", "up_flow", "down_flow", "total_flow", "lines"
    )


def summary_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Summary lines whose stored total is missing, wrong, or that cannot be read.

    Never fails: every problem becomes a row with its kind in ``problem``.
    """
    df = summary_lines(spark, tables)
    trimmed = F.rtrim(F.col("value"), F.lit(X.TAB))
    f = X.split_fields("value")
    up, down = X.try_long(X.field(f, 1)), X.try_long(X.field(f, 2))
    computed = F.try_add(up, down)
    readable = (F.size(f) >= X.MIN_SUMMARY_FIELDS) & computed.isNotNull()
    stored = X.try_long(X.field(f, 3))
    problem = (
        F.when(~F.coalesce(readable, F.lit(False)), F.lit("unparsable"))
        .when(stored.isNull(), F.lit("missing_total"))
        .when(stored != computed, F.lit("wrong_total"))
    )
    out = df.select(
        *LINE_KEY,
        problem.alias("problem"),
        F.when(trimmed != "", X.field(f, 0)).alias("phone"),
        F.when(readable, stored).alias("stored_total"),
        F.when(readable, computed).alias("computed_total"),
    )
    return out.where(F.col("problem").isNotNull())


#: A run's folder: what comes before its date, the date, and what follows.
_DATED_RUN = r"(?s)\A(.*?run_)([0-9]{8})(.*)\z"


def summary_run_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each summary run compared with the one before it: the traffic of every phone in
    either, and the change.

    Runs whose folder names are equal but for the date form a series. A run's totals
    count once as its own and once as the next run's previous ones, so all runs are
    compared in one aggregation, and phones that are new or gone need no outer join.
    Runs without a date in their name are left out.
    """
    recs = M.add_total(REC.parse_traffic_summary(summary_lines(spark, tables), keep=["output_dir"]))
    totals = recs.groupBy("output_dir", "phone").agg(X.checked_sum("total_flow").alias("flow"))
    runs = summary_lines(spark, tables).select("output_dir").distinct()
    name = [F.regexp_extract("output_dir", _DATED_RUN, k) for k in (1, 2, 3)]
    runs = runs.select("output_dir", name[0].alias("head"), name[1].alias("date"), name[2].alias("tail"))
    order = Window.partitionBy("head", "tail").orderBy("date")
    runs = runs.where("date != ''").select(
        "output_dir",
        F.lag("output_dir").over(order).alias("previous_dir"),
        F.lead("output_dir").over(order).alias("next_dir"),
    )
    none = F.lit(None).cast("bigint")
    sides = totals.join(runs, "output_dir").select(
        "phone",
        F.inline(
            F.array(
                F.struct(
                    F.when(F.col("previous_dir").isNotNull(), F.col("output_dir")).alias("output_dir"),
                    "previous_dir",
                    none.alias("previous_flow"),
                    F.col("flow").alias("total_flow"),
                ),
                F.struct(
                    F.col("next_dir").alias("output_dir"),
                    F.col("output_dir").alias("previous_dir"),
                    F.col("flow").alias("previous_flow"),
                    none.alias("total_flow"),
                ),
            )
        ),
    )
    both = sides.where("output_dir is not null").groupBy("output_dir", "previous_dir", "phone").agg(
        F.max("previous_flow").alias("previous_flow"), F.max("total_flow").alias("total_flow")
    )
    change = F.coalesce("total_flow", F.lit(0)) - F.coalesce("previous_flow", F.lit(0))
    return both.withColumn("change", change)
