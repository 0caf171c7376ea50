"""Reports over the collected traffic log (the ``flow_lines`` table).

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. They share one reading of the log: split on tabs
with trailing empty fields dropped, lines under five fields skipped, the phone
as exact text and the measures as strict 64-bit integers read from the end of
the line. A malformed measure fails the query rather than being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions import buckets as B
from flowtally.functions import fields as X
from flowtally.operators import measures as M
from flowtally.operators import ordering as O
from flowtally.operators import rankings as R
from flowtally.operators import records as REC
from flowtally.storage import load_table, reliable_checkpoint

LOG_TABLE = "flow_lines"

TRAFFIC = ["up_flow", "down_flow"]


def flow_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, LOG_TABLE)


def log_records(spark: SparkSession, tables: str) -> DataFrame:
    """``source_file, line_no, phone, up_flow, down_flow`` per kept line."""
    return REC.parse_traffic_log(flow_lines(spark, tables), keep=["source_file", "line_no"])


def phone_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-phone ``up_flow, down_flow, total_flow``."""
    return M.sum_by_key(log_records(spark, tables).select("phone", *TRAFFIC))


def _full_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines with exactly eleven fields, with their measures parsed."""
    df = REC.with_fields(flow_lines(spark, tables)).where(
        F.size(REC.FIELDS) == X.FULL_LOG_FIELDS
    )
    f = F.col(REC.FIELDS)
    return df.select(
        f,
        X.field(f, 1).alias("phone"),
        X.strict_long(X.field(f, 8), "up_flow").alias("up_flow"),
        X.strict_long(X.field(f, 9), "down_flow").alias("down_flow"),
    )


# Parts of the traffic cube's phones for each part that the log is read in.
CUBE_PARTS = 16


def _sums() -> list:
    return [X.checked_sum("up_flow").alias("up_flow"), X.checked_sum("down_flow").alias("down_flow")]


# ---------------------------------------------------------------- line level


def filter_short_records(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines with at least five fields, unchanged."""
    return REC.filter_short_records(flow_lines(spark, tables)).select(
        "source_file", "line_no", "value"
    )


def parse_traffic_log(spark: SparkSession, tables: str) -> DataFrame:
    """Phone and measures of every kept log line."""
    return log_records(spark, tables)


def add_total(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept log line with ``total_flow = up_flow + down_flow``."""
    return M.add_total(log_records(spark, tables))


def prefix_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket of every distinct phone of the kept lines."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    phones = lines.select(REC.log_phone().alias("phone")).distinct()
    return phones.select("phone", B.prefix_bucket(F.col("phone")).alias("bucket"))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Kept lines stamped more than an hour before their file was cut."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    ms = X.record_millis(F.col(REC.FIELDS))
    df = lines.select(
        "source_file",
        "line_no",
        REC.log_phone().alias("phone"),
        X.millis_to_timestamp(ms).alias("record_time"),
        X.name_timestamp(F.col("source_file"), "log_").alias("file_time"),
    ).where(F.col("record_time").isNotNull() & F.col("file_time").isNotNull())
    lag_micros = F.unix_micros("file_time") - F.unix_micros("record_time")
    return df.where(lag_micros > F.lit(3_600_000_000)).withColumn(
        "lag_seconds", X.seconds_between(F.col("file_time"), F.col("record_time"))
    )


# ---------------------------------------------------------------- per phone


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per-phone summed upload and download and their total."""
    return phone_summary(spark, tables)


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per-phone summary numbered in phone order."""
    return O.sort_by_key(phone_summary(spark, tables))


def sort_by_total(spark: SparkSession, tables: str) -> DataFrame:
    """Per-phone summary numbered by total descending, then phone, then upload."""
    return O.sort_by_total(phone_summary(spark, tables))


def top_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten phones with the most traffic."""
    top = R.top_by_total(phone_summary(spark, tables), 10)
    return top.select("rank", "phone", "up_flow", "down_flow", "total_flow")


def top_subscribers_per_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """The five heaviest phones of each prefix bucket."""
    summary = phone_summary(spark, tables).withColumn("bucket", B.prefix_bucket(F.col("phone")))
    top = R.top_by_total_per_group(summary, "bucket", 5)
    return top.select("bucket", "rank", "phone", "up_flow", "down_flow", "total_flow")


def subscriber_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Every phone's rank and dense rank by total; equal totals share them."""
    ranked = R.shared_ranks(phone_summary(spark, tables).select("phone", "total_flow"))
    return ranked.select(
        "phone", "total_flow", F.col("rank").cast("bigint"), F.col("dense_rank").cast("bigint")
    )


def usage_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Running share of all traffic held by the heaviest phones."""
    out = R.running_share(phone_summary(spark, tables).select("phone", "total_flow"))
    return out.select("position", "phone", "total_flow", "cumulative_flow", "cumulative_share")


def usage_size_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Phones counted by the number of decimal digits of their total."""
    s = phone_summary(spark, tables)
    digits = F.when(
        F.col("total_flow") > 0, F.length(F.col("total_flow").cast("string"))
    ).otherwise(F.lit(0))
    return s.groupBy(digits.cast("int").alias("digits")).agg(
        F.count(F.lit(1)).alias("phones"), X.checked_sum("total_flow").alias("total_flow")
    )


def zero_download_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Phones whose summed download is zero."""
    recs = log_records(spark, tables)
    s = recs.groupBy("phone").agg(
        *_sums(), F.count(F.lit(1)).alias("lines")
    )
    return s.where(F.col("down_flow") == 0).select("phone", "up_flow", "lines")


def tied_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals held by two or more phones, with those phones in code-point order.

    Totals are counted first (a partial aggregation); only the phones of tied
    totals are then gathered into lists, so the many phones with a total of
    their own never travel as list elements.
    """
    s = reliable_checkpoint(phone_summary(spark, tables).select("phone", "total_flow"))
    tied = s.groupBy("total_flow").agg(F.count(F.lit(1)).alias("phones")).where(F.col("phones") >= 2)
    members = s.join(tied.select("total_flow"), "total_flow", "left_semi")
    lists = members.groupBy("total_flow").agg(F.sort_array(F.collect_list("phone")).alias("phone_list"))
    return tied.join(lists, "total_flow").select("total_flow", "phones", "phone_list")


def folded_subscriber(phone: str = "phone"):
    """The phone with every '-' removed, then one leading '+86' or, failing
    that, one leading '0086' removed; nothing else changes."""
    bare = F.regexp_replace(phone, "-", "")
    return (
        F.when(bare.startswith("+86"), F.substring(bare, 4, 1 << 30))
        .when(bare.startswith("0086"), F.substring(bare, 5, 1 << 30))
        .otherwise(bare)
    )


def normalized_subscriber_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per subscriber after folding '+86', '0086' and dashes out of phones.

    Raw phones are summed first, so the fold works on one row per spelling.
    """
    per_spelling = phone_summary(spark, tables)
    out = per_spelling.groupBy(folded_subscriber().alias("subscriber")).agg(
        F.count(F.lit(1)).alias("spellings"), *_sums()
    )
    return M.add_total(out)


def phone_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribers whose phone appears under two or more spellings, with the
    spellings in code-point order and the traffic of each fold, for cleaning
    the phone field at its source."""
    per_spelling = phone_summary(spark, tables).withColumn("subscriber", folded_subscriber())
    out = per_spelling.groupBy("subscriber").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sort_array(F.collect_list("phone")).alias("spelling_list"),
        X.checked_sum("total_flow").alias("total_flow"),
    )
    return out.where(F.col("spellings") >= 2)


def subscriber_activity(spark: SparkSession, tables: str) -> DataFrame:
    """First and last record time and active days of every phone."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    ms = X.record_millis(F.col(REC.FIELDS))
    df = lines.select(REC.log_phone().alias("phone"), ms.alias("ms"))
    return df.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"),
        X.millis_to_timestamp(F.min("ms")).alias("first_seen"),
        X.millis_to_timestamp(F.max("ms")).alias("last_seen"),
        F.count_distinct(X.millis_to_day(F.col("ms"))).alias("active_days"),
    )


def total_flow_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest-rank percentiles of per-phone totals."""
    return R.nearest_rank_percentiles(
        phone_summary(spark, tables), ["0.25", "0.5", "0.75", "0.9", "0.99", "1.0"]
    )


# ---------------------------------------------------------------- buckets


def bucket_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Phones and traffic of every prefix bucket; all four buckets, zeros when empty.

    Empty buckets come from a union with one zero row per bucket and a second
    (four-row) aggregation; an outer join to the bucket list would make the
    optimizer push an inferred not-null filter on the bucket into the scan.
    """
    s = phone_summary(spark, tables).withColumn("bucket", B.prefix_bucket(F.col("phone")))
    measures = ["up_flow", "down_flow", "total_flow"]
    per_bucket = s.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), *[X.checked_sum(c).alias(c) for c in measures]
    )
    n_buckets = len(B.DEFAULT_BUCKET_RANGES) + 1
    zeros = spark.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket"),
        *[F.lit(0).cast("bigint").alias(c) for c in ["phones", *measures]],
    )
    both = per_bucket.unionByName(zeros)
    return both.groupBy("bucket").agg(
        F.sum("phones").cast("bigint").alias("phones"),
        *[X.checked_sum(c).alias(c) for c in measures],
    )


def daily_bucket_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per UTC day of record and prefix bucket."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    f = F.col(REC.FIELDS)
    df = lines.select(
        X.millis_to_day(X.record_millis(f)).alias("day"),
        REC.log_phone().alias("phone"),
        REC.log_up().alias("up_flow"),
        REC.log_down().alias("down_flow"),
    ).withColumn("bucket", B.prefix_bucket(F.col("phone")))
    out = df.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("phone").alias("phones"), *_sums()
    )
    return M.add_total(out)


# ---------------------------------------------------------------- time


def _timed_records(spark: SparkSession, tables: str) -> DataFrame:
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    f = F.col(REC.FIELDS)
    return lines.select(
        X.record_millis(f).alias("ms"),
        REC.log_phone().alias("phone"),
        REC.log_up().alias("up_flow"),
        REC.log_down().alias("down_flow"),
    )


def hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per UTC hour of record time; lines without a time form a null hour."""
    df = _timed_records(spark, tables).withColumn("hour", X.millis_to_hour(F.col("ms")))
    out = df.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("phone").alias("phones"), *_sums()
    )
    return M.add_total(out)


def daily_subscriber_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic of every phone per UTC day of record time."""
    df = _timed_records(spark, tables).withColumn("day", X.millis_to_day(F.col("ms")))
    out = df.groupBy("day", "phone").agg(F.count(F.lit(1)).alias("lines"), *_sums())
    return M.add_total(out)


def daily_usage_zscores(spark: SparkSession, tables: str) -> DataFrame:
    """Each phone's daily traffic scored against its own other days.

    The window runs over the per-day table, one row per phone and day, so even
    the busiest phone contributes only as many rows as it has days.
    """
    df = _timed_records(spark, tables).where(F.col("ms").isNotNull())
    daily = M.add_total(
        df.groupBy(X.millis_to_day(F.col("ms")).alias("day"), "phone").agg(*_sums())
    ).select("phone", "day", F.col("total_flow").alias("daily_flow"))
    w = Window.partitionBy("phone")
    return (
        daily.withColumn("mean", F.avg("daily_flow").over(w))
        .withColumn("stddev", F.stddev_pop("daily_flow").over(w))
        .withColumn(
            "zscore",
            F.when(F.col("stddev") != 0, (F.col("daily_flow") - F.col("mean")) / F.col("stddev")),
        )
    )


# ---------------------------------------------------------------- log fields


def status_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and traffic per status text (the last remaining field)."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    df = lines.select(
        X.field_from_end(F.col(REC.FIELDS), 1).alias("status"),
        REC.log_up().alias("up_flow"),
        REC.log_down().alias("down_flow"),
    )
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("lines"), *_sums())


def host_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per visited host, letter case folded; empty host is null."""
    df = _full_lines(spark, tables)
    host = X.simple_lower(X.field(F.col(REC.FIELDS), 4))
    df = df.withColumn("host", F.when(host != "", host))
    return df.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("phone").alias("phones"), *_sums()
    )


def category_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per site category as written; empty category is null."""
    df = _full_lines(spark, tables)
    cat = X.field(F.col(REC.FIELDS), 5)
    df = df.withColumn("category", F.when(cat != "", cat))
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("phone").alias("phones"), *_sums()
    )


def access_network_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per access network name (text after the first colon of field 2)."""
    df = _full_lines(spark, tables)
    ap = X.field(F.col(REC.FIELDS), 2)
    df = df.withColumn("access_point", ap).withColumn("network", F.get(F.split(ap, ":", 2), 1))
    return df.groupBy("network").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("phone").alias("phones"),
        F.count_distinct("access_point").alias("access_points"),
        *_sums(),
    )


def traffic_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic by day, access network and category, with all subtotals.

    ``by_day``, ``by_network`` and ``by_category`` tell which columns a row is grouped
    by, so a subtotal can't be taken for a group of missing values. Lines are summed by
    phone, and a phone's first row in each group is marked. So a group's phones are a plain
    count of marks, and only sums, not phones, are spread over the eight groupings.
    """
    f = F.col(REC.FIELDS)
    category = X.field(f, 5)
    lines = _full_lines(spark, tables).select(
        X.millis_to_day(X.record_millis(f)).alias("day"),
        F.get(F.split(X.field(f, 2), ":", 2), 1).alias("network"),
        F.when(category != "", category).alias("category"),
        "phone",
        *TRAFFIC,
    )
    dimensions = ["day", "network", "category"]
    wide = [F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in TRAFFIC]
    sums = lines.groupBy(*dimensions, "phone").agg(F.count(F.lit(1)).alias("lines"), *wide)
    # Their number follows the input's, so that a task sorts no more when the log grows.
    marked = sums.repartition(CUBE_PARTS * lines.rdd.getNumPartitions(), "phone")
    # Groupings that begin the same order share its sort.
    orders = [(dimensions, range(4)), (["network", "category", "day"], (1, 2)), (["category", "day", "network"], (1, 2))]
    marks = {}
    for order, sizes in orders:
        for size in sizes:
            mark = marks[frozenset(order[:size])] = "_first_" + "_".join(order[:size])
            place = F.row_number().over(Window.partitionBy("phone", *order[:size]).orderBy(*order[size:], "lines"))
            marked = marked.withColumn(mark, place == 1)
    phones = F.lit(None)
    for group, mark in marks.items():
        grouped = [F.grouping(c) == (0 if c in group else 1) for c in dimensions]
        phones = F.when(grouped[0] & grouped[1] & grouped[2], F.count_if(mark)).otherwise(phones)
    return marked.cube(*dimensions).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in dimensions],
        F.sum("lines").alias("lines"),
        phones.alias("phones"),
        *_sums(),
    ).select(*[f"by_{c}" for c in dimensions], *dimensions, "lines", "phones", *TRAFFIC)


# ---------------------------------------------------------------- files


def file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per collected file: lines read, kept and dropped, distinct phones and traffic."""
    df = REC.with_fields(flow_lines(spark, tables))
    kept = F.size(REC.FIELDS) >= X.MIN_LOG_FIELDS
    df = df.select(
        "source_file",
        kept.alias("kept"),
        F.when(kept, REC.log_phone()).alias("phone"),
        F.when(kept, REC.log_up()).alias("up_flow"),
        F.when(kept, REC.log_down()).alias("down_flow"),
    )
    out = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("kept").alias("kept"),
        F.count_distinct("phone").alias("phones"),
        *_sums(),
    )
    return out.select(
        "source_file",
        "lines",
        "kept",
        (F.col("lines") - F.col("kept")).alias("dropped"),
        "phones",
        "up_flow",
        "down_flow",
    )


def duplicate_log_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files collected more than once under different names, with their group's
    first name, group size and line count."""
    from flowtally.operators.duplicates import identical_files

    return identical_files(flow_lines(spark, tables))


def summary_without_duplicate_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per-phone totals counting each identical collected file once."""
    from flowtally.operators.duplicates import without_repeated_files

    lines = without_repeated_files(flow_lines(spark, tables))
    recs = REC.parse_traffic_log(lines, keep=[])
    return M.sum_by_key(recs)
