"""Models over the traffic log: usage segments and per-bucket hourly forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import buckets as B
from flowtally.functions import fields as X
from flowtally.operators import records as REC
from flowtally.plans.traffic import phone_summary, flow_lines
from flowtally.storage import reliable_checkpoint

SEGMENTS = 4


def _signed_log(c: Column) -> Column:
    """log(1 + |x|) with the sign of x: traffic spans many orders of magnitude."""
    return F.signum(c) * F.log1p(F.abs(c))


def subscriber_usage_segments(spark: SparkSession, tables: str, k: int = SEGMENTS) -> DataFrame:
    """Cluster phones by (upload, download) totals with k-means.

    Features are log-scaled totals. MLlib's k-means runs distributed (every
    iteration sums points per centre inside the tasks) and stops when the
    centres move less than the tolerance. Segments are renumbered by their
    centre's total, so segment 0 is the lightest users and k-1 the heaviest.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    summary = phone_summary(spark, tables).select(
        "phone",
        "up_flow",
        "down_flow",
        "total_flow",
        _signed_log(F.col("up_flow")).alias("_up"),
        _signed_log(F.col("down_flow")).alias("_down"),
    )
    points = reliable_checkpoint(
        VectorAssembler(inputCols=["_up", "_down"], outputCol="_features").transform(summary)
    )
    n = points.count()
    if n == 0:
        return spark.createDataFrame(
            [], "phone string, up_flow bigint, down_flow bigint, total_flow bigint, "
            "segment int, centre_up double, centre_down double"
        )
    model = KMeans(
        k=min(k, n), seed=42, maxIter=10_000, tol=1e-4, featuresCol="_features", predictionCol="_c"
    ).fit(points)
    # k centres: a k-row table, renumbered by centre size.
    centres = [
        (i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())
    ]
    order = sorted(centres, key=lambda t: (t[1] + t[2], t[0]))
    relabel = spark.createDataFrame(
        [(c, rank, float(_unscale(u)), float(_unscale(d))) for rank, (c, u, d) in enumerate(order)],
        "_c int, segment int, centre_up double, centre_down double",
    )
    clustered = model.transform(points).select(
        "phone", "up_flow", "down_flow", "total_flow", F.col("_c").cast("int").alias("_c")
    )
    return clustered.join(F.broadcast(relabel), "_c").drop("_c")


def _unscale(v: float) -> float:
    """Inverse of the signed log scaling, for reporting centres in bytes."""
    import math

    return math.copysign(math.expm1(abs(v)), v)


#: Lines that a day has at least to count for the range of a forecast, as a share of
#: those of the busiest day.
USUAL_SHARE = 0.1


def bucket_traffic_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each bucket's traffic for every hour of the day after the data.

    The pattern learned is the bucket's hour-of-day profile: for each hour of
    the day, the average traffic in that hour over all days of the log (hours
    without traffic count as zero). A day counts by its number of lines, so that
    a day of which only few stray records arrived hardly lowers the average. The
    range is that of the lowest and highest day, of those with at least
    ``USUAL_SHARE`` of the busiest day's lines. Records without a readable time,
    or stamped later than their file, are left out.
    """
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    f = F.col(REC.FIELDS)
    ms = X.record_millis(f)
    recs = lines.select(
        ms.alias("ms"),
        B.prefix_bucket(REC.log_phone()).alias("bucket"),
        X.checked_add(REC.log_up(), REC.log_down()).alias("flow"),
        X.name_timestamp(F.col("source_file"), "log_").alias("cut"),
    ).where(F.timestamp_millis("ms") <= F.col("cut"))
    hour_of_day = F.floor(F.pmod(F.col("ms"), F.lit(X.MILLIS_PER_DAY)) / F.lit(X.MILLIS_PER_HOUR))
    hourly = reliable_checkpoint(
        recs.groupBy(
            "bucket",
            X.millis_to_day(F.col("ms")).alias("day"),
            hour_of_day.cast("int").alias("hour_of_day"),
        ).agg(X.checked_sum("flow").alias("flow"), F.count(F.lit(1)).alias("lines"))
    )
    days = hourly.groupBy("day").agg(F.sum("lines").alias("lines"))
    last_day = days.agg(F.max("day")).scalar()
    usual = F.col("lines") >= USUAL_SHARE * days.agg(F.max("lines")).scalar()
    days = days.withColumn("usual", usual)
    n_buckets = len(B.DEFAULT_BUCKET_RANGES) + 1
    grid = (
        spark.range(n_buckets)
        .select(F.col("id").cast("int").alias("bucket"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(days)
    )
    filled = grid.join(hourly.drop("lines"), ["bucket", "day", "hour_of_day"], "left").select(
        "bucket", "hour_of_day", "lines", "usual", F.coalesce("flow", F.lit(0)).alias("flow")
    )
    profile = filled.groupBy("bucket", "hour_of_day").agg(
        (F.sum(F.col("flow").cast("double") * F.col("lines")) / F.sum("lines")).alias("forecast_flow"),
        F.min(F.when(F.col("usual"), F.col("flow"))).alias("low_flow"),
        F.max(F.when(F.col("usual"), F.col("flow"))).alias("high_flow"),
        F.count(F.lit(1)).cast("int").alias("history_days"),
    )
    target = F.date_add(last_day, 1)
    hour = F.timestamp_seconds(
        F.unix_date(target).cast("bigint") * 86400 + F.col("hour_of_day").cast("bigint") * 3600
    )
    return profile.select(
        "bucket",
        hour.alias("hour"),
        F.col("forecast_flow").cast("double"),
        F.col("low_flow").cast("bigint"),
        F.col("high_flow").cast("bigint"),
        "history_days",
    )
