"""What single subscribers do, and how groups of them behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators import records as REC
from flowtally.operators.sessions import sessionize
from flowtally.plans.traffic import flow_lines
from flowtally.storage import reliable_checkpoint

#: What a profile names the heaviest value of, in this order.
DIMENSIONS = ("network", "host", "category", "hour")


def full_records(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines of the full layout: ``phone``, record time ``ms``, ``network``, ``host``,
    ``category``, ``up_flow`` and ``down_flow``. Empty texts are null."""
    lines = REC.with_fields(flow_lines(spark, tables)).where(F.size(REC.FIELDS) == X.FULL_LOG_FIELDS)
    f = F.col(REC.FIELDS)
    host = X.simple_lower(X.field(f, 4))
    return lines.select(
        X.field(f, 1).alias("phone"),
        X.record_millis(f).alias("ms"),
        F.get(F.split(X.field(f, 2), ":", 2), 1).alias("network"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(X.field(f, 5), F.lit("")).alias("category"),
        X.strict_long(X.field(f, 8), "up_flow").alias("up_flow"),
        X.strict_long(X.field(f, 9), "down_flow").alias("down_flow"),
    )


def subscriber_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each phone's traffic, and the network, host, category and hour of day with most of it.

    Each line counts once for every dimension, and all are summed together: by phone,
    dimension and value, then by phone. So the log is read once, nothing is joined, and
    a phone with very many lines is summed in every task first. Ties go to the smallest
    value; empty ones never win.
    """
    hour = F.pmod(F.floor(F.col("ms") / X.MILLIS_PER_HOUR), F.lit(24))
    # Two digits, so that hours sort as text.
    texts = {"network": F.nullif("network", F.lit("")), "host": F.col("host"), "category": F.col("category"),
             "hour": F.lpad(hour.cast("string"), 2, "0")}
    # The number -1 stands for the line itself, whatever is known of it.
    each = [F.struct(F.lit(-1).alias("kind"), F.lit(None).cast("string").alias("value"))]
    each += [F.struct(F.lit(k).alias("kind"), texts[name].alias("value")) for k, name in enumerate(DIMENSIONS)]
    parts = full_records(spark, tables).select(
        "phone",
        (F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow")).alias("flow"),
        F.inline(F.filter(F.array(*each), lambda e: (e["kind"] < 0) | e["value"].isNotNull())),
    )
    sums = parts.groupBy("phone", "kind", "value").agg(F.sum("flow").alias("flow"))

    def top(kind: int):
        least = F.min(F.when(F.col("kind") == kind, F.struct((-F.col("flow")).alias("flow"), "value")))
        return least["value"]

    total = F.sum(F.when(F.col("kind") == -1, F.col("flow"))).try_cast("bigint")
    return sums.groupBy("phone").agg(
        F.coalesce(total, F.raise_error(F.lit("64-bit overflow in total_flow"))).alias("total_flow"),
        *[top(k).cast("int" if name == "hour" else "string").alias(f"top_{name}") for k, name in enumerate(DIMENSIONS)],
    )


def active_days(spark: SparkSession, tables: str) -> DataFrame:
    """``day`` and ``phone``, once for each day on which a phone has a kept line."""
    lines = REC.kept_log_fields(flow_lines(spark, tables))
    day = X.millis_to_day(X.record_millis(F.col(REC.FIELDS)))
    return lines.select(day.alias("day"), REC.log_phone().alias("phone")).where("day is not null").distinct()


def subscriber_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each day's new phones are active again on each later day.

    A phone's days, at most as many as the log spans, are put together once and counted
    as pairs of first and active day. Everything else comes from these counts, one for
    each pair of days: how many phones are new on a day, and on which days any phone is
    active, so that days on which none came back appear with 0.
    """
    phones = active_days(spark, tables).groupBy("phone").agg(
        F.min("day").alias("first_day"), F.collect_set("day").alias("days")
    )
    pairs = phones.select("first_day", F.explode("days").alias("day"))
    counts = reliable_checkpoint(pairs.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("active")))
    days = counts.agg(F.collect_set("day").alias("days"))
    new = counts.where(F.col("first_day") == F.col("day")).select("first_day", F.col("active").alias("phones"))
    later = F.filter(F.lit(days.first()["days"]).cast("array<date>"), lambda d: d >= F.col("first_day"))
    return new.select("first_day", F.explode(later).alias("day"), "phones").join(
        counts, ["first_day", "day"], "left"
    ).select(
        "first_day",
        "day",
        "phones",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("phones")).alias("share"),
    )


def peak_concurrent_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """The most phones online at the same moment, for each access network and day.

    A phone is online from record to record, if at most half an hour apart. What counts
    is how many come and go in each millisecond; these changes are added up hour by hour
    first, so that even a network with most of all phones is spread over many tasks.
    """
    lines = REC.with_fields(flow_lines(spark, tables)).where(F.size(REC.FIELDS) == X.FULL_LOG_FIELDS)
    f = F.col(REC.FIELDS)
    seen = lines.select(
        F.struct(F.get(F.split(X.field(f, 2), ":", 2), 1).alias("network"), X.field(f, 1).alias("phone")).alias("key"),
        X.record_millis(f).alias("record_ms"),
    )
    online = sessionize(seen.where("record_ms is not null"), key="key", measures=())
    start, end = F.unix_millis("session_start"), F.unix_millis("session_end")
    day = F.floor(start / X.MILLIS_PER_DAY)
    days = F.sequence(day, F.floor(end / X.MILLIS_PER_DAY))
    parts = online.select("key.network", start.alias("start"), end.alias("end"), F.explode(days).alias("day"))
    first = F.col("day") * X.MILLIS_PER_DAY
    # A phone is still online at the moment of its last record.
    moments = [F.struct(F.greatest("start", first).alias("ms"), F.lit(1).alias("step"))]
    moments += [F.struct((F.col("end") + 1).alias("ms"), F.lit(-1).alias("step"))]
    changes = parts.select("network", "day", F.inline(F.array(*moments)))
    changes = changes.where(F.col("ms") < F.col("day") * X.MILLIS_PER_DAY + X.MILLIS_PER_DAY)
    hour = F.floor(F.col("ms") / X.MILLIS_PER_HOUR).alias("hour")
    steps = changes.groupBy("network", "day", hour, "ms").agg(F.sum("step").alias("step"))
    inside = Window.partitionBy("network", "day", "hour").orderBy("ms")
    count = steps.withColumn("count", F.sum("step").over(inside))
    hours = count.groupBy("network", "day", "hour").agg(
        F.sum("step").alias("step"), F.max(F.struct("count", (-F.col("ms")).alias("before"))).alias("top")
    )
    earlier = Window.partitionBy("network", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    phones = F.col("top.count") + F.coalesce(F.sum("step").over(earlier), F.lit(0))
    peaks = hours.select("network", "day", F.struct(phones.alias("phones"), "top.before").alias("peak"))
    return peaks.groupBy("network", "day").agg(F.max("peak").alias("peak")).select(
        "network",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "peak.phones",
        F.timestamp_millis(-F.col("peak.before")).alias("peak_time"),
    )
