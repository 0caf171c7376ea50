"""Which sites are visited by the same subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.subscribers import full_records
from flowtally.storage import reliable_checkpoint

#: Bands of a signature, and hashes in each. A pair at the least similarity of a half is
#: missed with a probability of (1 - 0.5 ** 3) ** 40, about 0.5%, and others more rarely.
BANDS, BAND_HASHES = 40, 3


def similar_sets(members: DataFrame, key: str, member: str, least: float = 0.5) -> DataFrame:
    """Pairs of keys whose sets of members overlap by at least ``least``: the smaller and
    the larger key (``key`` and ``similar_<key>``), ``shared`` members and ``similarity``,
    the shared ones by those of either.

    Of each set, only the smallest hashes of its members are compared (MinHash), and only
    sets that agree on all of a band meet; no key meets all others, and a set of very
    many members is reduced in every task first. What is returned is counted exactly.
    Sets of one member are left out.
    """
    rows = reliable_checkpoint(members.select(F.col(key).alias("_a"), F.col(member).alias("_m")).distinct())
    count = BANDS * BAND_HASHES
    hashes = [F.min(F.xxhash64("_m", F.lit(k))).alias(f"_h{k}") for k in range(count)]
    signed = rows.groupBy("_a").agg(F.count(F.lit(1)).alias("_n"), *hashes).where("_n > 1")
    bands = [
        F.xxhash64(F.lit(b), *[f"_h{k}" for k in range(b, count, BANDS)]) for b in range(BANDS)
    ]
    met = reliable_checkpoint(signed.select("_a", "_n", F.explode(F.array(*bands)).alias("_band")))
    other = met.select(F.col("_a").alias("_b"), F.col("_n").alias("_k"), "_band")
    # Sets of very different sizes can't overlap enough.
    near = F.least("_n", "_k") >= least * F.greatest("_n", "_k")
    pairs = met.join(other, "_band").where((F.col("_a") < F.col("_b")) & near).drop("_band").distinct()
    theirs = rows.select(F.col("_a").alias("_b"), "_m")
    shared = pairs.join(rows, "_a").join(theirs, ["_b", "_m"]).groupBy("_a", "_b", "_n", "_k").agg(
        F.count(F.lit(1)).alias("shared")
    )
    similarity = F.col("shared") / (F.col("_n") + F.col("_k") - F.col("shared"))
    return shared.select(
        F.col("_a").alias(key), F.col("_b").alias(f"similar_{key}"), "shared", similarity.alias("similarity")
    ).where(F.col("similarity") >= least)


def similar_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of hosts of which at least half of all visitors visit both."""
    visits = full_records(spark, tables).select("host", "phone").where("host is not null")
    return similar_sets(visits, "host", "phone").withColumnRenamed("shared", "shared_phones")
