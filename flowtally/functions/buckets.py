"""Phone-prefix buckets.

The first three characters of a phone, read as a signed decimal integer,
choose one of four buckets. The ranges are parameters; the defaults are the
number ranges the summary is split by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.fields import SIGNED_INTEGER

# Inclusive prefix ranges of buckets 0, 1 and 2; every other prefix is bucket 3.
DEFAULT_BUCKET_RANGES: tuple[tuple[int, int], ...] = ((130, 139), (150, 159), (180, 189))

PREFIX_LENGTH = 3


def phone_prefix(phone: Column) -> Column:
    """The phone's first three characters as an integer, null when they are not one."""
    head = F.substring(phone, 1, PREFIX_LENGTH)
    ok = (F.char_length(phone) >= PREFIX_LENGTH) & head.rlike(SIGNED_INTEGER)
    return F.when(ok, head.cast("int"))


def has_valid_prefix(phone: Column) -> Column:
    return F.coalesce(phone_prefix(phone).isNotNull(), F.lit(False))


def bucket_of_prefix(
    prefix: Column, ranges: Sequence[tuple[int, int]] = DEFAULT_BUCKET_RANGES
) -> Column:
    """Bucket number of a prefix: index of its range, or ``len(ranges)`` for any other."""
    expr = None
    for i, (lo, hi) in enumerate(ranges):
        cond = prefix.between(lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    other = F.lit(len(ranges))
    return (expr.otherwise(other) if expr is not None else other).cast("int")


def try_prefix_bucket(
    phone: Column, ranges: Sequence[tuple[int, int]] = DEFAULT_BUCKET_RANGES
) -> Column:
    """Bucket of a phone, or null when its prefix is unreadable."""
    p = phone_prefix(phone)
    return F.when(p.isNotNull(), bucket_of_prefix(p, ranges))


def prefix_bucket(
    phone: Column, ranges: Sequence[tuple[int, int]] = DEFAULT_BUCKET_RANGES
) -> Column:
    """Bucket of a phone; a phone under three characters or with a non-numeric
    prefix fails the query."""
    p = phone_prefix(phone)
    return F.when(p.isNotNull(), bucket_of_prefix(p, ranges)).otherwise(
        F.raise_error(
            F.concat(F.lit("phone has no numeric prefix: "), F.coalesce(phone, F.lit("<null>")))
        )
    )
