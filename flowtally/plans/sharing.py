"""Preparing collected logs for others: without phones, or without some subscribers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.functions.buckets import PREFIX_LENGTH
from flowtally.plans.traffic import folded_subscriber


def phone_code(phone: Column, key: str) -> Column:
    """The first three characters of ``phone``, which choose its bucket, and a SHA-256
    digest of ``key`` and ``phone``. Without the key, nobody can compute the codes of
    all possible phones and compare."""
    digest = F.sha2(F.concat(F.lit(key), phone).cast("binary"), 256)
    return F.concat(F.substring(phone, 1, PREFIX_LENGTH), digest)


def pseudonymize(lines: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Log lines with the phone of each replaced by its code; all else stays as it is.

    That holds for short lines and trailing tabs too. Equal phones get equal codes, so
    sums by phone and by prefix bucket are those of the original lines. Keep ``key``
    secret, and off the machines that may see the result.
    """
    if not key:
        raise ValueError("a key is required")
    parts = F.split(value, X.TAB, 3)
    phone = F.get(parts, F.lit(1))
    coded = F.concat_ws(X.TAB, F.get(parts, F.lit(0)), phone_code(phone, key), F.get(parts, F.lit(2)))
    return lines.withColumn(value, F.when(F.coalesce(phone != "", F.lit(False)), coded).otherwise(F.col(value)))


def without_subscribers(lines: DataFrame, numbers: Iterable[str], phone_field: int, value: str = "value") -> DataFrame:
    """The lines that belong to none of the subscribers, exactly as they are.

    ``phone_field`` is the place of the phone: 1 in log lines, 0 in summary lines. Each
    spelling of a number counts: with dashes, and with +86 or 0086 before it. Lines
    without a phone stay.
    """
    phone = F.get(F.split(value, X.TAB, phone_field + 2), F.lit(phone_field))
    found = lines.withColumn("_phone", phone)
    gone = F.coalesce(folded_subscriber("_phone").isin(*numbers), F.lit(False))
    return found.where(~gone).drop("_phone")
