"""Turning raw log and summary lines into traffic records.

A log line is kept when at least five fields remain after trailing empty
fields are dropped; shorter lines are dropped silently. The phone is field 1
as exact text, and the upload and download measures are the third- and
second-from-last fields. A malformed measure fails the query: a traffic total
built on a guessed number would be wrong.

Summary lines (``phone, up, down[, total, ...]``) are stricter: every line must
carry a phone and two readable measures, and any stored total is ignored and
recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions import buckets as B
from flowtally.functions import fields as X

FIELDS = "_fields"


def _keep(df: DataFrame, keep: Sequence[str] | None, value: str) -> list[str]:
    if keep is None:
        return [c for c in df.columns if c != value]
    return list(keep)


def with_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the split fields of ``value`` as the array column ``_fields``.

    The array is produced by exploding a one-element array, which yields
    exactly one row per line. A filter on a generated column cannot be pushed
    below the generator, so the line is split once and every later filter and
    projection reads the same array instead of splitting the line again.
    """
    return df.select("*", F.explode_outer(F.array(X.split_fields(value))).alias(FIELDS))


def filter_short_records(
    df: DataFrame, value: str = "value", min_fields: int = X.MIN_LOG_FIELDS
) -> DataFrame:
    """Keep rows whose line has at least ``min_fields`` fields once trailing
    empty fields are dropped. Rows are returned unchanged; repeats are kept."""
    return df.where(F.size(X.split_fields(value)) >= min_fields)


def kept_log_fields(
    df: DataFrame, value: str = "value", min_fields: int = X.MIN_LOG_FIELDS
) -> DataFrame:
    """Rows of long-enough log lines with their split fields in ``_fields``."""
    return with_fields(df, value).where(F.size(F.col(FIELDS)) >= min_fields)


def log_phone(fields: Column | None = None) -> Column:
    return X.field(F.col(FIELDS) if fields is None else fields, 1)


def log_up(fields: Column | None = None) -> Column:
    f = F.col(FIELDS) if fields is None else fields
    return X.strict_long(X.field_from_end(f, 3), "up_flow")


def log_down(fields: Column | None = None) -> Column:
    f = F.col(FIELDS) if fields is None else fields
    return X.strict_long(X.field_from_end(f, 2), "down_flow")


def parse_traffic_log(
    df: DataFrame, value: str = "value", keep: Sequence[str] | None = None
) -> DataFrame:
    """``(phone, up_flow, down_flow)`` per kept log line.

    ``keep`` names the input columns carried through (default: all but
    ``value``). Measures are read from the end of the line, so an empty status
    field shifts both one place left, as the line's own layout says.
    """
    cols = _keep(df, keep, value)
    return kept_log_fields(df, value).select(
        *cols,
        log_phone().alias("phone"),
        log_up().alias("up_flow"),
        log_down().alias("down_flow"),
    )


def parse_traffic_summary(
    df: DataFrame, value: str = "value", keep: Sequence[str] | None = None
) -> DataFrame:
    """``(phone, up_flow, down_flow)`` per summary line ``phone, up, down[, ...]``.

    Every line must have at least three fields and two strict 64-bit measures,
    else the query fails; there is no silent drop. A stored total and any
    further fields are ignored.
    """
    cols = _keep(df, keep, value)
    f = X.split_fields(value)
    short = F.size(f) < X.MIN_SUMMARY_FIELDS
    checked = F.when(
        short,
        F.raise_error(F.concat(F.lit("summary line has under three fields: "), F.col(value))),
    ).otherwise(f)
    return (
        df.select(*cols, checked.alias(FIELDS))
        .select(
            *cols,
            X.field(F.col(FIELDS), 0).alias("phone"),
            X.strict_long(X.field(F.col(FIELDS), 1), "up_flow").alias("up_flow"),
            X.strict_long(X.field(F.col(FIELDS), 2), "down_flow").alias("down_flow"),
        )
    )


def line_check(fields: Column) -> Column:
    """First failing check of a split log line, or null when it can be summed
    and bucketed.

    The checks never raise: 'short' (under five fields), 'bad_phone' (no
    three-character numeric prefix), 'bad_up' and 'bad_down' (measure not a
    strict signed 64-bit decimal).
    """
    phone = X.field(fields, 1)
    up = X.field_from_end(fields, 3)
    down = X.field_from_end(fields, 2)
    return (
        F.when(F.size(fields) < X.MIN_LOG_FIELDS, F.lit("short"))
        .when(~B.has_valid_prefix(phone), F.lit("bad_phone"))
        .when(~X.is_signed_integer(up), F.lit("bad_up"))
        .when(~X.is_signed_integer(down), F.lit("bad_down"))
    )
