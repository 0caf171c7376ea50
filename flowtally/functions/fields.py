"""Column expressions for reading tab-separated traffic log and summary lines.

Everything here is a plain Spark column expression, so it runs inside the JVM
and inside whole-stage code generation; no row passes through Python.

A log line is split on every tab after the trailing tabs are removed, so an
empty status field moves the measures one place to the left. The measures are
always read counting from the end of the line, which lets the middle of the
line vary in width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# A signed decimal integer of ASCII digits: optional + or -, at least one digit.
# \A and \z anchor the whole text (Java's $ would also match before a final
# line terminator).
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"

# Epoch milliseconds written as exactly thirteen ASCII digits.
EPOCH_MILLIS = r"\A[0-9]{13}\z"

BYTE_ORDER_MARK = "\ufeff"

MIN_LOG_FIELDS = 5
MIN_SUMMARY_FIELDS = 3
FULL_LOG_FIELDS = 11

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split a line on every tab after dropping trailing empty fields.

    An empty line (or one made only of tabs) gives ``[""]``, a single empty
    field, which every minimum-width rule treats as too short.
    """
    return F.split(F.rtrim(_col(value), F.lit(TAB)), TAB, -1)


def field(fields: Column, index: int | Column) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index if isinstance(index, Column) else F.lit(index))


def field_from_end(fields: Column, k: int) -> Column:
    """The k-th field from the end (k=1 is the last), null when missing."""
    return F.get(fields, F.size(fields) - F.lit(k))


def is_signed_integer(text: Column) -> Column:
    """True when ``text`` is a signed decimal integer that fits in 64 bits."""
    return F.coalesce(
        text.rlike(SIGNED_INTEGER) & text.try_cast("bigint").isNotNull(), F.lit(False)
    )


def try_long(text: Column) -> Column:
    """Strict signed 64-bit decimal, or null when ``text`` is not one."""
    return F.when(is_signed_integer(text), text.try_cast("bigint"))


def strict_long(text: Column, what: str) -> Column:
    """Strict signed 64-bit decimal; any other text fails the query.

    Unlike a plain cast this rejects spaces, fractions, empty text and
    non-ASCII digits, and it fails on overflow whatever the ANSI setting.
    """
    return F.when(is_signed_integer(text), text.try_cast("bigint")).otherwise(
        F.raise_error(
            F.concat(F.lit(f"malformed {what}: "), F.coalesce(text, F.lit("<missing field>")))
        )
    )


def checked_add(a: Column, b: Column, what: str = "total_flow") -> Column:
    """``a + b`` that fails instead of wrapping on 64-bit overflow."""
    s = F.try_add(a, b)
    return F.when(s.isNotNull() | a.isNull() | b.isNull(), s).otherwise(
        F.raise_error(F.lit(f"64-bit overflow in {what}"))
    )


def checked_sum(c: Column | str, what: str | None = None) -> Column:
    """Sum of a BIGINT column that fails if it doesn't fit 64 bits; 0 for no values.

    The running sums are decimals, so only the final sum counts, in whatever order
    the rows come.
    """
    name = what or (c if isinstance(c, str) else "sum")
    s = F.coalesce(F.sum(_col(c).cast("decimal(28,0)")), F.lit(0))
    return F.coalesce(s.try_cast("bigint"), F.raise_error(F.lit(f"64-bit overflow in sum of {name}")))


def strip_bom(text: Column) -> Column:
    """Remove one leading U+FEFF."""
    return F.regexp_replace(text, r"\A" + BYTE_ORDER_MARK, "")


def epoch_millis(stamp: Column) -> Column:
    """The number that exactly thirteen ASCII digits stand for, else null."""
    return F.when(stamp.rlike(EPOCH_MILLIS), stamp.cast("bigint"))


def record_millis(fields: Column) -> Column:
    """Epoch milliseconds of field 0 (after a leading U+FEFF), else null."""
    return epoch_millis(strip_bom(field(fields, 0)))


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def millis_to_hour(ms: Column) -> Column:
    """Start of the UTC hour holding ``ms``; independent of the session time zone."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MILLIS_PER_HOUR)))


def millis_to_day(ms: Column) -> Column:
    """UTC calendar date of ``ms``; independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("int"))


def simple_lower(text: Column) -> Column:
    """``text`` in lower case, each character on its own: always one for one, and
    whatever stands around it (unlike a final sigma, say)."""
    each = F.transform(
        F.split(text, ""), lambda c: F.when(c == "\u0130", "i").otherwise(F.lower(c))
    )
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.array_join(each, "")).otherwise(F.lower(text))


def name_timestamp(name: Column, marker: str) -> Column:
    """UTC time written as yyyyMMddHHmmss right after ``marker`` in a file name.

    Null when the name has no such stamp or the stamp is not a valid time.
    The explicit ``Z`` keeps the result independent of the session time zone.
    """
    stamp = F.regexp_extract(name, marker + r"([0-9]{14})", 1)
    return F.when(
        stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    )


def name_date(name: Column, marker: str) -> Column:
    """UTC date written as yyyyMMdd right after ``marker`` in a file name, else null."""
    stamp = F.regexp_extract(name, marker + r"([0-9]{8})", 1)
    return F.when(stamp != "", F.try_to_date(stamp, "yyyyMMdd"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds of ``later - earlier``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
