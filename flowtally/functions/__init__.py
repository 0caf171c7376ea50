"""Column expressions shared by the operators: field splitting, strict numbers,
time stamps and phone-prefix buckets."""

from flowtally.functions.buckets import (
    DEFAULT_BUCKET_RANGES,
    prefix_bucket,
    try_prefix_bucket,
)
from flowtally.functions.fields import (
    checked_add,
    checked_sum,
    field,
    field_from_end,
    split_fields,
    strict_long,
    try_long,
)

__all__ = [
    "DEFAULT_BUCKET_RANGES",
    "checked_add",
    "checked_sum",
    "field",
    "field_from_end",
    "prefix_bucket",
    "split_fields",
    "strict_long",
    "try_long",
    "try_prefix_bucket",
]
