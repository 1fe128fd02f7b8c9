"""Column expressions used across the jobs. All are native Spark expressions."""

from tidewater.functions.columns import (
    collapse_spaces,
    is_zone_key,
    parent_key,
    safe_div,
    strict_sum,
    lenient_sum,
    zero_pad,
)

__all__ = [
    "collapse_spaces",
    "is_zone_key",
    "parent_key",
    "safe_div",
    "strict_sum",
    "lenient_sum",
    "zero_pad",
]
