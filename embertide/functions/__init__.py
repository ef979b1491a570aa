"""Column functions built from Spark's own expressions (no Python UDFs)."""

from embertide.functions.text import normalize_spaces
from embertide.functions.times import (
    parse_call_date,
    parse_call_time,
    parse_feed_time,
    seconds_between,
)

__all__ = [
    "normalize_spaces",
    "parse_call_date",
    "parse_call_time",
    "parse_feed_time",
    "seconds_between",
]
