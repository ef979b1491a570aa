"""Parsing of the call log's date and time texts.

A time text is valid only when it is exactly ``MM/dd/yyyy hh:mm:ss a`` with an
upper-case ``AM``/``PM`` and names a real calendar time; a date text must be
exactly ``MM/dd/yyyy``. Anything else (empty, unpadded, ISO, zone suffix,
February 30) becomes null instead of failing the job. Spark's strict parser
already rejects unpadded fields, hours outside 01-12 and trailing text; the
extra guards are the upper-case meridiem and the length, as the parser also
takes signed years of more digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embertide.schemas import CALL_DATE_FORMAT, CALL_TIME_FORMAT, FEED_TIME_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strictly(text: Column, parsed: Column, strict: bool, what: str) -> Column:
    if not strict:
        return parsed
    bad = text.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"not a valid {what}: "), text)
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def parse_call_time(c: Column | str, strict: bool = False) -> Column:
    """``MM/dd/yyyy hh:mm:ss a`` text to a timestamp, or null when invalid
    (with ``strict``, invalid non-null text fails the job instead)."""
    text = _col(c)
    exact = (F.length(text) == 22) & F.substring(text, -2, 2).isin("AM", "PM")
    parsed = F.when(exact, F.try_to_timestamp(text, F.lit(CALL_TIME_FORMAT)))
    return _strictly(text, parsed, strict, "call time")


def parse_call_date(c: Column | str, strict: bool = False) -> Column:
    """``MM/dd/yyyy`` text to a midnight timestamp, or null when invalid
    (with ``strict``, invalid non-null text fails the job instead)."""
    text = _col(c)
    parsed = F.when(F.length(text) == 10, F.try_to_timestamp(text, F.lit(CALL_DATE_FORMAT)))
    return _strictly(text, parsed, strict, "call date")


def parse_feed_time(c: Column | str) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss.SSS`` text of the record API to a timestamp."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT))
    return F.when(F.length(text) == 23, parsed)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``; signed, null if either is."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
