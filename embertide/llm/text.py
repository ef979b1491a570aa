"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte table that lower-cases A-Z and leaves every other byte alone, so it is
# safe on UTF-8.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

# Runs of anything but ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that on texts that are all ASCII."""
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of white-space separated words, as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def byte_words(text: str | None) -> list[bytes]:
    """White-space separated words in UTF-8, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(LOWER_BYTES).split()
