"""Parsing of the text-typed source columns.

All patterns are anchored with ``\\z`` (end of input) rather than ``$``,
which in Java regular expressions also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable day gap: ASCII digits, optionally a point and more digits.
DAY_GAP_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A valid integer field: an optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def normalized_label(col: Column) -> Column:
    """Trimmed, lower-cased label, so 'PRIOR' and ' prior' compare equal."""
    return F.lower(F.trim(col))


def gap_is_readable(text: Column) -> Column:
    return text.isNotNull() & text.rlike(DAY_GAP_PATTERN)


def day_gap(text: Column) -> Column:
    """Whole days of a day-gap text like '7.0'; NULL when not readable."""
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(gap_is_readable(text), whole.try_cast("int"))


def parse_integer(text: Column, type_name: str) -> Column:
    """Typed integer of a text field, NULL unless it is sign and digits in range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
