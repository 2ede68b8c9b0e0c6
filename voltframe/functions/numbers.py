"""Parsing of numbers and dates that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# An ISO timestamp: day, T, time, and optionally a fraction and an offset.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with surrounding blanks removed."""
    return F.trim(_col(c))


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal literal, NULL for NULL input."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """The trimmed text as a double, NULL when blank, NULL or not a decimal literal."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
