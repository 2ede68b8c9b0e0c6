"""Column expressions built only from Spark's JVM-side functions."""

from voltframe.functions.hours import (
    present,
    present_count,
    present_sum,
    slot_columns,
)
from voltframe.functions.numbers import DECIMAL_PATTERN, is_decimal_text, parse_decimal
from voltframe.functions.hashing import seeded_rank_key
from voltframe.functions.stats import regression_aggregates

__all__ = [
    "DECIMAL_PATTERN",
    "is_decimal_text",
    "parse_decimal",
    "present",
    "present_count",
    "present_sum",
    "regression_aggregates",
    "seeded_rank_key",
    "slot_columns",
]
