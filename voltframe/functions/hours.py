"""Expressions over the hour slots of a wide series row.

A slot is *present* when it is neither NULL nor NaN. The 24 terms are unrolled
into plain arithmetic so that whole-stage code generation covers them (higher
order functions over arrays are interpreted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltframe.schema import HOUR_PREFIX, hour_columns


def slot_columns(df_columns: list[str], prefix: str = HOUR_PREFIX) -> list[str]:
    """Columns of a frame whose name starts with ``prefix``, ignoring case."""
    low = prefix.lower()
    return [c for c in df_columns if c.lower().startswith(low)]


def present(col: str | Column) -> Column:
    """The cell as a double, with NaN turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def present_sum(cols: list[str] | None = None) -> Column:
    """Sum of the present slots of a row; 0 when none is present."""
    cols = cols or hour_columns()
    terms = [F.coalesce(present(c), F.lit(0.0)) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def present_count(cols: list[str] | None = None) -> Column:
    """Number of present slots of a row."""
    cols = cols or hour_columns()
    terms = [present(c).isNotNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
