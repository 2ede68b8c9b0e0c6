"""Shared fragments of the plain-SQL statements that restate what a job returns.

Each job module keeps, beside its Spark code, a SQL constant that computes the
same result over the stored tables registered as views under their names. The
tests run those statements in an embedded engine and compare.
"""

from __future__ import annotations

from voltframe.schema import hour_columns

KEY_SQL = 'market_id, metric_code, variant, entity_code, "Date"'


def present_sql(col: str) -> str:
    """The cell with NaN as NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def present_sum_sql(prefix: str = "") -> str:
    """Sum of the present hour slots of a row, 0 when none."""
    return " + ".join(f"coalesce({present_sql(prefix + c)}, 0)" for c in hour_columns())


def present_count_sql(prefix: str = "") -> str:
    """Number of present hour slots of a row."""
    return " + ".join(f"(CASE WHEN {present_sql(prefix + c)} IS NULL THEN 0 ELSE 1 END)"
                      for c in hour_columns())


def current_sql(table: str, where: str = "TRUE") -> str:
    """Rows of ``table`` matching ``where``, latest loaded_at per series key."""
    return (f"SELECT * FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY loaded_at DESC) = 1")


DECIMAL_RE_SQL = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def parse_decimal_sql(col: str) -> str:
    """The trimmed text as a DOUBLE when it is a decimal literal, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE_SQL}) "
            f"THEN CAST(trim({col}) AS DOUBLE) END)")
