"""Current versions of raw series rows.

A series row is identified by (market_id, metric_code, variant, entity_code,
Date). The same key may be loaded several times: exact repeats share their
``loaded_at`` and values, revisions carry a later ``loaded_at``. The current
row of a key is the one with the latest ``loaded_at``.

The reduction is one hash-partitioned aggregation with map-side partial
aggregation, so a key loaded many times is collapsed before the shuffle
instead of being sent whole to one task. Each column is carried by its own
``max_by(column, loaded_at)``: for fixed-width columns the aggregation buffer
stays fixed-width, so Spark plans a hash aggregate rather than a sort. Rows
tying on ``loaded_at`` are copies, so the columns always come from one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.numbers import parse_decimal
from voltframe.schema import LOADED_AT, SERIES_KEY


def latest_rows(df: DataFrame, key: list[str] | None = None,
                order_col: str = LOADED_AT, versions: bool = False) -> DataFrame:
    """One row per key: the row with the largest ``order_col``, columns in input order.

    With ``versions`` a BIGINT column ``versions`` counts the distinct values of
    ``order_col`` seen for the key.
    """
    key = key or SERIES_KEY
    return latest_values(df, {c: F.col(c) for c in df.columns if c not in key},
                         key, order_col, versions).select(
        *df.columns, *(["versions"] if versions else []))


def latest_values(df: DataFrame, values: dict, key: list[str] | None = None,
                  order_col: str = LOADED_AT, versions: bool = False) -> DataFrame:
    """Per key, each expression of ``values`` evaluated on the row with the largest ``order_col``."""
    key = key or SERIES_KEY
    aggs = [F.max_by(expr, F.col(order_col)).alias(name) if name != order_col
            else F.max(F.col(order_col)).alias(name) for name, expr in values.items()]
    if versions:
        aggs.append(F.count_distinct(F.col(order_col)).alias("versions"))
    return df.groupBy(*key).agg(*aggs)


def latest_hourly_rows(hourly: DataFrame) -> DataFrame:
    """Current hourly rows with all columns unchanged and a ``versions`` count."""
    return latest_rows(hourly, versions=True)


def current_hourly(hourly: DataFrame) -> DataFrame:
    """Current hourly rows without the version count."""
    return latest_rows(hourly)


def latest_daily_values(daily: DataFrame) -> DataFrame:
    """Current daily rows with ``value`` parsed from the trimmed text and ``raw`` kept."""
    cur = latest_rows(daily.select(*SERIES_KEY, "Value", LOADED_AT))
    return cur.select(
        *SERIES_KEY,
        parse_decimal("Value").alias("value"),
        F.col("Value").alias("raw"),
        LOADED_AT,
    )
