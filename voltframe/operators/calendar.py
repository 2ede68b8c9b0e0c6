"""Request calendars: month windows and the date chunks a series is fetched in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest date range one request may cover, by granularity of the series.
CHUNK_DAYS = {"hourly": 30, "daily": 30, "annual": 366}


def month_windows(series: DataFrame, start_year: int, end_year: int, end_month: int) -> DataFrame:
    """Every row of ``series`` crossed with each month from January of ``start_year``
    to ``end_month`` of ``end_year``: ``year``, ``month``, ``first_day``, ``last_day``.
    An end before the start gives no rows."""
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(end_year), F.lit(end_month), F.lit(1))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))
    out = series.select("*", F.explode(months).alias("first_day"))
    return out.select("*", F.year("first_day").alias("year"), F.month("first_day").alias("month"),
                      F.last_day("first_day").alias("last_day"))


def chunk_length(granularity_col: str = "granularity", default: int = 30):
    """Chunk length in days for a granularity column."""
    expr = None
    for g, n in CHUNK_DAYS.items():
        cond = F.col(granularity_col) == g
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr.otherwise(F.lit(default))


def chunk_ranges(windows: DataFrame, start_col: str = "first_day", end_col: str = "last_day",
                 days=None) -> DataFrame:
    """Cut each window into adjacent chunks of ``days`` days (an int or a column),
    the last one clipped to the window's end: ``chunk_start``, ``chunk_end``."""
    n = chunk_length() if days is None else (F.lit(days) if isinstance(days, int) else days)
    starts = F.sequence(F.col(start_col), F.col(end_col), F.make_dt_interval(n))
    out = windows.where(F.col(start_col) <= F.col(end_col)).select(
        "*", F.explode(starts).alias("_start"), n.alias("_len"))
    out = out.select("*", F.to_date("_start").alias("chunk_start"))
    return out.withColumn("chunk_end", F.least(F.date_add("chunk_start", F.col("_len") - 1),
                                               F.col(end_col))).drop("_start", "_len")
