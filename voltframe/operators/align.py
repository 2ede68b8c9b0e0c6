"""Aligning daily series on date.

:func:`outer_join_on_keys` is a plain full outer join with merged keys: a key
repeated on both sides fans out (2 x 3 rows give 6) and an unmatched row keeps
the other side NULL.

:func:`align_series` aligns any number of series at once. Long rows
``(keys, date, series, value)`` are spread into one column per series with a
single aggregation on (keys, date); that is one shuffle where folding pairwise
full outer joins would plan one sort-merge join (two shuffles) per series. The
two agree when every series holds each date at most once, which is enforced:
a repeated or NULL date fails the job when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` with one merged column per key, keys first."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}") == F.col(f"_r.{k}")
        cond = c if cond is None else cond & c
    merged = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lt.join(rt, cond, "full").select(*merged, *rest_l, *rest_r)


def series_names(long_rows: DataFrame, series_col: str) -> list[str]:
    """The distinct series labels, sorted; a small set bounded by the catalog."""
    return sorted(r[0] for r in long_rows.select(series_col).distinct().collect())


def align_series(long_rows: DataFrame, keys: list[str], date_col: str, series_col: str,
                 value_col: str, names: list[str] | None = None) -> DataFrame:
    """One row per (keys, date) with a column per series, NULL where it has no row."""
    names = names if names is not None else series_names(long_rows, series_col)
    s = F.col(series_col)
    aggs = [F.max(F.when(s == n, F.col(value_col))).alias(f"__v{i}") for i, n in enumerate(names)]
    counts = [F.count_if(s == n).alias(f"__n{i}") for i, n in enumerate(names)]
    wide = long_rows.groupBy(*keys, date_col).agg(*aggs, *counts)
    if counts:
        most = F.greatest(*[F.col(f"__n{i}") for i in range(len(names))]) if len(names) > 1 \
            else F.col("__n0")
    else:
        most = F.lit(0)
    checked = wide.where(
        F.when(F.col(date_col).isNull(), F.raise_error(F.lit("a series holds a NULL date")))
        .when(most > 1, F.raise_error(F.concat(
            F.lit("a series holds a date twice: "),
            F.concat_ws(" ", *[F.col(k).cast("string") for k in keys], F.col(date_col).cast("string")))))
        .otherwise(F.lit(True)))
    return checked.select(*keys, date_col, *[F.col(f"__v{i}").cast("double").alias(n) for i, n in enumerate(names)])
