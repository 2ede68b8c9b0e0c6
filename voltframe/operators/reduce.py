"""Reducers from 24 hour slots to daily values.

Row reducers (no grouping, no shuffle):

* :func:`daily_sum`        sum of present slots; an empty day gives 0
* :func:`daily_mean`       mean of present slots; an empty day gives NULL
* :func:`daily_fixed_mean` present-slot sum over 24; the daily spot-price rule

Grouped reducers over the entities of a series and day (one shuffle, with
partial aggregation before it):

* :func:`hourly_totals`      per-slot totals over entities; a slot nobody filled stays NULL
* :func:`entity_daily_total` total of every present cell of every entity
* :func:`entity_daily_mean`  mean over the day's non-NULL per-slot totals
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.hours import present, present_count, present_sum
from voltframe.schema import DATE, HOURS_PER_DAY, LOADED_AT, MARKET, METRIC, VARIANT, hour_columns

ROW_KEY = [MARKET, METRIC, VARIANT, "entity_code", DATE, LOADED_AT]
DAY_GROUP = [MARKET, METRIC, VARIANT, DATE]


def daily_sum(hourly: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row: sum of the present slots (0 when none), with the ``keep`` columns."""
    keep = ROW_KEY if keep is None else keep
    return hourly.select(*keep, present_sum().alias("daily_sum"))


def daily_mean(hourly: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row: count of present slots and their mean (NULL when none)."""
    keep = ROW_KEY if keep is None else keep
    n = present_count()
    return hourly.select(
        *keep,
        n.alias("present"),
        F.when(n > 0, present_sum() / n).alias("daily_mean"),
    )


def daily_fixed_mean(hourly: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row: present-slot sum divided by 24 whatever is missing."""
    keep = ROW_KEY if keep is None else keep
    return hourly.select(*keep, (present_sum() / F.lit(float(HOURS_PER_DAY))).alias("daily_fixed_mean"))


def total_columns(slots: int = HOURS_PER_DAY) -> list[str]:
    """Names of the per-slot total columns: ``total_h01`` .. ``total_h24``."""
    return [f"total_h{h:02d}" for h in range(1, slots + 1)]


def hourly_totals(current: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group: ``entities`` (rows) and ``total_hNN`` (sum of present slot NN, NULL if none)."""
    group = group or DAY_GROUP
    sums = [F.sum(present(c)).alias(t) for c, t in zip(hour_columns(), total_columns())]
    return current.groupBy(*group).agg(F.count(F.lit(1)).alias("entities"), *sums)


def _sum_terms(cols: list[str]):
    terms = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _count_terms(cols: list[str]):
    terms = [F.col(c).isNotNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def mean_of_totals(cols: list[str] | None = None):
    """Mean of the non-NULL per-slot totals of a row, NULL if all are NULL."""
    cols = cols or total_columns()
    n = _count_terms(cols)
    return F.when(n > 0, _sum_terms(cols) / n)


def entity_daily_total(current: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group: ``total`` of all present cells; 0 for a group with rows but no present cell."""
    group = group or DAY_GROUP
    return current.groupBy(*group).agg(F.sum(present_sum()).alias("total"))


def entity_daily_mean(current: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group: ``mean_of_totals`` over the slots some entity filled."""
    group = group or DAY_GROUP
    totals = hourly_totals(current, group)
    return totals.select(*group, mean_of_totals().alias("mean_of_totals"))


def unpivot_hours(current: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long form: one row per row and present slot, with ``hour`` 1..24 and ``value``."""
    keep = keep or [MARKET, METRIC, VARIANT, "entity_code", DATE]
    pairs = ", ".join(f"{h}, `{c}`" for h, c in enumerate(hour_columns(), start=1))
    long = current.select(
        *keep,
        F.expr(f"stack({HOURS_PER_DAY}, {pairs}) as (hour, value)"),
    )
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        *keep, F.col("hour").cast("int").alias("hour"), "value")
