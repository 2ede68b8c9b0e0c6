"""Jobs over the raw series: current versions, daily reducers, alignment.

Every function taking ``(spark, root)`` reads the stored tables under ``root``
and returns a lazy DataFrame; the ``*_SQL`` constants restate each result in
plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.hours import present_sum
from voltframe.functions.numbers import parse_decimal
from voltframe.operators import reduce as R
from voltframe.operators.align import align_series, outer_join_on_keys
from voltframe.operators.current import current_hourly, latest_daily_values as latest_daily, \
    latest_hourly_rows as latest_hourly, latest_values
from voltframe.plans.sqlparts import (
    KEY_SQL,
    current_sql,
    parse_decimal_sql,
    present_count_sql,
    present_sql,
    present_sum_sql,
)
from voltframe.schema import DATE, ENTITY, LOADED_AT, MARKET, METRIC, SYSTEM_ENTITY, \
    VARIANT, hour_columns
from voltframe.sources.tables import read_table

HOURS = ", ".join(hour_columns())
ROW_KEY_SQL = 'market_id, metric_code, variant, entity_code, "Date", loaded_at'


def _hourly(spark, root):
    return read_table(spark, root, "hourly_series")


def _daily(spark, root):
    return read_table(spark, root, "daily_series")


def latest_hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    """One current row per series key with every column unchanged and its version count."""
    return latest_hourly(_hourly(spark, root)).select(
        MARKET, METRIC, VARIANT, ENTITY, DATE, *hour_columns(), LOADED_AT, "versions")


LATEST_HOURLY_ROWS_SQL = f"""
SELECT market_id, metric_code, variant, entity_code, "Date", {HOURS}, loaded_at, versions FROM (
  SELECT *, count(DISTINCT loaded_at) OVER (PARTITION BY {KEY_SQL}) AS versions FROM hourly_series
) QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY loaded_at DESC) = 1
"""


def latest_daily_values(spark: SparkSession, root: str) -> DataFrame:
    """One current numeric value per daily series key, with the raw text kept."""
    return latest_daily(_daily(spark, root))


LATEST_DAILY_VALUES_SQL = f"""
SELECT market_id, metric_code, variant, entity_code, "Date", {parse_decimal_sql('Value')} AS value,
       Value AS raw, loaded_at
FROM ({current_sql('daily_series')})
"""


def daily_sum(spark: SparkSession, root: str) -> DataFrame:
    """Present-hour sum of every hourly row, repeats included."""
    return R.daily_sum(_hourly(spark, root))


DAILY_SUM_SQL = f"SELECT {ROW_KEY_SQL}, {present_sum_sql()} AS daily_sum FROM hourly_series"


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the present hours of every hourly row; NULL for an empty day."""
    return R.daily_mean(_hourly(spark, root))


DAILY_MEAN_SQL = f"""
SELECT {ROW_KEY_SQL}, CAST({present_count_sql()} AS INTEGER) AS present,
       CASE WHEN ({present_count_sql()}) > 0 THEN ({present_sum_sql()}) / ({present_count_sql()}) END AS daily_mean
FROM hourly_series
"""


def daily_fixed_mean(spark: SparkSession, root: str) -> DataFrame:
    """Spot-price rows reduced by the fixed 24-hour divisor."""
    rows = _hourly(spark, root).where(F.col(METRIC) == "SpotPx")
    return R.daily_fixed_mean(rows, [MARKET, METRIC, VARIANT, ENTITY, DATE, LOADED_AT])


DAILY_FIXED_MEAN_SQL = f"""
SELECT market_id, metric_code, variant, entity_code, "Date", loaded_at,
       ({present_sum_sql()}) / 24.0 AS daily_fixed_mean
FROM hourly_series WHERE metric_code = 'SpotPx'
"""


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day: entity count and per-slot totals over entities."""
    return R.hourly_totals(current_hourly(_hourly(spark, root)))


HOURLY_TOTALS_SQL = f"""
SELECT market_id, metric_code, variant, "Date", count(*) AS entities,
       {', '.join(f'sum({present_sql(c)}) AS total_h{i:02d}' for i, c in enumerate(hour_columns(), 1))}
FROM ({current_sql('hourly_series')})
GROUP BY market_id, metric_code, variant, "Date"
"""


def _plant_rows(spark, root):
    cur = latest_values(_hourly(spark, root).where(F.col(ENTITY) != SYSTEM_ENTITY),
                        {c: F.col(c) for c in hour_columns()})
    return cur


def entity_daily_total(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day: total of all present cells of all plants."""
    return R.entity_daily_total(_plant_rows(spark, root))


ENTITY_DAILY_TOTAL_SQL = f"""
SELECT market_id, metric_code, variant, "Date", sum({present_sum_sql()}) AS total
FROM ({current_sql('hourly_series', "entity_code <> 'SYS'")})
GROUP BY market_id, metric_code, variant, "Date"
"""


def entity_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day: mean over filled hours of the hour's plant total."""
    return R.entity_daily_mean(_plant_rows(spark, root))


_T = [f"t{i}" for i in range(24)]
ENTITY_DAILY_MEAN_SQL = f"""
SELECT market_id, metric_code, variant, "Date",
  CASE WHEN ({' + '.join(f'(CASE WHEN {t} IS NULL THEN 0 ELSE 1 END)' for t in _T)}) > 0
       THEN ({' + '.join(f'coalesce({t}, 0)' for t in _T)}) /
            ({' + '.join(f'(CASE WHEN {t} IS NULL THEN 0 ELSE 1 END)' for t in _T)}) END AS mean_of_totals
FROM (
  SELECT market_id, metric_code, variant, "Date",
         {', '.join(f'sum({present_sql(c)}) AS {t}' for c, t in zip(hour_columns(), _T))}
  FROM ({current_sql('hourly_series', "entity_code <> 'SYS'")})
  GROUP BY market_id, metric_code, variant, "Date")
"""


def unpivot_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current rows in long form: one row per present hour slot."""
    return R.unpivot_hours(current_hourly(_hourly(spark, root)))


UNPIVOT_HOURS_SQL = f"""
SELECT market_id, metric_code, variant, entity_code, "Date", CAST(hour AS INTEGER) AS hour, value FROM (
  SELECT market_id, metric_code, variant, entity_code, "Date",
         CAST(substr(slot, 12, 2) AS INTEGER) AS hour, value
  FROM (UNPIVOT ({current_sql('hourly_series')}) ON {HOURS} INTO NAME slot VALUE value)
) WHERE value IS NOT NULL AND NOT isnan(value)
"""


def join_two_series(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of daily generation and demand sums, keeping repeated dates' fan-out."""
    hourly = _hourly(spark, root)

    def side(metric, name):
        rows = hourly.where((F.col(METRIC) == metric) & (F.col(VARIANT) == 0))
        return R.daily_sum(rows, [MARKET, DATE]).withColumnRenamed("daily_sum", name)

    return outer_join_on_keys(side("GenTotal", "generation"), side("DemReal", "demand"),
                              [MARKET, DATE])


JOIN_TWO_SERIES_SQL = f"""
SELECT coalesce(g.market_id, d.market_id) AS market_id, coalesce(g."Date", d."Date") AS "Date",
       g.generation, d.demand
FROM (SELECT market_id, "Date", {present_sum_sql()} AS generation FROM hourly_series
      WHERE metric_code = 'GenTotal' AND variant = 0) g
FULL OUTER JOIN (SELECT market_id, "Date", {present_sum_sql()} AS demand FROM hourly_series
      WHERE metric_code = 'DemReal' AND variant = 0) d
ON g.market_id = d.market_id AND g."Date" = d."Date"
"""


def system_daily_long(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Long rows (market_id, Date, series, value) of every system-level series' current rows."""
    series = F.concat_ws("_", F.col(METRIC), F.col(VARIANT).cast("string"))
    h = latest_values(hourly.where(F.col(ENTITY) == SYSTEM_ENTITY),
                      {"value": present_sum()})
    d = latest_values(daily.where(F.col(ENTITY) == SYSTEM_ENTITY),
                      {"value": parse_decimal("Value")})
    return h.unionByName(d).select(MARKET, DATE, series.alias("series"), "value")


def align_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per market and day, a column per system-level series."""
    long = system_daily_long(_hourly(spark, root), _daily(spark, root))
    return align_series(long, [MARKET], DATE, "series", "value")


# Current rows in the column order of the streaming store.
CURRENT_HOURLY_SQL = f"""
SELECT market_id, metric_code, variant, entity_code, "Date", loaded_at, {HOURS}
FROM ({current_sql('hourly_series')})
"""

# Per series and day: current rows and the total of their present cells.
DAILY_TOTALS_SQL = f"""
SELECT market_id, metric_code, variant, "Date", count(*) AS entities, sum({present_sum_sql()}) AS total
FROM ({current_sql('hourly_series')}) GROUP BY ALL
"""


# System-level daily series aligned on date, one column per series (sorted by name).
ALIGN_DAILY_SERIES_SQL = f"""
WITH long AS (
  SELECT market_id, "Date", metric_code || '_' || CAST(variant AS VARCHAR) AS series, {present_sum_sql()} AS value
  FROM ({current_sql('hourly_series', "entity_code = 'SYS'")})
  UNION ALL
  SELECT market_id, "Date", metric_code || '_' || CAST(variant AS VARCHAR) AS series, {parse_decimal_sql('Value')} AS value
  FROM ({current_sql('daily_series', "entity_code = 'SYS'")}))
PIVOT long ON series USING max(value) GROUP BY market_id, "Date"
"""
