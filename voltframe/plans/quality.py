"""Data-quality reports over the raw series, lists and catalog.

These jobs look at every stored row (repeats and revisions included, unless a
job says it works on current rows) and summarise completeness, repeats, load
delays and coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.hours import present, present_count
from voltframe.operators.current import latest_values
from voltframe.plans.sqlparts import KEY_SQL, current_sql, present_count_sql, present_sql
from voltframe.schema import DATE, ENTITY, LOADED_AT, MARKET, METRIC, SERIES_KEY, SYSTEM_ENTITY, \
    VARIANT, hour_columns
from voltframe.sources.tables import read_table

SERIES = [MARKET, METRIC, VARIANT]


def _sum_int(exprs):
    total = exprs[0]
    for e in exprs[1:]:
        total = total + e
    return total


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per market and series: rows, entities, days, span, NULL and NaN cells, value range."""
    h = read_table(spark, root, "hourly_series")
    cells = hour_columns()
    nulls = _sum_int([F.col(c).isNull().cast("int") for c in cells])
    nans = _sum_int([F.coalesce(F.isnan(c).cast("int"), F.lit(0)) for c in cells])
    low = F.least(*[present(c) for c in cells])
    high = F.greatest(*[present(c) for c in cells])
    return h.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ENTITY).alias("entities"),
        F.count_distinct(DATE).alias("days"),
        F.min(DATE).alias("first_day"),
        F.max(DATE).alias("last_day"),
        F.sum(nulls).cast("bigint").alias("null_cells"),
        F.sum(nans).cast("bigint").alias("nan_cells"),
        F.min(low).alias("min_value"),
        F.max(high).alias("max_value"),
    )


SERIES_PROFILE_SQL = f"""
SELECT market_id, metric_code, variant, count(*) AS rows, count(DISTINCT entity_code) AS entities,
       count(DISTINCT "Date") AS days, min("Date") AS first_day, max("Date") AS last_day,
       CAST(sum({' + '.join(f'(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)' for c in hour_columns())}) AS BIGINT) AS null_cells,
       CAST(sum({' + '.join(f'(CASE WHEN isnan({c}) THEN 1 ELSE 0 END)' for c in hour_columns())}) AS BIGINT) AS nan_cells,
       min(least({', '.join(present_sql(c) for c in hour_columns())})) AS min_value,
       max(greatest({', '.join(present_sql(c) for c in hour_columns())})) AS max_value
FROM hourly_series GROUP BY market_id, metric_code, variant
"""


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days absent inside each entity's own first-to-last observed range.

    Distinct days per entity are ordered with a window; each gap between
    consecutive observed days is expanded into the days it skips. Work per
    entity is bounded by its calendar span, however often a day was loaded.
    """
    from pyspark.sql import Window

    h = read_table(spark, root, "hourly_series")
    group = [MARKET, METRIC, VARIANT, ENTITY]
    days = h.select(*group, DATE).distinct()
    w = Window.partitionBy(*group).orderBy(DATE)
    gaps = days.select(*group, F.lag(DATE).over(w).alias("_prev"), F.col(DATE).alias("_cur")) \
        .where(F.datediff("_cur", "_prev") > 1)
    return gaps.select(*group, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("_cur", 1)))
                       .alias(DATE))


MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT market_id, metric_code, variant, entity_code, "Date" FROM hourly_series),
span AS (SELECT market_id, metric_code, variant, entity_code, min("Date") AS lo, max("Date") AS hi
         FROM d GROUP BY ALL),
cal AS (SELECT market_id, metric_code, variant, entity_code,
               CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS "Date" FROM span)
SELECT * FROM cal ANTI JOIN d USING (market_id, metric_code, variant, entity_code, "Date")
"""


def hour_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of present hour cells of system-level series per market, series and month."""
    h = read_table(spark, root, "hourly_series").where(F.col(ENTITY) == SYSTEM_ENTITY)
    cur = latest_values(h, {"_present": present_count()})
    month = F.trunc(DATE, "month").alias("month")
    out = cur.groupBy(*SERIES, month).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("_present").cast("bigint").alias("present"),
        F.count_if(F.col("_present") == 24).alias("full_days"),
    )
    return out.select(*SERIES, "month", "days", "present",
                      (F.col("present") / (F.lit(24.0) * F.col("days"))).alias("share"), "full_days")


HOUR_COMPLETENESS_SQL = f"""
SELECT market_id, metric_code, variant, date_trunc('month', "Date")::DATE AS month, count(*) AS days,
       CAST(sum(p) AS BIGINT) AS present, sum(p) / (24.0 * count(*)) AS share,
       count(*) FILTER (WHERE p = 24) AS full_days
FROM (SELECT *, {present_count_sql()} AS p FROM ({current_sql('hourly_series', "entity_code = 'SYS'")}))
GROUP BY ALL
"""


def _repeat_stats(df: DataFrame, source: str, values: list[str]) -> DataFrame:
    """Rows, exact repeats, revised keys and changed keys per market and series."""
    distinct_rows = df.groupBy(*SERIES_KEY, LOADED_AT, *values).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*SERIES_KEY).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct(LOADED_AT).alias("_loads"),
        F.count_distinct(F.struct(*values)).alias("_contents"),
    )
    return per_key.groupBy(*SERIES).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("exact_repeats"),
        F.count_if(F.col("_loads") > 1).alias("revised_keys"),
        F.count_if(F.col("_contents") > 1).alias("changed_keys"),
    ).select(F.lit(source).alias("source"), *SERIES, "rows", "exact_repeats", "revised_keys",
             "changed_keys")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and revisions per source table, market and series."""
    h = _repeat_stats(read_table(spark, root, "hourly_series"), "hourly_series", hour_columns())
    d = _repeat_stats(read_table(spark, root, "daily_series"), "daily_series", ["Value"])
    return h.unionByName(d)


def _repeat_sql(table: str, values: list[str]) -> str:
    vals = ", ".join(values)
    return f"""
SELECT '{table}' AS source, market_id, metric_code, variant, sum(r) AS rows,
       sum(r - dr) AS exact_repeats, count(*) FILTER (WHERE loads > 1) AS revised_keys,
       count(*) FILTER (WHERE contents > 1) AS changed_keys
FROM (SELECT {KEY_SQL}, sum(n) AS r, count(*) AS dr, count(DISTINCT loaded_at) AS loads,
             count(DISTINCT ({vals},)) AS contents
      FROM (SELECT {KEY_SQL}, loaded_at, {vals}, count(*) AS n FROM {table} GROUP BY ALL)
      GROUP BY ALL)
GROUP BY ALL"""


DUPLICATE_REPORT_SQL = (_repeat_sql("hourly_series", hour_columns()) + " UNION ALL "
                        + _repeat_sql("daily_series", ["Value"]))


def _utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Load delay in days per market and metric: count, late rows, maximum and lower median."""
    h = read_table(spark, root, "hourly_series")
    delay = F.datediff(_utc_day(LOADED_AT), F.col(DATE)).alias("delay_days")
    rows = h.select(MARKET, METRIC, delay)
    return rows.groupBy(MARKET, METRIC).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_days") > 7).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_days)").cast("int")
        .alias("median_delay_days"),
    )


LATE_ARRIVALS_SQL = """
SELECT market_id, metric_code, count(*) AS rows, count(*) FILTER (WHERE d > 7) AS late_rows,
       CAST(max(d) AS INTEGER) AS max_delay_days,
       CAST(list_sort(list(d))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS INTEGER) AS median_delay_days
FROM (SELECT market_id, metric_code,
             datediff('day', "Date", CAST(timezone('UTC', loaded_at) AS DATE)) AS d
      FROM hourly_series)
GROUP BY ALL
"""


def stored_series(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (market_id, metric_code, variant) of both series tables with their row count."""
    cols = [MARKET, METRIC, VARIANT]
    both = read_table(spark, root, "hourly_series").select(*cols).unionByName(
        read_table(spark, root, "daily_series").select(*cols))
    return both.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored series against the catalog, plus catalog entries nobody stores."""
    stored = stored_series(spark, root)
    catalog = read_table(spark, root, "metric_catalog").select(METRIC, VARIANT).distinct() \
        .withColumn("_known", F.lit(True))
    known = stored.join(catalog, [METRIC, VARIANT], "left").select(
        METRIC, VARIANT, MARKET, F.coalesce("_known", F.lit(False)).alias("in_catalog"), "rows")
    unstored = catalog.join(stored.select(METRIC, VARIANT), [METRIC, VARIANT], "left_anti").select(
        METRIC, VARIANT, F.lit(None).cast("string").alias(MARKET), F.lit(True).alias("in_catalog"),
        F.lit(0).cast("bigint").alias("rows"))
    return known.unionByName(unstored)


CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT market_id, metric_code, variant, count(*) AS rows FROM (
             SELECT market_id, metric_code, variant FROM hourly_series
             UNION ALL SELECT market_id, metric_code, variant FROM daily_series) GROUP BY ALL),
c AS (SELECT DISTINCT metric_code, variant FROM metric_catalog)
SELECT s.metric_code, s.variant, s.market_id,
       EXISTS (SELECT 1 FROM c WHERE c.metric_code = s.metric_code AND c.variant = s.variant) AS in_catalog,
       s.rows
FROM s
UNION ALL
SELECT metric_code, variant, NULL AS market_id, TRUE AS in_catalog, CAST(0 AS BIGINT) AS rows
FROM c ANTI JOIN s USING (metric_code, variant)
"""


def orphan_entities(spark: SparkSession, root: str) -> DataFrame:
    """Series entity codes no list names ('unlisted') and listed plants no series uses ('unused')."""
    cols = [MARKET, ENTITY]
    used = read_table(spark, root, "hourly_series").select(*cols).unionByName(
        read_table(spark, root, "daily_series").select(*cols)) \
        .where(F.col(ENTITY) != SYSTEM_ENTITY).distinct().withColumnRenamed(ENTITY, "code")
    lists = read_table(spark, root, "entity_list")
    listed = lists.select(MARKET, "code").distinct()
    plants = lists.where(F.col("list_name") == "plants").select(MARKET, "code").distinct()
    unlisted = used.join(listed, [MARKET, "code"], "left_anti").withColumn("kind", F.lit("unlisted"))
    unused = plants.join(used, [MARKET, "code"], "left_anti").withColumn("kind", F.lit("unused"))
    return unlisted.unionByName(unused)


ORPHAN_ENTITIES_SQL = """
WITH used AS (SELECT DISTINCT market_id, entity_code AS code FROM (
                SELECT market_id, entity_code FROM hourly_series
                UNION ALL SELECT market_id, entity_code FROM daily_series) WHERE entity_code <> 'SYS'),
listed AS (SELECT DISTINCT market_id, code FROM entity_list),
plants AS (SELECT DISTINCT market_id, code FROM entity_list WHERE list_name = 'plants')
SELECT market_id, code, 'unlisted' AS kind FROM used ANTI JOIN listed USING (market_id, code)
UNION ALL
SELECT market_id, code, 'unused' AS kind FROM plants ANTI JOIN used USING (market_id, code)
"""


def approx_distinct_entities(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct (market, entity) pairs per series, from mergeable HLL sketches.

    Sketches are built per partition and merged, so the job never holds the set
    of entities; below a few hundred distinct pairs the sketch is still in its
    exact coupon mode.
    """
    cols = [METRIC, VARIANT, MARKET, ENTITY]
    both = read_table(spark, root, "hourly_series").select(*cols).unionByName(
        read_table(spark, root, "daily_series").select(*cols))
    pair = F.concat_ws("\u0001", MARKET, ENTITY)
    return both.groupBy(METRIC, VARIANT).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("approx_entities"))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Per market and series: last observed day, last load time, and how many days the
    series lags behind the market's most recent day over all series."""
    cols = [MARKET, METRIC, VARIANT, DATE, LOADED_AT]
    both = read_table(spark, root, "hourly_series").select(*cols).unionByName(
        read_table(spark, root, "daily_series").select(*cols))
    per = both.groupBy(MARKET, METRIC, VARIANT).agg(F.max(DATE).alias("last_day"),
                                                    F.max(LOADED_AT).alias("last_loaded"))
    latest = per.groupBy(MARKET).agg(F.max("last_day").alias("_market_last"))
    return per.join(latest, MARKET).select(
        MARKET, METRIC, VARIANT, "last_day", "last_loaded",
        F.datediff("_market_last", "last_day").alias("days_behind"))


STALE_SERIES_SQL = """
WITH per AS (SELECT market_id, metric_code, variant, max("Date") AS last_day, max(loaded_at) AS last_loaded
             FROM (SELECT market_id, metric_code, variant, "Date", loaded_at FROM hourly_series
                   UNION ALL SELECT market_id, metric_code, variant, "Date", loaded_at FROM daily_series)
             GROUP BY ALL)
SELECT market_id, metric_code, variant, last_day, last_loaded,
       CAST(datediff('day', last_day, max(last_day) OVER (PARTITION BY market_id)) AS INTEGER) AS days_behind
FROM per
"""
