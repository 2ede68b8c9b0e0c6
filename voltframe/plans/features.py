"""The daily feature table: fourteen model features and the spot-price target.

Each output column is a declaration (:class:`FeatureSpec`): a source series,
a reducer and a fill value. Reducers:

``sum``         system hourly series: present-hour sum (0 when no hour is present)
``fixed_mean``  system hourly series: present-hour sum / 24 (the spot-price rule)
``daily``       system daily series: the trimmed text parsed as a number, else NULL
``plant_total`` per-plant hourly series: every present cell of every plant summed
``plant_mean``  per-plant hourly series: mean over the day's filled hours of the
                hour's plant total

Plan shape. Raw rows are first reduced to their current version (latest
``loaded_at`` per series key). Every series is then turned into long rows
``(market_id, Date, feature, value)``, the long rows of all series are unioned,
and one aggregation on (market_id, Date) spreads them into columns. This is one
shuffle for the alignment, where a chain of fourteen full outer joins would
plan fourteen sort-merge joins; both give the union of observed dates, no
calendar gap filling. A (market, Date) seen twice for one feature fails the job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.hours import present, present_sum
from voltframe.functions.numbers import parse_decimal
from voltframe.operators.current import latest_values
from voltframe.plans.sqlparts import current_sql, parse_decimal_sql, present_sql, present_sum_sql
from voltframe.schema import (
    DATE,
    ENTITY,
    FEATURE_TABLE_VALUES,
    HOURS_PER_DAY,
    LOADED_AT,
    MARKET,
    METRIC,
    SYSTEM_ENTITY,
    VARIANT,
    hour_columns,
)
from voltframe.session import root_tag, shared_path
from voltframe.sources.store import finish_replacement, mark_applied, replace_partitions
from voltframe.sources.tables import read_table

HOURLY_REDUCERS = {"sum", "fixed_mean", "plant_total", "plant_mean"}


@dataclass(frozen=True)
class FeatureSpec:
    """One output column: its name, source series, reducer and fill value for absent days."""
    name: str
    metric_code: str
    variant: int
    reducer: str
    fill: float | None = None


# The model's feature set: output column, source series, reducer, fill value.
PRICE_FEATURES = (
    FeatureSpec("generacion_sistema_daily", "GenTotal", 0, "sum"),
    FeatureSpec("generacion_ideal_sistema_daily", "GenIdeal", 0, "sum"),
    FeatureSpec("perdidas_sistema_daily", "LossEner", 0, "sum"),
    FeatureSpec("volumen_util_energia_sistema_daily", "UsefulVolEner", 0, "daily"),
    FeatureSpec("emisiones_sistema_daily", "EmisCO2e", 0, "plant_total", 0.0),
    FeatureSpec("aportes_energia_sistema_daily", "InflowEner", 0, "daily"),
    FeatureSpec("aportes_energia_mediaHist_sistema_daily", "InflowEnerHistMean", 0, "daily"),
    FeatureSpec("capacidad_util_energia_sistema_daily", "UsefulCapEner", 0, "daily"),
    FeatureSpec("demanda_real_sistema_daily", "DemReal", 0, "sum"),
    FeatureSpec("exportaciones_sistema_daily", "ExpEner", 0, "sum", 0.0),
    FeatureSpec("importaciones_sistema_daily", "ImpEner", 0, "sum", 0.0),
    FeatureSpec("precio_bolsa_sistema_daily", "SpotPx", 0, "fixed_mean"),
    FeatureSpec("precio_escasez_sistema_daily", "ScarcityPx", 0, "daily"),
    FeatureSpec("comsumo_combustible_daily", "FuelUseMBTU", 0, "plant_total"),
    FeatureSpec("disponibilidad_real_daily", "AvailReal", 0, "plant_mean"),
)

# The entry question: generation, spot price and emissions per market and day.
GENERATION_PRICE_EMISSIONS = (
    FeatureSpec("generation", "GenTotal", 0, "sum"),
    FeatureSpec("spot_price", "SpotPx", 0, "fixed_mean"),
    FeatureSpec("emissions", "EmisCO2e", 0, "plant_total", 0.0),
)


def _series_filter(specs) -> F.Column:
    cond = None
    for s in specs:
        c = (F.col(METRIC) == s.metric_code) & (F.col(VARIANT) == s.variant)
        cond = c if cond is None else cond | c
    return cond


def _feature_of(specs) -> F.Column:
    """Map (metric_code, variant) of a row to its feature name."""
    expr = None
    for s in specs:
        cond = (F.col(METRIC) == s.metric_code) & (F.col(VARIANT) == s.variant)
        expr = F.when(cond, F.lit(s.name)) if expr is None else expr.when(cond, F.lit(s.name))
    return expr


def feature_long_rows(hourly: DataFrame, daily: DataFrame, specs=PRICE_FEATURES, keys=(MARKET, DATE)) -> DataFrame:
    """Long rows ``(market_id, Date, feature, value)``, one per series and day.

    ``keys`` may name further columns that set apart several states of the same day.
    """
    series = [*keys, METRIC, VARIANT, ENTITY]
    hourly_specs = [s for s in specs if s.reducer in HOURLY_REDUCERS]
    system_specs = [s for s in hourly_specs if s.reducer in ("sum", "fixed_mean")]
    plant_specs = [s for s in hourly_specs if s.reducer in ("plant_total", "plant_mean")]
    daily_specs = [s for s in specs if s.reducer == "daily"]
    parts = []

    if system_specs:
        rows = hourly.where(_series_filter(system_specs) & (F.col(ENTITY) == SYSTEM_ENTITY))
        fixed = [s.name for s in system_specs if s.reducer == "fixed_mean"]
        feature = _feature_of(system_specs)
        total = present_sum()
        value = F.when(feature.isin(fixed), total / F.lit(float(HOURS_PER_DAY))).otherwise(total) \
            if fixed else total
        cur = latest_values(rows, {"value": value}, series)
        parts.append(cur.select(*keys, feature.alias("feature"), "value"))

    if plant_specs:
        rows = hourly.where(_series_filter(plant_specs) & (F.col(ENTITY) != SYSTEM_ENTITY))
        cur = latest_values(rows, {c: present(c) for c in hour_columns()}, series)
        slots = [F.sum(c).alias(f"_t{i}") for i, c in enumerate(hour_columns())]
        per_day = cur.groupBy(*keys, METRIC, VARIANT).agg(
            F.sum(present_sum()).alias("_total"), *slots)
        tcols = [f"_t{i}" for i in range(HOURS_PER_DAY)]
        filled = sum((F.col(t).isNotNull().cast("int") for t in tcols[1:]),
                     F.col(tcols[0]).isNotNull().cast("int"))
        tsum = sum((F.coalesce(F.col(t), F.lit(0.0)) for t in tcols[1:]),
                   F.coalesce(F.col(tcols[0]), F.lit(0.0)))
        means = [s.name for s in plant_specs if s.reducer == "plant_mean"]
        feature = _feature_of(plant_specs)
        value = F.when(feature.isin(means), F.when(filled > 0, tsum / filled)) \
            .otherwise(F.col("_total")) if means else F.col("_total")
        parts.append(per_day.select(*keys, feature.alias("feature"), value.alias("value")))

    if daily_specs:
        rows = daily.where(_series_filter(daily_specs) & (F.col(ENTITY) == SYSTEM_ENTITY))
        cur = latest_values(rows, {"value": parse_decimal("Value")}, series)
        parts.append(cur.select(*keys, _feature_of(daily_specs).alias("feature"), "value"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spread_features(long_rows: DataFrame, specs=PRICE_FEATURES, keys=(MARKET, DATE)) -> DataFrame:
    """One row per (market_id, Date); a column per feature; fails on repeated or NULL dates."""
    aggs, counts = [], []
    for s in specs:
        aggs.append(F.max(F.when(F.col("feature") == s.name, F.col("value"))).alias(s.name))
        counts.append(F.count_if(F.col("feature") == s.name).alias(f"_n_{s.name}"))
    wide = long_rows.groupBy(*keys).agg(*aggs, *counts)
    repeated = F.greatest(*[F.col(f"_n_{s.name}") for s in specs]) > 1 if len(specs) > 1 \
        else F.col(f"_n_{specs[0].name}") > 1
    checked = wide.where(
        F.when(F.col(DATE).isNull(), F.raise_error(F.lit("series holds a NULL date")))
        .when(repeated, F.raise_error(F.concat(
            F.lit("market and date occur twice in a series: "),
            F.col(MARKET), F.lit(" "), F.col(DATE).cast("string"))))
        .otherwise(F.lit(True)))
    cols = []
    for s in specs:
        c = F.col(s.name)
        if s.fill is not None:
            c = F.coalesce(c, F.lit(float(s.fill)))
        cols.append(c.cast("double").alias(s.name))
    return checked.select(*keys, *cols)


def build_features(hourly: DataFrame, daily: DataFrame, specs=PRICE_FEATURES, keys=(MARKET, DATE)) -> DataFrame:
    """The feature table for ``specs`` from raw hourly and daily series."""
    return spread_features(feature_long_rows(hourly, daily, specs, keys), specs, keys)


def features_as_known(moments: DataFrame, hourly: DataFrame, daily: DataFrame, at: str, specs=PRICE_FEATURES) -> DataFrame:
    """The feature rows of each market and day of ``moments`` as they were known at the time ``at``.

    Only source rows loaded by then count. A day changes when something is loaded, not when it is
    asked for, so each time is first mapped to the last load before it, and every such state is
    built once, however often it is asked for. Moments before the first load give no row.
    """
    moments = moments.select(MARKET, DATE, at).distinct()
    days = moments.select(MARKET, DATE).distinct()
    hourly = hourly.where(_series_filter([s for s in specs if s.reducer in HOURLY_REDUCERS])).join(days, [MARKET, DATE], "left_semi")
    daily = daily.where(_series_filter([s for s in specs if s.reducer == "daily"])).join(days, [MARKET, DATE], "left_semi")
    loads = hourly.select(MARKET, DATE, LOADED_AT).union(daily.select(MARKET, DATE, LOADED_AT)).distinct()
    last = moments.join(loads, [MARKET, DATE]).where(F.col(LOADED_AT) <= F.col(at)).groupBy(MARKET, DATE, at).agg(F.max(LOADED_AT).alias("_state"))
    states = last.select(MARKET, DATE, "_state").distinct()
    known = lambda series: series.join(states, [MARKET, DATE]).where(F.col(LOADED_AT) <= F.col("_state"))
    built = build_features(known(hourly), known(daily), specs, (MARKET, DATE, "_state"))
    return last.join(built, [MARKET, DATE, "_state"]).select(MARKET, DATE, at, *[s.name for s in specs])


def features_known_at_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as it stood when each prediction was logged, without later revisions."""
    log = read_table(spark, root, "prediction_log").select(MARKET, F.to_date("prediction_date").alias(DATE), "logged_at")
    return features_as_known(log, read_table(spark, root, "hourly_series"), read_table(spark, root, "daily_series"), "logged_at")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the table partitioned by market, replacing whatever was at ``path``."""
    features.write.mode("overwrite").partitionBy(MARKET).parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table with columns in feature-table order."""
    schema = f"{MARKET} string, {DATE} date, " + ", ".join(f"{c} double" for c in FEATURE_TABLE_VALUES)
    return spark.read.schema(schema).parquet(path).select(MARKET, DATE, *FEATURE_TABLE_VALUES)


def feature_table_path(spark: SparkSession, root: str) -> str:
    """Where the feature table of ``root`` is stored."""
    return shared_path(spark, root_tag(root), "feature_table")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and return the feature table of the series stored under ``root``."""
    features = build_features(read_table(spark, root, "hourly_series"),
                              read_table(spark, root, "daily_series"))
    path = feature_table_path(spark, root)
    write_feature_table(features, path)
    return read_feature_table(spark, path)


def feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of ``root`` written to a fresh folder of its own and read back.

    Jobs that only consume the feature table use this copy, which cuts their
    lineage without touching the stored table, so jobs running side by side
    never overwrite each other's input.
    """
    path = shared_path(spark, root_tag(root), "snapshots", f"features-{uuid.uuid4().hex}")
    write_feature_table(features_of(spark, root), path)
    return read_feature_table(spark, path)


def features_of(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of ``root`` as a lazy plan, without storing it."""
    return build_features(read_table(spark, root, "hourly_series"),
                          read_table(spark, root, "daily_series"))


def daily_generation_price_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Per market and day: generation, spot price and emissions."""
    return build_features(read_table(spark, root, "hourly_series"),
                          read_table(spark, root, "daily_series"),
                          GENERATION_PRICE_EMISSIONS)


def _features_sql(specs) -> str:
    hourly = [s for s in specs if s.reducer in HOURLY_REDUCERS]
    parts = []
    for s in hourly:
        src = f"metric_code = '{s.metric_code}' AND variant = {s.variant}"
        if s.reducer in ("sum", "fixed_mean"):
            div = " / 24.0" if s.reducer == "fixed_mean" else ""
            parts.append(
                f"SELECT market_id, \"Date\", '{s.name}' AS feature, ({present_sum_sql()}){div} AS value "
                f"FROM ({current_sql('hourly_series', src + ' AND entity_code = ' + repr(SYSTEM_ENTITY))})")
        else:
            totals = ", ".join(f"sum({present_sql(c)}) AS t{i}" for i, c in enumerate(hour_columns()))
            filled = " + ".join(f"(CASE WHEN t{i} IS NULL THEN 0 ELSE 1 END)" for i in range(24))
            tsum = " + ".join(f"coalesce(t{i}, 0)" for i in range(24))
            value = "total" if s.reducer == "plant_total" else \
                f"CASE WHEN ({filled}) > 0 THEN ({tsum}) / ({filled}) END"
            parts.append(
                f"SELECT market_id, \"Date\", '{s.name}' AS feature, {value} AS value FROM ("
                f"SELECT market_id, \"Date\", sum({present_sum_sql()}) AS total, {totals} "
                f"FROM ({current_sql('hourly_series', src + ' AND entity_code <> ' + repr(SYSTEM_ENTITY))}) "
                f"GROUP BY market_id, \"Date\")")
    for s in specs:
        if s.reducer == "daily":
            src = f"metric_code = '{s.metric_code}' AND variant = {s.variant} AND entity_code = 'SYS'"
            parts.append(
                f"SELECT market_id, \"Date\", '{s.name}' AS feature, {parse_decimal_sql('Value')} AS value "
                f"FROM ({current_sql('daily_series', src)})")
    cols = []
    for s in specs:
        c = f"max(CASE WHEN feature = '{s.name}' THEN value END)"
        if s.fill is not None:
            c = f"coalesce({c}, {s.fill})"
        cols.append(f"CAST({c} AS DOUBLE) AS {s.name}")
    return (f"SELECT market_id, \"Date\", {', '.join(cols)} FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY market_id, \"Date\"")


# The feature table restated in SQL over hourly_series and daily_series.
FEATURE_TABLE_SQL = _features_sql(PRICE_FEATURES)

# Generation, spot price and emissions per market and day, restated in SQL.
DAILY_GENERATION_PRICE_EMISSIONS_SQL = _features_sql(GENERATION_PRICE_EMISSIONS)


def affected_days(hourly: DataFrame, daily: DataFrame, cutoff) -> DataFrame:
    """(market_id, Date) of every source row loaded at or after ``cutoff``."""
    late = F.col(LOADED_AT) >= F.lit(cutoff)
    return hourly.where(late).select(MARKET, DATE).unionByName(
        daily.where(late).select(MARKET, DATE)).distinct()


def refresh_days(spark: SparkSession, store_path: str, hourly: DataFrame, daily: DataFrame,
                 days: DataFrame, staging_path: str, specs=PRICE_FEATURES) -> DataFrame:
    """Recompute the feature rows of ``days`` (market_id, Date) from all their source rows and upsert them.

    All other rows of the stored table stay. The merged market partitions are written to
    ``staging_path`` first and then replace the store's partitions. A replacement that an
    earlier run left unfinished is finished first.
    """
    finish_replacement(spark, store_path, staging_path, [MARKET])
    fresh = build_features(hourly.join(days, [MARKET, DATE], "left_semi"),
                           daily.join(days, [MARKET, DATE], "left_semi"), specs)
    stored = read_feature_table(spark, store_path)
    markets = days.select(MARKET).distinct()
    kept = stored.join(markets, [MARKET], "left_semi").join(days, [MARKET, DATE], "left_anti")
    merged = kept.unionByName(fresh.select(*stored.columns))
    replace_partitions(merged, store_path, staging_path, [MARKET])
    return read_feature_table(spark, store_path)


def refresh_features(spark: SparkSession, store_path: str, hourly: DataFrame, daily: DataFrame,
                     cutoff, staging_path: str, specs=PRICE_FEATURES) -> DataFrame:
    """:func:`refresh_days` for the days with a source row loaded at or after ``cutoff``."""
    return refresh_days(spark, store_path, hourly, daily, affected_days(hourly, daily, cutoff), staging_path, specs)


def default_cutoff(hourly: DataFrame):
    """The (approximate) 95th percentile of the hourly load times."""
    micros = hourly.select(F.percentile_approx(F.unix_micros(LOADED_AT), 0.95, 10000)).first()[0]
    return None if micros is None else datetime.fromtimestamp(micros / 1e6, tz=timezone.utc)


def incremental_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store features of the rows loaded before a cutoff, then refresh them from all rows."""
    hourly = read_table(spark, root, "hourly_series")
    daily = read_table(spark, root, "daily_series")
    cutoff = default_cutoff(hourly)
    early = F.col(LOADED_AT) < F.lit(cutoff)
    store = shared_path(spark, root_tag(root), "feature_table_incremental")
    staging = shared_path(spark, root_tag(root), "feature_table_staging")
    mark_applied(spark, staging)
    write_feature_table(build_features(hourly.where(early), daily.where(early)), store)
    return refresh_features(spark, store, hourly, daily, cutoff, staging)
