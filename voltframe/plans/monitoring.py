"""Monitoring of served predictions against actual daily spot prices, and run selection."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from voltframe.functions.hours import present
from voltframe.functions.stats import mse_expr, r2_expr, regression_aggregates
from voltframe.plans.features import FEATURE_TABLE_SQL, feature_snapshot, features_of
from voltframe.schema import DATE, FEATURES, MARKET, PREDICTION, TARGET
from voltframe.sources.tables import read_table

FT_CTE = f"ft AS ({FEATURE_TABLE_SQL})"


def pair_predictions(log: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join of the prediction log with the feature table on market and day.

    A day logged twice gives two pairs; a day never logged gives none.
    """
    f = features.select(MARKET, F.col(DATE).alias("_day"), F.col(TARGET).alias("real_value"))
    lg = log.select(MARKET, "prediction_date", PREDICTION, "run_id", "logged_at",
                    F.to_date("prediction_date").alias("_day"))
    return lg.join(f, [MARKET, "_day"]).select(
        MARKET, F.col("prediction_date").alias("time"), "real_value",
        F.col(PREDICTION).alias("predicted_value"), "run_id", "logged_at")


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Every logged prediction paired with the actual price of its market and day."""
    return pair_predictions(read_table(spark, root, "prediction_log"), features_of(spark, root))


_PAIRS_SQL = f"""
WITH {FT_CTE},
pairs AS (SELECT l.market_id, l.prediction_date AS time, ft.{TARGET} AS real_value,
                 l.{PREDICTION} AS predicted_value, l.run_id, l.logged_at
          FROM prediction_log l JOIN ft ON l.market_id = ft.market_id AND CAST(l.prediction_date AS DATE) = ft."Date")
"""

ACTUAL_VS_PREDICTED_SQL = _PAIRS_SQL + "SELECT * FROM pairs"


def error_metrics(pairs: DataFrame, group: list[str], actual: str = "real_value",
                  predicted: str = "predicted_value") -> DataFrame:
    """Per group: pairs, mse, rmse, r2 and bias over pairs with a non-NULL actual."""
    rows = pairs.where(F.col(actual).isNotNull())
    agg = rows.groupBy(*group).agg(*regression_aggregates(actual, predicted))
    return agg.select(*group, F.col("_n").alias("pairs"), mse_expr().alias("mse"),
                      F.sqrt(mse_expr()).alias("rmse"), r2_expr().alias("r2"),
                      (F.col("_bias_sum") / F.col("_n")).alias("bias"))


def report_from_aggregates(agg: DataFrame) -> DataFrame:
    """Per market report from the running aggregates of :func:`regression_aggregates`."""
    rmse = F.sqrt(mse_expr())
    return agg.select(MARKET, F.col("_n").alias("pairs"), rmse.alias("rmse"), r2_expr().alias("r2"),
                      F.bround(rmse, 2).alias("rmse_shown"), F.bround(r2_expr(), 3).alias("r2_shown"))


def report(pairs: DataFrame) -> DataFrame:
    """Per market: pairs, RMSE and R-squared, with display values rounded half to even."""
    rows = pairs.where(F.col("real_value").isNotNull())
    return report_from_aggregates(
        rows.groupBy(MARKET).agg(*regression_aggregates("real_value", "predicted_value")))


def monitor_report(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R-squared of logged predictions against actual prices, per market."""
    return report(actual_vs_predicted(spark, root))


_METRICS_SQL = """
m AS (SELECT {group}, count(*) AS pairs, avg((real_value - predicted_value) ^ 2) AS mse,
             sum((real_value - predicted_value) ^ 2) AS sse, var_pop(real_value) * count(*) AS sst,
             avg(predicted_value - real_value) AS bias
      FROM pairs WHERE real_value IS NOT NULL GROUP BY {group}),
r AS (SELECT *, sqrt(mse) AS rmse, CASE WHEN pairs < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
                                   ELSE 1 - sse / sst END AS r2 FROM m)
"""

MONITOR_REPORT_SQL = _PAIRS_SQL.rstrip() + ",\n" + _METRICS_SQL.format(group="market_id") + """
SELECT market_id, pairs, rmse, r2, round_even(rmse, 2) AS rmse_shown, round_even(r2, 3) AS r2_shown FROM r
"""


def error_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per market and served run: pairs, MSE, RMSE, R-squared and bias."""
    return error_metrics(actual_vs_predicted(spark, root), [MARKET, "run_id"])


ERROR_METRICS_BY_RUN_SQL = _PAIRS_SQL.rstrip() + ",\n" + _METRICS_SQL.format(group="market_id, run_id") + """
SELECT market_id, run_id, pairs, mse, rmse, r2, bias FROM r
"""


def repeated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Days whose prediction was logged more than once per market."""
    log = read_table(spark, root, "prediction_log")
    g = log.groupBy(MARKET, "prediction_date").agg(
        F.count(F.lit(1)).alias("times"),
        F.count_distinct(PREDICTION).alias("distinct_predictions"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"))
    return g.where(F.col("times") > 1)


REPEATED_PREDICTIONS_SQL = f"""
SELECT market_id, prediction_date, count(*) AS times, count(DISTINCT {PREDICTION}) AS distinct_predictions,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM prediction_log GROUP BY ALL HAVING count(*) > 1
"""


def _missing_mse():
    return F.col("mse").isNull() | F.isnan("mse")


def best_runs(runs: DataFrame, group: str = "experiment", usable_only: bool = False) -> DataFrame:
    """Per ``group``, the run with the lowest mse (NULL and NaN last), then the latest
    start, then the smallest run_id. With ``usable_only`` runs without an mse are dropped."""
    if usable_only:
        runs = runs.where(~_missing_mse())
    order = F.struct(
        _missing_mse().cast("int").alias("_a"),
        F.when(~_missing_mse(), F.col("mse")).alias("_b"),
        (-F.unix_micros("started_at")).alias("_c"),
        F.col("run_id").alias("_d"))
    cols = [c for c in runs.columns if c != group]
    best = runs.groupBy(group).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return best.select(group, *[F.col(f"_r.{c}").alias(c) for c in cols])


def best_run(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the tracked run to serve predictions from."""
    runs = read_table(spark, root, "training_runs")
    return best_runs(runs).select("experiment", "run_id", MARKET, "mse", "model_path")


BEST_RUN_SQL = """
SELECT experiment, run_id, market_id, mse, model_path FROM training_runs
QUALIFY row_number() OVER (PARTITION BY experiment
  ORDER BY (mse IS NULL OR isnan(mse)), CASE WHEN NOT isnan(mse) THEN mse END, started_at DESC, run_id) = 1
"""


def feature_drift(spark: SparkSession, root: str, recent_days: int = 30) -> DataFrame:
    """Per market and feature, the mean of the last ``recent_days`` days of the feature
    table against the mean and population spread of all earlier days, and the shift
    in units of that spread (NULL when the earlier days do not vary)."""
    ft = feature_snapshot(spark, root)
    pairs = ", ".join(f"'{f}', `{f}`" for f in FEATURES)
    long = ft.select(MARKET, DATE, F.expr(f"stack({len(FEATURES)}, {pairs}) as (feature, value)"))
    last = ft.groupBy(MARKET).agg(F.max(DATE).alias("_last"))
    tagged = long.join(last, MARKET).withColumn(
        "_recent", F.col(DATE) > F.date_sub("_last", recent_days))
    agg = tagged.groupBy(MARKET, "feature").agg(
        F.avg(F.when(F.col("_recent"), F.col("value"))).alias("recent_mean"),
        F.avg(F.when(~F.col("_recent"), F.col("value"))).alias("base_mean"),
        F.stddev_pop(F.when(~F.col("_recent"), F.col("value"))).alias("base_std"))
    return agg.select(MARKET, "feature", "recent_mean", "base_mean", "base_std",
                      F.when(F.col("base_std") > 0, (F.col("recent_mean") - F.col("base_mean"))
                             / F.col("base_std")).alias("shift"))


def _drift_sql() -> str:
    return f"""
WITH {FT_CTE},
long AS (UNPIVOT (SELECT market_id, "Date", {', '.join(FEATURES)} FROM ft) ON {', '.join(FEATURES)}
         INTO NAME feature VALUE value),
t AS (SELECT *, "Date" > max("Date") OVER (PARTITION BY market_id) - 30 AS recent FROM ft)
SELECT market_id, feature, recent_mean, base_mean, base_std,
       CASE WHEN base_std > 0 THEN (recent_mean - base_mean) / base_std END AS shift
FROM (SELECT l.market_id, l.feature,
             avg(CASE WHEN t.recent THEN l.value END) AS recent_mean,
             avg(CASE WHEN NOT t.recent THEN l.value END) AS base_mean,
             stddev_pop(CASE WHEN NOT t.recent THEN l.value END) AS base_std
      FROM long l JOIN t ON l.market_id = t.market_id AND l."Date" = t."Date" GROUP BY ALL)
"""


# Feature drift restated in SQL over the feature table's own restatement.
FEATURE_DRIFT_SQL = _drift_sql()


def input_skew(log: DataFrame, features: DataFrame) -> DataFrame:
    """Per market and feature, how far the logged model inputs are from the feature table's values.

    Every log row is paired with the feature row of its market and day. One aggregation computes all
    features side by side; only its few result rows are then turned into one row per feature.
    """
    logged = log.select(MARKET, F.to_date("prediction_date").alias(DATE),
                        *[present(f).alias(f"_log_{f}") for f in FEATURES])
    current = features.select(MARKET, DATE, *[present(f).alias(f) for f in FEATURES])
    aggs = []
    for f in FEATURES:
        old, new = F.col(f"_log_{f}"), F.col(f)
        both, diff = old.isNotNull() & new.isNotNull(), F.abs(old - new)
        aggs.append(F.struct(
            F.lit(f).alias("feature"), F.count_if(both).alias("pairs"), F.count_if(~both).alias("missing"),
            F.avg(F.when(both, old)).alias("mean_logged"), F.avg(F.when(both, new)).alias("mean_current"),
            F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff")))
    per_market = logged.join(current, [MARKET, DATE]).groupBy(MARKET).agg(F.array(*aggs).alias("_f"))
    return per_market.select(MARKET, F.inline("_f"))


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Inputs of the logged predictions against the current feature table, per market and feature."""
    return input_skew(read_table(spark, root, "prediction_log"), features_of(spark, root))


def _skew_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT l.market_id, '{f}' AS feature, CASE WHEN NOT isnan(l.{f}) THEN l.{f} END AS a, "
        f"CASE WHEN NOT isnan(ft.{f}) THEN ft.{f} END AS b FROM prediction_log l "
        f'JOIN ft ON l.market_id = ft.market_id AND CAST(l.prediction_date AS DATE) = ft."Date"' for f in FEATURES)
    return f"""
WITH {FT_CTE}, v AS ({parts})
SELECT market_id, feature, count(a - b) AS pairs, count(*) - count(a - b) AS missing,
       avg(a) FILTER (WHERE b IS NOT NULL) AS mean_logged, avg(b) FILTER (WHERE a IS NOT NULL) AS mean_current,
       avg(abs(a - b)) AS mean_abs_diff, max(abs(a - b)) AS max_abs_diff
FROM v GROUP BY ALL
"""


# The skew of served inputs restated in SQL.
SERVING_SKEW_SQL = _skew_sql()


RESAMPLES = 2000
MIN_INTERVAL_PAIRS = 10
#: Pairs that one task resamples at once.
RESAMPLED_PAIRS = 1024
SUMS_SCHEMA = f"{MARKET} string, resample int, sse double, total double, squares double"


def _generator(*seed) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32(repr(seed).encode()))


def resampled_sums(pairs: DataFrame) -> DataFrame:
    """Per market and random resample of its pairs, the sums that RMSE and R-squared need.

    ``pairs`` has distinct ``actual`` and ``error`` with a hash, how often they occur (``same``), and
    the pairs of the market (``n``). A resample draws n pairs with replacement. It first draws how many come
    from each part of the market's pairs, and each part then draws its own, so no task needs them all.
    The parts and seeds depend on the hashes only, so a rerun gives the same result.
    """
    parts = F.ceil(F.col("n") / RESAMPLED_PAIRS)
    pairs = pairs.withColumn("part", F.pmod("hash", parts))
    sizes = pairs.groupBy(MARKET, "part").agg(F.sum("same").alias("size"))

    def share(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        size = group["size"].to_numpy(np.float64)
        drawn = _generator(*key).multinomial(int(size.sum()), size / size.sum(), RESAMPLES)
        return pd.DataFrame({MARKET: key[0], "part": group["part"], "drawn": list(drawn.T)})

    def draw(key: tuple, group: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("hash")
        actual, error, same = (group[c].to_numpy(np.float64) for c in ("actual", "error", "same"))
        times = _generator(*key).multinomial(shares["drawn"].iloc[0], same / same.sum())
        return pd.DataFrame({MARKET: key[0], "resample": np.arange(RESAMPLES), "sse": times @ error ** 2, "total": times @ actual, "squares": times @ actual ** 2})

    shares = sizes.groupBy(MARKET).applyInPandas(share, f"{MARKET} string, part bigint, drawn array<bigint>")
    sums = pairs.groupBy(MARKET, "part").cogroup(shares.groupBy(MARKET, "part")).applyInPandas(draw, SUMS_SCHEMA)
    return sums.groupBy(MARKET, "resample").agg(*[F.sum(c).alias(c) for c in ("sse", "total", "squares")])


def report_with_intervals(pairs: DataFrame) -> DataFrame:
    """RMSE and R-squared per market with the bounds of the middle 95 % over random resamples.

    Markets with fewer than 10 pairs have no bounds.
    """
    known = pairs.where(F.col("real_value").isNotNull())
    metrics = report(known).select(MARKET, "pairs", "rmse", "r2")
    center = known.groupBy(MARKET).agg(F.avg("real_value").alias("center"), F.count(F.lit(1)).alias("n"))  # the center keeps the squares small
    equal = known.groupBy(MARKET, "real_value", "predicted_value").agg(F.count(F.lit(1)).alias("same"))
    sums = resampled_sums(equal.join(center.where(F.col("n") >= MIN_INTERVAL_PAIRS), MARKET).select(
        MARKET, (F.col("real_value") - F.col("center")).alias("actual"), (F.col("real_value") - F.col("predicted_value")).alias("error"),
        F.xxhash64("real_value", "predicted_value").alias("hash"), "same", "n"))
    spread = F.col("squares") - F.col("total") * F.col("total") / F.col("n")
    drawn = sums.join(center, MARKET).select(
        MARKET, F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(spread > 1e-9 * F.col("squares"), 1 - F.col("sse") / spread).otherwise(F.when(F.col("sse") == 0, 1.0).otherwise(0.0)).alias("r2"))
    bounds = drawn.groupBy(MARKET).agg(*[F.percentile(c, F.lit(q)).alias(f"{c}_{name}") for c in ("rmse", "r2") for name, q in (("low", 0.025), ("high", 0.975))])
    return metrics.join(bounds, MARKET, "left").select(MARKET, "pairs", "rmse", "rmse_low", "rmse_high", "r2", "r2_low", "r2_high")


def error_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring report with 95 % intervals, to tell a model that got worse from chance."""
    return report_with_intervals(actual_vs_predicted(spark, root))


@F.pandas_udf(DoubleType())
def _largest_gap(values: pd.Series, others: pd.Series) -> pd.Series:
    """The largest difference between the shares of two samples that lie at or below any number."""
    def gap(a, b):
        points = np.concatenate([a, b])
        below = lambda sample: np.searchsorted(np.sort(sample), points, "right") / len(sample)
        return float(np.abs(below(a) - below(b)).max())
    return pd.Series([gap(a, b) if b is not None and len(b) else None for a, b in zip(values, others)], dtype="float64")


def distribution_shift(features: DataFrame, names: list[str] = FEATURES, months: int = 12) -> DataFrame:
    """Per market, month and feature: how far the month's values moved from those of the ``months`` before.

    A month has at most 31 values per market and feature, so they are kept as arrays, and each
    array is handed on to the months that look back on it. NULL and NaN are left out.
    """
    long = features.unpivot([MARKET, DATE], names, "feature", "value").where("value is not null and not isnan(value)")
    keys = [MARKET, "feature", "month"]
    monthly = long.groupBy(MARKET, "feature", F.trunc(DATE, "month").alias("month")).agg(F.collect_list("value").alias("found"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months("month", k)))
    earlier = monthly.select(MARKET, "feature", later.alias("month"), "found").groupBy(*keys).agg(F.flatten(F.collect_list("found")).alias("before"))
    size = lambda name: F.coalesce(F.size(name), F.lit(0)).cast("bigint")
    return monthly.join(earlier, keys, "left").select(
        MARKET, "month", "feature", size("found").alias("month_rows"), F.when(F.col("before").isNull(), F.lit(0)).otherwise(size("before")).cast("bigint").alias("earlier_rows"),
        _largest_gap("found", "before").alias("shift"))


def feature_distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input's distribution moved from the year before, month by month."""
    return distribution_shift(features_of(spark, root))
