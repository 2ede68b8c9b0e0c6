"""The hyper-parameter grid and the analysis of recorded cross-validation scores."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.sources.tables import read_table

# The boosted-tree search grid; candidates are numbered in this order with the
# last parameter varying fastest.
GRID = {
    "n_estimators": [100, 200, 300],
    "max_depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.05, 0.1],
    "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.7, 0.8, 0.9, 1.0],
}
PARAMS = list(GRID)


def grid_rows(grid: dict = GRID) -> list[tuple]:
    """(candidate_id, *params) for every combination, in grid order."""
    return [(i, *combo) for i, combo in enumerate(product(*grid.values()))]


def grid_frame(spark: SparkSession, grid: dict = GRID) -> DataFrame:
    """The grid as a small DataFrame, one row per candidate."""
    schema = ("candidate_id int, n_estimators int, max_depth int, learning_rate double, "
              "subsample double, colsample_bytree double")
    return spark.createDataFrame(grid_rows(grid), schema)


def param_grid(spark: SparkSession, root: str) -> DataFrame:
    """The 576 grid candidates with the number of recorded fold scores matching each exactly."""
    keys = ["candidate_id", *PARAMS]
    scored = read_table(spark, root, "fold_scores").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored_rows"))
    out = grid_frame(spark).join(scored, keys, "left")
    return out.select(*keys, F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"))


PARAM_GRID_SQL = """
WITH g AS (
  SELECT CAST(row_number() OVER (ORDER BY a.i, b.i, c.i, d.i, e.i) - 1 AS INTEGER) AS candidate_id,
         CAST(a.v AS INTEGER) AS n_estimators, CAST(b.v AS INTEGER) AS max_depth, c.v AS learning_rate,
         d.v AS subsample, e.v AS colsample_bytree
  FROM (SELECT * FROM (VALUES (0, 100), (1, 200), (2, 300)) t(i, v)) a,
       (SELECT * FROM (VALUES (0, 3), (1, 4), (2, 5), (3, 6)) t(i, v)) b,
       (SELECT * FROM (VALUES (0, 0.01::DOUBLE), (1, 0.05::DOUBLE), (2, 0.1::DOUBLE)) t(i, v)) c,
       (SELECT * FROM (VALUES (0, 0.7::DOUBLE), (1, 0.8::DOUBLE), (2, 0.9::DOUBLE), (3, 1.0::DOUBLE)) t(i, v)) d,
       (SELECT * FROM (VALUES (0, 0.7::DOUBLE), (1, 0.8::DOUBLE), (2, 0.9::DOUBLE), (3, 1.0::DOUBLE)) t(i, v)) e)
SELECT g.*, CAST(coalesce(s.n, 0) AS BIGINT) AS scored_rows
FROM g LEFT JOIN (SELECT candidate_id, n_estimators, max_depth, learning_rate, subsample, colsample_bytree,
                         count(*) AS n FROM fold_scores GROUP BY ALL) s
USING (candidate_id, n_estimators, max_depth, learning_rate, subsample, colsample_bytree)
"""


def candidate_means(scores: DataFrame) -> DataFrame:
    """Per run and candidate: distinct folds, mean and population std of the fold scores, rank."""
    once = scores.groupBy("run_id", "candidate_id", "fold").agg(F.max("neg_mse").alias("neg_mse"))
    any_nan = F.max(F.isnan("neg_mse").cast("int")) > 0
    # Summed in sorted order, so candidates with the same scores get identical means and share a rank.
    total = F.aggregate(F.array_sort(F.collect_list("neg_mse")), F.lit(0.0), lambda a, b: a + b)
    per = once.groupBy("run_id", "candidate_id").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.when(any_nan, F.lit(float("nan"))).otherwise(F.try_divide(total, F.count("neg_mse"))).alias("mean_neg_mse"),
        F.when(any_nan, F.lit(float("nan"))).otherwise(F.stddev_pop("neg_mse")).alias("std_neg_mse"))
    nan = F.isnan("mean_neg_mse")
    w = Window.partitionBy("run_id", nan).orderBy(F.col("mean_neg_mse").desc())
    return per.withColumn("rank", F.when(~nan, F.rank().over(w)).cast("int"))


def cv_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and rank of every candidate's fold scores per tuning run."""
    return candidate_means(read_table(spark, root, "fold_scores"))


_MEANS_SQL = """
WITH once AS (SELECT run_id, candidate_id, fold, max(neg_mse) AS neg_mse FROM fold_scores GROUP BY ALL),
m AS (SELECT run_id, candidate_id, CAST(count(*) AS INTEGER) AS folds,
             CASE WHEN bool_or(isnan(neg_mse)) THEN 'NaN'::DOUBLE ELSE list_reduce(list_prepend(0.0::DOUBLE, list_sort(list(neg_mse) FILTER (neg_mse IS NOT NULL))), lambda a, b: a + b) / count(neg_mse) END AS mean_neg_mse,
             CASE WHEN bool_or(isnan(neg_mse)) THEN 'NaN'::DOUBLE ELSE stddev_pop(neg_mse) END AS std_neg_mse
      FROM once GROUP BY ALL)
"""

CV_SCORES_SQL = _MEANS_SQL + """
SELECT run_id, candidate_id, folds, mean_neg_mse, std_neg_mse,
       CASE WHEN isnan(mean_neg_mse) THEN NULL ELSE CAST(1 + (SELECT count(*) FROM m m2
            WHERE m2.run_id = m.run_id AND NOT isnan(m2.mean_neg_mse) AND m2.mean_neg_mse > m.mean_neg_mse) AS INTEGER)
       END AS rank
FROM m
"""


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the candidate with the best non-NaN mean fold score; smallest id on ties."""
    scores = read_table(spark, root, "fold_scores")
    means = candidate_means(scores).where(~F.isnan("mean_neg_mse"))
    params = scores.groupBy("run_id", "candidate_id").agg(
        *[F.first(p).alias(p) for p in PARAMS])
    best = means.groupBy("run_id").agg(F.max_by(
        F.struct("candidate_id", "mean_neg_mse"),
        F.struct("mean_neg_mse", (-F.col("candidate_id")).alias("_c"))).alias("_w"))
    best = best.select("run_id", F.col("_w.candidate_id").alias("candidate_id"),
                       F.col("_w.mean_neg_mse").alias("mean_neg_mse"))
    return best.join(params, ["run_id", "candidate_id"]).select(
        "run_id", "candidate_id", *PARAMS, "mean_neg_mse")


BEST_CANDIDATE_SQL = _MEANS_SQL + """
SELECT b.run_id, b.candidate_id, p.n_estimators, p.max_depth, p.learning_rate, p.subsample,
       p.colsample_bytree, b.mean_neg_mse
FROM (SELECT * FROM m WHERE NOT isnan(mean_neg_mse)
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mean_neg_mse DESC, candidate_id) = 1) b
JOIN (SELECT run_id, candidate_id, any_value(n_estimators) AS n_estimators, any_value(max_depth) AS max_depth,
             any_value(learning_rate) AS learning_rate, any_value(subsample) AS subsample,
             any_value(colsample_bytree) AS colsample_bytree FROM fold_scores GROUP BY ALL) p
USING (run_id, candidate_id)
"""
