"""The price model over time: the whole cycle from training to monitoring, and a walk-forward test.

Both jobs work on all markets at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.operators.boosting import GbtParams
from voltframe.plans import market_models, training
from voltframe.plans.features import feature_snapshot
from voltframe.plans.monitoring import pair_predictions, report
from voltframe.plans.sampling_jobs import draw
from voltframe.plans.scoring import append_predictions
from voltframe.schema import DATE, FEATURES, MARKET, PREDICTION, TARGET
from voltframe.session import root_tag, shared_path

BLOCKS = 6


def run_cycle(spark: SparkSession, features: DataFrame, folder: str, grid_ids=None) -> DataFrame:
    """Train each market, serve its best run on a drawn test set, and monitor what was served.

    ``folder`` holds the runs table, the models and the prediction log; runs that it already has
    compete with the new ones. Serving loads the saved models, and the report reads the stored log.
    """
    features = market_models.trainable(features)
    schema = f"{MARKET} string, run_id string, logged bigint, pairs bigint, rmse double, r2 double"
    if features.isEmpty():
        return spark.createDataFrame([], schema)
    market_models.train_markets(features, folder, grid_ids)
    models = market_models.saved_models(spark.read.schema(training.RUN_SCHEMA).parquet(f"{folder}/runs"))

    test_set = draw(features)
    call = F.xxhash64(F.lit(uuid.uuid4().hex))
    scored = market_models.score_to_table(
        models, test_set, [MARKET, DATE, *FEATURES],
        lambda s: s.select(F.col(DATE).cast("timestamp_ntz").alias("prediction_date"), MARKET, *FEATURES,
                           F.col("prediction").alias(PREDICTION), "run_id", call.alias("request_id")),
        f"{folder}/served")
    append_predictions(scored, f"{folder}/prediction_log")

    served = spark.read.parquet(f"{folder}/prediction_log")
    logged = served.groupBy(MARKET, "run_id").agg(F.count(F.lit(1)).alias("logged"))
    metrics = report(pair_predictions(served, features)).select(MARKET, "pairs", "rmse", "r2")
    return logged.join(metrics, MARKET, "left").select(
        MARKET, "run_id", "logged", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "rmse", "r2")


def train_serve_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The whole model cycle of every market, from an empty runs table and an empty prediction log."""
    return run_cycle(spark, feature_snapshot(spark, root),
                     shared_path(spark, root_tag(root), "cycles", uuid.uuid4().hex), training.TUNING_SUBSET)


def day_blocks(features: DataFrame) -> DataFrame:
    """Labelled rows with ``block`` 0..5: six nearly equal runs of days per market."""
    days = Window.partitionBy(MARKET)
    position = F.row_number().over(days.orderBy(DATE)) - 1
    return features.where(F.col(TARGET).isNotNull()).withColumn(
        "block", F.floor(position * BLOCKS / F.count(F.lit(1)).over(days)).cast("int"))


def backtest(spark: SparkSession, features: DataFrame, folder: str,
             params: GbtParams = GbtParams()) -> DataFrame:
    """Predict each block of days with a model that has seen the earlier blocks only.

    Every test day's actual and predicted price is stored at ``folder/predictions``. Returns, per
    market and fold, the error beside that of always predicting the mean price of the training days.
    """
    blocks = training.stored(day_blocks(features), f"{folder}/blocks")
    sizes = blocks.groupBy(MARKET, "block").agg(F.count(F.lit(1)).alias("rows"), F.sum(TARGET).alias("total"))
    earlier = Window.partitionBy(MARKET).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    past = sizes.select(MARKET, F.col("block").alias("fold"), F.sum("rows").over(earlier).alias("train_rows"),
                        (F.sum("total").over(earlier) / F.sum("rows").over(earlier)).alias("mean_price")) \
        .where(F.col("train_rows") > 0)
    schema = f"{MARKET} string, {DATE} date, fold int, actual double, prediction double"
    market_models.predict_blocks(blocks, params).write.mode("overwrite").parquet(f"{folder}/predictions")

    tested = spark.read.schema(schema).parquet(f"{folder}/predictions").join(past, [MARKET, "fold"])
    error = lambda guess: F.sqrt(F.avg((F.col("actual") - F.col(guess)) ** 2))
    return tested.groupBy(MARKET, "fold").agg(
        F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"), error("prediction").alias("rmse"), error("mean_price").alias("baseline_rmse"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The price model tested on each block of days after training on all days before it."""
    return backtest(spark, feature_snapshot(spark, root),
                    shared_path(spark, root_tag(root), "backtests", uuid.uuid4().hex))
