"""Scoring with each market's best run and appending to the prediction log.

The prediction log is stored partitioned by ``request_id``. Each scoring call
writes its rows in one job with dynamic partition overwrite, so a retried call
replaces its own earlier rows instead of doubling them, and other requests'
rows are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.plans.features import feature_snapshot
from voltframe.plans.requests import validate
from voltframe.plans.sampling_jobs import select_batch_from, stored_test_set
from voltframe.plans.market_models import best_models, require_models, score_to_table
from voltframe.schema import DATE, FEATURES, MARKET, PREDICTION
from voltframe.session import root_tag, shared_path
from voltframe.sources.tables import read_table

LOG_COLUMNS = ["prediction_date", MARKET, *FEATURES, PREDICTION, "run_id", "request_id", "logged_at"]


def append_predictions(scored: DataFrame, log_path: str) -> None:
    """Append scored rows to the log in one commit, replacing earlier rows of the same requests."""
    (scored.withColumn("logged_at", F.current_timestamp()).select(*LOG_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_id").parquet(log_path))


def prediction_log_path(spark: SparkSession, root: str) -> str:
    """Where the prediction log of ``root`` is stored."""
    return shared_path(spark, root_tag(root), "prediction_log")


def score_batch(spark: SparkSession, root: str, batch: int = 1, market: str | None = None) -> DataFrame:
    """Score batch ``batch`` of the stored test set (of one market, or of each market) with the
    best run of its market and append the predictions to the prediction log."""
    rows = select_batch_from(stored_test_set(spark, root), batch, market)
    schema = ("prediction_date timestamp_ntz, market_id string, "
              f"{PREDICTION} double, run_id string, request_id bigint")
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    models = best_models(spark, root, lambda: feature_snapshot(spark, root))
    require_models(models, rows)
    request_id = F.xxhash64(F.lit(f"batch:{batch}:{market or '*'}"))
    scored = score_to_table(
        models, rows, [MARKET, DATE, *FEATURES],
        lambda s: s.select(F.col(DATE).cast("timestamp_ntz").alias("prediction_date"), MARKET, *FEATURES,
                           F.col("prediction").alias(PREDICTION), "run_id", request_id.alias("request_id")),
        shared_path(spark, root_tag(root), "batch_predictions"))
    append_predictions(scored, prediction_log_path(spark, root))
    return scored.select("prediction_date", MARKET, PREDICTION, "run_id", "request_id")


def score_records(models, records: DataFrame, path: str) -> DataFrame:
    """Score valid request records with their market's model; stored at ``path``.

    A valid record of a market without a usable run is an error.
    """
    valid = records.where("valid")
    require_models(models, valid)
    return score_to_table(
        models, valid, ["request_id", "position", MARKET, DATE, *FEATURES],
        lambda s: s.select("request_id", "position", MARKET,
                           F.col(DATE).cast("timestamp_ntz").alias("prediction_date"),
                           "run_id", F.col("prediction").alias(PREDICTION), *FEATURES),
        path)


def score_requests_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate and score every scoring request; log predictions and store rejects."""
    tag = root_tag(root)
    records = validate(read_table(spark, root, "scoring_requests"),
                       shared_path(spark, tag, "request_records"))
    models = best_models(spark, root, lambda: feature_snapshot(spark, root))
    out = score_records(models, records, shared_path(spark, tag, "request_predictions"))
    append_predictions(out, prediction_log_path(spark, root))
    return out.select("request_id", "position", MARKET, "prediction_date", "run_id", PREDICTION)
