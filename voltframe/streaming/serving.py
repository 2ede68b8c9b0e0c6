"""Streaming forms of request counting, request scoring and monitoring.

* :func:`stream_request_counts` counts requests, malformed bodies, records and
  invalid records per market in hourly windows of arrival time. There is no
  watermark: a request arriving out of order still lands in its window.
* :func:`stream_score_requests` validates arriving requests, scores the valid
  records with each market's best run (models loaded once when the query
  starts) and appends predictions and rejects batch by batch, idempotently.
* :func:`stream_monitor` keeps per market the running error aggregates of the
  prediction log joined with the static feature table; every log row counts,
  however late, so there is no watermark and the state is one row per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.hours import present_sum
from voltframe.functions.stats import mse_expr, r2_expr, regression_aggregates
from voltframe.operators.current import latest_rows
from voltframe.plans.features import feature_snapshot
from voltframe.plans.monitoring import pair_predictions
from voltframe.plans.requests import request_records, request_stats
from voltframe.plans.scoring import append_predictions, prediction_log_path, score_records
from voltframe.plans.market_models import best_models
from voltframe.schema import DATE, ENTITY, HOURS_PER_DAY, LOADED_AT, MARKET, METRIC, PREDICTION, SYSTEM_ENTITY, VARIANT
from voltframe.session import root_tag, shared_path
from voltframe.streaming.runner import drain, read_batches, read_or_empty, table_stream, write_batch

COUNTS_SCHEMA = ("market_id string, window_start timestamp, requests bigint, bad_bodies bigint, "
                 "records bigint, invalid bigint")


def request_counts(requests: DataFrame) -> DataFrame:
    """Per market and hourly window of ``received_at``: requests, bad bodies, records, invalid."""
    stats = request_stats(requests, [MARKET, "received_at"])
    agg = stats.groupBy(MARKET, F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bad_body").alias("bad_bodies"),
        F.sum("records").alias("records"), F.sum("invalid").alias("invalid"))
    return agg.select(MARKET, F.col("w.start").alias("window_start"), "requests", "bad_bodies",
                      "records", "invalid")


def stream_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Drain ``scoring_requests`` as a stream into hourly per-market request counts."""
    base = shared_path(spark, root_tag(root), "streams", "request_counts")
    counts = request_counts(table_stream(spark, root, "scoring_requests"))
    result = f"{base}/counts"
    drain(counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, b: df.write.mode("overwrite").parquet(result)), f"{base}/checkpoint")
    return read_or_empty(spark, result, spark.createDataFrame([], COUNTS_SCHEMA).schema)


SCORED_SCHEMA = (f"request_id bigint, position int, market_id string, prediction_date timestamp_ntz, "
                 f"{PREDICTION} double, run_id string")


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Drain ``scoring_requests`` as a stream: validate, score with the best runs, log."""
    base = shared_path(spark, root_tag(root), "streams", "score_requests")
    scored_folder, rejects_folder = f"{base}/scored", f"{base}/rejects"
    models = best_models(spark, root, lambda: feature_snapshot(spark, root))
    log = prediction_log_path(spark, root) + "_stream"

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = request_records(batch)
        write_batch(records.where(~F.col("valid")).select("request_id", MARKET, "position", "reason"),
                    rejects_folder, batch_id)
        scored = score_records(models, records, f"{scored_folder}/batch_id={batch_id}")
        append_predictions(scored, log)

    drain(table_stream(spark, root, "scoring_requests").writeStream.foreachBatch(handle),
          f"{base}/checkpoint")
    out = read_batches(spark, scored_folder, spark.createDataFrame([], SCORED_SCHEMA).schema)
    return out.select("request_id", "position", MARKET, "prediction_date", PREDICTION, "run_id")


MONITOR_SCHEMA = "market_id string, _n bigint, _sse double, _sst double, _bias_sum double"


def stream_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Drain the prediction log as a stream; RMSE and R-squared per market, kept current."""
    from voltframe.plans.monitoring import report_from_aggregates

    base = shared_path(spark, root_tag(root), "streams", "monitor")
    features = feature_snapshot(spark, root)
    pairs = pair_predictions(table_stream(spark, root, "prediction_log"), features)
    agg = pairs.where(F.col("real_value").isNotNull()).groupBy(MARKET).agg(
        *regression_aggregates("real_value", "predicted_value"))
    result = f"{base}/aggregates"
    drain(agg.writeStream.outputMode("complete").foreachBatch(
        lambda df, b: df.write.mode("overwrite").parquet(result)), f"{base}/checkpoint")
    return report_from_aggregates(read_or_empty(spark, result,
                                                spark.createDataFrame([], MONITOR_SCHEMA).schema))


DAYS_SCHEMA = f"{MARKET} string, day date, logged bigint, mean double, spread double, priced_at timestamp, price double, batch_id int"


def day_errors(log: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per market and day: its predictions (number, mean, sum of squared deviations) and its current price.

    Predictions and prices are one stream of rows with an aggregation per day. Its state holds what
    a day has so far, so either side may come first and no row is too old. A price is replaced only
    by one that was loaded later.
    """
    price = hourly.where((F.col(METRIC) == "SpotPx") & (F.col(VARIANT) == 0) & (F.col(ENTITY) == SYSTEM_ENTITY)).select(
        MARKET, F.col(DATE).alias("day"), F.lit(None).cast("double").alias("predicted"), LOADED_AT, (present_sum() / float(HOURS_PER_DAY)).alias("price"))
    logged = log.select(MARKET, F.to_date("prediction_date").alias("day"), F.col(PREDICTION).alias("predicted"),
                        F.lit(None).cast("timestamp").alias(LOADED_AT), F.lit(None).cast("double").alias("price"))
    count = F.count("predicted")
    return logged.union(price).groupBy(MARKET, "day").agg(
        count.alias("logged"), F.avg("predicted").alias("mean"), (F.var_pop("predicted") * count).alias("spread"),
        F.max(LOADED_AT).alias("priced_at"), F.max_by("price", LOADED_AT).alias("price"))


def report_days(days: DataFrame) -> DataFrame:
    """Per market: logged and waiting predictions, RMSE and R-squared, from one row per day."""
    days = days.where("logged > 0")
    priced = days.where("priced_at is not null")
    mean = priced.groupBy(MARKET).agg((F.sum(F.col("logged") * F.col("price")) / F.sum("logged")).alias("center"))
    gap = F.col("mean") - F.col("price")
    errors = priced.join(mean, MARKET).groupBy(MARKET).agg(
        F.sum("logged").alias("_n"), F.sum(F.col("spread") + F.col("logged") * gap * gap).alias("_sse"),
        F.when(F.min("price") == F.max("price"), 0.0).otherwise(F.sum(F.col("logged") * (F.col("price") - F.col("center")) ** 2)).alias("_sst"))
    counts = days.groupBy(MARKET).agg(F.sum("logged").alias("logged"), F.sum(F.when(F.col("priced_at").isNull(), F.col("logged")).otherwise(0)).alias("waiting"))
    return counts.join(errors, MARKET, "left").select(MARKET, "logged", "waiting", F.sqrt(mse_expr()).alias("rmse"), F.when(F.col("_n").isNotNull(), r2_expr()).alias("r2"))


def stream_monitor_late_prices(spark: SparkSession, root: str) -> DataFrame:
    """Drain predictions and prices as two streams; errors per market, whichever of the two comes later.

    Each batch stores the days that it changed, and a day's row from the latest batch counts.
    """
    base = shared_path(spark, root_tag(root), "streams", "late_prices")
    days = day_errors(table_stream(spark, root, "prediction_log"), table_stream(spark, root, "hourly_series"))
    drain(days.writeStream.outputMode("update").foreachBatch(lambda df, b: write_batch(df, f"{base}/days", b)), f"{base}/checkpoint")
    changed = read_batches(spark, f"{base}/days", spark.createDataFrame([], DAYS_SCHEMA).schema)
    return report_days(latest_rows(changed, [MARKET, "day"], "batch_id"))
