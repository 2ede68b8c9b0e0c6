"""Streaming ingestion and maintenance of the hourly series.

* :func:`stream_ingest_api_calls` flattens every successful hourly API call
  into raw rows exactly once and quarantines the other calls.
* :func:`stream_current_hourly` keeps the current version of every series-day
  in a store partitioned by metric and month: each micro-batch is reduced to
  its latest rows and merged, so arrival order does not matter.
* :func:`stream_daily_totals` maintains per series and day the total of the
  current rows: after a batch is merged, only the days it touched are
  recomputed from the store and upserted.

State lives in partitioned tables rather than in the streaming state store,
so it scales with storage and survives restarts with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.hours import present_sum
from voltframe.operators import flatten as FL
from voltframe.operators.current import latest_rows
from voltframe.plans.extract import call_reason, merge_hourly
from voltframe.schema import DATE, ENTITY, LOADED_AT, MARKET, METRIC, SERIES_KEY, VARIANT, hour_columns
from voltframe.session import root_tag, shared_path
from voltframe.sources import store
from voltframe.sources.tables import read_table
from voltframe.streaming.runner import drain, read_batches, read_or_empty, table_stream, write_batch

INGEST_COLUMNS = ["call_id", "ordinal", MARKET, METRIC, VARIANT, DATE, ENTITY, "requested_at",
                  *hour_columns()]


def ingest_batch(calls: DataFrame, raw_folder: str, quarantine_folder: str, batch_id: int) -> None:
    """Flatten the usable hourly calls of one batch; set the others aside."""
    marked = call_reason(calls)
    usable = marked.where(F.col("reason").isNull() & (F.col("endpoint") == "hourly"))
    rows = FL.hourly_rows(usable.select("call_id", MARKET, METRIC, VARIANT, "requested_at", "body"))
    write_batch(rows.select(*INGEST_COLUMNS), raw_folder, batch_id)
    rejected = marked.where(F.col("reason").isNotNull() | (F.col("endpoint") != "hourly"))
    write_batch(rejected.withColumn("reason", F.coalesce("reason", F.lit("not_hourly"))),
                quarantine_folder, batch_id)


def stream_ingest_api_calls(spark: SparkSession, root: str) -> DataFrame:
    """Drain ``api_calls`` as a stream into the raw hourly table and the quarantine."""
    base = shared_path(spark, root_tag(root), "streams", "ingest_api_calls")
    raw, quarantine = f"{base}/raw_hourly", f"{base}/quarantine"
    calls = table_stream(spark, root, "api_calls")
    drain(calls.writeStream.foreachBatch(lambda df, b: ingest_batch(df, raw, quarantine, b)),
          f"{base}/checkpoint")
    empty = FL.hourly_rows(read_table(spark, root, "api_calls").limit(0)
                           .select("call_id", MARKET, METRIC, VARIANT, "requested_at", "body"))
    return read_batches(spark, raw, empty.select(*INGEST_COLUMNS).schema).select(*INGEST_COLUMNS)


CURRENT_COLUMNS = [*SERIES_KEY, *hour_columns(), LOADED_AT]


def merge_batch(spark: SparkSession, rows: DataFrame, path: str, staging: str, schema) -> DataFrame:
    """Merge one batch's latest rows into the current-rows store; returns the batch's days."""
    batch = latest_rows(rows.select(*CURRENT_COLUMNS)).withColumn("ordinal", F.lit(0))
    store.upsert(spark, path, batch, lambda t, b: merge_hourly(t, b).select(*CURRENT_COLUMNS),
                 CURRENT_COLUMNS, staging, schema)
    return batch.select(MARKET, METRIC, VARIANT, DATE).distinct()


def read_table_schema(spark: SparkSession, root: str):
    """Schema of the current-rows store."""
    return read_table(spark, root, "hourly_series").select(*CURRENT_COLUMNS).schema


def stream_current_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Drain ``hourly_series`` as a stream into a store of current rows per series-day."""
    base = shared_path(spark, root_tag(root), "streams", "current_hourly")
    path, staging = f"{base}/store", f"{base}/staging"
    schema = read_table_schema(spark, root)
    rows = table_stream(spark, root, "hourly_series")
    drain(rows.writeStream.foreachBatch(
        lambda df, b: merge_batch(spark, df, path, staging, schema)),
        f"{base}/checkpoint")
    cur = store.read_store(spark, path, CURRENT_COLUMNS, schema)
    return cur.select(MARKET, METRIC, VARIANT, ENTITY, DATE, LOADED_AT, *hour_columns())


TOTALS_SCHEMA = ("market_id string, variant int, Date date, entities bigint, total double, "
                 "metric_code string")


def totals_batch(spark: SparkSession, rows: DataFrame, path: str, totals: str, staging: str,
                 schema) -> None:
    """Merge a batch into the current rows, then recompute and upsert the days it touched."""
    store.finish_replacement(spark, totals, f"{staging}/totals", [MARKET, METRIC])
    days = merge_batch(spark, rows, path, f"{staging}/rows", schema)
    current = store.read_store(spark, path, CURRENT_COLUMNS).join(
        days, [MARKET, METRIC, VARIANT, DATE], "left_semi")
    fresh = current.groupBy(MARKET, METRIC, VARIANT, DATE).agg(
        F.count(F.lit(1)).alias("entities"), F.sum(present_sum()).alias("total"))
    existing = read_or_empty(spark, totals, spark.createDataFrame([], TOTALS_SCHEMA).schema)
    touched = days.select(MARKET, METRIC).distinct()
    kept = existing.join(touched, [MARKET, METRIC], "left_semi") \
        .join(days, [MARKET, METRIC, VARIANT, DATE], "left_anti")
    cols = [MARKET, VARIANT, DATE, "entities", "total", METRIC]
    store.replace_partitions(kept.select(*cols).unionByName(fresh.select(*cols)), totals, f"{staging}/totals", [MARKET, METRIC])


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Drain ``hourly_series`` as a stream, keeping per series and day the current total."""
    base = shared_path(spark, root_tag(root), "streams", "daily_totals")
    path, totals, staging = f"{base}/store", f"{base}/totals", f"{base}/staging"
    schema = read_table_schema(spark, root)
    rows = table_stream(spark, root, "hourly_series")
    drain(rows.writeStream.foreachBatch(
        lambda df, b: totals_batch(spark, df, path, totals, staging, schema)),
        f"{base}/checkpoint")
    out = read_or_empty(spark, totals, spark.createDataFrame([], TOTALS_SCHEMA).schema)
    return out.select(MARKET, METRIC, VARIANT, DATE, "entities", "total")
