"""Model laws, stored artifacts and streaming restarts on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from data_folder import data_dir
from sqlcheck import assert_same_rows
from voltframe.plans import series_jobs
from voltframe.plans.monitoring import MONITOR_REPORT_SQL
from voltframe.plans.requests import REQUEST_COUNTS_SQL
from voltframe.streaming import series as stream_series
from voltframe.streaming import serving as stream_serving


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_dir(), "sf0.01")


def test_stream_current_rows_equal_batch_and_survive_restart(spark, sf01):
    first = stream_series.stream_current_hourly(spark, sf01)
    assert_same_rows(first, sf01, series_jobs.CURRENT_HOURLY_SQL)
    again = stream_series.stream_current_hourly(spark, sf01)
    assert again.count() == first.count()


def test_stream_totals_and_counts(spark, sf01):
    assert_same_rows(stream_series.stream_daily_totals(spark, sf01), sf01, series_jobs.DAILY_TOTALS_SQL)
    assert_same_rows(stream_serving.stream_request_counts(spark, sf01), sf01, REQUEST_COUNTS_SQL)
    assert_same_rows(stream_serving.stream_monitor(spark, sf01), sf01, MONITOR_REPORT_SQL)


def test_stream_ingest_adds_nothing_on_restart(spark, sf01):
    a = stream_series.stream_ingest_api_calls(spark, sf01).count()
    b = stream_series.stream_ingest_api_calls(spark, sf01).count()
    assert a == b > 0


def test_stream_scoring_equals_batch_scoring(spark, sf01):
    from voltframe.plans.scoring import score_requests_batch

    keys = ["request_id", "position"]
    batch = score_requests_batch(spark, sf01).select(*keys, F.col("predicted_precio_bolsa_sistema_daily").alias("b"))
    stream = stream_serving.stream_score_requests(spark, sf01).select(
        *keys, F.col("predicted_precio_bolsa_sistema_daily").alias("s"))
    assert batch.count() == stream.count() > 0
    assert batch.join(stream, keys).where(F.col("b") != F.col("s")).count() == 0
    # A restart from the checkpoint finds nothing new and adds no duplicates.
    assert stream_serving.stream_score_requests(spark, sf01).count() == stream.count()


def test_refresh_requests_cover_the_recorded_chunks(spark, sf01):
    from voltframe.plans.extract import REQUEST, refresh_requests
    from voltframe.sources.tables import read_table

    calls = read_table(spark, sf01, "api_calls")
    catalog = read_table(spark, sf01, "metric_catalog")
    known = calls.where(F.col("endpoint").isin("hourly", "daily")).join(
        catalog.select("metric_code", "variant").distinct(), ["metric_code", "variant"], "left_semi")
    recorded = known.select(*REQUEST).distinct()
    missing = recorded.join(refresh_requests(catalog, calls), REQUEST, "left_anti")
    assert recorded.count() > 0 and missing.count() == 0


def test_incremental_refresh_is_idempotent(spark, sf01):
    from voltframe.plans import features
    from voltframe.session import root_tag, shared_path
    from voltframe.sources.tables import read_table

    first = features.incremental_feature_refresh(spark, sf01)
    assert_same_rows(first, sf01, features.FEATURE_TABLE_SQL)
    hourly, daily = read_table(spark, sf01, "hourly_series"), read_table(spark, sf01, "daily_series")
    store = shared_path(spark, root_tag(sf01), "feature_table_incremental")
    again = features.refresh_features(spark, store, hourly, daily, features.default_cutoff(hourly),
                                      shared_path(spark, root_tag(sf01), "feature_table_staging_again"))
    assert_same_rows(again, sf01, features.FEATURE_TABLE_SQL)
