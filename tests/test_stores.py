"""Stored tables survive stops and older schemas; streams read files and folders alike."""

import pytest
from pyspark.sql import functions as F

from voltframe.operators.align import align_series
from voltframe.operators.flatten import is_json
from voltframe.plans.extract import backfill
from voltframe.plans.requests import request_records, request_stats
from voltframe.plans.tuning_records import candidate_means
from voltframe.sources import store
from voltframe.streaming.runner import drain, table_stream

COLUMNS = ["metric_code", "market_id", "Date", "value", "note"]
SCHEMA = "metric_code string, market_id string, Date date, value double, note string"


def rows(spark, values, columns=COLUMNS):
    return spark.createDataFrame([("M", m, None, v, "n") for m, v in values], SCHEMA).withColumn(
        "Date", F.to_date(F.lit("2024-01-05"))).select(*columns)


def merge(target, new):
    return new.select(*COLUMNS).unionByName(target.join(new, "market_id", "left_anti").select(*COLUMNS))


def test_upsert_keeps_the_rows_of_a_store_with_fewer_columns(spark, tmp_path):
    path, staging = str(tmp_path / "store"), str(tmp_path / "staging")
    store.write_store(rows(spark, [(f"{i:03d}", 1.0) for i in range(5)], COLUMNS[:-1]), path)
    store.upsert(spark, path, rows(spark, [("001", 2.0)]), merge, COLUMNS, staging, spark.createDataFrame([], SCHEMA).schema)
    got = {r.market_id: r.value for r in store.read_store(spark, path, COLUMNS).collect()}
    assert got == {"000": 1.0, "001": 2.0, "002": 1.0, "003": 1.0, "004": 1.0}
    with pytest.raises(FileNotFoundError):
        store.read_store(spark, str(tmp_path / "none"), COLUMNS)


def test_an_unfinished_replacement_is_finished_first(spark, tmp_path):
    path, staging = str(tmp_path / "store"), str(tmp_path / "staging")
    store.write_store(rows(spark, []), path)  # the stop came after the old partition was gone
    store._with_month(rows(spark, [("001", 1.0), ("002", 1.0)])).write.parquet(staging)
    store.upsert(spark, path, rows(spark, [("003", 3.0)]), merge, COLUMNS, staging, spark.createDataFrame([], SCHEMA).schema)
    assert {r.market_id for r in store.read_store(spark, path, COLUMNS).collect()} == {"001", "002", "003"}


def test_streams_read_folders_and_see_only_new_part_files(spark, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    run = lambda: drain(table_stream(spark, root, "numbers").writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
    spark.range(10).repartition(3).write.parquet(f"{root}/numbers.parquet")
    run()
    spark.range(10, 12).write.mode("append").parquet(f"{root}/numbers.parquet")
    run()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(12))


def test_only_whole_json_documents_count(spark):
    # Made-up bodies, valid and deliberately broken.
    bodies = {'{"Items": []}': True, "{'Items': []}": False, '{"Items": []} oops': False, '{"a": 1, "a": 2}': True, "1, 2": False, "": False, '{"a"': False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json().alias("ok")).collect()
    assert {r.body: r.ok for r in got} == bodies


def test_request_elements_keep_their_kind(spark):
    # Made-up request bodies: an object, an object inside a text, a repeated key, and no arrays.
    bodies = ['[{"Date": "2024-01-01"}, "{\\"Date\\": \\"2024-01-01\\"}", 5]', "[{'Date': 'x'}]", "[] tail", "[]", '[{"Date": "x", "Date": "y"}, 5]']
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")
    got = [(r.request_id, r.position, r.reason.split(":")[0]) for r in request_records(requests, ["request_id"]).collect()]
    assert sorted(got, key=str) == [(0, 0, "missing"), (0, 1, "record"), (0, 2, "record"), (1, None, "body"), (2, None, "body"),
                                    (4, 0, "date"), (4, 1, "record")]
    assert [(r.bad_body, r.records, r.invalid) for r in request_stats(requests, ["request_id"]).orderBy("request_id").collect()] == [
        (0, 3, 3), (1, 0, 0), (1, 0, 0), (0, 0, 0), (0, 2, 2)]


def test_tiny_and_infinite_scores_rank_apart(spark):
    scores = [("r", 1, 0, -2e-14), ("r", 2, 0, -5e-14), ("r", 3, 0, float("-inf")), ("r", 3, 1, -1e-20), ("r", 4, 0, float("nan"))]
    got = candidate_means(spark.createDataFrame(scores, "run_id string, candidate_id int, fold int, neg_mse double")).collect()
    assert {r.candidate_id: r["rank"] for r in got} == {1: 1, 2: 2, 3: 3, 4: None}


def test_series_names_with_dots_and_in_two_cases(spark):
    long = spark.createDataFrame([("001", 1, "a.b", 1.0), ("001", 1, "A.b", 2.0)], "market_id string, day int, series string, value double")
    wide = align_series(long, ["market_id"], "day", "series", "value")
    assert wide.columns == ["market_id", "day", "A.b", "a.b"] and tuple(wide.first()) == ("001", 1, 2.0, 1.0)


def test_a_refresh_without_records_empties_its_series(spark, tmp_path):
    catalog = spark.createDataFrame([("M", 0), ("N", 0)], "metric_code string, variant int")
    # Made-up responses: one daily value, then none.
    full = '{"Items": [{"Date": "2024-01-05", "DailyEntities": [{"Id": "x", "Values": {"code": "SYS", "Value": "1"}}]}]}'
    calls = lambda bodies: spark.createDataFrame(
        [(i, "001", "daily", m, 0, None, None, None, 200, b) for i, (m, b) in enumerate(bodies)],
        "call_id bigint, market_id string, endpoint string, metric_code string, variant int, request_start date, "
        "request_end date, requested_at timestamp, http_status int, body string")
    out = str(tmp_path / "raw")
    stored = lambda: sorted(r.metric_code for r in spark.read.schema("metric_code string, entity_id string").json(out).collect())
    backfill(calls([("M", full), ("N", full)]), catalog, out)
    assert stored() == ["M", "N"]
    assert [r.records for r in backfill(calls([("M", '{"Items": []}')]), catalog, out).collect()] == [0]
    assert stored() == ["N"]


def test_jobs_read_tables_and_views_of_the_catalog(spark):
    from voltframe.plans.monitoring import best_run

    spark.sql("CREATE DATABASE IF NOT EXISTS market")
    runs = spark.createDataFrame([("a", "e", "M", "FINISHED", 2.0), ("b", "e", "M", "FINISHED", 1.0)], "run_id string, experiment string, market_id string, status string, mse double")
    runs.selectExpr("*", "current_timestamp() AS started_at", "'gbt' AS run_name", "sqrt(mse) AS rmse", "0.5D AS r2", "'' AS model_path").write.mode("overwrite").saveAsTable("market.training_runs")
    assert [r.run_id for r in best_run(spark, "catalog:market").collect()] == ["b"]
