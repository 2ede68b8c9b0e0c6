"""API responses as typed tables, and the requests for missing days, on made-up calls."""

from __future__ import annotations

import datetime as dt
import json

from voltframe.plans.backfill_tables import load_responses
from voltframe.plans.extract import missing_requests
from voltframe.sources.api import fetch

T = dt.datetime(2024, 5, 1)
CALLS = ("call_id bigint, market_id string, endpoint string, metric_code string, variant int, "
         "request_start date, request_end date, requested_at timestamp, http_status int, body string")


def hourly(date, **values):
    return {"Date": date, "HourlyEntities": [{"Id": "Sistema", "Values": {"code": "SYS", **values}}]}


def test_responses_become_flat_typed_tables(spark, tmp_path):
    day = dt.date(2024, 4, 1)
    body = lambda *items: json.dumps({"Items": list(items)})
    calls = [
        (1, "M", "hourly", "X", 0, day, day, T, 200, body(hourly("2024-04-01", Hour01="9"))),  # superseded by the next call
        (2, "M", "hourly", "X", 0, day, day, T + dt.timedelta(1), 200, body(hourly("2024-04-01", Hour01="1.50"), hourly("2024-04-02", Hour01=" ", Hour02=2))),
        (3, "N", "hourly", "X", 0, day, day, T, 200, body(hourly("2024-04-01", Hour02="N/D"))),
        (4, "M", "hourly", "unknown", 0, day, day, T, 200, body(hourly("2024-04-01"))),
        (5, "M", "daily", "X", 1, day, day, T, 200, body()),
        (6, "M", "list", "L", 0, None, None, T, 200, json.dumps({"Items": [{"ListEntities": [{"Id": "L", "Values": {"Code": "007", "Name": None}}, 5]}]})),
        (7, "M", "daily", "X", 0, day, day, T, 500, None),
    ]
    catalog = spark.createDataFrame([("X", 0), ("X", 1)], "metric_code string, variant int")
    for _ in range(2):  # a rerun replaces the tables
        report = load_responses(spark.createDataFrame(calls, CALLS), catalog, str(tmp_path))
        assert sorted(tuple(r) for r in report.collect()) == [
            ("hourly", "X", 0, "Date", "date", 3, 0, None), ("hourly", "X", 0, "Id", "string", 3, 0, None),
            ("hourly", "X", 0, "Values_Hour01", "double", 3, 2, 1.5), ("hourly", "X", 0, "Values_Hour02", "string", 3, 1, None),
            ("hourly", "X", 0, "Values_code", "string", 3, 0, None), ("hourly", "X", 0, "market_id", "string", 3, 0, None),
            ("list", "L", 0, "Id", "string", 1, 0, None), ("list", "L", 0, "Values.Code", "double", 1, 0, 7.0),
            ("list", "L", 0, "Values.Name", "string", 1, 1, None), ("list", "L", 0, "market_id", "string", 1, 0, None)]
        rows = spark.read.parquet(f"{tmp_path}/tables/hourly_X_0").orderBy("market_id", "Date").collect()
        assert [(r.market_id, r.Date.day, r.Values_Hour01, r.Values_Hour02) for r in rows] == [("M", 1, 1.5, None), ("M", 2, None, "2"), ("N", 1, None, "N/D")]
    assert [r.metric_code for r in spark.read.parquet(f"{tmp_path}/unknown").collect()] == ["unknown"]
    assert [r.call_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [7]
    load_responses(spark.createDataFrame([(*calls[0][:9], body())], CALLS), catalog, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/tables/hourly_X_0").count() == 0


def test_missing_days_are_requested_fetched_and_loaded(spark, tmp_path):
    class Recorded:
        """A made-up service that answers each request with one record per day."""

        def send(self, endpoint, payload):
            first, last = (dt.date.fromisoformat(payload[k]) for k in ("StartDate", "EndDate"))
            entity = [{"Id": "Sistema", "Values": {"code": "SYS", "Hour01": "1"}}]
            days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
            return 200, json.dumps({"Items": [{"Date": d.isoformat(), "HourlyEntities": entity} for d in days]})

    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    series = "market_id string, metric_code string, variant int, Date date"
    stored = spark.createDataFrame([("M", "X", 0, day(n)) for n in range(100) if not 10 <= n < 50] * 2, series)
    catalog = spark.createDataFrame([("X", 0, "hourly"), ("X", 0, "hourly"), ("A", 0, "annual")], "metric_code string, variant int, granularity string")
    requests = missing_requests(catalog, stored, stored.where("false"))
    assert sorted((r.request_start, r.request_end) for r in requests.collect()) == [(day(10), day(39)), (day(40), day(49))]
    answers = fetch(requests.selectExpr("*", "xxhash64(market_id, request_start) AS request_id", "'Sistema' AS entity"), Recorded(), backoff=0)
    calls = requests.selectExpr("*", "xxhash64(market_id, request_start) AS call_id").join(
        answers.selectExpr("request_id AS call_id", "http_status", "body", "current_timestamp() AS requested_at"), "call_id")
    report = {r.column_name: r for r in load_responses(calls, catalog, str(tmp_path)).collect()}
    assert report["Values_Hour01"].total == 40.0 and report["Date"].column_type == "date"
