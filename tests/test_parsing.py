"""Response flattening, call quarantine, request validation and value typing on built rows."""

from __future__ import annotations

import datetime as dt
import json

from voltframe.operators import flatten as FL
from voltframe.plans.extract import quarantine
from voltframe.plans.requests import request_records, request_stats
from voltframe.schema import FEATURES

T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_flatten_hourly_orders_records_across_items(spark):
    # A made-up response body: two items, three entity records, one blank and one unparseable hour.
    body = json.dumps({"Items": [
        {"Date": "2024-04-01", "HourlyEntities": [
            {"Id": "Sistema", "Values": {"code": "SYS", "Hour01": "1.5", "Hour02": ""}},
            {"Id": "Recurso", "Values": {"code": "P1", "Hour01": "x", "Hour24": "2E+1"}}]},
        {"Date": "2024-04-02", "HourlyEntities": [
            {"Id": "Sistema", "Values": {"code": "SYS", "Hour03": 7}}]},
        {"Date": "2024-04-03", "HourlyEntities": []}]})
    calls = spark.createDataFrame([(1, body), (2, '{"Items": [1,'), (3, '{"Items": []}')],
                                  "call_id long, body string")
    rows = FL.hourly_rows(calls).orderBy("call_id", "ordinal").collect()
    assert [(r.call_id, r.ordinal, r.entity_code) for r in rows] == [(1, 0, "SYS"), (1, 1, "P1"), (1, 2, "SYS")]
    assert rows[0].Values_Hour01 == 1.5 and rows[0].Values_Hour02 is None
    assert rows[1].Values_Hour01 is None and rows[1].Values_Hour24 == 20.0
    assert rows[2].Values_Hour03 == 7.0 and rows[2].Date == dt.date(2024, 4, 2)


def test_quarantine_reasons_and_recovery(spark):
    schema = ("call_id long, market_id string, endpoint string, metric_code string, variant int, "
              "request_start date, request_end date, requested_at timestamp, http_status int, body string")
    d = dt.date(2024, 4, 1)
    rows = [
        (1, "M", "hourly", "X", 0, d, d, T, 500, None),
        (2, "M", "hourly", "X", 0, d, d, T + dt.timedelta(minutes=1), 200, '{"Items": [1'),
        (3, "M", "hourly", "X", 0, d, d, T + dt.timedelta(minutes=2), 200, '{"Items": []}'),
        (4, "M", "list", "L", 0, None, None, T, 200, '{"error": "no"}'),
        (5, "M", "list", "L", 0, None, None, T - dt.timedelta(minutes=1), 404, "nope"),
    ]
    q = {r.call_id: (r.reason, r.recovered) for r in quarantine(spark.createDataFrame(rows, schema)).collect()}
    assert q == {1: ("status", True), 2: ("unparseable", True), 4: ("no_items", False), 5: ("status", False)}


def record(**over):
    rec = {"Date": "2024-04-01", **{f: 1.0 for f in FEATURES}}
    rec.update(over)
    return rec


def test_request_validation(spark):
    # Made-up scoring requests covering each rejection reason.
    missing = record()
    del missing[FEATURES[3]]
    body = json.dumps([record(), record(Date="2024-04-01T00:00:00", extra="ignored"),
                       record(Date="01/04/2024"), record(Date="2024-02-30"), missing,
                       record(**{FEATURES[5]: "abc"}), record(**{FEATURES[0]: "12.5"}),
                       record(**{FEATURES[1]: None}), 5])
    reqs = spark.createDataFrame([(1, "M", body), (2, "M", "[{"), (3, "M", "[]")],
                                 "request_id long, market_id string, body string")
    got = {(r.request_id, r.position): (r.valid, r.reason) for r in request_records(reqs).collect()}
    assert got == {
        (1, 0): (True, None), (1, 1): (True, None), (1, 2): (False, "date"), (1, 3): (False, "date"),
        (1, 4): (False, f"missing:{FEATURES[3]}"), (1, 5): (False, f"type:{FEATURES[5]}"),
        (1, 6): (True, None), (1, 7): (False, f"missing:{FEATURES[1]}"), (1, 8): (False, "record"),
        (2, None): (False, "body"),
    }
    stats = {r.request_id: (r.bad_body, r.records, r.invalid)
             for r in request_stats(reqs, ["request_id"]).collect()}
    assert stats == {1: (0, 9, 6), 2: (1, 0, 0), 3: (0, 0, 0)}


def test_fetch_retries_until_success(spark):
    from voltframe.sources.api import fetch

    class FlakyTransport:
        """Made-up service: fails the first call of every request, then answers."""

        def __init__(self):
            self.seen = set()

        def send(self, endpoint, payload):
            key = (endpoint, payload["MetricId"], payload.get("StartDate"))
            if key not in self.seen:
                self.seen.add(key)
                return 503, None
            return 200, json.dumps({"Items": [], "echo": payload})

    schema = ("request_id long, endpoint string, metric_code string, variant int, entity string, "
              "request_start date, request_end date")
    d = dt.date(2024, 4, 1)
    reqs = spark.createDataFrame([(1, "hourly", "X", 0, "Sistema", d, d),
                                  (2, "list", "L", 0, "Sistema", None, None)], schema)
    out = {r.request_id: r for r in fetch(reqs, FlakyTransport(), max_attempts=3, backoff=0).collect()}
    assert out[1].http_status == 200 and out[1].attempts == 2
    assert json.loads(out[1].body)["echo"]["StartDate"] == "2024-04-01"
    assert "StartDate" not in json.loads(out[2].body)["echo"]


def test_bodies_that_are_not_json_are_rejected(spark):
    bodies = {'{"Items": []}': True, ' {"Items": [], "Items": []}\n': True, '{"Items": []}]': False, '{"Items": []}] oops': False,
              '{"Items": [NaN]}': False, "{'Items': []}": False, '{"Items": []},0]': False, '{"Items": []} {}': False, "": False, "5": True}
    rows = spark.createDataFrame(list(bodies.items()), "body string, expected boolean")
    assert [r.body for r in rows.where(FL.is_json("body") != rows.expected).collect()] == []
    assert FL.records(rows, "hourly").count() == 0


def test_requests_with_trailing_text_and_hidden_objects(spark):
    # Made-up scoring requests: text after the array, text that holds an object, and repeated keys.
    good = json.dumps(record())
    twice = good[:-1] + ', "extra": 1, "extra": 2}'
    hidden = json.dumps(good)
    bodies = [f"[{good}]]", f"[{good}] x", f"[{good},0],0]", f"[{good},{hidden}]", f"[{twice},{hidden},null,[1]]", f"[{twice}]", good, hidden, None]
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {(r.request_id, r.position): r.reason for r in request_records(requests, ["request_id"]).collect()}
    assert got == {(0, None): "body", (1, None): "body", (2, None): "body", (3, 0): None, (3, 1): "record", (4, 0): None, (4, 1): "record",
                   (4, 2): "record", (4, 3): "record", (5, 0): None, (6, None): "body", (7, None): "body", (8, None): "body"}
    stats = [tuple(r)[1:] for r in request_stats(requests, ["request_id"]).orderBy("request_id").collect()]
    assert stats == [(1, 0, 0)] * 3 + [(0, 2, 1), (0, 4, 3), (0, 1, 0)] + [(1, 0, 0)] * 3
