"""The series API as a distributed source.

Requests are rows of a DataFrame (one per metric, variant, entity level and
date chunk). Executors send them with ``mapInPandas``: each task handles its
own slice of requests, retries a failed request a bounded number of times
with exponential back-off, and yields one row per request with the final
status, attempt count and raw body. Requests are independent and repeatable,
so a lost task is simply re-run.

The transport is pluggable: :class:`HttpTransport` posts JSON to the live
endpoints (hourly, daily, annual, list); tests pass any object with a
``send(endpoint, payload) -> (status, body)`` method.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESULT_SCHEMA = ("request_id long, endpoint string, metric_code string, variant int, "
                 "entity string, request_start date, request_end date, "
                 "http_status int, attempts int, body string, fetched_at timestamp")


class HttpTransport:
    """POSTs ``{"MetricId", "StartDate", "EndDate", "Entity"}`` to ``<base_url>/<endpoint>``."""

    def __init__(self, base_url: str, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def send(self, endpoint: str, payload: dict) -> tuple[int, str | None]:
        data = json.dumps(payload).encode("utf-8")
        req = urllib.request.Request(f"{self.base_url}/{endpoint}", data=data,
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


def _send_with_retries(transport, endpoint, payload, max_attempts, backoff):
    status, body = 0, None
    for attempt in range(1, max_attempts + 1):
        status, body = transport.send(endpoint, payload)
        if status == 200:
            return status, body, attempt
        if attempt < max_attempts and backoff > 0:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return status, body, max_attempts


def fetch(requests: DataFrame, transport, max_attempts: int = 3, backoff: float = 1.0) -> DataFrame:
    """Send every request row and return one result row per request.

    ``requests`` needs ``request_id, endpoint, metric_code, variant, entity,
    request_start, request_end``. Concurrency is the number of partitions of
    ``requests``; repartition it to bound the load on the service.
    """
    cols = ["request_id", "endpoint", "metric_code", "variant", "entity",
            "request_start", "request_end"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                payload = {"MetricId": row.metric_code, "Entity": row.entity}
                if row.request_start is not None and not pd.isna(row.request_start):
                    payload["StartDate"] = str(row.request_start)[:10]
                    payload["EndDate"] = str(row.request_end)[:10]
                status, body, attempts = _send_with_retries(
                    transport, row.endpoint, payload, max_attempts, backoff)
                out.append({**row._asdict(), "http_status": status, "attempts": attempts,
                            "body": body, "fetched_at": pd.Timestamp.now(tz="UTC")})
            yield pd.DataFrame(out, columns=cols + ["http_status", "attempts", "body", "fetched_at"])

    return requests.select(*cols).mapInPandas(run, RESULT_SCHEMA)
