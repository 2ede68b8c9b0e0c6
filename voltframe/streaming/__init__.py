"""Structured Streaming jobs: ingestion, current rows, totals, request counting,
request scoring and monitoring. Each drains its source with an ``availableNow``
trigger and resumes from its checkpoint."""
