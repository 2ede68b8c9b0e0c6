"""Extraction jobs: request calendars, response flattening, quarantine, backfill and merge.

A *request* is (market_id, endpoint, metric_code, variant, request_start,
request_end); NULL dates (list requests) match each other. ``api_calls`` holds
every call made for a request, retries and repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.operators import flatten as FL
from voltframe.operators.calendar import chunk_ranges as cut_chunks, month_windows as months
from voltframe.operators.current import latest_rows
from voltframe.plans.sqlparts import DECIMAL_RE_SQL
from voltframe.schema import DATE, ENTITY, LOADED_AT, MARKET, METRIC, SERIES_KEY, VARIANT, hour_columns
from voltframe.session import root_tag, shared_path
from voltframe.sources import store
from voltframe.sources.tables import read_table

REQUEST = [MARKET, "endpoint", METRIC, VARIANT, "request_start", "request_end"]
START_YEAR, END_YEAR, END_MONTH = 2010, 2024, 4


def _catalog(spark, root):
    return read_table(spark, root, "metric_catalog")


def _calls(spark, root):
    return read_table(spark, root, "api_calls")


# --- calendars -------------------------------------------------------------------------------

def month_windows(spark: SparkSession, root: str, start_year: int = START_YEAR,
                  end_year: int = END_YEAR, end_month: int = END_MONTH) -> DataFrame:
    """Month bounds from January of ``start_year`` to ``end_month`` of ``end_year`` per catalog series."""
    series = _catalog(spark, root).select(METRIC, VARIANT).distinct()
    return months(series, start_year, end_year, end_month).select(
        METRIC, VARIANT, "year", "month", "first_day", "last_day")


MONTH_WINDOWS_SQL = """
SELECT c.metric_code, c.variant, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day
FROM (SELECT DISTINCT metric_code, variant FROM metric_catalog) c,
     (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)) AS m) t
"""


def chunk_ranges(spark: SparkSession, root: str, start_year: int = START_YEAR,
                 end_year: int = END_YEAR, end_month: int = END_MONTH) -> DataFrame:
    """Request date chunks per catalog series: 30 days (hourly, daily) or 366 (annual)."""
    series = _catalog(spark, root).select(METRIC, VARIANT, "granularity").distinct()
    windows = months(series, start_year, end_year, end_month)
    return cut_chunks(windows).select(METRIC, VARIANT, "granularity", "chunk_start", "chunk_end")


CHUNK_RANGES_SQL = """
WITH w AS (
  SELECT c.metric_code, c.variant, c.granularity, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day,
         CASE WHEN c.granularity = 'annual' THEN 366 ELSE 30 END AS n
  FROM (SELECT DISTINCT metric_code, variant, granularity FROM metric_catalog) c,
       (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)) AS m) t)
SELECT metric_code, variant, granularity, CAST(s AS DATE) AS chunk_start,
       least(CAST(s AS DATE) + (n - 1), last_day) AS chunk_end
FROM (SELECT *, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), to_days(n))) AS s FROM w)
"""


# --- request resolution ----------------------------------------------------------------------

def resolve_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every non-list call with its catalog entity level and granularity, or rejected."""
    catalog = _catalog(spark, root).select(METRIC, VARIANT, "entity_level", "granularity").distinct()
    calls = _calls(spark, root).where(F.col("endpoint") != "list").select("call_id", METRIC, VARIANT)
    joined = calls.join(catalog.withColumn("_hit", F.lit(True)), [METRIC, VARIANT], "left")
    return joined.select("call_id", METRIC, VARIANT, F.coalesce("_hit", F.lit(False)).alias("accepted"),
                         "entity_level", "granularity")


RESOLVE_REQUESTS_SQL = """
SELECT a.call_id, a.metric_code, a.variant, c.metric_code IS NOT NULL AS accepted, c.entity_level, c.granularity
FROM api_calls a LEFT JOIN (SELECT DISTINCT metric_code, variant, entity_level, granularity FROM metric_catalog) c
  ON a.metric_code = c.metric_code AND a.variant = c.variant
WHERE a.endpoint <> 'list'
"""


# --- flattening ------------------------------------------------------------------------------

def _ok_calls(spark, root, endpoint):
    return _calls(spark, root).where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))


def flatten_hourly_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per hourly entity record of every successful call, 24 numeric slots."""
    calls = _ok_calls(spark, root, "hourly").select("call_id", MARKET, METRIC, VARIANT, "body")
    return FL.hourly_rows(calls).select("call_id", "ordinal", MARKET, METRIC, VARIANT, DATE,
                                        "entity_id", ENTITY, *hour_columns())


def flatten_daily_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per daily entity record of every successful call, the value as exact text."""
    calls = _ok_calls(spark, root, "daily").select("call_id", MARKET, METRIC, VARIANT, "body")
    return FL.daily_rows(calls).select("call_id", "ordinal", MARKET, METRIC, VARIANT, DATE,
                                       "entity_id", ENTITY, "Value")


def flatten_annual_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per annual entity record, carrying the item's year ``Code`` as text."""
    calls = _ok_calls(spark, root, "annual").select("call_id", METRIC, VARIANT, "body")
    return FL.annual_rows(calls).select("call_id", "ordinal", METRIC, VARIANT, "Code", "entity_id",
                                        ENTITY, "Value")


def flatten_list_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed entity of every successful list call."""
    calls = _ok_calls(spark, root, "list").select("call_id", F.col(METRIC).alias("list_name"), "body")
    return FL.list_rows(calls).select("call_id", "ordinal", "list_name", "Id", "Values_Code",
                                      "Values_Name", "Values_Type")


def _records_sql(endpoint: str, array: str, head: str, parent: str | None, fields: str) -> str:
    parent_sel = f", json_extract_string(item, '$.{parent}') AS parent" if parent else ""
    return f"""
WITH c AS (SELECT * FROM api_calls WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body)),
it AS (SELECT c.*, u.i AS ii, json_extract(c.body, '$.Items[' || u.i || ']') AS item
       FROM c, LATERAL (SELECT unnest(range(CAST(coalesce(CASE WHEN json_type(c.body, '$.Items') = 'ARRAY'
            THEN json_array_length(c.body, '$.Items') END, 0) AS BIGINT))) AS i) u),
en AS (SELECT it.*, v.j AS jj, json_extract(item, '$.{array}[' || v.j || ']') AS e {parent_sel}
       FROM it, LATERAL (SELECT unnest(range(CAST(coalesce(CASE WHEN json_type(item, '$.{array}') = 'ARRAY'
            THEN json_array_length(item, '$.{array}') END, 0) AS BIGINT))) AS j) v)
SELECT {head}, {fields}
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY call_id ORDER BY ii, jj) - 1 AS INTEGER) AS ordinal FROM en)
"""


def _num_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({expr}), {DECIMAL_RE_SQL}) "
            f"THEN CAST(trim({expr}) AS DOUBLE) END)")


FLATTEN_HOURLY_RESPONSES_SQL = _records_sql(
    "hourly", "HourlyEntities", "call_id, ordinal, market_id, metric_code, variant", "Date",
    "TRY_CAST(parent AS DATE) AS \"Date\", json_extract_string(e, '$.Id') AS entity_id, "
    "json_extract_string(e, '$.Values.code') AS entity_code, "
    + ", ".join(f"{_num_sql(f'json_extract_string(e, {chr(39)}$.Values.Hour{h:02d}{chr(39)})')} AS {c}"
                for h, c in enumerate(hour_columns(), 1)))

FLATTEN_DAILY_RESPONSES_SQL = _records_sql(
    "daily", "DailyEntities", "call_id, ordinal, market_id, metric_code, variant", "Date",
    "TRY_CAST(parent AS DATE) AS \"Date\", json_extract_string(e, '$.Id') AS entity_id, "
    "json_extract_string(e, '$.Values.code') AS entity_code, json_extract_string(e, '$.Values.Value') AS Value")

FLATTEN_ANNUAL_RESPONSES_SQL = _records_sql(
    "annual", "AnnualEntities", "call_id, ordinal, metric_code, variant", "Code",
    "parent AS Code, json_extract_string(e, '$.Id') AS entity_id, "
    "json_extract_string(e, '$.Values.code') AS entity_code, json_extract_string(e, '$.Values.Value') AS Value")

FLATTEN_LIST_RESPONSES_SQL = _records_sql(
    "list", "ListEntities", "call_id, ordinal, metric_code AS list_name", None,
    "json_extract_string(e, '$.Id') AS Id, json_extract_string(e, '$.Values.Code') AS Values_Code, "
    "json_extract_string(e, '$.Values.Name') AS Values_Name, json_extract_string(e, '$.Values.Type') AS Values_Type")


# --- call hygiene ----------------------------------------------------------------------------

def call_reason(calls: DataFrame) -> DataFrame:
    """Adds ``reason``: 'status', 'unparseable', 'no_items', or NULL for a usable call."""
    items = F.from_json(F.col("body"), "struct<Items: array<string>>")["Items"]
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(F.col("body").isNull() | ~FL.is_json("body"), F.lit("unparseable"))
              .when(items.isNull(), F.lit("no_items")))
    return calls.withColumn("reason", reason)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    lt, rt = left.alias("_a"), right.alias("_b")
    cond = None
    for k in keys:
        c = F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}"))
        cond = c if cond is None else cond & c
    return lt.join(rt, cond, how)


def quarantine(calls: DataFrame) -> DataFrame:
    """Unusable calls with their reason and whether a later good call of the request exists."""
    marked = call_reason(calls)
    last_good = marked.where(F.col("reason").isNull()).groupBy(*REQUEST).agg(
        F.max("requested_at").alias("_good_at"))
    bad = marked.where(F.col("reason").isNotNull())
    joined = _null_safe_join(bad, last_good, REQUEST, "left")
    return joined.select(*[F.col(f"_a.{c}").alias(c) for c in bad.columns],
                         F.coalesce(F.col("_b._good_at") > F.col("_a.requested_at"),
                                    F.lit(False)).alias("recovered"))


def quarantine_failed_calls(spark: SparkSession, root: str) -> DataFrame:
    """Unusable calls with their reason; the calls and bodies are stored as a quarantine table."""
    q = quarantine(_calls(spark, root))
    path = shared_path(spark, root_tag(root), "quarantined_calls")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("call_id", "http_status", "reason", "recovered")


QUARANTINE_FAILED_CALLS_SQL = """
WITH c AS (SELECT *, CASE WHEN http_status <> 200 THEN 'status'
                          WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
                          WHEN coalesce(json_type(body, '$.Items'), '') <> 'ARRAY' THEN 'no_items' END AS reason
           FROM api_calls)
SELECT call_id, http_status, reason,
       EXISTS (SELECT 1 FROM c g WHERE g.reason IS NULL AND g.market_id = c.market_id AND g.endpoint = c.endpoint
               AND g.metric_code = c.metric_code AND g.variant = c.variant
               AND g.request_start IS NOT DISTINCT FROM c.request_start
               AND g.request_end IS NOT DISTINCT FROM c.request_end AND g.requested_at > c.requested_at) AS recovered
FROM c WHERE reason IS NOT NULL
"""


def api_call_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market and endpoint: calls, failures, distinct requests, unanswered, repeats, bytes."""
    calls = _calls(spark, root)
    ok = F.col("http_status") == 200
    per_request = calls.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("_calls"),
        F.count_if(~ok).alias("_failed"),
        F.count_if(ok).alias("_ok"),
        F.sum(F.octet_length("body")).alias("_bytes"))
    return per_request.groupBy(MARKET, "endpoint").agg(
        F.sum("_calls").alias("calls"),
        F.sum("_failed").alias("failed"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_ok") == 0).alias("unanswered"),
        F.sum(F.greatest(F.col("_ok") - 1, F.lit(0))).alias("repeated_ok"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"))


API_CALL_SUMMARY_SQL = """
SELECT market_id, endpoint, sum(n) AS calls, sum(f) AS failed, count(*) AS requests,
       count(*) FILTER (WHERE ok = 0) AS unanswered, sum(greatest(ok - 1, 0)) AS repeated_ok,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS body_bytes
FROM (SELECT market_id, endpoint, metric_code, variant, request_start, request_end, count(*) AS n,
             count(*) FILTER (WHERE http_status <> 200) AS f, count(*) FILTER (WHERE http_status = 200) AS ok,
             sum(octet_length(encode(body))) AS b
      FROM api_calls GROUP BY ALL)
GROUP BY ALL
"""


# --- backfill --------------------------------------------------------------------------------

def responses(calls: DataFrame) -> DataFrame:
    """Per request, the body of its latest successful call whose body parses as JSON.

    Of calls made at the same time the one with the highest ``call_id`` counts.
    """
    good = calls.where((F.col("http_status") == 200) & FL.is_json("body"))
    order = F.struct("requested_at", "call_id")
    best = good.groupBy(*REQUEST).agg(F.max(order).alias("_o"), F.max_by("body", order).alias("body"))
    return best.select(*REQUEST, "_o.requested_at", "_o.call_id", "body")


def _record_count(endpoint_col: str = "endpoint"):
    """Number of entity records in a response body, by endpoint."""
    expr = None
    for endpoint, (array, _) in FL.ENTITY_ARRAYS.items():
        items = F.from_json(F.col("body"), FL.items_schema(endpoint))["Items"]
        n = F.aggregate(F.coalesce(items, F.array()), F.lit(0).cast("bigint"),
                        lambda acc, it: acc + F.coalesce(F.size(it[array]), F.lit(0)).cast("bigint"))
        cond = F.col(endpoint_col) == endpoint
        expr = F.when(cond, n) if expr is None else expr.when(cond, n)
    return expr.otherwise(F.lit(0).cast("bigint"))


def backfill(calls: DataFrame, catalog: DataFrame, out_path: str,
             rejected_path: str | None = None) -> DataFrame:
    """Flatten every accepted request's response into JSON Lines, one dataset per series.

    Records land in ``out_path/metric_code=<m>/variant=<v>/``; each dataset a
    run touches is replaced (dynamic partition overwrite), emptied if its
    responses hold no records, and others are kept.
    Null fields are written. Rows are sorted within files, so a rerun on the
    same input writes the same records. Returns the per-series summary.
    """
    resp = responses(calls)
    known = catalog.select(METRIC, VARIANT).distinct()
    accepted = resp.join(known, [METRIC, VARIANT], "left_semi")
    if rejected_path:
        resp.join(known, [METRIC, VARIANT], "left_anti").drop("body") \
            .write.mode("overwrite").parquet(rejected_path)
    parts = []
    for endpoint in FL.ENTITY_ARRAYS:
        r = FL.records(accepted.where(F.col("endpoint") == endpoint), endpoint)
        parts.append(r.select(*REQUEST, "call_id", "ordinal", F.col("parent"), "entity_id", "Values"))
    recs = parts[0]
    for p in parts[1:]:
        recs = recs.unionByName(p)
    (recs.sortWithinPartitions(METRIC, VARIANT, MARKET, "request_start", "call_id", "ordinal")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").partitionBy(METRIC, VARIANT).json(out_path))
    summary = accepted.groupBy(METRIC, VARIANT, "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(_record_count()).cast("bigint").alias("records")).cache()
    # A dynamic overwrite leaves folders without new rows alone; the catalog bounds their number.
    without_records = summary.groupBy(METRIC, VARIANT).agg(F.sum("records").alias("records")).where("records = 0")
    for r in without_records.collect():
        series = f"{out_path}/{METRIC}={r[METRIC]}/{VARIANT}={r[VARIANT]}"
        if store.path_exists(calls.sparkSession, series):
            recs.where(F.lit(False)).drop(METRIC, VARIANT).write.mode("overwrite").json(series)
    return summary


def backfill_extract(spark: SparkSession, root: str) -> DataFrame:
    """Replay the recorded responses of a refresh into per-series JSON Lines datasets."""
    summary = backfill(_calls(spark, root), _catalog(spark, root), shared_path(spark, root_tag(root), "raw_jsonl"),
                       shared_path(spark, root_tag(root), "rejected_requests"))
    return summary.select(METRIC, VARIANT, "endpoint", "requests", "records")


BACKFILL_EXTRACT_SQL = """
WITH r AS (SELECT * FROM api_calls WHERE http_status = 200 AND json_valid(body)
           QUALIFY row_number() OVER (PARTITION BY market_id, endpoint, metric_code, variant, request_start, request_end
                                      ORDER BY requested_at DESC) = 1),
a AS (SELECT * FROM r SEMI JOIN (SELECT DISTINCT metric_code, variant FROM metric_catalog) c USING (metric_code, variant)),
n AS (SELECT a.*, (SELECT coalesce(sum(CASE WHEN json_type(x, '$.' || arr) = 'ARRAY' THEN json_array_length(x, '$.' || arr) ELSE 0 END), 0)
                   FROM (SELECT unnest(CASE WHEN json_type(a.body, '$.Items') = 'ARRAY'
                                           THEN json_extract(a.body, '$.Items[*]') ELSE [] END) AS x) t) AS k
      FROM (SELECT *, CASE endpoint WHEN 'hourly' THEN 'HourlyEntities' WHEN 'daily' THEN 'DailyEntities'
                                    WHEN 'annual' THEN 'AnnualEntities' ELSE 'ListEntities' END AS arr FROM a) a)
SELECT metric_code, variant, endpoint, count(*) AS requests, CAST(sum(k) AS BIGINT) AS records
FROM n GROUP BY ALL
"""


# --- refresh merge ---------------------------------------------------------------------------

def refresh_responses(calls: DataFrame, catalog: DataFrame, endpoint: str) -> DataFrame:
    """The latest good call of every request of ``endpoint`` whose series is in the catalog."""
    known = catalog.select(METRIC, VARIANT).distinct()
    resp = responses(calls.where(F.col("endpoint") == endpoint)).join(known, [METRIC, VARIANT], "left_semi")
    return resp.select(MARKET, METRIC, VARIANT, "requested_at", "call_id", "body")


def refresh_rows(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly rows of a refresh: latest good call per known request, loaded at its request time."""
    rows = FL.hourly_rows(refresh_responses(calls, catalog, "hourly"))
    return rows.select(*SERIES_KEY, *hour_columns(), F.col("requested_at").alias(LOADED_AT), "call_id", "ordinal")


def refresh_daily_rows(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily rows of a refresh, values as exact text; records without an entity or a day are skipped."""
    rows = FL.daily_rows(refresh_responses(calls, catalog, "daily"))
    return rows.where(F.col(ENTITY).isNotNull() & F.col(DATE).isNotNull()).select(
        *SERIES_KEY, "Value", F.col("requested_at").alias(LOADED_AT), "call_id", "ordinal")


def merge_series(target: DataFrame, source: DataFrame, values: list[str]) -> DataFrame:
    """Upsert ``source`` rows into the current rows ``target``, one row per series key.

    The later load wins with all its values, blank ones too, and the target wins a tie. Among
    source rows loaded at the same time the highest ``call_id`` wins, then the last ``ordinal``;
    a source may lack either column.
    """
    place = [F.col(c).cast("bigint").alias(f"_{c}") if c in source.columns
             else F.lit(None).cast("bigint").alias(f"_{c}") for c in ("call_id", "ordinal")]
    none = [F.lit(None).cast("bigint").alias(f"_{c}") for c in ("call_id", "ordinal")]
    columns = [*SERIES_KEY, *values, LOADED_AT]
    both = target.select(*columns, F.lit(1).alias("_stored"), *none).unionByName(
        source.select(*columns, F.lit(0).alias("_stored"), *place))
    order = F.struct(LOADED_AT, "_stored", "_call_id", "_ordinal")
    merged = both.groupBy(*SERIES_KEY).agg(F.max_by(F.struct(*values, LOADED_AT), order).alias("_r"))
    return merged.select(*SERIES_KEY, *[F.col(f"_r.{c}").alias(c) for c in (*values, LOADED_AT)])


def merge_hourly(target: DataFrame, source: DataFrame) -> DataFrame:
    """:func:`merge_series` for rows of 24 hour slots."""
    return merge_series(target, source, hour_columns())


def merge_daily(target: DataFrame, source: DataFrame) -> DataFrame:
    """:func:`merge_series` for rows with one text value."""
    return merge_series(target, source, ["Value"])


def upsert_store(spark: SparkSession, store_path: str, source: DataFrame, staging_path: str) -> DataFrame:
    """Merge refresh rows into the hourly store (see :mod:`voltframe.sources.store`)."""
    cols = [*SERIES_KEY, *hour_columns(), LOADED_AT]
    store.upsert(spark, store_path, source, merge_hourly, cols, staging_path)
    return store.read_store(spark, store_path, cols)


def refresh_hourly_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the hourly store from the current rows, then upsert the refresh's responses."""
    path = shared_path(spark, root_tag(root), "hourly_store")
    staging = shared_path(spark, root_tag(root), "hourly_store_staging")
    store.mark_applied(spark, staging)
    store.write_store(latest_rows(read_table(spark, root, "hourly_series")), path)
    return upsert_store(spark, path, refresh_rows(_calls(spark, root), _catalog(spark, root)), staging)


DAILY_STORE_SCHEMA = (f"{MARKET} string, {METRIC} string, {VARIANT} int, {ENTITY} string, {DATE} date, "
                      f"Value string, {LOADED_AT} timestamp")
DAILY_COLUMNS = [*SERIES_KEY, "Value", LOADED_AT]


def upsert_daily_store(spark: SparkSession, store_path: str, source: DataFrame, staging_path: str) -> DataFrame:
    """Merge refresh rows into the store of daily values; a store that does not exist yet is created."""
    store.upsert(spark, store_path, source, merge_daily, DAILY_COLUMNS, staging_path, DAILY_STORE_SCHEMA)
    return store.read_store(spark, store_path, DAILY_COLUMNS, DAILY_STORE_SCHEMA)


def refresh_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the store of daily values from the current rows, then upsert the refresh's responses."""
    path = shared_path(spark, root_tag(root), "daily_store")
    staging = shared_path(spark, root_tag(root), "daily_store_staging")
    store.mark_applied(spark, staging)
    store.write_store(latest_rows(read_table(spark, root, "daily_series").select(*DAILY_COLUMNS)), path)
    return upsert_daily_store(spark, path, refresh_daily_rows(_calls(spark, root), _catalog(spark, root)), staging)


def refresh_requests(catalog: DataFrame, calls: DataFrame) -> DataFrame:
    """The requests a refresh sends: for every market and granularity, the refresh window
    (the span of its dated calls of that granularity) for every catalog series of that
    granularity, cut into chunks of 30 days (366 for annual series), one request per chunk."""
    dated = calls.where(F.col("request_start").isNotNull())
    windows = dated.groupBy(MARKET, F.col("endpoint").alias("granularity")).agg(
        F.min("request_start").alias("first_day"), F.max("request_end").alias("last_day"))
    series = catalog.select(METRIC, VARIANT, "granularity").distinct()
    chunks = cut_chunks(windows.join(series, "granularity"))
    return chunks.select(MARKET, F.col("granularity").alias("endpoint"), METRIC, VARIANT,
                         F.col("chunk_start").alias("request_start"), F.col("chunk_end").alias("request_end"))


# The hourly records a streaming ingest of api_calls appends, restated in SQL.
STREAM_INGEST_API_CALLS_SQL = _records_sql(
    "hourly", "HourlyEntities", "call_id, ordinal, market_id, metric_code, variant", "Date",
    "TRY_CAST(parent AS DATE) AS \"Date\", json_extract_string(e, '$.Values.code') AS entity_code, requested_at, "
    + ", ".join(f"{_num_sql(f'json_extract_string(e, {chr(39)}$.Values.Hour{h:02d}{chr(39)})')} AS {c}"
                for h, c in enumerate(hour_columns(), 1)))


def _refresh_merge_sql(endpoint: str, flattened: str, table: str, columns: list[str]) -> str:
    from voltframe.plans.sqlparts import current_sql

    values = ", ".join(columns)
    src = flattened.replace(
        f"WITH c AS (SELECT * FROM api_calls WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body))",
        "WITH c AS (SELECT * FROM api_calls a SEMI JOIN (SELECT DISTINCT metric_code, variant FROM metric_catalog) k "
        f"USING (metric_code, variant) WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body) "
        "QUALIFY row_number() OVER (PARTITION BY market_id, endpoint, metric_code, variant, request_start, request_end "
        "ORDER BY requested_at DESC, call_id DESC) = 1)")
    skipped = "" if endpoint == "hourly" else ' WHERE entity_code IS NOT NULL AND "Date" IS NOT NULL'
    return f"""
WITH s AS (SELECT f.*, a.requested_at AS loaded_at
           FROM ({src}) f JOIN (SELECT DISTINCT call_id, requested_at FROM api_calls) a USING (call_id){skipped}),
u AS (SELECT market_id, metric_code, variant, entity_code, "Date", {values}, loaded_at, 1 AS t, 0 AS c, 0 AS o
      FROM ({current_sql(table)})
      UNION ALL
      SELECT market_id, metric_code, variant, entity_code, "Date", {values}, loaded_at, 0 AS t, call_id AS c, ordinal AS o
      FROM s)
SELECT market_id, metric_code, variant, entity_code, "Date", {values}, loaded_at FROM u
QUALIFY row_number() OVER (PARTITION BY market_id, metric_code, variant, entity_code, "Date"
                           ORDER BY loaded_at DESC, t DESC, c DESC, o DESC) = 1
"""


# The hourly store after upserting a refresh's responses, restated in SQL.
REFRESH_HOURLY_MERGE_SQL = _refresh_merge_sql("hourly", FLATTEN_HOURLY_RESPONSES_SQL, "hourly_series", hour_columns())

# The store of daily values after upserting a refresh's responses, restated in SQL.
REFRESH_DAILY_MERGE_SQL = _refresh_merge_sql("daily", FLATTEN_DAILY_RESPONSES_SQL, "daily_series", ["Value"])


# --- gaps ------------------------------------------------------------------------------------

REQUEST_DAYS = 30


def missing_requests(catalog: DataFrame, hourly: DataFrame, daily: DataFrame, days: int = REQUEST_DAYS) -> DataFrame:
    """The requests that fetch the days which each catalog series lacks in each market.

    The period is that of the market over both tables. A day is there if its series has any row. A
    row before and one after the period stand at the ends, so that each gap lies between two rows
    and a series without any lacks the whole period.
    """
    seen = hourly.select(F.lit("hourly").alias("endpoint"), MARKET, METRIC, VARIANT, DATE).union(
        daily.select(F.lit("daily"), MARKET, METRIC, VARIANT, DATE)).distinct()
    period = seen.groupBy(MARKET).agg(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    ends = F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias(DATE)
    series = catalog.select(F.col("granularity").alias("endpoint"), METRIC, VARIANT).distinct()
    expected = period.select(MARKET, "first", "last", F.explode(F.array(F.lit("hourly"), F.lit("daily"))).alias("endpoint")).join(series, "endpoint")
    key = ["endpoint", MARKET, METRIC, VARIANT]
    rows = seen.join(series, ["endpoint", METRIC, VARIANT], "left_semi").select(*key, DATE).union(expected.select(*key, ends))
    following = F.lead(DATE).over(Window.partitionBy(*key).orderBy(DATE))
    gaps = rows.select(*key, F.date_add(DATE, 1).alias("first_day"), F.date_sub(following, 1).alias("last_day")).where("first_day <= last_day")
    return cut_chunks(gaps, days=days).select(
        MARKET, METRIC, VARIANT, "endpoint", F.col("chunk_start").alias("request_start"), F.col("chunk_end").alias("request_end"))


def plan_refresh_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for the days that the stored series lack; :func:`voltframe.sources.api.fetch` sends them."""
    return missing_requests(_catalog(spark, root), read_table(spark, root, "hourly_series"), read_table(spark, root, "daily_series"))


PLAN_REFRESH_REQUESTS_SQL = f"""
WITH seen AS (SELECT DISTINCT 'hourly' AS endpoint, market_id, metric_code, variant, "Date" AS d FROM hourly_series
              UNION SELECT DISTINCT 'daily', market_id, metric_code, variant, "Date" FROM daily_series),
days AS (SELECT market_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM seen GROUP BY market_id),
series AS (SELECT DISTINCT granularity AS endpoint, metric_code, variant FROM metric_catalog WHERE granularity IN ('hourly', 'daily')),
lacking AS (SELECT * FROM (SELECT * FROM days CROSS JOIN series) ANTI JOIN seen USING (endpoint, market_id, metric_code, variant, d)),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY endpoint, market_id, metric_code, variant ORDER BY d) AS INTEGER) AS run FROM lacking),
parts AS (SELECT *, (row_number() OVER (PARTITION BY endpoint, market_id, metric_code, variant, run ORDER BY d) - 1) // {REQUEST_DAYS} AS part FROM runs)
SELECT market_id, metric_code, variant, endpoint, min(d) AS request_start, max(d) AS request_end
FROM parts GROUP BY market_id, metric_code, variant, endpoint, run, part
"""
