"""Validation of scoring requests.

A request body must be a JSON array; each element is a record with a ``Date``
(``yyyy-MM-dd``, optionally followed by ``T00:00:00``, a real calendar day)
and the fourteen model features, each a JSON number or a string holding a
decimal number. Extra fields are ignored. Every element yields a row with its
position, validity and the first failing check:

``body``           the body is not a JSON array (one row, position NULL)
``record``         the element is not an object
``date``           the date is missing, malformed or not a calendar day
``missing:NAME``   a feature is absent or null
``type:NAME``      a feature is neither a number nor numeric text

Parsing is done by Spark's JSON functions on the executors; a body is parsed
once into maps of field texts.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from voltframe.functions.numbers import DECIMAL_PATTERN
from voltframe.operators.flatten import STRICT_JSON, is_json
from voltframe.plans.sqlparts import DECIMAL_RE_SQL
from voltframe.schema import FEATURES, MARKET
from voltframe.sources.tables import read_table

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$"


RECORD_SCHEMA = "map<string,string>"


def map_day(m):
    """The record's Date as a DATE when it is valid text, else NULL."""
    text = m["Date"]
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def map_reason(m):
    """First failing check of a record parsed as a map of field texts; NULL when valid."""
    checks = [(m.isNull(), "record"), (map_day(m).isNull(), "date")]
    for f in FEATURES:
        checks.append((m[f].isNull(), f"missing:{f}"))
        checks.append((~m[f].rlike(DECIMAL_PATTERN), f"type:{f}"))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return reason


@F.pandas_udf(ArrayType(BooleanType()))
def _objects(bodies: pd.Series) -> pd.Series:
    """Which elements of a JSON array are objects."""
    return bodies.map(lambda body: None if body is None else [isinstance(x, dict) for x in json.loads(body)])


def record_maps(body: str) -> Column:
    """The elements of a JSON array as maps of field texts, null for those that are no object.

    NULL if the body as a whole is no JSON array. One parse gives the maps if all elements are
    objects. The parser rejects other arrays, and would take text that holds an object for one; for
    these few bodies the kinds of the elements are looked up first.
    """
    maps = F.from_json(body, f"array<{RECORD_SCHEMA}>", STRICT_JSON)
    is_array = F.col(body).rlike(r"^[ \t\r\n]*\[") & is_json(body)
    kinds = _objects(F.when(is_array & maps.isNull(), F.col(body)))
    mixed = F.zip_with(F.from_json(body, "array<string>", STRICT_JSON), kinds,
                       lambda text, is_object: F.when(is_object, F.from_json(text, RECORD_SCHEMA)))
    return F.when(is_array, F.coalesce(maps, mixed))


def request_stats(requests: DataFrame, keep: list[str]) -> DataFrame:
    """Per request, without exploding: ``bad_body`` (1 if not a JSON array), ``records``
    (array elements) and ``invalid`` (elements failing a record check)."""
    parsed = requests.select(*keep, record_maps("body").alias("_maps"))
    count = lambda items: F.coalesce(F.size(items), F.lit(0)).cast("long")
    is_array = F.col("_maps").isNotNull()
    return parsed.select(*keep, (~is_array).cast("long").alias("bad_body"),
                         F.when(is_array, count("_maps")).otherwise(0).alias("records"),
                         F.when(is_array, count(F.filter("_maps", lambda m: map_reason(m).isNotNull()))).otherwise(0).alias("invalid"))


def request_records(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: ``position``, ``valid``, ``reason``, ``Date`` and the typed features."""
    keep = keep or ["request_id", MARKET]
    parsed = requests.select(*keep, record_maps("body").alias("_maps"))
    parsed = parsed.select(*keep, F.col("_maps").isNotNull().alias("_ok"), F.posexplode_outer("_maps").alias("position", "_m"))
    # A body that is a JSON array with no element gives no record.
    parsed = parsed.where(~F.col("_ok") | F.col("position").isNotNull())
    reason = F.when(~F.col("_ok"), F.lit("body")).otherwise(map_reason(F.col("_m")))
    out = parsed.select(*keep, F.col("position").cast("int").alias("position"), reason.alias("reason"),
                        map_day(F.col("_m")).alias("_day"), *[F.col("_m")[f].alias(f"_{f}") for f in FEATURES])
    valid = F.col("reason").isNull()
    return out.select(*keep, "position", valid.alias("valid"), "reason",
                      F.when(valid, F.col("_day")).alias("Date"),
                      *[F.when(valid, F.col(f"_{f}").cast("double")).alias(f) for f in FEATURES])


def strict(records: DataFrame) -> DataFrame:
    """Rejects every record of a request that has any rejected record."""
    w = Window.partitionBy("request_id")
    bad = F.max((~F.col("valid")).cast("int")).over(w) > 0
    return records.select(
        *[c for c in records.columns if c not in ("valid", "reason", "Date", *FEATURES)],
        (F.col("valid") & ~bad).alias("valid"),
        F.when(F.col("valid") & bad, F.lit("request")).otherwise(F.col("reason")).alias("reason"),
        F.when(~bad, F.col("Date")).alias("Date"),
        *[F.when(~bad, F.col(f)).alias(f) for f in FEATURES])


def validate(requests: DataFrame, out_path: str, strict_mode: bool = False) -> DataFrame:
    """Validate request bodies and store the records in one pass, partitioned by validity:
    ``out_path/valid=true`` holds the valid records with their typed features and
    ``out_path/valid=false`` the rejects with their reasons. Returns the stored records."""
    records = request_records(requests)
    if strict_mode:
        records = strict(records)
    records.write.mode("overwrite").partitionBy("valid").parquet(out_path)
    stored = requests.sparkSession.read.parquet(out_path)
    return stored.withColumn("valid", F.col("valid").cast("boolean")).select(*records.columns)


def validate_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring request record with its validity and first failing check."""
    from voltframe.session import root_tag, shared_path

    records = validate(read_table(spark, root, "scoring_requests"),
                       shared_path(spark, root_tag(root), "validated_records"))
    return records.select("request_id", "position", MARKET, "valid", "reason", "Date")


def _feature_checks_sql() -> str:
    parts = []
    for f in FEATURES:
        parts.append(f"WHEN json_type(e, '$.{f}') IS NULL OR json_type(e, '$.{f}') = 'NULL' THEN 'missing:{f}'")
        parts.append(f"WHEN NOT (json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR "
                     f"(json_type(e, '$.{f}') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.{f}'), "
                     f"{DECIMAL_RE_SQL}))) THEN 'type:{f}'")
    return "\n".join(parts)


# Request validation restated in SQL over scoring_requests.
VALIDATE_SCORING_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, market_id, body,
                  CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END AS ok FROM scoring_requests),
e AS (SELECT request_id, market_id, CAST(NULL AS INTEGER) AS position, NULL::JSON AS e, FALSE AS ok FROM r WHERE NOT ok
      UNION ALL
      SELECT request_id, market_id, CAST(u.i AS INTEGER) AS position, json_extract(body, '$[' || u.i || ']') AS e, TRUE AS ok
      FROM (SELECT * FROM r WHERE ok) r,
           LATERAL (SELECT unnest(range(CAST(CASE WHEN r.ok THEN json_array_length(r.body) ELSE 0 END AS BIGINT))) AS i) u),
c AS (SELECT *, json_extract_string(e, '$.Date') AS dt FROM e),
v AS (SELECT request_id, position, market_id,
        CASE WHEN NOT ok THEN 'body'
             WHEN json_type(e) <> 'OBJECT' THEN 'record'
             WHEN json_type(e, '$.Date') IS DISTINCT FROM 'VARCHAR' AND json_type(e, '$.Date') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN 'date'
             WHEN NOT regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') OR TRY_CAST(substr(dt, 1, 10) AS DATE) IS NULL
                  THEN 'date'
             {_feature_checks_sql()}
        END AS reason, dt FROM c)
SELECT request_id, position, market_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(substr(dt, 1, 10) AS DATE) END AS "Date"
FROM v
"""


# Hourly per-market request counts, restated over the validation SQL.
REQUEST_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_SCORING_REQUESTS_SQL})
SELECT s.market_id, time_bucket(INTERVAL 1 HOUR, s.received_at) AS window_start, count(*) AS requests,
       CAST(coalesce(sum(x.bad), 0) AS BIGINT) AS bad_bodies, CAST(coalesce(sum(x.recs), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(x.inv), 0) AS BIGINT) AS invalid
FROM scoring_requests s LEFT JOIN (
  SELECT request_id, max(CASE WHEN reason = 'body' THEN 1 ELSE 0 END) AS bad,
         count(position) AS recs, count(position) FILTER (WHERE NOT valid) AS inv
  FROM v GROUP BY request_id) x USING (request_id)
GROUP BY ALL
"""
