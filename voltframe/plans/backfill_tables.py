"""Typed raw tables from API responses: one flat table per series or list, ready to query."""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.numbers import DECIMAL_PATTERN, ISO_DATE_PATTERN, ISO_TIMESTAMP_PATTERN, parse_decimal
from voltframe.operators.columns import coerce_columns
from voltframe.operators.flatten import ENTITY_ARRAYS
from voltframe.plans.extract import quarantine, responses
from voltframe.schema import MARKET, METRIC, VARIANT
from voltframe.session import root_tag, shared_path
from voltframe.sources.store import path_exists
from voltframe.sources.tables import read_table

TABLE = ["endpoint", METRIC, VARIANT]
RECORD_SCHEMA = f"{MARKET} string, endpoint string, {METRIC} string, {VARIANT} int, fields map<string,string>"
TABLE_PARALLELISM = 8


def flat_fields(record: dict, separator: str, prefix: str = "") -> Iterator[tuple[str, str | None]]:
    """The fields of a JSON object with nested names joined, and their values as text."""
    for name, value in record.items():
        if isinstance(value, dict):
            yield from flat_fields(value, separator, f"{prefix}{name}{separator}")
        else:
            yield prefix + name, value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def flat_records(body: str, endpoint: str) -> Iterator[dict[str, str | None]]:
    """Each record of a response body; numbers keep their digits, and the item's own field is added."""
    entities, parent = ENTITY_ARRAYS[endpoint]
    content = json.loads(body, parse_float=str, parse_int=str)
    items = content.get("Items") if isinstance(content, dict) else None
    for item in items if isinstance(items, list) else []:
        found = item.get(entities) if isinstance(item, dict) else None
        for record in found if isinstance(found, list) else []:
            if isinstance(record, dict):
                fields = dict(flat_fields(record, "." if endpoint == "list" else "_"))
                yield fields | ({parent: item.get(parent)} if parent else {})


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for market, endpoint, metric, variant, body in zip(*(c.to_pylist() for c in batch.columns)):
            rows = [list(fields.items()) for fields in flat_records(body, endpoint)]
            same = lambda value, kind: pa.array([value] * len(rows), kind)
            yield pa.RecordBatch.from_arrays(
                [same(market, pa.string()), same(endpoint, pa.string()), same(metric, pa.string()), same(variant, pa.int32()),
                 pa.array(rows, pa.map_(pa.string(), pa.string()))], names=[MARKET, *TABLE, "fields"])


def column_types(records: DataFrame) -> DataFrame:
    """Per table and column: the type that all present values share, the rows, those without a value, and a total of numbers."""
    sizes = records.groupBy(*TABLE).agg(F.count(F.lit(1)).alias("rows"))
    columns = records.select(*TABLE, F.explode(F.map_concat("fields", F.create_map(F.lit(MARKET), MARKET))).alias("column_name", "value"))
    text = F.trim("value")
    filled = F.count_if(text != "")
    fits = {"date": text.rlike(ISO_DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
            "timestamp": text.rlike(ISO_TIMESTAMP_PATTERN) & text.try_cast("timestamp").isNotNull(), "double": text.rlike(DECIMAL_PATTERN)}
    kind = F.when(filled == 0, "string")
    for name, fit in fits.items():
        kind = kind.when(F.count_if((text != "") & fit) == filled, name)
    found = columns.groupBy(*TABLE, "column_name").agg(kind.otherwise("string").alias("column_type"), filled.alias("filled"), F.sum(parse_decimal("value")).alias("total"))
    return found.join(sizes, TABLE).select(
        *TABLE, "column_name", "column_type", "rows", (F.col("rows") - F.col("filled")).alias("missing"),
        F.when(F.col("column_type") == "double", F.col("total")).alias("total"))


def load_responses(calls: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Write one typed table per endpoint, metric and variant under ``folder/tables`` and report its columns.

    Each request counts once, by its latest usable response. Requests unknown to the catalog go to
    ``folder/unknown`` and unusable calls to ``folder/quarantine``. A table whose responses hold no
    records any more is emptied.
    """
    spark = calls.sparkSession
    usable = responses(calls)
    known = catalog.select(METRIC, VARIANT).distinct()
    listed = F.col("endpoint") == "list"
    usable.where(~listed).join(known, [METRIC, VARIANT], "left_anti").drop("body").write.mode("overwrite").parquet(f"{folder}/unknown")
    quarantine(calls).write.mode("overwrite").parquet(f"{folder}/quarantine")
    accepted = usable.where(listed).unionByName(usable.where(~listed).join(known, [METRIC, VARIANT], "left_semi").select(usable.columns))
    accepted.select(MARKET, *TABLE, "body").mapInArrow(_flatten, RECORD_SCHEMA).write.mode("overwrite").partitionBy(*TABLE).parquet(f"{folder}/records")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records")
    column_types(records).write.mode("overwrite").parquet(f"{folder}/columns")
    report = spark.read.parquet(f"{folder}/columns")

    tables: dict[tuple, dict[str, str]] = {tuple(r): {} for r in accepted.select(*TABLE).distinct().collect()}
    for r in report.collect():  # bounded by the catalog and the fields of a record
        tables[r.endpoint, r[METRIC], r[VARIANT]][r.column_name] = r.column_type

    def write(table: tuple[tuple, dict[str, str]]) -> None:
        (endpoint, metric, variant), types = table
        path = f"{folder}/tables/{endpoint}_{metric}_{variant}"
        if types:
            own = records.where((F.col("endpoint") == endpoint) & (F.col(METRIC) == metric) & (F.col(VARIANT) == variant))
            names = [MARKET, *sorted(types.keys() - {MARKET})]
            flat = own.select(MARKET, *[F.col("fields")[name].alias(name) for name in names[1:]])
            coerce_columns(flat, types | {MARKET: "text"}).write.mode("overwrite").parquet(path)
        elif path_exists(spark, path):
            spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=TABLE_PARALLELISM) as pool:
        list(pool.map(write, tables.items()))
    return report


def load_backfill_tables(spark: SparkSession, root: str) -> DataFrame:
    """The recorded responses of a refresh as typed tables; one row per table and column."""
    return load_responses(read_table(spark, root, "api_calls"), read_table(spark, root, "metric_catalog"),
                          shared_path(spark, root_tag(root), "backfill_tables"))
