"""Flattening of series API response bodies into typed rows.

A response body is ``{"Items": [...]}``; each item carries a parent field
(``Date`` for hourly and daily series, ``Code`` for annual ones, none for
lists) and an array of entity records ``{"Id": .., "Values": {...}}``. Records
of all items are flattened in document order; ``ordinal`` is a record's
position among all records of its call. ``Values`` is read as a map of text so
that quoted and unquoted numbers both arrive as their literal text.

Everything runs as JVM expressions (``from_json``, higher-order ``transform``,
``posexplode``); no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.functions.numbers import parse_decimal
from voltframe.schema import hour_columns

ENTITY_ARRAYS = {
    "hourly": ("HourlyEntities", "Date"),
    "daily": ("DailyEntities", "Date"),
    "annual": ("AnnualEntities", "Code"),
    "list": ("ListEntities", None),
}


#: Options under which Spark's parser takes standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: str | Column = "body") -> Column:
    """True when the whole text is one JSON document.

    The parser ignores what follows a complete array. So the text must parse as the only element
    of an array, and as the first of two: text that closes the array early fails one of these.
    """
    c = F.col(body) if isinstance(body, str) else body
    size = lambda end: F.size(F.from_json(F.concat(F.lit("["), c, F.lit(end)), "array<string>", STRICT_JSON))
    return F.coalesce((size("]") == 1) & (size(",0]") == 2), F.lit(False))


def items_schema(endpoint: str) -> str:
    """The ``from_json`` schema of a response body of ``endpoint``."""
    array, parent = ENTITY_ARRAYS[endpoint]
    record = "array<struct<Id: string, Values: map<string, string>>>"
    parent_field = f"`{parent}`: string, " if parent else ""
    return f"struct<Items: array<struct<{parent_field}`{array}`: {record}>>>"


def records(calls: DataFrame, endpoint: str, body: str = "body") -> DataFrame:
    """One row per entity record: the call's columns plus ``ordinal``, ``parent``,
    ``entity_id`` and the ``Values`` map. Bodies that do not parse give no rows."""
    array, parent = ENTITY_ARRAYS[endpoint]
    parsed = F.from_json(F.col(body), items_schema(endpoint))
    parent_expr = (lambda it: it[parent]) if parent else (lambda it: F.lit(None).cast("string"))
    flat = F.flatten(F.transform(
        F.coalesce(parsed["Items"], F.array()),
        lambda it: F.transform(
            F.coalesce(it[array], F.array()),
            lambda e: F.struct(parent_expr(it).alias("parent"), e["Id"].alias("Id"),
                               e["Values"].alias("Values")))))
    keep = [c for c in calls.columns if c != body]
    exploded = calls.where(is_json(body)).select(*keep, F.posexplode(flat).alias("ordinal", "_r"))
    return exploded.select(*keep, F.col("ordinal").cast("int").alias("ordinal"),
                           F.col("_r.parent").alias("parent"), F.col("_r.Id").alias("entity_id"),
                           F.col("_r.Values").alias("Values"))


def hourly_rows(calls: DataFrame) -> DataFrame:
    """Hourly records with ``Date``, ``entity_code`` and 24 numeric slots."""
    r = records(calls, "hourly")
    slots = [parse_decimal(F.col("Values")[f"Hour{h:02d}"]).alias(c)
             for h, c in enumerate(hour_columns(), start=1)]
    keep = [c for c in r.columns if c not in ("parent", "Values", "entity_id")]
    return r.select(*keep, F.try_to_date(F.col("parent"), "yyyy-MM-dd").alias("Date"), "entity_id",
                    F.col("Values")["code"].alias("entity_code"), *slots)


def daily_rows(calls: DataFrame) -> DataFrame:
    """Daily records with ``Date``, ``entity_code`` and ``Value`` as exact text."""
    r = records(calls, "daily")
    keep = [c for c in r.columns if c not in ("parent", "Values", "entity_id")]
    return r.select(*keep, F.try_to_date(F.col("parent"), "yyyy-MM-dd").alias("Date"), "entity_id",
                    F.col("Values")["code"].alias("entity_code"), F.col("Values")["Value"].alias("Value"))


def annual_rows(calls: DataFrame) -> DataFrame:
    """Annual records with the item's ``Code`` kept as text."""
    r = records(calls, "annual")
    keep = [c for c in r.columns if c not in ("parent", "Values", "entity_id")]
    return r.select(*keep, F.col("parent").alias("Code"), "entity_id",
                    F.col("Values")["code"].alias("entity_code"), F.col("Values")["Value"].alias("Value"))


def list_rows(calls: DataFrame, fields=("Code", "Name", "Type"), sep: str = "_") -> DataFrame:
    """List records: ``Id`` and one column per ``Values`` field, nested names joined by ``sep``."""
    r = records(calls, "list")
    keep = [c for c in r.columns if c not in ("parent", "Values", "entity_id")]
    return r.select(*keep, F.col("entity_id").alias("Id"),
                    *[F.col("Values")[f].alias(f"Values{sep}{f}") for f in fields])
