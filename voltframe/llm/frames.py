"""Helpers shared by the text operators: per-text columns, stored steps, shared files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltframe.session import shared_path

SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    SPAN: pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
}


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def add_from_text(docs: DataFrame, make: Callable[[], Callable[[list], Sequence]], fields: dict[str, str],
                  keep: Iterable[str], text: str = "text", rows: int = 256) -> DataFrame:
    """The ``keep`` columns of ``docs`` and new ``fields`` (name to type) computed from the text.

    ``make`` runs once per task and returns a function that turns a list of texts (a null stays
    None) into one column per field. Texts are handed over ``rows`` at a time, so a task holds
    few of them as Python strings. A field named like a kept column takes its place.
    """
    replaced = {name.lower() for name in fields}
    kept = [c for c in keep if c.lower() not in replaced]
    schema = StructType([docs.schema[c] for c in kept])
    for name, kind in fields.items():
        schema = schema.add(name, StructType.fromDDL(f"x {kind}")[0].dataType)
    types = [ARROW_TYPES[kind] for kind in fields.values()]
    names = schema.names
    source = docs.select(*map(column, kept), column(text).alias(free_name(docs.select(*map(column, kept)), "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = work(part.column(len(kept)).to_pylist())
                arrays = [a if isinstance(a, pa.Array) else pa.array(a, type=t) for a, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *arrays], names=names)

    return source.mapInArrow(run, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``keys`` into tables of about ``rows`` rows that split no key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        same = None
        for key in keys:
            equal = pc.equal(table[key], table[key][-1])
            same = equal if same is None else pc.and_(same, equal)
        first = pc.index(same, True).as_py()
        if first:
            yield table.slice(0, first)
        held = table.slice(first).combine_chunks().to_batches()
        count = table.num_rows - first
    if count:
        yield pa.Table.from_batches(held)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    This cuts the lineage with files that survive a lost executor, and gives later joins the
    true size of the table. ``options`` are those of the Parquet writer.
    """
    path = shared_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`stored`, but in buckets by ``key``, so that joins on it do not shuffle these rows.

    Spark knows buckets from its catalog only. The entry goes once the table is resolved; as its
    files have a path of their own, they stay.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(count, key).option("path", shared_path(spark, "llm", table)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder for files that tasks write themselves."""
    return shared_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)
