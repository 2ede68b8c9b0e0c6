"""Helpers shared by the streaming jobs: file-stream sources, draining runs and
idempotent per-batch outputs.

Every streaming job keeps its progress in a checkpoint folder, so a restarted
query resumes after the last committed micro-batch. Outputs written from
``foreachBatch`` are keyed by the batch id: a batch that is replayed after a
failure overwrites its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltframe.sources.store import is_folder, path_exists
from voltframe.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The stored table ``name`` under ``root`` read as a file stream (schema from the table).

    A table that is a folder of part files is streamed by its own path, so part files added later
    are new input. A table that is a single file is picked from its parent folder by name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def drain(writer, checkpoint: str) -> None:
    """Run a stream writer over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``folder/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All stored micro-batch outputs of ``folder`` (empty with ``schema`` before the first)."""
    return read_or_empty(spark, folder, schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` before it exists."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
