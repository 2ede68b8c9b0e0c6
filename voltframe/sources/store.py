"""The partitioned store of current hourly rows, updated by upserts.

Rows are stored partitioned by metric and calendar month of their day. An
upsert rewrites only the partitions its rows fall in: a refresh of the last
weeks rewrites those months, not the series' whole history. Markets are not a
partition level (a refresh touches every market, and markets times metrics
times months would make far too many folders); instead each write is
clustered by metric, month and market, so a folder holds about one file per
market. The
merged partitions are first written to a staging folder and then replace the
store's partitions (dynamic partition overwrite), so the store is never read
and overwritten by the same plan. A stop while partitions are being replaced
can leave the store without some of them, but the staging copy is complete by
then: every upsert first finishes a replacement that was left unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.schema import DATE, MARKET, METRIC

PARTITIONS = [METRIC, "month"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(DATE, "month"))


def _clustered(df: DataFrame) -> DataFrame:
    """Rows of one market's metric-month brought to one task, so a partition folder gets
    one file per market (a market's metric-month is bounded by its entities and 31 days)."""
    return df.repartition(*PARTITIONS, MARKET)


def write_store(rows: DataFrame, path: str) -> None:
    """Replace the whole store at ``path`` with ``rows``."""
    _clustered(_with_month(rows)).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the path is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_store(spark: SparkSession, path: str, columns: list[str], empty_schema=None) -> DataFrame:
    """The store's rows with ``columns`` (empty with ``empty_schema`` before the first write).

    Columns of the schema that an older store lacks are null.
    """
    if path_exists(spark, path):
        reader = spark.read.schema(empty_schema) if empty_schema is not None else spark.read
        return reader.parquet(path).select(*columns)
    if empty_schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], empty_schema).select(*columns)


def mark_applied(spark: SparkSession, staging: str) -> None:
    """Note that the staging copy, if there is one, must not be applied again."""
    if path_exists(spark, staging):
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/_APPLIED")
        place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, True).close()


def _apply(spark: SparkSession, path: str, staging: str, partitions: list[str], cluster: list[str]) -> None:
    staged = spark.read.parquet(staging)
    (staged.repartition(*cluster) if cluster else staged).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
    mark_applied(spark, staging)


def finish_replacement(spark: SparkSession, path: str, staging: str, partitions: list[str],
                       cluster: list[str] | None = None) -> None:
    """Apply a complete staging copy that a stopped run had not fully applied."""
    if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}/_APPLIED"):
        _apply(spark, path, staging, partitions, cluster or [])


def replace_partitions(rows: DataFrame, path: str, staging: str, partitions: list[str],
                       cluster: list[str] | None = None) -> None:
    """Replace the partitions of ``path`` that ``rows`` fall in, by way of a complete staging copy."""
    rows.write.mode("overwrite").parquet(staging)
    _apply(rows.sparkSession, path, staging, partitions, cluster or [])


def upsert(spark: SparkSession, path: str, rows: DataFrame, merge, columns: list[str],
           staging: str, empty_schema=None) -> DataFrame:
    """Merge ``rows`` into the partitions of the store they touch.

    ``merge(target, rows)`` returns the merged rows of the touched partitions. A missing store
    counts as empty if ``empty_schema`` is given; a store that can't be read is an error.
    Returns the (metric, month) partitions that were rewritten.
    """
    cluster = [*PARTITIONS, MARKET]
    finish_replacement(spark, path, staging, PARTITIONS, cluster)
    incoming = _with_month(rows)
    touched = incoming.select(*PARTITIONS).distinct()
    target = _with_month(read_store(spark, path, columns, empty_schema)).join(
        touched, PARTITIONS, "left_semi").select(*columns)
    replace_partitions(_with_month(merge(target, incoming.drop("month"))), path, staging, PARTITIONS, cluster)
    return touched
