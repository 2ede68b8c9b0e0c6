"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``, or a table or view of Spark's catalog. Reads are lazy:
filters and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "metric_catalog",
    "hourly_series",
    "daily_series",
    "api_calls",
    "entity_list",
    "scoring_requests",
    "prediction_log",
    "training_runs",
    "fold_scores",
)


def table_path(root: str, name: str) -> str:
    """Path of the table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``, or that of a catalog database if ``root`` is ``catalog:<database>``."""
    if root.startswith("catalog:"):
        return spark.table(f"{root.removeprefix('catalog:')}.{name}")
    return spark.read.parquet(table_path(root, name))
