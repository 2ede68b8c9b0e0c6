"""A refresh's API responses brought into the stored series and on into the feature table.

The stores of one market system lie together in a folder: ``hourly``, ``daily`` and ``features``,
each with its staging copy, and the quarantined calls. Every step can be repeated: a rerun merges
the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.current import latest_rows
from voltframe.plans import extract
from voltframe.plans.features import FEATURE_TABLE_SQL, build_features, refresh_days, write_feature_table
from voltframe.schema import DATE, MARKET
from voltframe.session import root_tag, shared_path
from voltframe.sources import store
from voltframe.sources.tables import read_table


def create_stores(spark: SparkSession, folder: str, hourly: DataFrame, daily: DataFrame) -> None:
    """Build the three stores from raw series, replacing what ``folder`` holds."""
    for name in ("hourly", "daily", "features"):
        store.mark_applied(spark, f"{folder}/{name}_staging")
    store.write_store(latest_rows(hourly), f"{folder}/hourly")
    store.write_store(latest_rows(daily.select(*extract.DAILY_COLUMNS)), f"{folder}/daily")
    write_feature_table(build_features(hourly, daily), f"{folder}/features")


def apply_refresh(spark: SparkSession, folder: str, calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge the usable calls into the stores below ``folder`` and return the updated feature table.

    Only days that a response covers are computed anew, from all their stored rows. Calls that can't
    be used are kept in ``quarantined_calls`` with the reason.
    """
    extract.quarantine(calls).write.mode("overwrite").parquet(f"{folder}/quarantined_calls")
    dated = F.col(DATE).isNotNull()
    hourly_rows = extract.refresh_rows(calls, catalog).where(dated)
    daily_rows = extract.refresh_daily_rows(calls, catalog)
    hourly = extract.upsert_store(spark, f"{folder}/hourly", hourly_rows, f"{folder}/hourly_staging")
    daily = extract.upsert_daily_store(spark, f"{folder}/daily", daily_rows, f"{folder}/daily_staging")
    days = hourly_rows.select(MARKET, DATE).unionByName(daily_rows.select(MARKET, DATE)).distinct()
    days.write.mode("overwrite").parquet(f"{folder}/refreshed_days")
    return refresh_days(spark, f"{folder}/features", hourly, daily,
                        spark.read.parquet(f"{folder}/refreshed_days"), f"{folder}/features_staging")


def refresh_features_from_api(spark: SparkSession, root: str) -> DataFrame:
    """The feature table after a refresh: stores built from the raw series, then updated by its responses."""
    folder = shared_path(spark, root_tag(root), "refreshed")
    create_stores(spark, folder, read_table(spark, root, "hourly_series"), read_table(spark, root, "daily_series"))
    return apply_refresh(spark, folder, read_table(spark, root, "api_calls"), read_table(spark, root, "metric_catalog"))


# The feature table's own restatement, over the merged series in place of the raw ones.
REFRESH_FEATURES_FROM_API_SQL = f"""
WITH merged_hourly AS ({extract.REFRESH_HOURLY_MERGE_SQL}), merged_daily AS ({extract.REFRESH_DAILY_MERGE_SQL})
{FEATURE_TABLE_SQL.replace("FROM hourly_series", "FROM merged_hourly").replace("FROM daily_series", "FROM merged_daily")}
"""
