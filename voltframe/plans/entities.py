"""The entity dimension: the latest snapshot of every listed plant, agent, river and reservoir."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from voltframe.operators.current import latest_rows
from voltframe.schema import MARKET
from voltframe.session import root_tag, shared_path
from voltframe.sources.tables import read_table

ENTITY_KEY = ["list_name", MARKET, "code"]


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark has no built-in normalization form."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalize_name(col: str = "name"):
    """Trimmed, inner blank runs collapsed, NFC-composed and upper-cased; accents kept."""
    collapsed = F.regexp_replace(F.trim(F.col(col)), " +", " ")
    return F.upper(nfc(collapsed))


def current_entities(entity_list: DataFrame) -> DataFrame:
    """Latest snapshot per (list_name, market_id, code) with the count of snapshots seen."""
    cols = ["name", "entity_type", "fuel", "capacity_mw", "parent_code", "listed_on"]
    latest = latest_rows(entity_list.select(*ENTITY_KEY, *cols), key=ENTITY_KEY,
                         order_col="listed_on", versions=True)
    return latest.select(*ENTITY_KEY, normalize_name().alias("name_norm"), "entity_type", "fuel",
                         "capacity_mw", "parent_code", "listed_on",
                         F.col("versions").cast("int").alias("snapshots"))


def current_entity_list(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the entity dimension table."""
    path = shared_path(spark, root_tag(root), "entity_dimension")
    current_entities(read_table(spark, root, "entity_list")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CURRENT_ENTITY_LIST_SQL = """
SELECT list_name, market_id, code, upper(nfc_normalize(regexp_replace(trim(name), ' +', ' ', 'g'))) AS name_norm,
       entity_type, fuel, capacity_mw, parent_code, listed_on,
       CAST(count(DISTINCT listed_on) OVER (PARTITION BY list_name, market_id, code) AS INTEGER) AS snapshots
FROM entity_list
QUALIFY row_number() OVER (PARTITION BY list_name, market_id, code ORDER BY listed_on DESC) = 1
"""
