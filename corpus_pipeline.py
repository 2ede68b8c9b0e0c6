"""From raw documents to token ids: the corpus preparation as five stages.

Each stage takes the documents that the one before kept. Its result is written as Parquet and read
again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.llm.contamination import drop_contaminated
from voltframe.llm.frames import stored
from voltframe.llm.pieces import add_token_ids
from voltframe.llm.quality import keep_good_documents
from voltframe.llm.secrets import redact_secrets
from voltframe.llm.simhash import keep_one_of_each_group
from voltframe.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep, with cutoffs certified on the table ``labels``."""
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without those that are benchmark text to a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced in their texts."""
    return redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return add_token_ids(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
