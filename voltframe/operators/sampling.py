"""Exact-size, seeded, partition-independent sampling.

Rows are put in a pseudo-random order by :func:`seeded_rank_key` over their
identifying columns, with a distinct salt per use (index, split, folds,
sample) so the draws are independent of each other. :func:`seeded_index`
numbers each group's rows ``0..n-1`` in that order without a single-partition
sort: rows fall into 256 buckets by the leading bits of their key, bucket
sizes give running offsets (a small table of groups x 256 rows), and the index
is the bucket offset plus the row's rank inside its bucket. A large group is
thus spread over 256 tasks, and the result does not depend on how the input
is partitioned.

Sizes use exact integer arithmetic: ``ceil(3n/10)`` and ``round(3n/10)``
(half to even) never suffer from ``0.3 * n`` being slightly off in binary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.hashing import seeded_rank_key

BUCKET_BITS = 8


def seeded_index(df: DataFrame, group: list[str], key: list[str], seed: int, salt: str,
                 index_col: str = "idx", size_col: str | None = None) -> DataFrame:
    """Adds ``index_col``: 0..n-1 within each group in seeded order; optionally ``size_col`` = n."""
    h = seeded_rank_key(seed, salt, *group, *key)
    shift = 32 - BUCKET_BITS
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_b") if group else Window.orderBy("_b")
    whole = Window.partitionBy(*group) if group else Window.partitionBy()
    offsets = counts.select(*group, "_b", (F.sum("_c").over(w) - F.col("_c")).alias("_off"),
                            F.sum("_c").over(whole).alias("_n"))
    joined = keyed.join(offsets, [*group, "_b"])
    rank = Window.partitionBy(*group, "_b").orderBy("_h", *key)
    out = joined.withColumn(index_col, F.col("_off") + F.row_number().over(rank) - 1)
    temp = ["_h", "_b", "_off", "_n"]
    if size_col:
        out = out.withColumn(size_col, F.col("_n"))
        temp = [t for t in temp if t != size_col]
    return out.drop(*[t for t in temp if t != index_col])


def ceil_fraction(n: Column, num: int = 3, den: int = 10) -> Column:
    """ceil(n * num / den) in integer arithmetic."""
    return F.floor((n * num + (den - 1)) / den).cast("bigint")


def round_half_even_fraction(n: Column, num: int = 3, den: int = 10) -> Column:
    """round(n * num / den), halves to even, in integer arithmetic."""
    q = F.floor(n * num / den).cast("bigint")
    r = (n * num) - q * den
    return (F.when(r * 2 > den, q + 1).when(r * 2 < den, q)
            .otherwise(q + F.pmod(q, F.lit(2)))).cast("bigint")


def split_holdout(df: DataFrame, group: list[str], key: list[str], seed: int = 42,
                  test_num: int = 3, test_den: int = 10) -> DataFrame:
    """Adds ``split``: exactly ceil(n * test_num / test_den) 'test' rows per group, the rest 'train'."""
    idx = seeded_index(df, group, key, seed, "split", "_i", "_n")
    test = F.col("_i") < ceil_fraction(F.col("_n"), test_num, test_den)
    return idx.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_i", "_n")


def assign_folds(df: DataFrame, group: list[str], key: list[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` 0..k-1; sizes differ by at most one, the first n mod k folds larger."""
    idx = seeded_index(df, group, key, seed, "fold", "_i")
    return idx.withColumn("fold", F.pmod(F.col("_i"), F.lit(k)).cast("int")).drop("_i")


def sample_batches(df: DataFrame, group: list[str], key: list[str], seed: int = 42,
                   num: int = 3, den: int = 10, batch_size: int = 100) -> DataFrame:
    """Exactly round(n * num / den) rows per group without replacement, numbered into
    1-based ``batch`` es of ``batch_size`` in seeded order (the last one short)."""
    idx = seeded_index(df, group, key, seed, "sample", "_i", "_n")
    kept = idx.where(F.col("_i") < round_half_even_fraction(F.col("_n"), num, den))
    return kept.withColumn("batch", (F.floor(F.col("_i") / batch_size) + 1).cast("bigint")) \
        .drop("_i", "_n")


def rank_key_sql(seed: int, salt: str, cols: list[str]) -> str:
    """The SQL form of :func:`seeded_rank_key` for the restated queries."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', '{salt}', {parts})), 1, 8)) AS BIGINT)"
