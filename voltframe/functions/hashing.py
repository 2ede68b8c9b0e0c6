"""Seeded, partition-independent pseudo-random ordering.

Every row gets a key computed only from a seed, a salt and its own identifying
columns, so the order it induces is the same however the data is partitioned
and whichever engine computes it: the first 8 hex digits of
``md5("<seed>:<salt>:<key>")`` read as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_rank_key(seed: int, salt: str, *cols: str | Column) -> Column:
    """A BIGINT in [0, 2^32) that shuffles rows reproducibly for a seed and salt."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("")) for c in cols]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
