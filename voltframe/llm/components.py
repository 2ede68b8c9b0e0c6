"""Connected components of a link table, as repeated joins over stored steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.frames import stored


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For the nodes 0 .. n-1, the smallest node reachable over the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        if np.array_equal(root, before):
            return root


def _lowest(links: DataFrame) -> DataFrame:
    """Per node the smallest node linked to it. It is stored, so that the join with it shuffles
    both sides and adaptive execution can split a node that holds many links."""
    return stored(links.groupBy("node").agg(F.min("to").alias("low")), "lowest")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all linked nodes.

    ``links`` has bigint columns ``node`` and ``to`` in any direction; nulls and self links are
    ignored. Each pass hangs every node's neighbours under the lowest of them, first the larger
    ones, then the smaller ones, until each component is a star around its smallest node. The
    number of passes grows with the logarithm of the longest chain.
    """
    now = stored(links.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
                 .where("node <> to").distinct(), "links")
    state = None
    while True:
        check = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if check == state or not check[0]:
            return now.select("node", F.col("to").alias("root")).union(
                now.select("to", "to").distinct())
        state = check
        both = now.union(now.select("to", "node"))
        larger = (both.join(_lowest(both), "node").where("to > node")
                  .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        larger = stored(larger, "links")
        lowest = _lowest(larger)
        smaller = (larger.join(lowest, "node").where("to <> low")
                   .select(F.col("to").alias("node"), F.col("low").alias("to")))
        now = stored(smaller.union(lowest).distinct(), "links")
