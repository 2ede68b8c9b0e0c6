"""What a chain of text filters removes in each possible order, and which of them overlap.

A byte transducer measures every text: a table gives, for the state (inside or outside a word) and
the next byte of UTF-8, what to count there. The state only depends on the byte before, so one
lookup handles all bytes at once. The word spans that it marks go into a hash table in which equal
hashes are verified byte by byte. Only counts per combination of failed filters remain then, and
all orders are derived from those.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import add_from_text, column, stored
from voltframe.sources.tables import read_table

MIN_WORDS = 50
#: In percent: the least share of distinct words, and the largest share of capitals.
MIN_DISTINCT = 65
MAX_CAPITALS = 5
SYMBOLS = b"#$%&*|"

#: What the transducer reports at a byte.
WORD_STARTS, WORD_ENDS, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _output(inside: bool, byte: int) -> int:
    return (WORD_STARTS * bool(IN_WORD[byte] and not inside) | WORD_ENDS * bool(inside and not IN_WORD[byte])
            | CODE_POINT * (not 0x80 <= byte < 0xC0) | CAPITAL * (65 <= byte <= 90) | SYMBOL * (byte in SYMBOLS))


#: By state and byte; the first 256 entries are for bytes outside a word.
OUTPUT = np.array([_output(inside, byte) for inside in (False, True) for byte in range(256)], np.uint8)

COUNTS = {"n_words": "bigint", "n_distinct": "bigint", "n_code_points": "bigint", "n_capitals": "bigint", "n_symbols": "bigint"}
#: Words of more bytes are hashed and compared one by one, shorter ones all at once.
LONG_WORD = 64
MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordTable:
    """A hash table of word spans; every span counts as a word of its ``owner`` (a text's number)."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        self.data, self.starts, self.sizes, self.owner = data, starts, ends - starts, owner
        padded = data + bytes(8)
        self.eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each place on
        self.hashes = self._hashed()

    def _part(self, words: np.ndarray, at: int) -> np.ndarray:
        """Up to eight bytes of each word from ``at`` on; the words must be longer than ``at``."""
        return self.eight[self.starts[words] + at] & MASKS[np.minimum(self.sizes[words] - at, 8)]

    def _word(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.starts[k] + self.sizes[k]]

    def _hashed(self) -> np.ndarray:
        hashes = (self.owner.astype(np.uint64) << np.uint64(32)) ^ self.sizes.astype(np.uint64)
        words = np.flatnonzero(self.sizes <= LONG_WORD)
        at = 0
        while len(words):
            mixed = (hashes[words] ^ self._part(words, at)) * MULTIPLIER
            hashes[words] = mixed ^ mixed >> np.uint64(29)
            at += 8
            words = words[self.sizes[words] > at]
        for k in np.flatnonzero(self.sizes > LONG_WORD):
            hashes[k] ^= np.uint64(xxhash.xxh3_64_intdigest(self._word(k)))
        return hashes * MULTIPLIER

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the words are the same; bytes are compared where the hashes agree."""
        same = (self.hashes[left] == self.hashes[right]) & (self.owner[left] == self.owner[right]) & (self.sizes[left] == self.sizes[right])
        rest = np.flatnonzero(same & (left != right))
        for k in rest[self.sizes[left[rest]] > LONG_WORD]:
            same[k] = self._word(left[k]) == self._word(right[k])
        rest = rest[self.sizes[left[rest]] <= LONG_WORD]
        at = 0
        while len(rest):
            same[rest] &= self._part(left[rest], at) == self._part(right[rest], at)
            at += 8
            rest = rest[same[rest] & (self.sizes[left[rest]] > at)]
        return same

    def first_uses(self) -> np.ndarray:
        """One span of each distinct word. Each round, all words that are left try their next slot."""
        bits = max(4, (2 * len(self.starts)).bit_length())
        slots = np.full(1 << bits, -1, np.int64)
        left = np.arange(len(self.starts))
        slot = (self.hashes >> np.uint64(64 - bits)).astype(np.int64)
        while len(left):
            free = slots[slot] < 0
            slots[slot[free]] = left[free]  # of several words for a slot the last one gets it
            settled = self._equal(left, slots[slot])
            left, slot = left[~settled], (slot[~settled] + 1) & ((1 << bits) - 1)
        return slots[slots >= 0]


def measure_texts(texts: list[str | None]) -> list[np.ndarray]:
    """The figures of ``COUNTS`` for each text; all 0 for null."""
    parts = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    data = b"".join(parts)
    raw = np.frombuffer(data, np.uint8)
    state = np.zeros(len(raw), np.uint16)
    state[1:] = IN_WORD[raw[:-1]]
    output = OUTPUT[(state << 8) + raw]
    edges = np.cumsum([0, *map(len, parts)])
    starts, ends = np.flatnonzero(output & WORD_STARTS), np.flatnonzero(output & WORD_ENDS)
    owner = np.searchsorted(edges, starts, "right") - 1
    count = lambda bit: np.add.reduceat((output & bit) != 0, edges[:-1], dtype=np.int64)
    distinct = owner[WordTable(data, starts, ends, owner).first_uses()]
    return [np.bincount(owner, minlength=len(texts)), np.bincount(distinct, minlength=len(texts)),
            count(CODE_POINT) - 1, count(CAPITAL), count(SYMBOL)]


def measured_filters() -> dict[str, Column]:
    """The filters by letter, as conditions on the columns of ``COUNTS`` under which a text fails."""
    return {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MAX_CAPITALS * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
    }


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, one bit per filter, for each row of ``docs``.

    To the four measured filters comes one for copies, with the highest bit: a text fails it if a
    smaller ``doc_id`` has the same one. Nulls have no order, so a row without an id neither fails
    it nor makes another fail. Copies are found by SHA-256 digests: the smallest id of each digest
    is stored and joined on both columns, so a text with many copies burdens no single task.
    """
    rows = docs.select("doc_id", F.coalesce(column(part).cast("string"), F.lit("")).alias("part"), "text",
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    counted = add_from_text(rows, lambda: measure_texts, COUNTS, ["doc_id", "part", "digest"])
    bits = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(measured_filters().values()))
    counted = stored(counted.select("doc_id", "part", "digest", bits.alias("failed")), "filter-bits")
    first = (counted.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << len(measured_filters())).otherwise(0)
    return counted.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def order_effects(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """The effects of each step of each order of ``filters``, for one part.

    ``counts`` has ``failed`` (bit i for filter i) and the number of documents that failed exactly
    these (``n``), with those labelled good and toxic.
    """
    size = 1 << len(filters)
    n, good, toxic = (np.bincount(counts["failed"], counts[x], size).astype(np.int64) for x in ("n", "good", "toxic"))
    orders = list(permutations(range(len(filters))))
    own = 1 << np.array(orders)
    before = np.cumsum(own, axis=1) - own
    own, before = own.ravel()[:, None], before.ravel()[:, None]
    sets = np.arange(size)
    fails, gone = (sets & own) > 0, (sets & before) > 0
    removed = (fails & ~gone) @ n
    place = np.array(orders).ravel()
    shares = np.zeros(len(filters), np.int64)
    np.add.at(shares, place, removed)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in o) for o in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
        "kept": (~fails & ~gone) @ n, "removed": removed, "redundant": (fails & gone) @ n, "unique_fails": (sets == own) @ n,
        "good_lost": (fails & ~gone) @ good, "toxic_lost": (fails & ~gone) @ toxic,
        "shapley": shares[place],
    })


def audit_filters(failed: DataFrame, labels: DataFrame, filters: Iterable[str]) -> DataFrame:
    """The effects of every order of ``filters`` within each part of ``failed``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document labelled more than once is
    good or toxic if any of its labels says so. Each part is reduced to one row per combination of
    failed filters before its orders are worked out.
    """
    letters = "".join(filters)
    known = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    counts = (failed.join(known, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def effects(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return order_effects(group, letters).assign(part=key[0])

    return counts.groupBy("part").applyInPandas(effects, (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """For each source, order of the five filters and step: the documents kept, removed and lost there.

    A null text counts as empty and a null source as an empty string. Repeated rows count each; no
    rows give no result.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return audit_filters(failed_filters(docs, "source"), read_table(spark, root, "labels"), "ABCDE")
