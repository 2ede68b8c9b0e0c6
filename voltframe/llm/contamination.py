"""Benchmark passages in training texts.

The distinct word windows of the benchmark form a hash table that is broadcast in blocks of
bounded size. A scan numbers the words of each text by the block's vocabulary, hashes all word
windows at once, looks up those whose hash the block holds, and compares the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import add_from_text, column, free_name, stored
from voltframe.sources.tables import read_table

WINDOW_WORDS = 13
#: Benchmark words in one broadcast block (about 200 MB as Python objects). Larger benchmarks
#: take several scans of the texts.
BLOCK_WORDS = 1_000_000
#: A text is contaminated if at least one word in so many is part of a benchmark window.
ONE_IN = 20

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of other scripts, and blanks the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FOUND = {"n_words": "bigint", "hits": "array<int>", "items": "array<string>"}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Windows:
    """The word windows of some benchmark items, for finding them in texts."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], size: int = WINDOW_WORDS):
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words), 1)}
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        for item, words in items:
            seq = self._number(words)
            for at in range(max(1, len(seq) - size + 1) if words else 0):
                self.items[seq[at:at + size].tobytes()].add(item)
        by_length = defaultdict(list)
        for window in self.items:
            by_length[len(window) // 4].append(np.frombuffer(window, np.int32))
        self.hashes = {n: np.unique(self._hash(np.array(rows).T)) for n, rows in by_length.items()}

    def _number(self, words: list[bytes]) -> np.ndarray:
        get = self.ids.get
        return np.fromiter([get(w, 0) for w in words], np.int32, len(words))

    @staticmethod
    def _hash(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for column_ in columns:
            total = (total + column_.astype(np.uint64)) * MULTIPLIER
            total ^= total >> np.uint64(29)
        return total

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """The places of words inside a benchmark window, and the items that have such windows."""
        seq, items = self._number(words), set()
        hit = np.zeros(len(seq) + 1, np.int32)
        gaps = np.cumsum(np.r_[0, seq == 0])
        for n, known in self.hashes.items():
            at = np.flatnonzero(gaps[n:] == gaps[:-n]) if len(seq) >= n else gaps[:0]
            if not len(at):
                continue
            hashes = self._hash([seq[at + k] for k in range(n)])
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in at[known[place] == hashes]:
                if owners := self.items.get(seq[start:start + n].tobytes()):
                    items |= owners
                    hit[start] += 1
                    hit[start + n] -= 1
        return np.flatnonzero(np.cumsum(hit[:-1])).astype(np.int32), items


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Windows]:
    """The benchmark's windows in blocks of bounded size, one empty block if it has no words."""
    block, size = [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        block.append((item, split_words(text)))
        size += len(block[-1][1])
        if size >= block_words:
            yield Windows(block)
            block, size = [], 0
    yield Windows(block)


def scan(docs: DataFrame, benchmark: DataFrame, keep: list[str], block_words: int = BLOCK_WORDS) -> tuple[DataFrame, dict[str, str]]:
    """The ``keep`` columns of ``docs`` with the columns of ``FOUND``, and the names those got.

    ``hits`` has the places of words inside a window, ``items`` the sorted ids of the items found.
    The words of a benchmark item without an id count as hits, but it is not listed. If the
    benchmark needs several blocks, each scans the stored result of the one before.
    """
    context = docs.sparkSession.sparkContext
    names = {x: free_name(docs, x) for x in FOUND}
    blocks = benchmark_blocks(benchmark, block_words)
    block, found = next(blocks), None
    while block is not None:
        following = next(blocks, None)
        shared = context.broadcast(block)

        def search():
            windows = shared.value

            def work(texts):
                split = [split_words(t) for t in texts]
                hits = [windows.find(words) for words in split]
                return [[len(w) for w in split], [h for h, _ in hits], [sorted(i - {None}) for _, i in hits]]
            return work

        needed = keep + ["text"] * (following is not None and "text" not in keep)
        if found is None:
            found = add_from_text(docs, search, {names[x]: kind for x, kind in FOUND.items()}, needed)
        else:
            found = stored(found, "scanned")
            more = {x: free_name(found, f"more_{x}") for x in FOUND}
            found = add_from_text(found, search, {more[x]: kind for x, kind in FOUND.items()}, needed + list(names.values()))
            found = found.withColumns({names[x]: F.array_sort(F.array_union(names[x], more[x])) for x in ("hits", "items")}).drop(*more.values())
        block = following
    return found, names


def _contaminated(names: dict[str, str]):
    hits = F.size(names["hits"])
    return (hits > 0) & (ONE_IN * hits >= F.col(names["n_words"]))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    A window is 13 consecutive words of an item, or the whole item if it is shorter. A null text
    has no words. Repeated rows are scanned each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found, names = scan(docs, read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), _contaminated(names).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts of which at least one word in twenty is benchmark text."""
    found, names = scan(docs, benchmark, docs.columns)
    return found.where(~_contaminated(names)).select(*map(column, docs.columns))


def cut_words(text: str | None, places: list[int]) -> str | None:
    """``text`` without the words at the given places; what separates words stays."""
    if not places:
        return text
    gone, parts, at = set(places), [], 0
    for k, word in enumerate(WORD.finditer(text)):
        if k in gone:
            parts.append(text[at:word.start()])
            at = word.end()
    return "".join([*parts, text[at:]])


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every word inside a benchmark window cut from ``text``."""
    found, names = scan(docs, benchmark, docs.columns)
    cut = F.udf(cut_words, "string")
    text = F.when(F.size(names["hits"]) > 0, cut("text", names["hits"])).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*map(column, docs.columns))
