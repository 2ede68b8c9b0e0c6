"""Phrases: runs of two or three words that occur together more often than their parts suggest.

All phrases of words that are frequent enough are counted exactly. Tasks turn blocks of texts into
word numbers, and each phrase into one key of three such numbers. An invertible permutation scatters the keys
evenly; a counting filter keeps them as a quotient, which orders them, and the full remainder, so
that no two phrases share a counter and the words can be read back. Spark deals the filters out by
ranges of the quotient, and the sorted parts of each range are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import column, stored
from voltframe.sources.tables import read_table

MIN_COUNT = 10
TOP = 2000
#: A phrase is dropped if a longer one that holds it has at least this share of its count, in percent.
COVERED = 50
#: Words in one block of texts (a longer text makes a longer block), and counters in one filter.
BLOCK_WORDS = 1 << 20
FILTER_SIZE = 1 << 21

#: Lower-cases A-Z and turns what ends a piece into a byte that UTF-8 never has.
BREAK = b"\xff"
PIECES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // max(1, size)}" if size else np.uint8)


class Block:
    """The texts of one language as word numbers; 0 stands between pieces and texts."""

    def __init__(self):
        self.words = defaultdict(int, {BREAK: 0})
        self.words.default_factory = self.words.__len__
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str | None) -> None:
        split = (text or "").encode("utf-8", "replace").translate(PIECES).replace(BREAK, b" \xff ").split()
        split.append(BREAK)
        self.parts.append(np.fromiter(map(self.words.__getitem__, split), np.int32, len(split)))
        self.size += len(split)

    def row(self) -> tuple[list[str], np.ndarray, bytes]:
        """The words from number 1 on, their counts, and the sequence in as few bytes as it needs."""
        sequence = np.concatenate(self.parts)
        words = [w.decode("utf-8", "replace") for w in self.words][1:]
        return words, np.bincount(sequence, minlength=len(self.words))[1:], _narrow(sequence)


def text_blocks(docs: DataFrame, lang: Column, words: int = BLOCK_WORDS) -> DataFrame:
    """The texts of ``docs`` as stored blocks: ``block``, ``lang``, ``words``, ``counts``, ``sequence``."""
    names = ["lang", "words", "counts", "sequence"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, Block] = defaultdict(Block)

        def flush():
            for own in list(blocks):
                made = blocks.pop(own).row()
                yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([made[0]], pa.list_(pa.string())), pa.array([made[1]], pa.list_(pa.int64())), pa.array([made[2]], pa.binary())], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for own, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    blocks[own].add(text)
                if sum(b.size for b in blocks.values()) >= words:
                    yield from flush()
        yield from flush()

    made = docs.select(lang.alias("lang"), "text").mapInArrow(run, "lang string, words array<string>, counts array<bigint>, sequence binary")
    return stored(made.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def frequent_words(blocks: DataFrame, least: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of the words with at least ``least`` uses; ids count from 1 without gaps."""
    words = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x")).select("lang", "x.words", "x.counts")
    frequent = stored(words.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")).where(F.col("n") >= least)
                      .withColumn("place", F.monotonically_increasing_id()), "frequent-words")
    task = F.shiftright("place", 33)  # the high bits of a place name the task that wrote the row
    sizes = {r.task: r.n for r in frequent.groupBy(task.alias("task")).agg(F.count("*").alias("n")).collect()}
    starts = dict(zip(sorted(sizes), np.cumsum([1, *(sizes[t] for t in sorted(sizes))]).tolist()))
    if sum(sizes.values()) >= 1 << 32:
        raise ValueError("more than 2^32 frequent words: raise the least count")
    start = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in starts.items() for x in pair]), task) if starts else F.lit(0)
    return frequent.select((start + F.col("place").bitwiseAND((1 << 33) - 1)).cast("bigint").alias("id"), "lang", "word", "n")


MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _mixed(x: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """``bits`` pseudo-random bits that depend on all of ``x``."""
    x = (x + MIX[2]) * MIX[turn % 2]
    x ^= x >> np.uint64(29)
    x *= MIX[1 - turn % 2]
    return x >> np.uint64(64 - bits)


def permute(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scatter keys of one and two times ``bits`` bits. Each round changes one part by the other, so it can be undone."""
    rest = rest ^ _mixed(first, 0, 2 * bits)
    first = first ^ _mixed(rest, 1, bits)
    return first, rest ^ _mixed(first, 2, 2 * bits)


def restore(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`permute`."""
    rest = rest ^ _mixed(first, 2, 2 * bits)
    first = first ^ _mixed(rest, 1, bits)
    return first, rest ^ _mixed(first, 0, 2 * bits)


@dataclass
class CountingFilter:
    """Exact counters of scattered keys, sorted by quotient and remainder.

    Word numbers have ``bits`` bits, at most 32. A quotient is as long, a remainder twice as long.
    """
    bits: int
    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    @classmethod
    def merged(cls, filters: Iterable[CountingFilter]) -> CountingFilter:
        """One filter with the summed counts; the stable sort merges parts that are sorted already."""
        parts = list(filters)
        bits = parts[0].bits
        quotients, remainders, counts = (np.concatenate([getattr(f, x) for f in parts]) for x in ("quotients", "remainders", "counts"))
        unseen = max(0, 3 * bits - 64)  # last bits of a key that one number has no room for
        high = quotients << np.uint64(2 * bits - unseen) | remainders >> np.uint64(unseen)
        order = np.argsort(high, kind="stable")
        high, remainders = high[order], remainders[order]
        if unseen and np.any((high[1:] == high[:-1]) & (remainders[1:] < remainders[:-1])):
            again = np.lexsort((remainders, high))
            order, high, remainders = order[again], high[again], remainders[again]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (remainders[1:] != remainders[:-1])
        first = np.flatnonzero(new)
        return cls(bits, high[first] >> np.uint64(2 * bits - unseen), remainders[first], np.add.reduceat(counts[order], first, dtype=np.uint64) if len(first) else counts)

    @classmethod
    def of_sequence(cls, words: np.ndarray, bits: int) -> CountingFilter:
        """The phrases of two and three words in a sequence of word numbers, in which 0 breaks phrases."""
        pair = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        three = pair[:-1][np.diff(pair) == 1]
        second = np.r_[words[pair + 1], words[three + 1]].astype(np.uint64) << np.uint64(bits)
        second[len(pair):] |= words[three + 2]
        first = np.r_[words[pair], words[three]].astype(np.uint64)
        return cls.merged([cls(bits, *permute(first, second, bits), np.ones(len(first), np.uint32))])

    def phrases(self, least: int) -> list[np.ndarray]:
        """First, second and third word and the count of each phrase with at least ``least`` uses."""
        kept = self.counts >= least
        first, rest = restore(self.quotients[kept], self.remainders[kept], self.bits)
        return [first, rest >> np.uint64(self.bits), rest & np.uint64((1 << self.bits) - 1), self.counts[kept]]

    def slices(self, count: int) -> Iterator[tuple[int, CountingFilter]]:
        """The filter cut into ``count`` equal ranges of the quotient, without the empty ones."""
        edges = np.searchsorted(self.quotients, (np.arange(count + 1, dtype=np.uint64) << np.uint64(self.bits)) // np.uint64(count))
        for k in np.flatnonzero(np.diff(edges)):
            part = slice(edges[k], edges[k + 1])
            yield int(k), CountingFilter(self.bits, self.quotients[part], self.remainders[part], self.counts[part])

    def packed(self) -> list[bytes]:
        """The first quotient with the gaps between the others, the remainders without their empty bytes, and the counts."""
        gaps = np.diff(self.quotients)
        remainders = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(2 * self.bits + 7) // 8]
        return [int(self.quotients[0]).to_bytes(4, "little") + _narrow(gaps), remainders.tobytes(), _narrow(self.counts)]

    @classmethod
    def unpacked(cls, bits: int, gaps: bytes, remainders: bytes, counts: bytes) -> CountingFilter:
        width = (2 * bits + 7) // 8
        size = len(remainders) // width
        whole = np.zeros((size, 8), np.uint8)
        whole[:, :width] = np.frombuffer(remainders, np.uint8).reshape(size, width)
        start = np.uint64(int.from_bytes(gaps[:4], "little"))
        quotients = np.r_[start, start + np.cumsum(_wide(gaps[4:], size - 1), dtype=np.uint64)]
        return cls(bits, quotients, whole.view("<u8").ravel(), _wide(counts, size))


class Merger:
    """Gathers filters and merges them whenever the new ones outgrow what is merged already."""

    def __init__(self):
        self.held: list[CountingFilter] = []

    def add(self, part: CountingFilter) -> int:
        self.held.append(part)
        if sum(map(len, self.held[1:])) > len(self.held[0]):
            self.held = [CountingFilter.merged(self.held)]
        return sum(map(len, self.held))

    def take(self) -> CountingFilter:
        whole = CountingFilter.merged(self.held)
        self.held = []
        return whole


def count_phrases(blocks: DataFrame, words: DataFrame, least: int, size: int = FILTER_SIZE) -> DataFrame:
    """``first``, ``second``, ``third`` (word ids, 0 for none) and ``a`` of phrases with at least ``least`` uses.

    Each block learns the ids of its own frequent words by a join, so no task needs the whole
    vocabulary. The number of slices grows with the corpus, so that a slice stays about as large
    as one filter.
    """
    total = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    bits = max(4, int(words.agg(F.max("id")).first()[0] or 0).bit_length())
    slices = min(1 << bits, max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * total // size + 1))
    own = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    known = own.join(words.select("id", "lang", "word"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct((F.col("place") + 1).alias("place"), "id")).alias("ids"))
    numbered = known.join(blocks.select("block", "sequence", F.size("words").alias("size")), "block").select("sequence", "size", F.col("ids.place").alias("places"), F.col("ids.id").alias("ids"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger()

        def flush():
            rows = [(k, *part.packed()) for k, part in merger.take().slices(slices)] if merger.held else []
            for at in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[at:at + 1000])], names=["slice", "gaps", "remainders", "counts"])

        for batch in batches:
            for row in range(batch.num_rows):
                largest = batch["size"][row].as_py()
                sequence = np.frombuffer(batch["sequence"][row].as_buffer(), np.min_scalar_type(largest))
                lookup = np.zeros(largest + 1, np.uint32)
                lookup[batch["places"][row].values.to_numpy()] = batch["ids"][row].values.to_numpy()
                if merger.add(CountingFilter.of_sequence(lookup[sequence], bits)) > size:
                    yield from flush()
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, current = Merger(), None

        def frequent():
            columns = [pa.array(c.astype(np.int64)) for c in merger.take().phrases(least)]
            return pa.RecordBatch.from_arrays(columns, names=["first", "second", "third", "a"])

        for batch in batches:
            for row in range(batch.num_rows):
                if current != (current := batch["slice"][row].as_py()) and merger.held:
                    yield frequent()
                merger.add(CountingFilter.unpacked(bits, *(batch[x][row].as_py() for x in ("gaps", "remainders", "counts"))))
        if merger.held:
            yield frequent()

    filters = numbered.mapInArrow(count, "slice bigint, gaps binary, remainders binary, counts binary")
    dealt = filters.repartition(slices, "slice").sortWithinPartitions("slice")
    return stored(dealt.mapInArrow(merge, "first bigint, second bigint, third bigint, a bigint"), "phrases")


def score_phrases(phrases: DataFrame, words: DataFrame, covered: int = COVERED) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of the phrases that no longer one covers.

    The score is that of the weakest cut: a * a / (l * r) in millionths, rounded down, where l and
    r count the parts before and after the cut. The products are decimals of 38 digits, enough for
    counts up to 10^15.
    """
    score = lambda a, l, r: F.expr(f"cast(1000000 * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) div (cast({l} as decimal(19,0)) * cast({r} as decimal(19,0))) as bigint)")
    pairs = phrases.where("third = 0").select("first", "second", "a")
    triples = phrases.where("third > 0")
    left = words.select(F.col("id").alias("first"), "lang", F.col("word").alias("first_word"), F.col("n").alias("l"))
    right = words.select(F.col("id").alias("second"), F.col("word").alias("second_word"), F.col("n").alias("r"))
    pairs = stored(pairs.join(left, "first").join(right, "second"), "word-pairs")

    inner = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy("first", "second").agg(F.max("a").alias("longer"))
    two = (pairs.join(inner, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
           .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", "l", "r", score("a", "l", "r").alias("score")))

    begin = pairs.select("first", "second", "lang", F.concat_ws(" ", "first_word", "second_word").alias("begin"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("end"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = [F.struct(score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = (triples.join(begin, ["first", "second"]).join(end, ["second", "third"])
             .select("lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "a", F.least(*cuts).alias("cut"))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    return two.union(three)


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``.

    The phrases of a language are first ranked within many groups by a hash, then within fewer,
    so no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    groups = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for count in (groups, isqrt(groups), 1):
        part = F.pmod(F.hash("phrase"), F.lit(count))
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return scored


def find_phrases(docs: DataFrame, group: str, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of the texts of each ``group`` (a column, null counts as ``und``), with ``n``, all its words."""
    blocks = text_blocks(docs, F.coalesce(column(group).cast("string"), F.lit("und")))
    words = stored(frequent_words(blocks, least), "numbered-words")
    sizes = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    best = top_phrases(score_phrases(count_phrases(blocks, words, least), words), top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language in ``documents``.

    A null text counts as empty, and a null language as ``und``. Repeated rows count each.
    """
    return find_phrases(read_table(spark, root, "documents").select("lang", "text"), "lang")
