"""Languages of texts and of the spans within mixed texts.

A word's score in a language is the sum of its letter trigrams' log frequencies there. The script
of its letters first narrows the languages to those written in it. Viterbi's algorithm then gives
each word a language such that the sum of scores, less a penalty for each switch, is highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import SPAN, add_from_text
from voltframe.sources.tables import read_table

#: About so many labelled documents of each language are used for training, chosen by a hash of
#: their ids; a language with fewer is trained on all of them.
TRAINING_DOCS = 20_000
#: What a switch of language costs, in natural logarithms: evidence of a few words.
SWITCH = 12.0
BUCKETS = 1 << 16
#: A language is a candidate for words of a script that at least this share of its words has.
SCRIPT_SHARE = 0.001

PLAIN = re.compile("[A-Za-z]")
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0x100)]] = True
LETTER[0x80:0xC0] = True  # later bytes of a letter
LETTER[0xE2] = False  # punctuation and signs
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Script by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, scripts of India and South-East Asia, kana and Han, Hangul, and the rest.
SCRIPT = np.zeros(256, np.uint8)
for _number, (_first, _last) in enumerate([(0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE9), (0xEA, 0xED), (0xEE, 0xFF)], 1):
    SCRIPT[_first:_last + 1] = _number


class Words:
    """The words (runs of letters) of some texts, with their trigram buckets, as flat arrays."""

    def __init__(self, texts: list[str | None]):
        data = [(" " + (t or "") + " ").encode("utf-8", "replace") for t in texts]
        raw = np.frombuffer(b"".join(data), np.uint8)
        raw = np.where(raw == 0xC2, 32, raw)  # signs of the Latin-1 block, no letters but ª, µ and º
        letter = LETTER[raw]
        first_byte = (raw < 0x80) | (raw >= 0xC0)
        letter &= letter[np.maximum.accumulate(np.where(first_byte, np.arange(len(raw)), 0))]
        low = np.where(letter, LOWER[raw], 32).astype(np.uint32)
        edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.starts, self.ends = edge[::2], edge[1::2]
        mixed = (low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA77) ^ low[2:] * np.uint32(0xC2B2AE3D))
        self.trigrams = ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        offsets = np.cumsum([0, *map(len, data)])
        self.bounds = np.searchsorted(self.starts, offsets)
        self.scripts = np.maximum.reduceat(SCRIPT[np.where(letter, raw, 0)], self.starts) if len(self.starts) else np.zeros(0, np.uint8)
        self.raw, self.offsets, self.first_byte = raw, offsets, first_byte
        before = np.cumsum(first_byte)
        self.letters = before[self.ends - 1] - before[self.starts - 1]

    def totals(self, table: np.ndarray) -> np.ndarray:
        """Per word the sum over its trigrams, which reach one byte beyond either end."""
        if not len(self.starts):
            return np.zeros((0, table.shape[1]), np.float32)
        sums = np.cumsum(table[self.trigrams], axis=0, dtype=np.float64)
        sums = np.vstack([np.zeros((1, table.shape[1])), sums])
        return sums[self.ends - 1] - sums[self.starts - 1]

    def span(self, text: int, first: int, last: int) -> tuple[int, int]:
        """The code points from word ``first`` to word ``last`` of the batch, both in ``text``."""
        start = self.offsets[text] + 1
        count = lambda a, b: int(np.count_nonzero(self.first_byte[a:b]))
        begin = count(start, self.starts[first])
        return begin, begin + count(self.starts[first], self.ends[last])


def has_letter(text: str | None) -> bool:
    return bool(text) and (PLAIN.search(text) is not None or any(map(str.isalpha, text)))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language number of each word (row) on the path of the highest total."""
    sums = np.vstack([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])
    best = int(np.argmax(sums[-1]))
    lead = sums - sums[:, best:best + 1]
    if (lead - np.minimum.accumulate(lead, axis=0)).max() <= switch:
        return np.full(len(scores), best)  # no stretch gains as much elsewhere as one switch costs
    came = np.empty(scores.shape, np.int32)
    total, own = scores[0].copy(), np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        moved = total[top] - switch > total
        came[i] = np.where(moved, top, own)
        total = np.where(moved, total[top] - switch, total) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


class LanguageModel:
    """Trigram scores and scripts per language."""

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray], usual: str | None = None):
        self.languages = sorted(counts)
        table = np.array([counts[x] for x in self.languages], np.float64).reshape(-1, BUCKETS).T + 0.5
        self.usual = self.languages.index(usual) if usual in counts else 0
        self.table = np.log(table / table.sum(axis=0)).astype(np.float32)
        self.table -= self.table.max(axis=1, keepdims=True) if self.languages else 0
        share = np.array([scripts[x] / max(1, scripts[x].sum()) for x in self.languages]).reshape(-1, 9).T
        self.written = share >= SCRIPT_SHARE
        self.written[~self.written.any(axis=1)] = True

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """Per text its main language, that language's share of the letters, and the spans."""
        words = Words(texts)
        scores = words.totals(self.table) if self.languages else np.zeros((len(words.starts), 0))
        scores = np.where(self.written[words.scripts], scores, scores - 1000.0)
        for k in range(len(texts)):
            first, last = words.bounds[k], words.bounds[k + 1]
            if not self.languages or not has_letter(texts[k]):
                yield "und", 0.0, []
                continue
            if first == last:  # letters of no known script
                yield self.languages[self.usual], 0.0, []
                continue
            path = best_path(scores[first:last])
            weight = np.bincount(path, words.letters[first:last], len(self.languages))
            main = int(weight.argmax())
            turns = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1), last - first]
            spans = [(self.languages[path[a]], *words.span(k, first + a, first + b - 1)) for a, b in zip(turns, turns[1:])]
            yield self.languages[main], float(weight[main] / weight.sum()), [dict(zip(("kind", "start", "end"), s)) for s in spans]


def train(labelled: DataFrame, docs: int = TRAINING_DOCS) -> LanguageModel:
    """Fit the model on about ``docs`` rows per language of ``labelled`` (``doc_id``, ``lang``, ``text``).

    Tasks return trigram counts, not texts, and Spark adds them up. Their size is bounded by the
    number of languages.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    left_out = F.lit(False)
    for lang, n in sizes.items():
        if n > docs:
            left_out = left_out | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) >= int(docs / n * (1 << 30))))
    sample = known.where(~left_out).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                for at in range(0, len(rows), 256):
                    words = Words(batch["text"].take(pa.array(rows[at:at + 256])).to_pylist())
                    inside = np.zeros(len(words.raw) + 1, np.int32)
                    inside[words.starts - 1] += 1
                    inside[words.ends - 1] -= 1
                    found = np.bincount(words.trigrams[np.cumsum(inside)[:len(words.trigrams)] > 0], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + np.r_[found, np.bincount(words.scripts, minlength=9)]
        for lang, found in totals.items():
            places = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places, pa.int64()), pa.array(found[places], pa.int64())], names=["lang", "place", "n"])

    counts: dict[str, np.ndarray] = {}
    for lang, place, n in sample.mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n")).toLocalIterator():
        counts.setdefault(lang, np.zeros(BUCKETS + 9, np.int64))[place] = n
    return LanguageModel({x: c[:BUCKETS] for x, c in counts.items()}, {x: c[BUCKETS:] for x, c in counts.items()},
                         max(counts, key=lambda x: (sizes[x], x), default=None))


def label_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``lang_pred``, ``score`` and ``lang_spans``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, lambda: lambda texts: list(zip(*shared.value.label(texts))),
                         {"lang_pred": "string", "score": "double", "lang_spans": SPAN}, keep)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training never sees; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its main language, learned from the documents that are not held out.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if no
    document has a language to learn. The score is the language's share of the letters. Repeated
    rows are labelled each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
