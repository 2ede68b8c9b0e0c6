"""Licenses that texts name, quote or link, by ordered signature rules.

One pass of an Aho-Corasick automaton finds the keywords of a text, and only the rules of those
keywords run. Where detections overlap, the rules' order decides: one whose words all lie within
those of an earlier rule's detection is dropped, so "lesser general public license" is not also
taken for the license whose name it contains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.contamination import split_words
from voltframe.llm.frames import SPAN, add_from_text
from voltframe.llm.license_rules import ADDRESSES, FIXED, NAMES, PASSAGES
from voltframe.sources.tables import read_table

VERSION = r"(?: ?v ?| version | ver | )"
GRANT = r"(?:licen[sc]ed|released|distributed|published|available|provided|shared|covered|governed)(?: \S+){0,3}? (?:under|by|with) (?:the )?(?:terms of )?(?:the )?(?:a )?"


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    #: How surely the text is under this license, from 0 to 1.
    strength: float
    #: Reported also within another detection.
    fixed: bool = False


def signature_rules() -> list[Rule]:
    """All rules, by falling priority: tags, passages of license texts, links, grants, names."""
    names = [(label, tag, keyword, pattern.replace("V", VERSION)) for label, tag, keyword, pattern in NAMES]
    return [
        *(Rule(label, phrase, re.escape(phrase), 0.9, True) for label, phrase in FIXED),
        *(Rule(label, f"spdx license identifier {tag}", f"spdx license identifier {tag}(?: only| or later)?", 1.0)
          for label, tag, _, _ in sorted(names, key=lambda x: -len(x[1]))),
        *(Rule(label, keyword, pattern, 0.95 if keyword != "public domain" else 0.7) for label, keyword, pattern in PASSAGES),
        *(Rule(label, address, re.escape(address), 0.9) for label, address in ADDRESSES),
        *(Rule(label, keyword, GRANT + pattern, 0.9) for label, _, keyword, pattern in names),
        *(Rule(label, keyword, pattern, 0.5) for label, _, keyword, pattern in names),
    ]


@dataclass(frozen=True)
class Detection:
    """``start`` and ``end`` (exclusive) count words."""
    rule: Rule
    start: int
    end: int


class Signatures:
    """Rules compiled for scanning many texts."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = [(rule, re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])")) for rule in rules]
        own = defaultdict(list)
        for place, (rule, _) in enumerate(self.rules):
            own[rule.keyword].append(place)
        self.automaton = ahocorasick.Automaton()
        for keyword, places in own.items():
            self.automaton.add_word(keyword, tuple(places))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[Detection]:
        """The detections that no earlier rule's detection contains, by rule and then by place."""
        text = b" ".join(words).decode("utf-8", "replace")
        places = {places for _, places in self.automaton.iter(text)}
        kept: list[Detection] = []
        reach: list[tuple[int, int]] = []  # disjoint stretches with a detection within none of the others
        for place in sorted({p for own in places for p in own}):
            rule, pattern = self.rules[place]
            at = before = 0
            for m in pattern.finditer(text):
                before += text.count(" ", at, m.start())
                at = m.start()
                end = before + m[0].count(" ") + 1
                if rule.fixed or not contained(reach, before, end):
                    kept.append(Detection(rule, before, end))
            reach = widest(reach + [(d.start, d.end) for d in kept if d.rule is rule])
        return kept


def widest(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that lie within no other, by start (and so by end)."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not found or end > found[-1][1]:
            found.append((start, end))
    return found


def contained(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span of ``spans``, as :func:`widest` returns them, holds all of ``start`` to ``end``."""
    low, high = 0, len(spans)
    while low < high:  # the last span that starts at or before start reaches farthest
        middle = (low + high) // 2
        low, high = (middle + 1, high) if spans[middle][0] <= start else (low, middle)
    return low > 0 and spans[low - 1][1] >= end


@cache
def default_signatures() -> Signatures:
    return Signatures(signature_rules())


def _scan():
    signatures = default_signatures()

    def work(texts):
        split = [split_words(t) for t in texts]
        found = [signatures.find(words) for words in split]
        spans = lambda own: [{"kind": d.rule.label, "start": d.start, "end": d.end} for d in own]
        return [[len(w) for w in split], [spans([d for d in own if d.rule.fixed]) for own in found], [spans(own) for own in found],
                [max((d.rule.strength for d in own), default=0.0) for own in found]]
    return work


def find_licenses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``n_words``, ``phrases``, ``licenses`` and ``score``.

    ``licenses`` has the label and the words (counted from 0, end exclusive) of each detection,
    ``phrases`` those of the fixed phrases among them. ``score`` is the strength of the surest.
    """
    return add_from_text(docs, _scan, {"n_words": "bigint", "phrases": SPAN, "licenses": SPAN, "score": "double"}, keep)


def _labels(spans: str):
    return F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.kind"))), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its words, the places of the fixed phrases, and the labels of all licenses found.

    A null text counts as empty. Repeated rows are searched each.
    """
    found = find_licenses(read_table(spark, root, "documents").select("doc_id", "text"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        _labels("phrases").alias("base_labels"), _labels("licenses").alias("labels"), "score")
