"""Secrets in texts: known patterns, and random-looking strings found by sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import SPAN, add_from_text, column
from voltframe.sources.tables import read_table

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

KINDS = ("assign", "access", "hex", "entropy")
#: Strings worth a look: at least one window long, of the characters that encoded keys use.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Least entropy in bits per character of a window, by the narrowest class that holds the whole
#: candidate. Of random keys of 20 characters, at most about 0.3 percent stay below it.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),  # numbers are no keys
    (re.compile(r"[0-9a-fA-F]+"), 2.7),
    (re.compile(r"[a-z]+|[A-Z]+|[A-Z]?[a-z]+"), math.inf),  # words
    (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.2),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.4),
)
#: Words and numbers reach these bounds too. So a candidate is cut at separators and UUIDs, and
#: its parts other than plain words and numbers need this many characters.
LEAST_ODD = 10
CUT = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])|[-_/=+]+")
PLAIN = re.compile(r"[A-Z]*[a-z]*[0-9]*|[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})*[0-9]*")
JOINED = re.compile(r"([A-Za-z]{12,})[0-9]*")

#: Random-looking text that is no secret by what stands around it: paths of web addresses, embedded
#: data, checksums, and the names that compilers make.
HARMLESS = re.compile(
    r"""[Hh][Tt][Tt][Pp][Ss]?://[^\s?#"'<>]+|data:[A-Za-z0-9.+/;=-]*?base64,[A-Za-z0-9+/=_-]+"""
    r"""|(?:[Ss][Hh][Aa]-?(?:1|224|256|384|512)|[Mm][Dd]5)[-:=][A-Za-z0-9+/=_-]+|(?<![A-Za-z0-9])_{1,3}Z[A-Z]*[0-9]+[A-Za-z][A-Za-z0-9_]*""")


def is_plain(part: str) -> bool:
    """Whether ``part`` is a number, a word or joined words, with digits at the end only."""
    joined = JOINED.fullmatch(part)
    return bool(PLAIN.fullmatch(part) or joined and 4 * sum(map(str.isupper, joined[1])) <= len(joined[1]))


def is_random(word: str) -> bool:
    """Whether a candidate looks like a random key."""
    least = next(bits for kind, bits in CLASSES if kind.fullmatch(word))
    return (least < math.inf and sum(len(p) for p in CUT.split(word) if not is_plain(p)) >= LEAST_ODD
            and next(dense_windows(word, least), None) is not None)


def dense_windows(text: str, least: float, size: int = WINDOW) -> Iterator[tuple[int, int]]:
    """The merged spans of all windows with at least ``least`` bits per character.

    The entropy is log2(size) minus the mean of c * log2(c) over the character counts c. Moving
    the window changes two counts, so each step takes constant time.
    """
    part = [0.0, *(c * math.log2(c) for c in range(1, size + 2))]  # a new character counts before the oldest leaves
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    most = (math.log2(size) - least) * size + 1e-9
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        total += part[c + 1] - part[c]
        counts[char] = c + 1
        if i >= size:
            old = text[i - size]
            c = counts[old]
            total += part[c - 1] - part[c]
            counts[old] = c - 1
        if i >= size - 1 and total <= most:
            if start is not None and i - size + 1 > end:
                yield start, end
                start = None
            start = i - size + 1 if start is None else start
            end = i + 1
    if start is not None:
        yield start, end


def outside_harmless(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The random-looking ``spans``, given by start, without what ``HARMLESS`` covers; a part that is left must look random too."""
    allowed = [m.span() for m in HARMLESS.finditer(text)]
    at = 0
    for start, end in spans:
        while at < len(allowed) and allowed[at][1] <= start:
            at += 1
        inside = list(takewhile(lambda span: span[0] < end, islice(allowed, at, None)))
        edges = [start, *(x for span in inside for x in span), end]
        for a, b in zip(edges[::2], edges[1::2]):
            if not inside or b - a >= WINDOW and is_random(text[a:b]):
                yield a, b


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, sorted by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    random = [m.span() for m in CANDIDATE.finditer(text) if is_random(m[0])]
    found += [("entropy", *span) for span in (outside_harmless(text, random) if random else [])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each stretch of overlapping spans replaced by ``[SECRET]``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def _spans():
    return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts]]


def _redacted():
    return lambda texts: [[redact(t, find_secrets(t)) for t in texts]]


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: how many secrets of each known pattern it has, and all spans.

    A null text counts as empty. Repeated rows are searched each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = add_from_text(docs, _spans, {"found": SPAN}, ["doc_id"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = _joined(F.filter("found", lambda s: s["kind"] != "entropy"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if present, counted anew."""
    clean = add_from_text(docs, _redacted, {"text": "string"}, docs.columns)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*map(column, docs.columns))
