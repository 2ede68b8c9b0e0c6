"""Personal data in texts: known patterns, and more of its kind found by a conditional random field.

The field labels the words around every digit and @ sign. Its features are word shapes, so it also
finds numbers and addresses that no pattern covers, such as a phone number without its country
code. It learns from a small table of word windows that the patterns label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import SPAN, add_from_text, stored
from voltframe.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What stands before an @ sign, and the sign with what follows it.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: These take linear time: they start only where a run of digits starts, and give none back.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A word with so many digits that no pattern labels may still be a number without its country code.
UNSURE_DIGITS = 7
CODE = re.compile(r"\+[0-9]{1,3}[-. ]?(?=\(?[0-9]{2,})")
#: Windows in the table that the field learns from, chosen by a hash of their text.
TRAINING_WINDOWS = 4_000
#: Characters around a digit or @ sign whose words are labelled with it, and most words at once.
CONTEXT = 24
WINDOW_WORDS = 64
EDGES = ".,;:!?\"'"
NEAR = re.compile(r"[0-9@]\S*")
WORD = re.compile(r"\S+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4")
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = "".join(c for c in found if "0" <= c <= "9")
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:4] or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each @ sign with a host takes all it can to its left.

    A search from the left would try every start in a long run of letters again.
    """
    last = 0
    for m in HOST.finditer(text):
        before = text[max(last, text.rfind("@", last, m.start()) + 1):m.start()]
        size = len(before) - len(before.rstrip(MAILBOX))
        if size:
            yield m.start() - size, m.end()
            last = m.end()


def find_known(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, in code points, by kind and then by start."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    return found + [(kind, *m.span()) for kind, pattern in PATTERNS.items() if kind != "phone" or "+" in text
                    for m in pattern.finditer(text) if _valid(kind, m[0])]


def shape(word: str) -> str:
    """The word with runs of letters as A or a, and runs of digits as 9 and their length up to 16."""
    word = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0][0].isupper() else "a", word.strip(EDGES))
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 16)}", word)[:40]


def features(words: list[str]) -> list[list[str]]:
    """The names of each word's features: its own shape, with and without lengths, and its neighbours'."""
    full = [shape(w) for w in words]
    plain = ["", *(re.sub(r"9[0-9]+", "9", f) for f in full), ""]
    return [[f"w{f}", f"p{plain[i + 1]}", f"l{plain[i]}", f"r{plain[i + 2]}", f"b{plain[i]} {f}", f"c{f} {plain[i + 2]}"]
            for i, f in enumerate(full)]


def windows(text: str | None) -> Iterator[list[tuple[int, int]]]:
    """The spans of the words near digits and @ signs, as windows of neighbouring words."""
    reach = []
    for m in NEAR.finditer(text or ""):
        start, end = max(0, m.start() - CONTEXT), m.end() + CONTEXT
        if reach and start <= reach[-1][1]:
            reach[-1][1] = end
        else:
            reach.append([start, end])
    for start, end in reach:
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        words = [m.span() for m in WORD.finditer(text, start, end)]
        for at in range(0, len(words), WINDOW_WORDS):
            yield words[at:at + WINDOW_WORDS]


class WordField:
    """A linear-chain conditional random field; label 0 is no personal data."""

    def __init__(self, names: dict[str, int], labels: int):
        self.names, self.labels = names, labels
        self.weights = np.zeros((len(names) + 1, labels))  # the last row is for unknown features
        self.turns = np.zeros((labels, labels))

    def table(self, sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers per sentence, place and feature, padded, and the sentences' lengths."""
        sizes = np.array([len(s) for s in sentences])
        found = np.full((len(sentences), sizes.max(), 6), len(self.names))
        for row, words in zip(found, sentences):
            row[:len(words)] = [[self.names.get(f, -1) for f in fs] for fs in features(words)]
        found[found < 0] = len(self.names)
        return found, sizes

    def fit(self, sentences: list[list[str]], labels: list[list[int]], steps: int = 80, rate: float = 0.5, decay: float = 1e-3) -> None:
        """Climb the mean log-likelihood, with gradients from the forward-backward algorithm."""
        found, sizes = self.table(sentences)
        n, most = found.shape[:2]
        live = np.arange(most) < sizes[:, None]
        truth = np.zeros((n, most), int)
        for row, own in zip(truth, labels):
            row[:len(own)] = own
        known = np.eye(self.labels)[truth] * live[..., None]
        pairs = np.einsum("nti,ntj->ij", known[:, :-1], known[:, 1:])
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.turns, 1e-6)]
        for _ in range(steps):
            score = self.weights[found].sum(axis=2)
            step = np.exp(self.turns)
            emit = np.exp(score - score.max(axis=2, keepdims=True))
            ahead, back = emit.copy(), np.ones_like(emit)
            ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, most):
                ahead[:, t] *= ahead[:, t - 1] @ step
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(most - 2, -1, -1):
                behind = (emit[:, t + 1] * back[:, t + 1]) @ step.T
                back[:, t] = np.where(live[:, t + 1, None], behind / behind.sum(axis=1, keepdims=True), 1.0)
            chance = ahead * back
            chance *= live[..., None] / chance.sum(axis=2, keepdims=True)
            both = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
            both *= live[:, 1:, None, None] / both.sum(axis=(2, 3), keepdims=True)
            change = known - chance
            slope = np.stack([np.bincount(found.ravel(), np.repeat(change[..., k], 6), len(self.weights)) for k in range(self.labels)], axis=1)
            for value, up, square in zip((self.weights, self.turns), (slope, pairs - both.sum(axis=(0, 1))), squares):
                up = up / n - decay * value
                square += up ** 2
                value += rate * up / np.sqrt(square)
            self.weights[-1] = 0

    def decode(self, sentences: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of all sentences at once, by Viterbi's algorithm."""
        if not sentences:
            return []
        found, sizes = self.table(sentences)
        score = self.weights[found].sum(axis=2)
        total, came = score[:, 0], np.zeros(score.shape, int)
        last = total.copy()
        for t in range(1, score.shape[1]):
            options = total[:, :, None] + self.turns
            came[:, t] = options.argmax(axis=1)
            total = options.max(axis=1) + score[:, t]
            last[sizes > t] = total[sizes > t]
        path = np.zeros(score.shape[:2], int)
        label = last.argmax(axis=1)
        rows = np.arange(len(sizes))
        for t in range(score.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = np.where(t < sizes, came[rows, t, label], label)
        return [p[:s] for p, s in zip(path, sizes)]


def label_window(text: str, words: list[tuple[int, int]], known: list[tuple[str, int, int]]) -> list[int]:
    """The label of each word by the known spans that overlap it."""
    return [next((KINDS.index(k) + 1 for k, a, b in known if a < end and start < b), 0) for start, end in words]


def _labelled_windows(text: str | None) -> Iterator[tuple[bool, str]]:
    """Whether a window of the text has personal data, and its labels and words as two lines."""
    known = find_known(text)
    for words in windows(text):
        labels = label_window(text, words, known)
        yield any(labels), " ".join(map(str, labels)) + "\n" + " ".join(text[a:b] for a, b in words)


def training_windows(docs: DataFrame, count: int) -> list[str]:
    """``count`` distinct windows of ``docs``, half of them with personal data, those with the smallest hashes.

    One scan: each task keeps its own smallest ones, and these are stored.
    """
    half = count // 2

    def smallest(found: dict[str, int]) -> dict[str, int]:
        return dict(sorted(found.items(), key=lambda x: (x[1], x[0]))[:half])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bool, dict[str, int]] = {True: {}, False: {}}
        for batch in batches:
            for text in batch.column(0):
                for personal, window in _labelled_windows(text.as_py()):
                    best[personal][window] = xxhash.xxh64_intdigest(window.encode("utf-8", "replace")) >> 1
                for personal, found in best.items():
                    if len(found) > 4 * half:
                        best[personal] = smallest(found)
        for personal, found in best.items():
            rows = smallest(found)
            yield pa.RecordBatch.from_arrays([pa.array([personal] * len(rows), pa.bool_()), pa.array(list(rows), pa.string()), pa.array(list(rows.values()), pa.int64())], names=["personal", "found", "hash"])

    rows = stored(docs.select("text").mapInArrow(choose, "personal boolean, found string, hash bigint"), "training-windows").distinct()
    return [r.found for part in ("personal", "not personal") for r in rows.where(part).orderBy("hash", "found").limit(half).collect()]


def examples(window: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of a training window and their labels, and a copy whose phone numbers lack the country code.

    Words that may be such numbers themselves, though no pattern labels them, are left out.
    """
    own, _, text = window.partition("\n")
    pairs = [(w, int(x)) for w, x in zip(text.split(" "), own.split()) if x != "0" or sum(map(str.isdigit, w)) < UNSURE_DIGITS]
    phone = KINDS.index("phone") + 1
    without = [(CODE.sub("", w), x) if x == phone else (w, x) for w, x in pairs]
    without = [(w, x) for w, x in without if not (x == phone and w.startswith("+"))]
    for found in ([pairs] if without == pairs else [pairs, without]):
        if found:
            yield [w for w, _ in found], [x for _, x in found]


def train(docs: DataFrame, count: int = TRAINING_WINDOWS) -> WordField:
    """Fit the field on ``count`` distinct windows of ``docs``, half of them with personal data."""
    usable = [example for window in training_windows(docs, count) for example in examples(window)]
    seen = Counter(f for s, _ in usable for fs in features(s) for f in fs)
    field = WordField({f: i for i, f in enumerate(f for f, n in seen.items() if n > 1)}, len(KINDS) + 1)
    if usable:
        field.fit(*map(list, zip(*usable)))
    return field


def find_likely(field: WordField, texts: list[str | None], known: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Spans that the field labels and no pattern covers, as ``likely_<kind>``."""
    own = [(k, w) for k, text in enumerate(texts) for w in windows(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (k, words), path in zip(own, field.decode([[texts[k][a:b] for a, b in w] for k, w in own])):
        at = 0
        while at < len(words):
            end = at + 1
            while end < len(words) and path[end] == path[at]:
                end += 1
            start, stop = words[at][0], words[end - 1][1]
            span = texts[k][start:stop]
            start += len(span) - len(span.lstrip(EDGES))
            stop -= len(span) - len(span.rstrip(EDGES))
            if path[at] and start < stop and not any(a < stop and start < b for _, a, b in known[k]):
                found[k].append((f"likely_{KINDS[path[at] - 1]}", start, stop))
            at = end
    return [sorted(spans, key=lambda s: (KINDS.index(s[0][7:]), s[1])) for spans in found]


def find_personal(docs: DataFrame, field: WordField, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``found``, all spans: the patterns' first, then the field's."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def make():
        def work(texts):
            known = [find_known(t) for t in texts]
            likely = find_likely(shared.value, texts, known)
            return [[[dict(zip(("kind", "start", "end"), s)) for s in a + b] for a, b in zip(known, likely)]]
        return work

    return add_from_text(docs, make, {"found": SPAN}, keep)


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: how much personal data of each known pattern it has, and all spans.

    A null text counts as empty. Repeated rows are searched each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal(docs, train(docs), ["doc_id"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = _joined(F.filter("found", lambda s: ~s["kind"].startswith("likely_")))
    return found.select("doc_id", *map(count, KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
