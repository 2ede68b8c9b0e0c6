"""Filter orders against a plain simulation, and the text measures against regular expressions."""

import random
import re
from itertools import permutations

from odd_texts import ODD_TEXTS
from voltframe.llm import audit

SCHEMA = "doc_id bigint, source string, text string, part string, failed int"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [len(words), len(set(words)), len(text or ""), len(re.findall("[A-Z]", text or "")), len(re.findall(r"[#$%&*|]", text or ""))]


def plain_audit(docs, labels):
    """Every order of the filters applied step by step to every source."""
    texts = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            texts.setdefault(text or "", []).append(doc_id)

    def failed(doc_id, text):
        words, distinct, points, capitals, symbols = plain_counts(text)
        tests = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * points, "D": symbols > 0,
                 "E": doc_id is not None and min(texts[text or ""]) < doc_id}
        return {f for f, fails in tests.items() if fails}

    rows = [(source or "", failed(i, text), any(q == 1 for d, q, _ in labels if d == i and i is not None),
             any(t == 1 for d, _, t in labels if d == i and i is not None)) for i, source, text in docs]
    result, shares = [], {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, own in enumerate(order, 1):
                out = [r for r in left if own in r[1]]
                left = [r for r in left if own not in r[1]]
                shares[part, own] = shares.get((part, own), 0) + len(out)
                result.append((part, "".join(order), step, len(left), len(out), sum(own in r[1] for r in gone),
                               sum(r[0] == part and r[1] == {own} for r in rows), sum(r[2] for r in out), sum(r[3] for r in out)))
                gone += out
    return sorted((*r, shares[r[0], r[1][r[2] - 1]]) for r in result)


def test_measures_match_regular_expressions():
    rng = random.Random(3)
    pieces = ["a", "B", "é", " ", "🎉", " ", "\t", "\n", "#", "|", "word", "x" * 7, "x" * 8, "x" * 9, "y" * 70, "y" * 71, "\x1f", "\x85"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)] + [t for _, t in ODD_TEXTS]
    assert [list(map(int, x)) for x in zip(*audit.measure_texts(texts))] == [plain_counts(t) for t in texts]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(audit.WordTable, "_hashed", lambda self: (self.sizes.astype("uint64") % 2) << audit.np.uint64(62))
    texts = ["aa bb cc aa b b " + "z" * 80 + " " + "z" * 79 + "y", "aa bb"]
    assert [list(map(int, x)) for x in zip(*audit.measure_texts(texts))] == [plain_counts(t) for t in texts]


def test_all_orders_match_a_simulation(spark, table):
    rng = random.Random(5)
    say = lambda: " ".join(rng.choices(["one", "two", "Three", "FOUR", "five", "#", *map(str, range(80))], k=rng.choice([20, 60, 90])))
    texts = [say() for _ in range(40)]
    docs = [(i, rng.choice(["a", "b", None, ""]), rng.choice(texts)) for i in range(100, 200)] + [(i, "a", t) for i, t in ODD_TEXTS]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(90, 160)] + [(120, 1, 1), (None, 1, 1)]
    table("documents", [(*d, "x", 1) for d in docs], SCHEMA)
    root = table("labels", labels, "doc_id bigint, quality int, toxic int")
    found = audit.filter_interactions(spark, root)
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, labels)


def test_no_documents(spark, table):
    table("documents", [], SCHEMA)
    assert audit.filter_interactions(spark, table("labels", [], "doc_id bigint, quality int, toxic int")).count() == 0
