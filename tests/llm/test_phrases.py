"""Phrases against plain counting, and the counting filter's exactness."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from odd_texts import ODD_TEXTS
from voltframe.llm import phrases


def plain(docs, least, top):
    counts, sizes = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("block, size", [(phrases.BLOCK_WORDS, phrases.FILTER_SIZE), (50, 40)])
def test_phrases_match_plain_counting(spark, monkeypatch, block, size):
    monkeypatch.setattr(phrases.text_blocks, "__defaults__", (block,))
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (size,))
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉTÉ", "x\x85y", "a", "b", "c d", "zz", *map(str, range(30))]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ", ", ";"]
    say = lambda: "".join(rng.choice([w, "new york", "New York city"] if rng.random() < 0.2 else [w]) + rng.choice(ends) for w in rng.choices(words, [9, 2, 6, *[1] * (len(words) - 3)], k=60))
    docs = [(rng.choice(["en", "en", "de", None, "und"]), say()) for _ in range(150)] + [("en", t) for _, t in ODD_TEXTS if t is None or len(t) < 1000]
    found = phrases.find_phrases(spark.createDataFrame(docs, "lang string, text string"), "lang", 10, 40)
    assert sorted(map(tuple, found.collect())) == plain(docs, 10, 40)


@pytest.mark.parametrize("bits", [4, 19, 21, 22, 32])
def test_permutation_is_undone(bits):
    rng = np.random.default_rng(1)
    first, rest = rng.integers(0, 1 << bits, 1000, np.uint64), rng.integers(0, 1 << 2 * bits, 1000, np.uint64)
    mixed = phrases.permute(first, rest, bits)
    assert mixed[0].max() < 1 << bits and mixed[1].max() < 1 << 2 * bits
    assert all(np.array_equal(a, b) for a, b in zip(phrases.restore(*mixed, bits), (first, rest)))


@pytest.mark.parametrize("bits", [4, 19, 32])
def test_filter_counts_keys_that_differ_in_any_bit(bits):
    rng = np.random.default_rng(2)
    keys = [(int(q) << bits - 2, int(r) << 2 * bits - 2 | int(s)) for q, r, s in rng.integers(0, 3, (500, 3))]
    parts = [phrases.CountingFilter(bits, *np.array(keys[i:i + 50], np.uint64).T, np.ones(50, np.int64)) for i in range(0, 500, 50)]
    whole = phrases.CountingFilter.merged(phrases.CountingFilter.merged([p]) for p in parts)
    back = phrases.CountingFilter.unpacked(bits, *whole.packed())
    expected = sorted(Counter(keys).items())
    for made in (whole, back):
        assert [((int(q), int(r)), int(n)) for q, r, n in zip(made.quotients, made.remainders, made.counts)] == expected
    assert sum(len(part) for _, part in whole.slices(7)) == len(whole)


def test_no_phrases(spark, table):
    schema = "doc_id bigint, lang string, text string, first int"
    assert phrases.corpus_phrases(spark, table("documents", [], schema)).count() == 0
    rare = spark.createDataFrame([("en", "only a few words"), ("en", None), (None, "")], "lang string, text string")
    assert phrases.find_phrases(rare, "lang").count() == 0
