import random
from itertools import combinations

import pytest
import xxhash

from voltframe.llm import simhash
from voltframe.llm.components import components

from odd_texts import ODD_TEXTS


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for x in words for w in x.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, near):
    """The smallest reachable value of each, by comparing all pairs."""
    root = {v: v for v in values}
    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in combinations(values, 2):
        if near(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {v: find(v) for v in values}


def test_fingerprints_match_a_plain_count():
    for _, text in ODD_TEXTS:
        if text is None or len(text) < 10_000:
            assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_meets_under_some_mask():
    masks = simhash.covering_masks(simhash.ALL_BITS)
    for a, b in combinations(range(64), 2):
        assert any(not m & (1 << a | 1 << b) for m in masks)


@pytest.mark.parametrize("limit", [100_000, 8])
def test_groups_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", limit)  # 8 makes crowded buckets split again and again
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in rng.sample(sorted(prints), 6):
        for _ in range(25):
            prints.add(centre := centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = [simhash._signed(p) for p in prints]
    got = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in signed * 2], "fingerprint bigint"))
    want = roots(signed, lambda a, b: ((a ^ b) & simhash.ALL_BITS).bit_count() <= 2)
    assert {r.fingerprint: r.group for r in got.collect()} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "node bigint, to bigint")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_odd_documents(spark, odd_documents):
    root = odd_documents()
    got = simhash.near_duplicates(spark, root).collect()
    assert len(got) == len(ODD_TEXTS)
    group = {r.doc_id: r.component_id for r in got if r.doc_id not in (9, None)}
    assert group[0] == group[1] == 0 and group[2] == group[3] == group[4] == 2 and group[6] == group[7] == 6 and group[8] == 8
    docs = spark.read.parquet(root + "/documents.parquet").selectExpr("*", "1 as fingerprint")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect()) == [-1, 0, 2, 5, 6, 8, 9, 9]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
