import hashlib
import random

import numpy as np
import pytest

from voltframe.llm import repeats

from odd_texts import ODD_TEXTS

PLACES = random.Random(5)
WORDS = ["river", "bank", "stone", "çay", "梦中", "of", "the", "a", "lantern", "\n", "0", "\x00"]


def prose(words):
    return " ".join(PLACES.choice(WORDS) for _ in range(words))


def plain_cut(rows, length):
    """Removed spans and kept bytes of each row, from the smallest id of every string."""
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for at in range(len(t) - length + 1):
            s = t[at:at + length]
            first[s] = min(i, first.get(s, i))
    cut = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        edges = [k for k in range(len(t) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        cut.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return cut


def check(spark, rows, length):
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), length).collect()
    got = sorted((str(r.doc_id), r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found)
    assert got == sorted((str(i), len((t or "").encode()), spans, kept)
                         for (i, t), (spans, kept) in zip(rows, plain_cut(rows, length)))


@pytest.mark.parametrize("length", [3, 8, 50])
def test_classes_match_sorted_strings(length):
    texts = [prose(PLACES.randrange(1, 30)).encode() for _ in range(60)]
    texts += [texts[3], texts[4][5:], b"a" * 90, b"a" * 70, b"", b"a"]
    data, order = repeats.suffix_array(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = b"\xff".join(texts) + b"\xff"
    suffixes = [(joined[at:ends[np.searchsorted(ends, at, "right")] - 1], at) for at in range(len(joined))]
    assert order.tolist() == [at for _, at in sorted(suffixes)]
    marks = repeats.common_prefix_classes(data, order, length)
    expected = [True] + [len(a) < length or a[:length] != b[:length]
                         for (a, _), (b, _) in zip(sorted(suffixes), sorted(suffixes)[1:])]
    assert marks.tolist() == expected


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 2])
def test_repeats_match_a_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3_000)
    shared = [prose(25) for _ in range(4)]
    rows = [(i, f"{prose(PLACES.randrange(20))}{PLACES.choice(shared)}{prose(PLACES.randrange(20))}") for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(5)] + [(7, rows[7][1]), (None, rows[9][1]), (None, prose(40)), (200, "a" * 300), (201, "a" * 49), (202, "a" * 50)]
    check(spark, rows, 50)


def test_odd_documents(spark, odd_documents):
    rows = repeats.repeated_passages(spark, odd_documents()).collect()
    assert len(rows) == len(ODD_TEXTS)
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (9, None)}
    first = ODD_TEXTS[0][1].encode()
    assert (by_id[0].n_removed, by_id[0].kept_sha256) == (0, hashlib.sha256(first).hexdigest())
    assert (by_id[1].n_removed, by_id[1].n_spans, by_id[1].kept_sha256) == (len(first), 1, hashlib.sha256(b"").hexdigest())
    assert (by_id[2].n_bytes, by_id[2].n_spans) == (0, 0)
    assert by_id[6].n_removed == 0 and by_id[7].n_removed == by_id[6].n_bytes


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_no_tables_stay_in_the_catalog(spark):
    check(spark, [(i, prose(30)) for i in range(5)] * 2, 8)
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("text_blocks")] == []
