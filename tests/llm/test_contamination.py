import hashlib
import re

from voltframe.llm import contamination

from odd_texts import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
ITEMS = [(1, PASSAGE), (2, "Short item!"), (2, "Short item!"), (10, None), (11, ""), (None, "nameless passage of words"), (3, PASSAGE + " sixteen")]
DOCS = ODD_TEXTS + [
    (20, f"Before it. {PASSAGE.upper()} After."), (21, "filler " * 400 + PASSAGE), (22, PASSAGE[4:]), (23, PASSAGE[14:60]),
    (24, "a short, item; twice: short item"), (25, "a nameless passage of words"), (26, PASSAGE.replace("eight", "eighty"))]


def by_hand(text):
    words = lambda t: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    own, hit, found = words(text), set(), set()
    for item, passage in ITEMS:
        parts = words(passage)
        for at in range(max(1, len(parts) - 12) if parts else 0):
            window = parts[at:at + 13]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_a_plain_search_in_one_and_many_blocks(spark, table, monkeypatch):
    docs = [(i, t) for i, t in DOCS if t is None or len(t) < 10_000]
    table("benchmark", ITEMS, "item_id bigint, text string")
    root = table("documents", docs, "doc_id bigint, text string")
    want = sorted(((i, *by_hand(t)) for i, t in docs), key=str)
    assert sorted(map(tuple, contamination.benchmark_overlap(spark, root).collect()), key=str) == want
    bench, frame = spark.read.parquet(root + "/benchmark.parquet"), spark.read.parquet(root + "/documents.parquet")
    many, names = contamination.scan(frame, bench, ["doc_id"], block_words=3)
    got = sorted(((r.doc_id, r.n_words, len(r.hits), len(r["items"])) for r in many.collect()), key=str)
    assert got == sorted((w[:4] for w in want), key=str)


def test_drops_documents_or_passages(spark, table):
    table("benchmark", ITEMS, "item_id bigint, text string")
    root = table("documents", DOCS, "doc_id bigint, text string")
    docs, bench = spark.read.parquet(root + "/documents.parquet").selectExpr("*", "0 as hits"), spark.read.parquet(root + "/benchmark.parquet")
    left = contamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} >= {0, 2, 3, 6, 21, 23, 26} and left.where("doc_id in (20, 22, 24, 25)").count() == 0
    cut = {r.doc_id: r.text for r in contamination.cut_benchmark_passages(docs, bench).where("doc_id >= 20").collect()}
    assert cut[20].split() == ["Before", "it.", "After."] and cut[24] == "a , ; twice:  " and cut[23] == PASSAGE[14:60]
    assert contamination.drop_contaminated(docs, bench.limit(0)).count() == len(DOCS)
