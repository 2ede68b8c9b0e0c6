import numpy as np

from voltframe.llm import quality

from odd_texts import ODD_TEXTS

SCHEMA = "doc_id bigint, text string, lang string"


def by_hand(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 3000 else None
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            None if inside is None else len(inside))


def test_counts_match_a_plain_count():
    for text in [t for _, t in ODD_TEXTS] + ["a b c a b c a", "a a a a", "x | y\nx | y\n\n# z", "a b c d"]:
        got, want = quality.text_counts(text)[:5], by_hand(text)
        assert got[:4] == want[:4] and want[4] in (None, got[4]), text


def test_binomial_tail_is_exact():
    assert np.isclose(quality.binomial_tail(1, 3, 0.5), 0.5)
    assert np.isclose(quality.binomial_tail(0, 300, 0.01), 0.99 ** 300)


def test_cutoff_is_certified_and_lenient():
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[2], good[10], bad[40] = 5000, 400, 30
    assert quality.certified_cutoff(good, bad, 0.01, 0.01) == 40
    bad[10] = 5  # rejecting at 10 percent would lose 400 of 5400 good texts
    assert quality.certified_cutoff(good, bad, 0.01, 0.01) == 40
    assert quality.certified_cutoff(good // 100, bad, 0.01, 0.01) is None  # too few labels to tell


def test_rejects_junk_and_keeps_good_texts(spark, table):
    plain = lambda i: " ".join(f"w{(i * 7 + k * k) % 4999}x{k}" for k in range(60))
    docs = [(i, plain(i), "en") for i in range(1500)] + [(i, plain(i).replace("x", "***"), "en") for i in range(1500, 1540)]
    docs += [(2000, None, None), (2001, "", "en"), (2002, "short", "xx")]
    table("labels", [(i, 1 if i < 1500 else 0) for i in range(0, 1540)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    root = table("documents", docs, SCHEMA)
    kept = {r.doc_id for r in quality.quality_verdicts(spark, root).where("kept").collect()}
    assert kept == set(range(1500))
    stage = quality.keep_good_documents(spark.read.parquet(root + "/documents.parquet").selectExpr("*", "1 as kept", "2 as n_words"),
                                        spark.read.parquet(root + "/labels.parquet"))
    assert stage.columns == ["doc_id", "text", "lang", "kept", "n_words"] and stage.count() == 1500


def test_languages_with_few_labels_lose_the_same_junk(spark, table):
    plain = lambda i: " ".join(f"w{(i * 7 + k * k) % 4999}x{k}" for k in range(60))
    good = [(i, plain(i), lang) for i, lang in enumerate(["en"] * 400 + ["de"] * 300 + ["fr"] * 20 + [None] * 5)]
    junk = [(1000 + i, plain(i).replace("x", "***"), lang) for i, lang in enumerate(["en", "de", "fr", None] * 10)]  # made up for the test
    table("labels", [(i, 1) for i in range(720)] + [(1000 + i, 0) for i in range(0, 40, 4)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(spark, table("documents", good + junk, SCHEMA)).where("kept").collect()}
    assert kept == {i for i, _, _ in good}


def test_a_language_with_such_good_texts_keeps_them(spark):
    rows = [(i, "code" if i % 2 else "en", False, 20 if i % 2 else 0, 1, 0, 0) for i in range(2000)] + [(5000 + i, "en", False, 20 * i, 1, 0, 0) for i in (1, 2, 3)]
    measured = spark.createDataFrame(rows, "doc_id int, stratum string, base_failed boolean, symbols int, capitals int, repeated_words int, repeated_lines int")
    labels = spark.createDataFrame([(r[0], int(r[0] < 5000)) for r in rows], "doc_id int, quality int")
    found = {r.stratum: tuple(r[1:]) for r in quality.select_cutoffs(measured, labels).collect()}
    assert all(x[1:] == (None, None, None) for x in found.values())
    assert found["en"][0] <= 20 < found["code"][0] <= 40


def test_empty_tables(spark, table):
    table("labels", [], "doc_id bigint, quality int")
    assert quality.quality_verdicts(spark, table("documents", [], SCHEMA)).count() == 0
