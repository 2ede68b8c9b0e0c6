"""Personal data and languages: models that are trained and then hold on texts they never saw."""

import random
import re
import subprocess
import sys
import zlib
from itertools import product

import numpy as np

from odd_texts import ODD_TEXTS
from voltframe.llm import language, personal

# All addresses and numbers here are made up for the tests.
WORDS = {"en": "the river was near and they went home with some bread", "de": "der schöne weg ist nicht weit und führt über die brücke",
         "ru": "река была рядом и они пошли домой с хлебом"}


def test_known_patterns():
    text = "x a.b@mail.example.com 10.0.0.256 10.0.0.255, 4111 1111 1111 1111, +1 (555) 010-0000 +12"
    assert [(k, text[a:b]) for k, a, b in personal.find_known(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0000")]


def plain_known(text):
    """The patterns as plain regular expressions, searched from the left."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda found: [int(c) for c in found if c in "0123456789"]
    checksum = lambda own: sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(own))) % 10
    valid = {"email": lambda f: True, "ip": lambda f: all(int(p) <= 255 for p in f.split(".")),
             "card": lambda f: 16 <= len(digits(f)) <= 19 and not checksum(digits(f)), "phone": lambda f: 8 <= len(digits(f)) <= 15}
    return [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if valid[kind](m[0])]


def test_known_patterns_match_a_plain_search():
    rng = random.Random(9)
    pieces = ["a", "b.c", "@", "@x.y", "a@b.c", "_d@e.f", ".", "-", "1", "25", "255", "256", "1.2.3.4", "0001", " ", "+", "+49 30 ", "4111 1111 1111 1111", "(", ")", "é", "%"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert personal.find_known(text) == plain_known(text), text


def test_long_runs_take_linear_time():
    code = ("import time\nfrom voltframe.llm.personal import find_known\n"
            "for run in ('31415926535', '.', 'abc', '1.', 'a.', '+', '1 ', '@a', 'a@', '-', '+1'):\n"
            "    for text in (run * (1_000_000 // len(run)) + '@', 'x@' + run * (1_000_000 // len(run)) + ' a@b.c'):\n"
            "        start = time.process_time()\n        find_known(text)\n        assert time.process_time() - start < 2, run")
    subprocess.run([sys.executable, "-c", code], timeout=120, check=True)


def test_training_leaves_out_numbers_that_no_pattern_knows():
    window = "0 4 4 0 0\ncall +1 555-010-0000 or 555-010-0001"
    assert list(personal.examples(window)) == [(["call", "+1", "555-010-0000", "or"], [0, 4, 4, 0]), (["call", "555-010-0000", "or"], [0, 4, 0])]
    assert list(personal.examples("4\n+1-555-010-0000"))[1] == (["555-010-0000"], [4])


def test_best_labels_match_all_paths():
    field = personal.WordField({f: i for i, f in enumerate({f for fs in personal.features("a b 1 c@d".split()) for f in fs})}, 3)
    rng = np.random.default_rng(1)
    field.weights, field.turns = rng.normal(size=field.weights.shape), rng.normal(size=(3, 3))
    sentences = ["a b 1 c@d".split(), "1 c@d".split(), ["a"]]
    found, _ = field.table(sentences)
    for row, words, path in zip(found, sentences, field.decode(sentences)):
        score = field.weights[row].sum(axis=1)
        value = lambda p: sum(score[i, x] for i, x in enumerate(p)) + sum(field.turns[a, b] for a, b in zip(p, p[1:]))
        assert tuple(path) == max(product(range(3), repeat=len(words)), key=value)


def test_field_finds_numbers_without_country_code(spark, table):
    rng = random.Random(4)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    docs = [(i, f"{rng.choice(['call', 'ring', 'dial'])} +1 {phone()} after {rng.randint(1, 9)} or by {rng.randint(1990, 2030)} then") for i in range(300)]
    docs += ODD_TEXTS + [(900, "now call (212) 555-0187, please")]
    rows = personal.personal_data(spark, table("documents", docs, "doc_id bigint, text string")).collect()
    assert len(rows) == len(docs) and all(r.n_phone == 1 for r in rows if r.doc_id is not None and 10 <= r.doc_id < 300)
    assert next(r.spans for r in rows if r.doc_id == 900) == "likely_phone:9:23"


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(100):
        scores = rng.normal(size=(6, 3)) * 3
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert np.isclose(value(language.best_path(scores, 2.0)), max(map(value, product(range(3), repeat=6))))


def test_languages_of_unseen_and_mixed_texts(spark, table):
    rng = random.Random(6)
    say = lambda lang, n=12: " ".join(rng.choices(WORDS[lang].split(), k=n))
    docs = [(i, say(lang), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=400))]
    odd = [(1000, None, "en"), (1001, "12 – 34 …", None), (1002, "", "de"), (None, say("en"), None)]
    root = table("documents", docs + odd, "doc_id bigint, text string, lang string")
    rows = {r.doc_id: r for r in language.document_languages(spark, root).collect()}
    assert all(r.held_out == (i is not None and zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    unseen = [i for i, _, _ in docs if rows[i].held_out]
    assert len(unseen) > 50 and all(rows[i].lang_pred == docs[i][2] for i in unseen)
    assert [rows[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "en"]
    model = language.train(spark.read.parquet(root + "/documents.parquet"))
    text = f"{say('de')} {say('ru')}"
    main, _, spans = next(iter(model.label([text])))
    assert [s["kind"] for s in spans] == ["de", "ru"] and text[spans[1]["start"]:spans[1]["end"]] == text[len(text) - (spans[1]["end"] - spans[1]["start"]):]


def test_rare_languages_keep_all_their_training_texts(spark):
    rng = random.Random(7)
    say = lambda lang: " ".join(rng.choices(WORDS[lang].split(), k=12))
    docs = [(i, "de" if i % 1000 == 0 else "en") for i in range(5000)]
    model = language.train(spark.createDataFrame([(i, lang, say(lang)) for i, lang in docs], "doc_id bigint, lang string, text string"), 50)
    assert model.languages == ["de", "en"] and model.languages[model.usual] == "en"
    assert [x[0] for x in model.label([say(lang) for lang in ["de", "en"] * 50])] == ["de", "en"] * 50


def test_letters_weigh_a_text_not_bytes(spark):
    rng = random.Random(8)
    say = lambda lang, n: " ".join(rng.choices(WORDS[lang].split(), k=n))
    model = language.train(spark.createDataFrame([(i, lang, say(lang, 30)) for i, lang in enumerate(["en", "ru"] * 50)], "doc_id bigint, lang string, text string"))
    main, score, _ = next(model.label([say("en", 30) + " " + say("ru", 18)]))
    english = next(model.label([say("en", 30)]))
    assert main == "en" and 0.5 < score < 0.75 and english[:2] == ("en", 1.0)


def test_languages_without_labels_or_documents(spark, table):
    schema = "doc_id bigint, text string, lang string"
    rows = language.document_languages(spark, table("documents", [(i, t, None) for i, t in ODD_TEXTS], schema)).collect()
    assert len(rows) == len(ODD_TEXTS) and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}


def test_no_documents(spark, table):
    root = table("documents", [], "doc_id bigint, text string, lang string")
    assert language.document_languages(spark, root).count() == 0
    assert personal.personal_data(spark, root).count() == 0
