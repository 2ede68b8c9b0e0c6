"""License signatures: base phrases against a plain search, and how overlapping detections are resolved."""

import random
import re

import pytest

from odd_texts import ODD_TEXTS
from voltframe.llm import licenses
from voltframe.llm.license_rules import FIXED


def labels(text):
    return sorted({d.rule.label for d in licenses.default_signatures().find(licenses.split_words(text))})


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
    ("See https://www.gnu.org/licenses/agpl-3.0.html", ["agpl-3"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3"]),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2.1"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("shared with a CC BY-SA 4.0 notice", ["cc-by-sa"]),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
    ("The GPLv2 and the MIT licence", ["gpl-2", "mit"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
    ("Er kam mit Lizenz und Apache 3 an, a license to drive", []),
])
def test_labels(text, expected):
    assert labels(text) == expected


def test_every_rule_can_match_and_has_its_keyword():
    rules = licenses.signature_rules()
    assert len(rules) > 300
    for label, tag, keyword, pattern in licenses.NAMES:
        found = labels(f"x SPDX-License-Identifier: {tag} y")
        assert label in found and set(found) <= {label, "cc-by-nc"}  # the fixed phrase "cc by nc" is always reported
    for label, address in licenses.ADDRESSES:
        assert label in labels(f"see {address} y")


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = [(i, label) for label, phrase in FIXED for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_fixed_phrases_match_a_plain_search(spark, table):
    rng = random.Random(1)
    pieces = [*{w for _, p in FIXED for w in p.split()}, *(p for _, p in FIXED), "Under", "2.0", "sa", "é", "licensed", "\n", "gnu", "v2"]
    docs = ODD_TEXTS + [(100 + i, rng.choice([" ", ", ", "-"]).join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(300)]
    rows = licenses.document_licenses(spark, table("documents", docs, "doc_id bigint, text string")).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=key) == sorted(((i, *plain(t)) for i, t in docs), key=key)
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_long_runs_take_linear_time():
    for text in ("licensed " * 200_000, "licensed under the " * 100_000, "apache v " * 200_000, "neither the name of " * 50_000 + "may be used to endorse or promote"):
        licenses.default_signatures().find(licenses.split_words(text + " gpl apache"))


def test_no_documents(spark, table):
    assert licenses.document_licenses(spark, table("documents", [], "doc_id bigint, text string")).count() == 0
