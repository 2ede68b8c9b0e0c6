import hashlib
import math
import random
import re
import string
import subprocess
import sys
from collections import Counter

from voltframe.llm import secrets

from odd_texts import ODD_TEXTS

# All keys and passwords here are made up for the tests.
RANDOM_KEY = "tR7pLq2ZxW9vBn4KsYd8"


def test_known_patterns():
    text = f"Token = \"abc123xyz\" apikey:short AKIA{'Q' * 16} AKIAQQQ {'0a' * 12} {'0a' * 11}0"
    found = [(k, text[a:b]) for k, a, b in secrets.find_secrets(text) if k != "entropy"]
    assert found == [("assign", 'Token = "abc123xyz'), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12)]


def test_windows_match_entropy_computed_anew():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choices("ab01xyzQRS+/", k=rng.randint(1, 60)))
        dense = set()
        for i in range(len(text) - 19):
            bits = -sum(c / 20 * math.log2(c / 20) for c in Counter(text[i:i + 20]).values())
            dense |= set(range(i, i + 20)) if bits >= 3.0 - 1e-12 else set()
        assert {i for a, b in secrets.dense_windows(text, 3.0) for i in range(a, b)} == dense


def test_random_strings_are_found_and_plain_ones_allowed():
    kinds = lambda text: [k for k, _, _ in secrets.find_secrets(text)]
    assert kinds(f"key {RANDOM_KEY} here") == ["entropy"]
    for text in ("the-long-compound-of-plain-words", "src/main/resources/templates", "123e4567-e89b-12d3-a456-426614174000",
                 "12345678901234567890123", "zzzzzzzzzzzzzzzzzzzzzzzz1", "Donaudampfschifffahrtsgesellschaft"):
        assert kinds(text) == [], text


def test_random_keys_are_found_whole():
    rng = random.Random(8)
    small, large, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    for chars in (digits + "abcdef", small + digits, large + digits, small + large + digits, small + large + digits + "+/", small + large + digits + "-_"):
        for size in (20, 24, 32, 40):
            keys = ["".join(rng.choices(chars, k=size)) for _ in range(2000)]
            found = sum(("entropy", 4, 4 + size) in secrets.find_secrets(f"key {key} here") for key in keys)
            assert found >= 0.99 * len(keys), (chars, size, found)


def test_names_of_words_and_numbers_are_allowed():
    for text in ("MAX_BUFFER_SIZE_IN_BYTES_2", "how-to-write-10-tests-in-v2beta1-of-it", "MTLAccelerationStructure", "flatMapGroupsInPandas",
                 "id=123e4567-e89b-12d3-a456-426614174000", "reports/2019/04/Summary_Q3_final2"):
        assert secrets.find_secrets(text) == [], text


def plain_base(text):
    """The base patterns as plain regular expressions."""
    assign = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.A) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], secrets.KINDS.index(x[0])))


def test_known_patterns_match_a_plain_search():
    rng = random.Random(4)
    pieces = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "abc", "a1" * 12, "f" * 23, "AKIA", "Q" * 16, "x/y+z", "é", "\n", "secret"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 10)))
        assert [x for x in secrets.find_secrets(text) if x[0] != "entropy"] == plain_base(text), text


def test_addresses_data_and_checksums_are_allowed():
    for text in (f"see https://example.com/watch/{RANDOM_KEY}/page now", f"src='data:image/png;base64,{RANDOM_KEY}/+{RANDOM_KEY}=='",
                 f"integrity=sha512-{RANDOM_KEY}{RANDOM_KEY}==", "call _ZN5boost10filesystem4pathC1ERKS1_ then"):
        assert secrets.find_secrets(text) == [], text
    kinds = lambda text: [k for k, _, _ in secrets.find_secrets(text)]
    assert kinds(f"https://example.com/a {RANDOM_KEY} https://example.com/b") == ["entropy"]
    assert kinds(f"https://example.com/a?key={RANDOM_KEY}") == ["entropy"]


def test_long_rulers_and_compounds_take_linear_time():
    code = ("from voltframe.llm.secrets import find_secrets\n"
            "for text in ('-' * 10000 + '2019', '-ab' * 10000 + '-2019', 'ab' * 10000 + 'AB', 'Abc' * 10000 + '-2019'):\n"
            "    find_secrets(text)")
    subprocess.run([sys.executable, "-c", code], timeout=60, check=True)


def test_query_and_redaction(spark, table):
    docs = ODD_TEXTS + [(30, f"é password: hunter22 and {RANDOM_KEY}.")]
    root = table("documents", [(i, t, 5) for i, t in docs], "doc_id bigint, text string, n_chars int")
    rows = secrets.secret_spans(spark, root).collect()
    assert len(rows) == len(docs)
    row = next(r for r in rows if r.doc_id == 30)
    assert (row.n_assign, row.spans) == (1, "assign:2:20,entropy:25:45")
    assert row.base_sha256 == hashlib.sha256(b"assign:2:20").hexdigest()
    clean = secrets.redact_secrets(spark.read.parquet(root + "/documents.parquet"))
    got = clean.where("doc_id = 30").first()
    assert (got.text, got.n_chars) == ("é [SECRET] and [SECRET].", 24)
    assert clean.where("doc_id = 2").first().text is None
