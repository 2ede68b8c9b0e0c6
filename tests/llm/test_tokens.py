import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from odd_texts import ODD_TEXTS
from voltframe.llm import packed, pieces


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(pieces.read_model())


def test_pieces_match_the_library(encoder):
    rng = random.Random(1)
    known = sorted(encoder.ids)
    texts = [t for _, t in ODD_TEXTS if t] + [" " * 50, "a" * 3000, "\n\n  \n", "▁a ▁▁", "<s> </s>", "\0"]
    texts += ["".join(rng.choices("aab  eth\n\t▁THE.,'0é梦🎉", k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices(known, k=rng.randint(1, 8))) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text) == encoder.library.encode(text), repr(text[:80])


def test_piece_query(spark, odd_documents, encoder):
    got = sorted(map(tuple, pieces.piece_tokens(spark, odd_documents()).collect()), key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [(i, encoder.library.encode(t or "")) for i, t in ODD_TEXTS]
    assert got == sorted([(i, len(x), digest(",".join(map(str, x))), digest(encoder.library.decode(x))) for i, x in ids], key=str)


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 15, 16, 17, 24, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 4096, dtype=np.uint64).astype(np.uint32)
    data = packed.pack(ids, bits)
    assert len(data) == 4096 * bits // 8 and np.array_equal(packed.unpack(data, bits), ids)


def test_random_access(tmp_path):
    rng = np.random.default_rng(0)
    docs = [(i if i % 5 else None, rng.integers(0, 50257, n, dtype=np.uint32)) for i, n in enumerate([0, 3, 70_000, 1, 200_000, 0, 65_536])]
    writer = packed.IdWriter(str(tmp_path / "new" / "x.ids"), 16)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    reader = packed.IdReader(str(tmp_path / "new" / "x.ids"))
    every = np.concatenate([ids for _, ids in docs])
    for a, b in [(0, 5), (69_999, 70_005), (len(every) - 1, len(every)), (10, 10), (0, len(every))]:
        assert np.array_equal(reader.ids(a, b), every[a:b])
    for (doc_id, ids), (got_id, _, got) in zip(docs, reader.documents(), strict=True):
        assert doc_id == got_id and np.array_equal(ids, got)


def test_words_are_split_like_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packed.TOKENIZER_FILE), encoding="utf-8") as file:
        own = packed.WordTokenizer(file.read())
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab  \n\n\t\r\xa0 \x1c's'll.é梦0", k=rng.randint(0, 30))) for _ in range(5000)] + ["<|endoftext|> a<|endoftext|>"]
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        for text, ids in zip(part, own.encode(pa.array(part)), strict=True):
            assert ids.tolist() == own.library.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_repeated_word_is_looked_up_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packed.TOKENIZER_FILE), encoding="utf-8") as file:
        own = packed.WordTokenizer(file.read())
    asked = []

    class Words(dict):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    own.words = Words()
    texts = pa.array(["", "a b\n", None, "\n", "a b" + " b" * 1000, " b\tb", ""]).slice(1)
    got = own.encode(texts)
    assert [ids.tolist() for ids in got] == [own.library.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
    assert sorted(asked) == ["\n", " b", " b\tb", "a"]


def test_texts_are_encoded_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(packed, "TEXT_BYTES", 10)
    texts = ["abcd", None, "é" * 4, "x" * 50, "", "abc", "abcdefgh"]
    parts = [p["text"].to_pylist() for p in packed.text_slices(pa.record_batch({"text": texts}))]
    assert sum(parts, []) == texts and all(sum(len((t or "").encode()) for t in p[1:]) < 10 for p in parts)


def test_packed_query(spark, odd_documents):
    root = odd_documents()
    rows = sorted(packed.packed_token_ids(spark, root).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([i for i, _ in ODD_TEXTS], key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packed.TOKENIZER_FILE))
    want = [zlib.crc32(np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for _, t in ODD_TEXTS]
    assert sorted(r.ids_crc32 for r in rows) == sorted(want)
    assert packed.read_ids(packed.write_ids(spark.read.parquet(root + "/documents.parquet").limit(0), library.to_str(), root + "/none")).count() == 0
