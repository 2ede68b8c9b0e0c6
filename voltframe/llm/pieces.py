"""Byte-pair encoding with a SentencePiece model in one pass over each text.

The last token of an encoded text is unique for each of its prefixes. So a table holds, for every
prefix of a word, the last token of its encoding. An automaton lists the vocabulary pieces that
end at each place; the right one is the piece that can follow the last token of the prefix before
it. Two tokens can follow each other if encoding them joined gives the same two tokens. Reading
the table from the end backwards then gives the ids.

Pieces hold a space at their start only, so words are encoded one by one and kept in a table, as
most words of a text are common ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import add_from_text, free_name
from voltframe.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: How the model writes a space. Here it is a plain space, which keeps most strings at a byte a character.
MARK = "▁"
#: Encoded words that a task keeps (about 180 MB); the table starts anew when it is full.
KEPT_WORDS = 800_000
KEPT_PAIRS = 1_000_000
#: Places where no two pieces can merge: before spaces and around line ends.
WORDS = re.compile(r" *[^ \n]+| +|\n")


class PieceEncoder:
    """Encodes like the library does for models that merge pieces without normalising the text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(self.library.get_piece_size())
        plain = [i for i in size if not (self.library.is_control(i) or self.library.is_unknown(i)
                                         or self.library.is_byte(i) or self.library.is_unused(i))]
        self.pieces = {i: self.library.id_to_piece(i).replace(MARK, " ") for i in plain}
        self.ids = {p: i for i, p in self.pieces.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Runs of spaces merge after everything else and all have the same score.
        self.runs = {p for p in self.ids if len(p) > 1 and not p.strip(" ")}
        merged = sorted((i for p, i in self.ids.items() if len(p) > 1 and p not in self.runs),
                        key=lambda i: -self.library.get_score(i))
        self.merges = {self.pieces[i]: k for k, i in enumerate(merged)}
        self.rank = {i: self.merges.get(p, -1) for p, i in self.ids.items()}
        scores = [self.library.get_score(i) for i in merged]
        if (len(set(scores)) < len(scores) or any(" " in self.pieces[i][1:] for i in merged)
                or any(self.library.get_score(self.ids[p]) >= min(scores) for p in self.runs)
                or any(c not in self.ids for p in self.ids for c in p) or not all(map(self.library.is_byte, self.byte_ids))):
            raise ValueError("the model needs distinct scores, spaces only at the start of pieces, and byte fallback")
        self.automaton = ahocorasick.Automaton()
        for p, i in self.ids.items():
            if p not in self.runs:
                self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.sizes = {i: len(p) for p, i in self.ids.items()}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.unknown = re.compile("([^" + re.escape("".join(self.characters)) + "])")
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.follows: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def _parts(self, piece: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes the piece, or None if merging never makes it."""
        if piece not in self.parts:
            seq, last = [self.ids[c] for c in self.pieces[piece]], None
            while len(seq) > 1:
                joined = [self.pieces[a] + self.pieces[b] for a, b in zip(seq, seq[1:])]
                first = min(joined, key=lambda p: self.merges.get(p, len(self.merges)))
                if first not in self.merges:
                    break
                k = joined.index(first)
                last = seq[k], seq[k + 1]
                seq[k:k + 2] = [self.ids[first]]
            self.parts[piece] = last if len(seq) == 1 else None
        return self.parts[piece]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        Undoes the merges of both, the latest first. If the tokens that then touch could merge
        before the merge just undone, encoding would have joined them.
        """
        key = left << 32 | right
        rank, before = self.rank, len(self.merges)
        apart = rank[right] < 0 or self._parts(right) is not None
        while apart:
            if self.merges.get(self.pieces[left] + self.pieces[right], before) < before:
                apart = False
                break
            if rank[left] < 0 and rank[right] < 0:
                break
            if rank[left] > rank[right]:
                before, left = rank[left], self._parts(left)[1]
            else:  # of equal merges the left one comes first, and the touching tokens are further left
                before, right = rank[right] + 1, self._parts(right)[0]
        if len(self.follows) >= KEPT_PAIRS:
            self.follows.clear()
        self.follows[key] = apart
        return apart

    def _encode_known(self, text: str) -> list[int]:
        last = [-1] * (len(text) + 1)
        follows = self.follows
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            if end > size:
                left = last[end - size]
                if left < 0:
                    continue
                apart = follows.get(left << 32 | piece)
                if apart is None:
                    apart = self.can_follow(left, piece)
                if not apart:
                    continue
            elif size > 1 and self._parts(piece) is None:
                continue
            last[end] = piece
        ids, at, sizes = [], len(text), self.sizes
        while at:
            ids.append(last[at])
            at -= sizes[last[at]]
        return ids[::-1]

    def _merge_runs(self, ids: list[int]) -> list[int]:
        """Merges neighbouring spaces from the left."""
        done: list[int] = []
        for i in ids:
            while done and (joined := self.pieces.get(done[-1], "\0") + self.pieces.get(i, "\0")) in self.runs:
                i = self.ids[joined]
                done.pop()
            done.append(i)
        return done

    def _encode_word(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for k, part in enumerate([word] if self.characters.issuperset(word) else self.unknown.split(word)):
            if k % 2:
                ids += [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
            elif part:
                ids += self._encode_known(part)
        return tuple(self._merge_runs(ids) if "  " in word else ids)

    def encode(self, text: str | None) -> list[int]:
        """The ids of the whole text, without begin and end ids; none for an empty or null text."""
        if not text:
            return []
        words, known = WORDS.findall(" " + text.replace(MARK, " ")), self.words
        found = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) < 64:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    known[word] = ids
            found.append(ids)
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(rows), np.int32, ends[-1]))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once per Python process."""
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The content of the model file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, keep: list[str], model: str | None = None, ids: str = "ids",
                     decoded: str | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` with the ``ids`` of each text, and on demand their ``decoded`` text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def make():
        own = encoder(shared.value)

        def work(texts):
            rows = [own.encode(t) for t in texts]
            return [_lists(rows), [own.decode(r) for r in rows]] if decoded else [_lists(rows)]
        return work

    return add_from_text(docs, make, {ids: "array<int>"} | ({decoded: "string"} if decoded else {}), keep)


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: the number of its token ids, and digests of the ids and of their decoded text.

    A null text counts as empty and has no ids. Repeated rows are encoded each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, ["doc_id"], decoded="decoded").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def add_token_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with the token ids of each text and their number, as ``token_ids`` and ``n_tokens``."""
    ids, count = free_name(docs, "token_ids"), free_name(docs, "n_tokens")
    return encode_documents(docs, docs.columns, ids=ids).withColumn(count, F.size(ids).cast("bigint"))
