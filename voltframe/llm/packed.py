"""Token ids in files of fixed-width bits.

A file holds the ids of many documents, each id in the fewest bits that fit the vocabulary::

    blocks of BLOCK ids, packed       the last one is padded with zeros
    doc ids        int64 each         0 for a null id
    null flags     uint8 each
    token ends     int64 each         ids of this file up to the end of the document
    footer         6 x int64          magic, bits, ids per block, ids, documents, bytes of a block

All numbers are little-endian. Blocks have equal size, so any range of ids can be read alone.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import file_system, shared_folder, stored
from voltframe.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 1 << 16
MAGIC = 0x44494B4F54
#: Encoded words that a task keeps (about 350 MB); the table starts anew when it is full.
KEPT_WORDS = 1_600_000
#: Ids that a reader unpacks at once.
READ_IDS = 1 << 22

#: Bytes of text that a task encodes at once, if no single text is longer.
TEXT_BYTES = 1 << 21

#: White space other than spaces and line ends.
OTHER_SPACE = r"[\t\x0B-\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids``, a multiple of eight of them, in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    groups = ids.reshape(-1, 8).astype(np.uint64)
    out = np.zeros((len(groups), bits + 8), np.uint8)
    for k in range(8):
        at, shift = divmod(k * bits, 8)
        moved = (groups[:, k] << np.uint64(shift)).astype("<u8").view(np.uint8).reshape(-1, 8)
        out[:, at:at + (bits + shift + 7) // 8] |= moved[:, :(bits + shift + 7) // 8]
    return out[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids of whole groups of eight, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}").astype("<u4")
    groups = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(groups), 8), "<u4")
    for k in range(8):
        at, shift = divmod(k * bits, 8)
        value = np.zeros(len(groups), np.uint64)
        for j in range((bits + shift + 7) // 8):
            value |= groups[:, at + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return out.ravel()


class IdWriter:
    """Writes the ids of documents in order, holding one block of them in memory."""

    def __init__(self, path: str, bits: int):
        system, place = file_system(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.file, self.bits = system.open_output_stream(place), bits
        self.waiting, self.held, self.total = [], 0, 0
        self.docs, self.nulls, self.ends = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id or 0)
        self.nulls.append(doc_id is None)
        self.total += len(ids)
        self.ends.append(self.total)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            self.file.write(pack(ids[:whole], self.bits))
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.held:
            self.file.write(pack(np.concatenate([*self.waiting, np.zeros(BLOCK - self.held, np.uint32)]), self.bits))
        for values, kind in ((self.docs, "<i8"), (self.nulls, "u1"), (self.ends, "<i8")):
            self.file.write(np.array(values, kind).tobytes())
        self.file.write(np.array([MAGIC, self.bits, BLOCK, self.total, len(self.docs), BLOCK * self.bits // 8], "<i8").tobytes())
        self.file.close()


class IdReader:
    """Reads the ids of any documents of one file."""

    def __init__(self, path: str):
        system, place = file_system(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        magic, self.bits, self.block, self.total, count, self.block_bytes = np.frombuffer(self.file.read_at(48, size - 48), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of packed token ids")
        tail = self.file.read_at(17 * count, size - 48 - 17 * count)
        nulls = np.frombuffer(tail, "u1", count, 8 * count)
        self.doc_ids = [None if n else d for d, n in zip(np.frombuffer(tail, "<i8", count).tolist(), nulls)]
        self.ends = np.r_[0, np.frombuffer(tail, "<i8", count, 9 * count)]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at the places ``first`` to ``last`` - 1 of the file."""
        if first == last:
            return np.zeros(0, "<u4")
        start, end = first // self.block, -(-last // self.block)
        data = self.file.read_at((end - start) * self.block_bytes, start * self.block_bytes)
        return unpack(data, self.bits)[first - start * self.block:last - start * self.block]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Doc id, place of the first id and ids of each document, a few blocks read at a time."""
        doc = 0
        while doc < len(self.doc_ids):
            last = max(doc + 1, int(np.searchsorted(self.ends, self.ends[doc] + READ_IDS, "right")) - 1)
            ids = self.ids(self.ends[doc], self.ends[last])
            for k in range(doc, last):
                yield self.doc_ids[k], int(self.ends[k]), ids[self.ends[k] - self.ends[doc]:self.ends[k + 1] - self.ends[doc]]
            doc = last


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the place of each text's first word, with the number of words at the end.

    Words are cut where the tokenizer always splits a text whose only white space is spaces and line
    ends: before white space, and after a line end that stands alone. A text with other white space is one word.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    size = int(ends[-1] - ends[0])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    data = texts.buffers()[2].slice(int(ends[0]), size)
    ends = ends - ends[0]
    chars = np.frombuffer(data, np.uint8)
    starts = np.zeros(size + 1, bool)
    starts[ends] = True
    white = (chars == 32) | (chars == 10)
    run = white.copy()
    run[1:] &= ~white[:-1] | starts[1:-1]
    cut = starts[:-1] | run
    cut[1:] |= run[:-1] & (chars[:-1] == 10) & ~white[1:]
    for k in np.flatnonzero(pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)).tolist():
        cut[ends[k] + 1:ends[k + 1]] = False
    places = np.append(np.flatnonzero(cut), size)
    words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), data])
    return words, np.searchsorted(places, ends)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``TEXT_BYTES`` bytes of text each."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a character of a token stands for a byte
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, new: list[str]) -> None:
        """Encode new words. Those between a space and a letter or sign are encoded as one text,
        which the tokenizer splits at the same places, and are told apart by their tokens' bytes."""
        joined = [w for w in new if w[0] == " " and not w[-1].isspace()]
        rest = [w for w in new if w[0] != " " or w[-1].isspace()]
        self.words.update((w, ids.tobytes()) for w, ids in zip(rest, self._encode(rest)))
        if joined:
            ids = self._encode(["".join(joined)])[0]
            ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in joined])
            ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)
            data, start = ids.tobytes(), 0
            for w, end in zip(joined, ends.tolist()):
                self.words[w] = data[start:end]
                start = end

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null has none. A word that several texts hold is looked up once."""
        words, first = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        known = self.words
        new = [w for w in distinct if w not in known]
        self._add(new)
        found = pa.array([known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        for w in new:
            if len(w) > 64:
                del known[w]
        if not len(found):
            return [np.zeros(0, "<u4")] * len(texts)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, 8 * found.offset) // 4
        ids = np.frombuffer(found.buffers()[2], "<u4", ends[-1])
        return [ids[a:b] for a, b in zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist())]


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition file's content, built once per Python process."""
    return WordTokenizer(definition)


def write_ids(docs: DataFrame, definition: str, folder: str) -> DataFrame:
    """Encode ``docs`` in ascending doc_id order into files below ``folder``.

    Returns ``part``, ``path`` and ``n_ids`` of each file; the ids of part 0 come first. Rows with
    equal ids follow each other in the order of their text's hash, and null ids come first. A task that runs again
    writes a new file, and only the files returned count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    model = json.loads(definition)
    top = max([*model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens", []))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, writer = tokenizer(shared.value), TaskContext.get().partitionId(), None
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for rows in text_slices(batch):
                if not rows.num_rows:
                    continue
                writer = writer or IdWriter(path, int(top).bit_length())
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), own.encode(rows["text"])):
                    writer.add(doc_id, np.append(ids, np.uint32(END_ID)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.total]})

    placed = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
    return stored(placed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
                  .mapInArrow(write, "part bigint, path string, n_ids bigint"), "id-files")


def read_ids(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), and ``ids`` without the end id, as
    their number and CRC-32, for each document in the files that :func:`write_ids` returned."""
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                rows = []
                for doc_id, start, ids in IdReader(path).documents():
                    rows.append((doc_id, base + start, len(ids), zlib.crc32(ids.tobytes())))
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)

    def _rows(rows):
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return (files.select("part", "path", before.alias("base")).repartition(tasks, "part").select("path", "base")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def packed_token_ids(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One row per document as read back from the files: where its ids start, how many, and their CRC-32.

    Each document ends with id 0, which counts. A null text has that id only. ``path`` is the
    tokenizer's definition, by default the one in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    return read_ids(write_ids(read_table(spark, root, "documents"), definition, shared_folder(spark, "token-ids")))
