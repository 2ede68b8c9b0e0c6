"""Removal of passages that an earlier document already has, by suffix sorting.

Every byte goes that lies in a string of ``length`` bytes which also starts in a document with a
smaller id. Equal strings have to meet in one task, without sending each of them on its own:

1. Texts are packed into blocks, and whole copies of an earlier text are found by their digests.
   The *key* of a window of ``length`` bytes is the smallest hash of the grams in it, so
   neighbouring windows mostly share it, and equal windows always do.
2. Each block asks which of its keys other blocks have too. Keys of one document only end here.
3. For the others, each run of windows with one key goes, as a short text, to the task of that key.
   There the texts are suffix-sorted, and intervals of their Burrows-Wheeler transform are extended
   backwards, breadth first. This finds common prefixes by increasing length and stops at
   ``length``: suffixes that no boundary separates by then start with the same string.
4. The smallest id that has each string goes back to the blocks, which drop what is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import bucketed, stored, whole_groups
from voltframe.sources.tables import read_table

LENGTH = 50
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Texts of one key that a task compares; the windows of more frequent keys are grouped one by one.
CROWDED = 20_000
#: Stands for a null id: such a document comes after all others.
NO_ID = (1 << 63) - 1
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SLICE = 1 << 16


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts joined into compressed blocks, with the ids and sizes of their documents."""
    part, count = TaskContext.get().partitionId(), 0
    ids, texts, held = [], [], 0

    def block():
        return pa.RecordBatch.from_arrays([
            pa.array([part << 32 | count], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
            pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            pa.array([[hashlib.sha1(t).digest() for t in texts]], pa.list_(pa.binary())),
            pa.array([pa.Codec("zstd", 6).compress(b"".join(texts), asbytes=True)], pa.binary())], names=["block", "ids", "sizes", "digests", "data"])

    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = (text.as_py() or "").encode("utf-8", "replace")
            if texts and held + len(text) > BLOCK_BYTES:
                yield block()
                ids, texts, held, count = [], [], 0, count + 1
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
    if texts:
        yield block()


def _window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the smallest hash of its grams of two fifths that length."""
    gram = max(1, 2 * length // 5)
    span = length - gram + 1
    keys = np.empty(max(0, len(data) - length + 1), np.uint64)
    for at in range(0, len(keys), SLICE):
        power, size = data[at:at + SLICE + length - 1].astype(np.uint64) + np.uint64(1), 1
        hashes, have, left = None, 0, gram
        while left:
            if left & 1:
                factor = np.uint64(pow(BASE, size, 1 << 64))
                hashes = power if hashes is None else hashes[:len(power) - have] * factor + power[have:][:len(hashes)]
                have += size
            left >>= 1
            if left:
                power = power[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + power[size:]
                size *= 2
        hashes = hashes ^ hashes >> np.uint64(32)
        hashes *= np.uint64(MIX)
        hashes ^= hashes >> np.uint64(29)
        size = 1
        while 2 * size <= span:
            hashes, size = np.minimum(hashes[:-size], hashes[size:]), 2 * size
        if size < span:
            hashes = np.minimum(hashes[:size - span], hashes[span - size:])
        keys[at:at + SLICE] = hashes
    return keys


class Block:
    """The documents of a block and their runs of windows with one key. Copies have no runs."""

    def __init__(self, ids: list[int], sizes: list[int], copies: list[int], data: bytes, length: int):
        self.length, self.copied = length, np.zeros(len(ids), bool)
        self.copied[copies] = True
        self.ids, self.sizes = np.array(ids, np.int64), np.array(sizes, np.int64)
        self.bytes = pa.decompress(data, int(self.sizes.sum()), "zstd", asbytes=True)
        self.data, self.ends = np.frombuffer(self.bytes, np.uint8), np.cumsum(self.sizes)
        keys = _window_keys(self.data, length)
        new = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
        for edge in (self.ends, np.maximum(self.ends - length + 1, 0)):
            new[edge[edge < len(keys)]] = True
        edges = np.flatnonzero(new)
        doc = np.searchsorted(self.ends, edges[:-1], "right")
        whole = (edges[:-1] + length <= self.ends[doc]) & ~self.copied[doc]
        self.start, self.stop = edges[:-1][whole], edges[1:][whole]
        self.doc = self.ids[doc[whole]]
        run_keys = keys[self.start] * np.uint64(BASE)
        self.keys, self.which = np.unique(run_keys ^ run_keys >> np.uint64(31), return_inverse=True)

    def by_bucket(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of the sorted keys, and where the keys of each start."""
        return np.unique((self.keys >> np.uint64(64 - bits)).astype(np.int64), return_index=True)

    def pieces(self, bits: int, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, dict[bytes, list[int]]]:
        """Runs whose keys other documents have, the piece of each, and the pieces: distinct texts
        with their place, key, smallest and largest id."""
        least, most = np.full(len(self.keys), NO_ID), np.full(len(self.keys), -NO_ID - 1)
        np.minimum.at(least, self.which, self.doc)
        np.maximum.at(most, self.which, self.doc)
        shared = least != most
        found = {a["bucket"]: a["shared"] for a in answers}
        buckets, starts = self.by_bucket(bits)
        for bucket, at, end in zip(buckets.tolist(), starts, [*starts[1:], len(self.keys)]):
            shared[at:end] |= np.unpackbits(np.frombuffer(found[bucket], np.uint8), count=end - at).astype(bool)
        runs = np.flatnonzero(shared[self.which])
        pieces: dict[bytes, list[int]] = {}
        piece = np.empty(len(runs), np.int64)
        keys = self.keys[self.which[runs]].view(np.int64)
        for k, (at, end, key, doc) in enumerate(zip(self.start[runs].tolist(), (self.stop[runs] + self.length - 1).tolist(),
                                                    keys.tolist(), self.doc[runs].tolist())):
            entry = pieces.setdefault(self.bytes[at:end], [len(pieces), key, doc, doc])
            piece[k] = entry[0]
            if doc < entry[2]:
                entry[2] = doc
            elif doc > entry[3]:
                entry[3] = doc
        return runs, piece, pieces


def _each_block(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, Block(row["ids"], row["sizes"], row["copies"] or [], row["data"], length)


def _ask(length: int, bits: int):
    """The distinct keys of each block, by bucket.

    The bucket has the first ``bits`` bits and the next 32 are sent. Keys that differ only after
    them seem shared, which costs a comparison but changes no result.
    """
    def run(batches):
        for row, block in _each_block(batches, length):
            buckets, starts = block.by_bucket(bits)
            if len(buckets):
                keys = [part.tobytes() for part in np.split((block.keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32), starts[1:])]
                yield pa.RecordBatch.from_pydict({"bucket": buckets, "block": [row["block"]] * len(keys), "keys": keys})
    return run


def _answer(asked: pa.Table) -> pa.Table:
    """For the keys of one bucket, a bit for each that says if another block has it."""
    keys = [np.frombuffer(k, np.uint32) for k in asked["keys"].to_pylist()]
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    same = joined[order[1:]] == joined[order[:-1]]
    shared = np.zeros(len(joined), bool)
    shared[order] = np.r_[False, same] | np.r_[same, False]
    parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                     "shared": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def _pieces(length: int, bits: int):
    """The pieces of each block."""
    def run(batches):
        for row, block in _each_block(batches, length):
            found = block.pieces(bits, row["answers"] or [])[2]
            if found:
                piece, key, doc, last = map(list, zip(*found.values()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array([row["block"]] * len(key)), pa.array(piece), pa.array(list(found), pa.binary()),
                     pa.array(doc), pa.array(last)], names=["key", "block", "piece", "text", "doc", "last"])
    return run


def suffix_array(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The joined texts, each with an end mark, and the order of their suffixes.

    A suffix ends with its text. The end marks are smaller than any byte, and that of an earlier
    text is smaller than that of a later one.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # no UTF-8 text has the byte 255
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    rank, size = data.astype(np.uint64), 1

    def then(shift: int) -> np.ndarray:
        after = np.zeros_like(rank)
        after[:-size] = rank[size:]
        after[left <= size] = 0
        return rank << np.uint64(shift) | after

    while size < 8:
        rank, size = then(8 * size), 2 * size
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]]).astype(np.uint64)
        if size >= sizes.max():
            return data, np.sort(rank << np.uint64(32) | np.arange(len(data), dtype=np.uint64)).astype(np.uint32).astype(np.int64)
        rank, size = then(32), 2 * size


def common_prefix_classes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True where a sorted suffix shares fewer than ``length`` bytes with the one before it.

    An interval holds the suffixes that start with one string. Extending the string by each byte
    before them gives intervals one level deeper. Where such an interval ends at a place not yet
    marked, the common prefix there is as long as the level; other intervals need no extension.
    """
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back, onward = place[order - 1], place[(order + 1) % n]
    first = data[order]
    # Neighbours with the same first byte; every end mark is a byte of its own.
    alike = np.r_[False, (first[1:] == first[:-1]) & (first[1:] != 0), False]
    onward = np.r_[onward, n]
    marked = np.zeros(n + 1, bool)
    marked[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        to = back[at]
        begins = ~alike[to] | (onward[to - 1] < np.repeat(low, sizes))
        ends = ~alike[to + 1] | (onward[to + 1] >= np.repeat(high, sizes))
        low, high = np.sort(to[begins]), np.sort(to[ends]) + 1
        new = ~marked[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        marked[high] = True
    return marked[:n]


def first_owners(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined texts, end marks included, the smallest id among the texts that
    have the string of ``length`` bytes starting there."""
    data, order = suffix_array(texts)
    starts = np.flatnonzero(common_prefix_classes(data, order, length))
    owner = np.repeat(docs, [len(t) + 1 for t in texts])[order]
    least = np.minimum.reduceat(owner, starts)
    found = np.empty(len(order), np.int64)
    found[order] = np.repeat(least, np.diff(np.r_[starts, len(order)]))
    return found


def _compare(length: int):
    """Windows ``start`` to ``end`` - 1 of pieces that document ``first`` has before others."""
    def run(batches):
        for part in whole_groups(batches, ["key"], 10_000):
            coded = part["text"].combine_chunks().dictionary_encode()
            texts, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            docs = np.full(len(texts), NO_ID)
            np.minimum.at(docs, which, part["doc"].to_numpy())
            sizes = np.array([len(t) + 1 for t in texts])
            owner = np.repeat(docs, sizes)
            # A text that is alone under its key has no string in common with another one.
            keys = np.empty(len(texts), np.int64)
            keys[which] = part["key"].to_numpy()
            _, same, count = np.unique(keys, return_inverse=True, return_counts=True)
            mixed = count[same] > 1
            if mixed.any():
                owner[np.repeat(mixed, sizes)] = first_owners([t for t, m in zip(texts, mixed) if m], docs[mixed], length)
            begin = np.cumsum(sizes) - sizes
            new = np.r_[True, owner[1:] != owner[:-1]]
            new[begin] = new[begin + sizes - length] = True  # the last suffixes of a text are no whole windows
            edge = np.flatnonzero(new)
            text = np.searchsorted(begin, edge, "right") - 1
            stop = np.r_[edge[1:], len(owner)]
            whole = edge - begin[text] + length < sizes[text]
            edge, stop, text = edge[whole], stop[whole], text[whole]
            # Each row gets the stretches of its text.
            at, count = np.searchsorted(text, which), np.bincount(text, minlength=len(texts))[which]
            row = np.repeat(np.arange(len(which)), count)
            k = np.arange(len(row)) + np.repeat(at - np.cumsum(count) + count, count)
            late = owner[edge[k]] < part["last"].to_numpy()[row]
            row, k = row[late], k[late]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part["block"].to_numpy()[row], part["piece"].to_numpy()[row], edge[k] - begin[text[k]],
                                       stop[k] - begin[text[k]], owner[edge[k]])], names=["block", "piece", "start", "end", "first"])
    return run


def _cut(length: int, bits: int):
    """The documents of each block with the spans to remove and the bytes that stay."""
    def run(batches):
        for row, block in _each_block(batches, length):
            runs, piece, _ = block.pieces(bits, row["answers"] or [])
            change = np.zeros(len(block.data) + 1, np.int64)
            if row["repeats"]:
                of, start, end, first = (np.array([r[c] for r in row["repeats"]]) for c in ("piece", "start", "end", "first"))
                order = np.argsort(of)
                at = np.searchsorted(of[order], piece)
                count = np.searchsorted(of[order], piece, "right") - at
                run_ = np.repeat(runs, count)
                k = order[np.arange(len(run_)) + np.repeat(at - np.cumsum(count) + count, count)]
                late = first[k] < block.doc[run_]
                base = block.start[run_[late]]
                np.add.at(change, base + start[k[late]], 1)
                np.add.at(change, base + end[k[late]] + length - 1, -1)
            removed = (np.cumsum(change)[:-1] > 0) | np.repeat(block.copied & (block.sizes >= length), block.sizes)
            spans, kept = [], []
            for at, size in zip((block.ends - block.sizes).tolist(), block.sizes.tolist()):
                gone = removed[at:at + size]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
                kept.append(block.data[at:at + size][~gone].tobytes() if edges else block.bytes[at:at + size])
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if i == NO_ID else i for i in row["ids"]], pa.int64()), pa.array(row["sizes"], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` (byte offsets) and ``kept`` bytes of each document.

    A null text is empty. A null doc_id counts as larger than any other. Rows with equal ids do
    not remove each other's text.
    """
    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id")
    blocks = bucketed(docs.select(ids, "text").mapInArrow(
        _blocks, "block bigint, ids array<bigint>, sizes array<bigint>, digests array<binary>, data binary"), "text_blocks", "block")
    texts = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "text")).select(
        "block", "place", F.col("text.ids").alias("id"), F.col("text.digests").alias("digest"))
    # Stored, so that the join shuffles both sides and can split a text with many copies.
    first = stored(texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"), "first-copies")
    copies = stored(texts.join(first, "digest").where("first < id").groupBy("block").agg(F.collect_list("place").alias("copies")), "copies")
    blocks = blocks.drop("digests").join(copies, "block", "left")
    # About two million keys a bucket, whatever the size of the table.
    bits = max(8, (blocks.count() // 8).bit_length())
    answers = stored(blocks.mapInArrow(_ask(length, bits), "bucket bigint, block bigint, keys binary")
                     .groupBy("bucket").applyInArrow(_answer, "block bigint, bucket bigint, shared binary")
                     .groupBy("block").agg(F.collect_list(F.struct("bucket", "shared")).alias("answers")), "shared-keys")
    answered = blocks.join(answers, "block", "left")
    pieces = stored(answered.mapInArrow(
        _pieces(length, bits), "key bigint, block bigint, piece bigint, text binary, doc bigint, last bigint"), "pieces", compression="zstd")

    crowded = stored(pieces.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded-keys")
    found = (pieces.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
             .mapInArrow(_compare(length), "block bigint, piece bigint, start bigint, end bigint, first bigint"))
    windows = (pieces.join(crowded, "key", "left_semi")
               .select("block", "piece", "doc", "last", "text", F.explode(F.sequence(F.lit(0), F.length("text") - length)).alias("start"))
               .withColumn("text", F.col("text").substr(F.col("start") + 1, F.lit(length))))
    first = stored(windows.groupBy("text").agg(F.min("doc").alias("first"), F.max("last").alias("last")).where("first < last").drop("last"), "first-windows")
    single = windows.join(first, "text").where("first < last").select(
        "block", "piece", F.col("start").cast("bigint"), (F.col("start") + 1).cast("bigint").alias("end"), "first")
    repeats = found.union(single).groupBy("block").agg(F.collect_list(F.struct("piece", "start", "end", "first")).alias("repeats"))
    return answered.join(repeats, "block", "left").mapInArrow(
        _cut(length, bits), "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its bytes, how many are removed in how many spans, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
