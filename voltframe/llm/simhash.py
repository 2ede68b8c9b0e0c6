"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

Two texts are linked if their 64-bit fingerprints differ in at most two bits. To find the links
without comparing all pairs, every fingerprint goes into seven tables, each keyed by the bits that
one mask keeps. The masks are built so that any two bits are dropped together by some mask: each
bit gets a nonzero vector of three binary digits, and mask v keeps the bits whose vector is
orthogonal to v. For any two vectors there is such a v, so every linked pair meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.components import components, local_components
from voltframe.llm.frames import add_from_text, column, free_name, stored, whole_groups
from voltframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Distinct fingerprints that one bucket may hold; larger buckets are split by further masks.
BUCKET_ROWS = 100_000
ALL_BITS = (1 << 64) - 1
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
TABLES = 2 ** (MAX_BITS + 1) - 1


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - size + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count).view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)], axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _fingerprints():
    return lambda texts: [[_signed(fingerprint(t)) for t in texts]]


def covering_masks(bits: int) -> list[int]:
    """Masks over the given bits, of which one drops both bits of any pair."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for k, i in enumerate(places) if not (k % TABLES + 1 & v).bit_count() & 1)
            for v in range(1, TABLES + 1)]


def _link_buckets(kept: dict[int, int]):
    """Links within the buckets of sorted (mask, bucket, fingerprint) rows.

    Two fingerprints differ in at most two bits exactly if some word is at most one bit away from
    both. So each one is listed under itself and its one-bit neighbours, and rows under the same
    word are linked: the work grows with the bucket, not with its square. Each fingerprint is
    then linked to the smallest one of its group only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["mask", "bucket"], 50_000):
            mask, bucket, print_ = (part[c].to_numpy() for c in ("mask", "bucket", "fingerprint"))
            new = np.r_[True, (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1]), True]
            mates = ~(new[:-1] & new[1:])
            for m in np.unique(mask[mates]):
                own = print_[mates & (mask == m)]
                flips = [0, *(_signed(1 << i) for i in range(64) if not kept[int(m)] >> i & 1)]
                near = (own[:, None] ^ np.array(flips, np.int64)).ravel()
                order = np.argsort(near, kind="stable")
                row = order // len(flips)
                same = near[order[1:]] == near[order[:-1]]
                root = own[local_components(len(own), row[1:][same], row[:-1][same])]
                linked = root != own
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(root[linked])], names=["node", "to"])
    return run


def link(prints: DataFrame) -> DataFrame:
    """Links (``node``, ``to``) that connect all distinct fingerprints within two bits of each other."""
    kept = dict(enumerate(covering_masks(ALL_BITS)))
    rows = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in kept.values()])).alias("mask", "bucket"))
    found = None
    while True:
        crowded = stored(rows.groupBy("mask", "bucket").count().where(F.col("count") > BUCKET_ROWS)
                         .select("mask", "bucket"), "crowded")
        split = not crowded.isEmpty()
        small = rows.join(crowded, ["mask", "bucket"], "left_anti") if split else rows
        links = (small.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", "fingerprint")
                 .mapInArrow(_link_buckets(kept), "node bigint, to bigint"))
        found = links if found is None else found.union(links)
        if not split:
            return found
        # A crowded bucket is split by masks over the bits that its own mask dropped. Their number
        # more than halves each time, so buckets get below the limit after a few rounds.
        finer = {m * TABLES + k: bits | part for m, bits in kept.items()
                 for k, part in enumerate(covering_masks(ALL_BITS & ~bits))}
        masks = F.create_map(*[x for m in kept for x in (F.lit(m), F.array(
            *[F.lit(_signed(finer[m * TABLES + k])) for k in range(TABLES)]))])
        rows = stored(rows.join(crowded, ["mask", "bucket"], "left_semi"), "crowded-rows")
        rows = (rows.select("mask", "fingerprint", F.posexplode(masks[F.col("mask")]).alias("k", "bits"))
                .select("fingerprint", (F.col("mask") * TABLES + F.col("k")).alias("mask"),
                        F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bucket")))
        kept = finer


def fingerprint_groups(rows: DataFrame) -> DataFrame:
    """``fingerprint`` and ``group``, the smallest fingerprint reachable over links, for each fingerprint."""
    prints = stored(rows.select("fingerprint").distinct(), "fingerprints")
    roots = components(link(prints)).select(F.col("node").alias("fingerprint"), "root")
    return prints.join(roots, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id reachable over links.

    Texts without words, null ones too, have fingerprint zero and are linked like any other.
    Repeated rows stay. A null doc_id is no candidate for ``component_id``, which is null only if
    no document of the group has an id.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = stored(add_from_text(docs, _fingerprints, {"fingerprint": "bigint"}, ["doc_id"]), "document-fingerprints")
    groups = stored(fingerprint_groups(rows), "fingerprint-groups")
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    ids = least.join(groups, "fingerprint").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = stored(groups.join(ids, "group").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each group of near-duplicates, its columns unchanged.

    The row with the smallest doc_id stays; rows without an id come last, and ties fall to the
    row stored first.
    """
    print_, file, row = (free_name(docs, x) for x in ("fingerprint", "stored_file", "stored_row"))
    packed = docs.select(F.struct(*map(column, docs.columns)).alias("row"), "doc_id", "text")
    tagged = stored(add_from_text(packed, _fingerprints, {print_: "bigint"}, ["row"]).select("row.*", print_), "fingerprinted")
    tagged = tagged.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    rows = tagged.select(F.col(print_).alias("fingerprint"), F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", F.col(file).alias("file"), F.col(row).alias("row")).alias("place"))
    groups = stored(fingerprint_groups(rows), "fingerprint-groups")
    first = rows.groupBy("fingerprint").agg(F.min("place").alias("place"))
    chosen = (first.join(groups, "fingerprint").groupBy("group").agg(F.min("place").alias("place"))
              .select(F.col("place.file").alias(file), F.col("place.row").alias(row)))
    # The chosen places compress to little on disk, but there is one for each group: never broadcast them.
    return tagged.join(chosen.hint("merge"), [file, row], "left_semi").select(*map(column, docs.columns))
